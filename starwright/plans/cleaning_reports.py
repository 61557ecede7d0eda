"""Reports on the cleaning job: audit summary per step, order lineage, and comparison of tuning settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starwright.functions.logic import first_matching_label
from starwright.functions.numbers import number
from starwright.operators.audit import ADDED, CHANGED, REMOVED, collect_affected_columns
from starwright.operators.joins import stack
from starwright.operators.quality import TIMELINESS
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.plans.cleaning import DELETING_STEPS, clean, save_cleaned
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.sales_star import fact_shares
from starwright.plans.tuning import (
    DEFAULT_TUNING,
    LENIENT_TUNING,
    STRICT_TUNING,
    TuningConfig,
)
from starwright.session import map_concurrently
from starwright.sources.csv_files import write_report
from starwright.sources.workspace import materialize, new_scratch_path, scratch_scope

# The audit log records repairs under their generic operator name. Map each to the job that runs it standalone.
JOB_BY_REPAIR_STEP = {
    "fuzzy_correct": "category_fuzzy_correct",
    "repair_place_names": "repair_seller_cities",
    "normalize_dates": "normalize_order_dates",
    "impute": "impute_order_times",
    "standardize_strings": "standardize_cities",
    "canonicalize_enum": "canonicalize_cities",
    "normalize_labels": "category_normalize_labels",
    "winsorize": "winsorize_amounts",
    "fix_temporal_inconsistency": "repair_chronology",
}

TUNING_PRESETS = {
    "default": DEFAULT_TUNING,
    "strict": STRICT_TUNING,
    "lenient": LENIENT_TUNING,
}


def clean_audit_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Run the full cleaning job and count its audit entries by step, table and action, in descending order.

    ``rule_entries`` excludes clipped amounts unless both the IQR fences and the modified z-score flagged them.
    Writes the same outputs as ``clean_raw_tables``, plus ``entries_by_action``.
    """
    output = output or new_scratch_path(spark, "cleaning")
    with scratch_scope(spark):
        save_cleaned(spark, clean(spark, source, tuning), output)
    audit_log = spark.read.parquet(f"{output}/audit_log").replace(
        JOB_BY_REPAIR_STEP, subset="step"
    )
    is_rule_based = (col("step") != "winsorize_amounts") | col("reason").startswith(
        steps.BOTH_RULES_REASON
    )
    summary = (
        audit_log.replace({REMOVED: "deleted", ADDED: "promoted"}, subset="action")
        .groupBy("step", "table_name", "action")
        .agg(
            count("*").alias("entries"),
            count_if(is_rule_based).alias("rule_entries"),
            when(col("action") == CHANGED, collect_affected_columns()).alias(
                "columns_affected"
            ),
        )
    )
    sort_keys = (desc("entries"), "step", "table_name", "action")
    write_report(summary, f"{output}/entries_by_action", *sort_keys)
    return summary.orderBy(*sort_keys)


def order_lineage(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Trace each order id from the raw tables to the warehouse: its deletion, repairs, and why it has no fact rows.

    ``outcome`` is ``no_order`` if only items reference the id, ``deleted``, ``loaded``, ``collapsed`` if all its
    fact keys are held by other orders, or ``incomplete``.
    """
    step, one = col("step"), lit(1)
    with scratch_scope(spark) as persist:
        cleaned = clean(spark, source, tuning, winsorize=False)
        orders, items = (
            cleaned.tables[name].with_removal_causes() for name in (m.ORDER, m.ITEM)
        )
        retained_flag = when(isnull("removed_in"), one)
        order_log = (
            cleaned.tables[m.ORDER].log().replace(JOB_BY_REPAIR_STEP, subset="step")
        )
        lineage_inputs = (
            orders.select(
                "order_id",
                one.alias("raw_rows"),
                retained_flag.alias("cleaned_rows"),
                array_position(lit(list(DELETING_STEPS)), col("removed_in"))
                .cast("int")
                .alias("deletion"),
            ),
            items.select(
                "order_id", one.alias("raw_items"), retained_flag.alias("cleaned_items")
            ),
            order_log.select(
                col("row_key").alias("order_id"),
                when(step == "impute_order_times", one).alias("filled_cells"),
                when(step == "repair_chronology", one).alias("repaired_cells"),
            ).dropna(thresh=2),
            fact_shares(cleaned.rows()),
        )
        output_columns = (
            "raw_items",
            "cleaned_items",
            "filled_cells",
            "repaired_cells",
            "fact_count",
        )
        totals = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_rows", "cleaned_rows", "fact_keys", *output_columns)
        ]
        outcome = first_matching_label(
            {
                "no_order": col("raw_rows") == 0,
                "deleted": col("cleaned_rows") == 0,
                "loaded": col("fact_count") > 0,
                "collapsed": col("fact_keys") > 0,
            },
            "incomplete",
        )
        last_deletion = element_at(lit(list(DELETING_STEPS)), F.max("deletion")).alias(
            "last_deletion"
        )
        lineage = (
            stack(lineage_inputs, fill=True)
            .groupBy("order_id")
            .agg(*totals, last_deletion)
        )
        removed_by = when(outcome == "deleted", col("last_deletion")).alias(
            "removed_by"
        )
        return persist(
            lineage.select(
                "order_id", outcome.alias("outcome"), removed_by, *output_columns
            ),
            "lineage",
        )


def compare_job_settings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Mapping[str, TuningConfig] = TUNING_PRESETS,
) -> DataFrame:
    """Assess and clean with each tuning config, and compare timeliness issues, outliers, bounds and totals.

    Only the similarity cutoff affects which rows are retained, so configs with the same cutoff share a cleaning run.
    Writes ``settings_comparison``, which also includes each config's parameter values.
    """
    output = output or new_scratch_path(spark, "settings")

    @cache
    def get_cleaned_items(similarity_cutoff: float) -> DataFrame:
        return (
            clean(
                spark,
                source,
                TuningConfig(similarity_cutoff=similarity_cutoff),
                winsorize=False,
            )
            .tables[m.ITEM]
            .rows
        )

    def compute_metrics(name: str, items: DataFrame) -> DataFrame:
        winsorized, bounds = steps.winsorize_items(
            m.start_audit_trail(items, m.ITEM), settings[name]
        )
        timeliness = (
            QualityRuleSet.of(spark, source, settings[name])
            .assess(m.ORDER, [TIMELINESS])
            .scorecard()
        )
        metrics: dict[str, Column] = {
            **{
                f"{method}_rows": count_if(f"by_{method}")
                for method in ("iqr", "modified_z", "forest")
            },
            "outlier_rows": count_if("is_outlier"),
            **{
                f"{short_name}_{side}": number(bound)
                for amount, short_name in m.AMOUNT_SHORT_NAMES.items()
                for side, bound in zip(("low", "high"), bounds[amount])
            },
            **{
                f"{short_name}_total": F.sum(amount)
                for amount, short_name in m.AMOUNT_SHORT_NAMES.items()
            },
        }
        config_values = struct(
            *(lit(value).alias(key) for key, value in asdict(settings[name]).items())
        )
        return winsorized.rows.agg(
            *(metric.alias(key) for key, metric in metrics.items())
        ).select(
            lit(name).alias("setting"),
            timeliness.select("issues").scalar().alias("untimely_orders"),
            *metrics,
            config_values.alias("values"),
        )

    with scratch_scope(spark) as persist:
        items_by_setting = {
            name: get_cleaned_items(tuning.similarity_cutoff)
            for name, tuning in settings.items()
        }
        comparison = stack(
            map_concurrently(
                spark,
                lambda name: materialize(
                    compute_metrics(name, items_by_setting[name]), name
                ),
                settings,
            )
        )
        write_report(
            comparison.select("*", "values.*").drop("values"),
            f"{output}/settings_comparison",
            "setting",
        )
        return persist(comparison.drop("values"), "settings")
