"""DuckDB reference SQL for the cleaning reports, excluding results that depend on the isolation forest."""

from starwright.plans import marketplace as m
from starwright.plans.amount_outliers_sql import iqr_bounds_sql, out_of_bounds_sql
from starwright.plans.cleaning import DELETING_STEPS
from starwright.plans.cleaning_reports import TUNING_PRESETS
from starwright.plans.cleaning_sql import CLEANED_TABLES, WITH_CLEANING_STEPS
from starwright.plans.deletions_sql import exists_in_sql
from starwright.plans.marketplace_sql import (
    TYPED_ORDERS,
    format_per_column,
    count_where,
    union_all,
)
from starwright.plans.tuning import TuningConfig
from starwright.plans.value_repairs_sql import REPAIRED_TIMES, with_filled_times
from starwright.plans.warehouse_sql import build_item_outcomes_sql


def _per_order_aggregate_sql(aggregate: str, table: str) -> str:
    return f"coalesce((SELECT {aggregate} FROM {table} own WHERE own.order_id = ids.order_id), 0)::BIGINT"


_DELETION_STEP_CASES = " ".join(
    f"WHEN NOT {exists_in_sql('order_id', f'orders_{step_no}')} THEN '{step}'"
    for step_no, step in enumerate(DELETING_STEPS[:-1], start=1)
)
_REMAINING_NULL_COUNT = format_per_column(
    "(@ IS NULL)::INT", m.PROGRESS_TIME_COLUMNS, " + "
)
_REPAIR_COUNT = " + ".join(
    f"({repaired} <> {column})::INT" for column, repaired in REPAIRED_TIMES.items()
)

ORDER_OUTCOMES = f"""{WITH_CLEANING_STEPS}, judged AS MATERIALIZED ({build_item_outcomes_sql(CLEANED_TABLES)})
SELECT order_id,
       CASE WHEN NOT {exists_in_sql("order_id", "raw_orders")} THEN 'no_order'
            WHEN NOT {exists_in_sql("order_id", "orders_7")} THEN 'deleted'
            WHEN {exists_in_sql("order_id", "judged", "outcome = 'loaded'")} THEN 'loaded'
            WHEN {exists_in_sql("order_id", "judged", "outcome = 'collapsed'")} THEN 'collapsed'
            ELSE 'incomplete' END AS outcome,
       CASE WHEN NOT {exists_in_sql("order_id", "raw_orders")} THEN NULL {_DELETION_STEP_CASES} END AS removed_by,
       {_per_order_aggregate_sql("count(*)", "raw_order_items")} AS raw_items, {_per_order_aggregate_sql("count(*)", "items_7")} AS cleaned_items,
       {_per_order_aggregate_sql(f"sum(gaps - ({_REMAINING_NULL_COUNT}))", with_filled_times("orders_5"))} AS filled_cells,
       if({exists_in_sql("order_id", "items_7")}, {_per_order_aggregate_sql(f"sum({_REPAIR_COUNT})", "orders_6")}, 0) AS repaired_cells,
       {_per_order_aggregate_sql(count_where("own.outcome = 'loaded'"), "judged")} AS fact_count
FROM (SELECT order_id FROM raw_orders UNION SELECT order_id FROM raw_order_items) ids"""


def _preset_impact_sql(name: str, tuning: TuningConfig) -> str:
    modified_z = (
        "0.6745 * (@ - @_median) / nullif(median(abs(@ - @_median)) OVER (), 0)"
    )
    threshold = tuning.modified_z_threshold
    bounds = ", ".join(
        f"quantile_cont({amount}, {quantile}) AS {short_name}_{side}"
        for amount, short_name in m.AMOUNT_SHORT_NAMES.items()
        for side, quantile in (("low", tuning.winsor_low), ("high", tuning.winsor_high))
    )
    return f"""
    SELECT '{name}' AS setting,
           (SELECT count(*) FROM {TYPED_ORDERS}
            WHERE year({m.PURCHASE_TIME}) NOT BETWEEN {tuning.first_year} AND {tuning.last_year}) AS untimely_orders,
           {count_where("by_iqr")} AS iqr_rows, {count_where("by_modified_z")} AS modified_z_rows, {bounds}
    FROM (
        SELECT *, {format_per_column(out_of_bounds_sql("@", *iqr_bounds_sql("@", tuning.fence_multiplier, "OVER ()")), m.AMOUNT_COLUMNS, " OR ")} AS by_iqr,
               {format_per_column(out_of_bounds_sql(modified_z, -threshold, threshold), m.AMOUNT_COLUMNS, " OR ")} AS by_modified_z
        FROM (SELECT *, {format_per_column("median(@) OVER () AS @_median", m.AMOUNT_COLUMNS)} FROM items_7))"""


IMPACT_BY_PRESET = WITH_CLEANING_STEPS + union_all(
    _preset_impact_sql(*preset) for preset in TUNING_PRESETS.items()
)
