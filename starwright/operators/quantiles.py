"""Scalable exact quantiles and modes, computed over whole columns or per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    negate,
    percentile,
    struct,
)

from starwright.functions.logic import any_of
from starwright.functions.numbers import nan_as_null
from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize, materialize_and_measure

# Number of distinct values per group that a single task is given to sort.
RUN_LENGTH = 100_000


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` into ``(*id_columns, column_name, value)`` rows, replacing NaN with null."""
    doubles_df = df.select(
        *id_columns, *(col(column).cast("double") for column in columns)
    )
    return nan_as_null(
        doubles_df.unpivot(list(id_columns), list(columns), "column_name", "value")
    )


def count_values(
    df: DataFrame, value: Column, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the frequency of each non-null value per group as ``(*keys, value, weight)`` rows."""
    values_df = df.select(
        *keys,
        value.alias("value"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    return (
        values_df.dropna(subset="value")
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )


def mode_from_counts() -> Column:
    """Return an aggregate expression for the mode of :func:`count_values` rows, breaking ties by smallest value."""
    return F.min(struct(negate("weight"), "value"))["value"]


@dataclass(frozen=True)
class Histogram:
    """Value counts per group, used to compute exact quantiles.

    Pre-aggregating distributes even a skewed group across the cluster and usually reduces its size substantially.
    If more than ``run_length`` values remain, they are sorted across tasks and split into sorted runs. Only
    the runs that contain a target rank are passed to the final aggregation as individual values.
    """

    counts: DataFrame
    keys: tuple[str, ...]
    value_count: int
    run_length: int = RUN_LENGTH

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: Column,
        keys: Sequence[str] = (),
        weight: Column | None = None,
    ) -> Histogram:
        """Build a histogram of ``value`` grouped by ``keys`` in one pass; ``weight`` is each row's frequency."""
        counts_df = count_values(df, value.cast("double"), keys, weight)
        materialized_df, metrics = materialize_and_measure(
            counts_df, "histogram", values=count("*")
        )
        return cls(materialized_df, tuple(keys), metrics["values"])

    def mapped(self, value: Column) -> Histogram:
        """Replace each value with an expression of ``value`` and the keys, dropping nulls. Avoids a table rescan."""
        return replace(
            self, counts=self.counts.withColumn("value", value).dropna(subset="value")
        )

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return one row per group, with one quantile column per named probability.

        Quantile p is linearly interpolated at position p(n - 1) of the n sorted values.
        """
        counts_df = self.counts
        if self.value_count > self.run_length:
            counts_df = self._merge_unneeded_runs(probabilities.values())
        quantile_values = percentile(
            "value", list(probabilities.values()), col("weight")
        )
        return counts_df.groupBy(*self.keys).agg(
            *(
                quantile_values[index].alias(name)
                for index, name in enumerate(probabilities)
            )
        )

    def _merge_unneeded_runs(self, probabilities: Iterable[float]) -> DataFrame:
        """Collapse consecutive runs without a target rank into one row with their total weight, preserving ranks."""
        run_key = [*self.keys, "run"]
        sorted_df = materialize(
            self.counts.orderBy(*self.keys, "value").withColumn(
                "run", expr(f"monotonically_increasing_id() div {self.run_length}")
            ),
            "runs",
        )
        window = Window.partitionBy(*self.keys)
        run_end = F.sum("weight").over(window.orderBy("run"))
        max_rank = F.sum("weight").over(window) - 1
        runs_df = (
            sorted_df.groupBy(*run_key)
            .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
            .withColumn(
                "needed",
                any_of(
                    (max_rank * p).between(run_end - col("weight") - 1, run_end)
                    for p in probabilities
                ),
            )
            .withColumn("stretch", count_if("needed").over(window.orderBy("run")))
        )
        merged_runs_df = (
            runs_df.filter(~col("needed"))
            .groupBy(*self.keys, "stretch")
            .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        )
        target_values_df = lookup(
            sorted_df,
            runs_df.filter("needed").select(*run_key),
            run_key,
            "left_semi",
            nulls_match=True,
        )
        return target_values_df.drop("run").unionByName(merged_runs_df.drop("stretch"))
