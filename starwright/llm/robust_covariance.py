"""Minimum covariance determinant (MCD) estimation per group, without sampling. Uses Spark expressions only.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest determinant. It is
approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from two initial estimates, the classical one
and the median ball, and then reweighted. Each step is one aggregation: moments are summed per narrow distance
band, so only a few hundred rows per group are ever sorted, regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    row_number,
    struct,
    when,
)

from starwright.operators.joins import lookup
from starwright.sources.workspace import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)

_BANDS_PER_DOUBLING = 16
# A group has converged when its log determinant decreases by no more than this per dimension.
_TOLERANCE = 0.005
_REWEIGHTING_QUANTILE = 0.975


def _chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that encloses ``probability`` of a normal distribution."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


class RobustCovariance:
    """Fit and apply MCD estimates for DataFrames with the ``keys`` columns and an ``array<double>`` column ``vector``.

    ``resolutions`` give a negligible difference for each dimension. Their squares are added to the variances as a
    ridge term, which keeps distances finite when most of a group has the same value.

    A fitted model has one row per group with its ``size``, ``mean_i`` and ``cov_i_j`` (i <= j). The covariance is
    stored after Gaussian elimination, so the determinant is the product of its diagonal and distances can be computed
    without a matrix inverse.
    """

    def __init__(self, keys: Sequence[str], resolutions: Sequence[float]) -> None:
        self._keys = list(keys)
        self._resolutions = resolutions
        self._axes = range(len(resolutions))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._ridge = {(i, j): resolutions[i] ** 2 * (i == j) for i, j in self._pairs}
        self._products = {
            "n": "1",
            **{f"sum_{i}": f"vector[{i}]" for i in self._axes},
            **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs},
        }

    def _moments(self, weight: str = "1") -> list[Column]:
        return [
            expr(f"sum({weight} * {product}) AS {name}")
            for name, product in self._products.items()
        ]

    def _estimate(self, moments: DataFrame, factor: float) -> DataFrame:
        """Build a model from summed moments, scaling the covariance by ``factor``. Other columns are preserved."""
        cov_template = (
            "{factor}D * (sum_{i}_{j} / n - sum_{i} * sum_{j} / n / n) + {ridge}D"
        )
        model = moments.withColumns(
            {f"mean_{i}": expr(f"sum_{i} / n") for i in self._axes}
            | {
                f"cov_{i}_{j}": expr(
                    cov_template.format(factor=factor, i=i, j=j, ridge=ridge)
                )
                for (i, j), ridge in self._ridge.items()
            }
        ).drop(*self._products)
        for k in self._axes[:-1]:
            model = model.withColumns(
                {
                    f"cov_{i}_{j}": expr(
                        f"cov_{i}_{j} - cov_{k}_{i} * cov_{k}_{j} / cov_{k}_{k}"
                    )
                    for i, j in self._pairs
                    if i > k
                }
            )
        return model.withColumn(
            "log_det", expr(" + ".join(f"ln(cov_{i}_{i})" for i in self._axes))
        )

    def with_distance(
        self, points: DataFrame, model: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join each point to its group's model and add ``squared_distance``, null if the vector or model is missing."""
        joined_df = lookup(points, model, self._keys, how, nulls_match=True)
        joined_df = joined_df.withColumns(
            {f"rest_{i}": expr(f"vector[{i}] - mean_{i}") for i in self._axes}
        )
        for k in self._axes[:-1]:
            joined_df = joined_df.withColumns(
                {
                    f"rest_{i}": expr(
                        f"rest_{i} - rest_{k} * cov_{k}_{i} / cov_{k}_{k}"
                    )
                    for i in self._axes[k + 1 :]
                }
            )
        distance = expr(
            " + ".join(f"rest_{i} * rest_{i} / cov_{i}_{i}" for i in self._axes)
        )
        return joined_df.withColumn("squared_distance", distance)

    def _starts(self, points: DataFrame) -> DataFrame:
        medians = array(*(percentile_approx(col("vector")[i], 0.5) for i in self._axes))
        moments = points.groupBy(*self._keys).agg(
            *self._moments(), medians.alias("medians")
        )
        classical_model = self._estimate(moments.withColumn("size", col("n")), 1.0)
        median_ball = {
            **{f"mean_{i}": col("medians")[i] for i in self._axes},
            **{f"cov_{i}_{j}": lit(ridge) for (i, j), ridge in self._ridge.items()},
        }
        initial_models = classical_model.withColumn(
            "start", explode(lit(["classical", "median"]))
        )
        is_median_start = col("start") == "median"
        initial_models = initial_models.withColumns(
            {
                name: when(is_median_start, value).otherwise(col(name))
                for name, value in median_ball.items()
            }
        )
        return initial_models.drop("medians").withColumns(
            {"log_det": lit(math.inf), "is_moving": lit(True)}
        )

    def _concentrate(self, points: DataFrame, model: DataFrame) -> DataFrame:
        """Run one concentration step, refitting on the nearest n // 2 + 1 points. The boundary band gets partial weight.

        The usual support of (n + dimensions + 1) / 2 points would cover nearly all of a small group, outliers
        included. The ridge term keeps the covariance non-singular with the smaller support.
        """
        trial_keys = [*self._keys, "size", "start", "last_log_det"]
        band = floor(
            log2(1 + col("squared_distance") * 100) * _BANDS_PER_DOUBLING
        ).alias("band")
        distances_df = self.with_distance(
            points, model.withColumn("last_log_det", col("log_det")), "inner"
        )
        bands_df = distances_df.groupBy(*trial_keys, band).agg(*self._moments())
        support_size = floor(col("size") / 2) + 1
        n_closer = F.sum("n").over(
            Window.partitionBy(*trial_keys).orderBy("band")
        ) - col("n")
        weighted_df = bands_df.withColumn(
            "share", least((support_size - n_closer) / col("n"), lit(1.0))
        ).filter("share > 0")
        moments = weighted_df.groupBy(*trial_keys).agg(
            *(expr(f"sum(share * {name}) AS {name}") for name in self._products)
        )
        estimate = self._estimate(moments, _consistency_factor(0.5, len(self._axes)))
        improvement = col("last_log_det") - col("log_det")
        return estimate.withColumn(
            "is_moving", improvement.between(_TOLERANCE * len(self._axes), math.inf)
        )

    def fit_core(self, points: DataFrame) -> DataFrame:
        """Fit the raw MCD estimate of each group, before reweighting. Vectors must not be null.

        Each group iterates until it converges and is then frozen, so its estimate is independent of other groups.
        The ridge term bounds the determinant from below, which guarantees convergence.
        """
        trials = materialize(self._starts(points), "covariances")
        is_moving = col("is_moving")
        metrics = {"moving": True}
        while metrics["moving"]:
            next_trials = self._concentrate(points, trials.filter(is_moving)).select(
                *trials.columns
            )
            next_trials = next_trials.union(trials.filter(~is_moving))
            trials, metrics = materialize_and_measure(
                next_trials, "covariances", moving=count_if(is_moving)
            )
        rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy("log_det", "start")
        )
        return trials.withColumn("rank", rank).filter("rank = 1")

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit the reweighted model of each group, treating null as a regular key. ``points`` is read several times."""
        dimensions = len(self._axes)
        points = points.select(*self._keys, "vector").dropna(subset="vector")
        is_inlier = col("squared_distance") <= chi_square_quantile(
            _REWEIGHTING_QUANTILE, dimensions
        )
        with scratch_scope(points.sparkSession) as persist:
            # A filter would be pushed into the join, inlining the distance without subexpression elimination.
            weighted_df = self.with_distance(points, self.fit_core(points)).withColumn(
                "weight", is_inlier.cast("int")
            )
            moments = weighted_df.groupBy(*self._keys, "size").agg(
                *self._moments("weight")
            )
            return persist(
                self._estimate(
                    moments, _consistency_factor(_REWEIGHTING_QUANTILE, dimensions)
                ),
                "covariances",
            )

    def fit_nested(
        self, points: DataFrame, mean_prior: float, spread_prior: float
    ) -> DataFrame:
        """Like :meth:`fit`, but shrink each estimate towards that of its parent group, up to the global estimate.

        The parent group is obtained by dropping the last key. A group of n points gives its own mean the weight
        n / (n + ``mean_prior``), and its own covariance the weight n / (n + ``spread_prior``). The same rule thus
        applies at every group size, and a few outliers cannot define their own baseline. Covariances are blended via
        their log pivots and elimination factors, because in an arithmetic mean a large covariance would dominate a
        small one even with little weight.
        """
        depth, size = col("depth"), col("size")
        exploded_df = points.withColumn(
            "depth", explode(lit(list(range(len(self._keys) + 1))))
        )
        rollup_df = exploded_df.withColumns(
            {key: when(depth > index, col(key)) for index, key in enumerate(self._keys)}
        )
        group_models = RobustCovariance(["depth", *self._keys], self._resolutions).fit(
            rollup_df
        )
        group_models = self._convert(group_models, "ln({pivot})", "{entry} / {pivot}")
        priors = {f"mean_{i}": mean_prior for i in self._axes} | {
            f"cov_{i}_{j}": spread_prior for i, j in self._pairs
        }
        shrunk_columns = {
            name: (size * col(name) + prior * col(f"wider_{name}")) / (size + prior)
            for name, prior in priors.items()
        }
        model = group_models.filter(depth == 0).agg(
            *(F.max(name).alias(name) for name in priors)
        )
        for level in range(len(self._keys)):
            parent_df = model.select(
                *self._keys[:level],
                *(col(name).alias(f"wider_{name}") for name in priors),
            )
            groups_df = group_models.filter(depth == level + 1)
            if level:
                groups_df = lookup(
                    groups_df, parent_df, self._keys[:level], "inner", nulls_match=True
                )
            else:
                groups_df = groups_df.select(
                    "*", inline(parent_df.select(array(struct("*"))).scalar())
                )
            model = groups_df.withColumns(shrunk_columns)
        model = self._convert(
            model.select(*self._keys, "size", *priors),
            "exp({pivot})",
            "{entry} * exp({pivot})",
        )
        return materialize(model, "covariances")

    def _convert(
        self, model: DataFrame, diagonal_sql: str, off_diagonal_sql: str
    ) -> DataFrame:
        """Transform each covariance entry with a SQL template over the ``entry`` and the ``pivot`` of its row."""
        templates = {
            f"cov_{i}_{j}": (
                diagonal_sql if i == j else off_diagonal_sql,
                f"cov_{i}_{i}",
            )
            for i, j in self._pairs
        }
        return model.withColumns(
            {
                name: expr(sql.format(entry=name, pivot=pivot))
                for name, (sql, pivot) in templates.items()
            }
        )
