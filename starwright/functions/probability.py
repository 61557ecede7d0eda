"""Tail probabilities for significance tests.

These functions call the Commons Math library bundled with Spark, so they run in the JVM and do not require SciPy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_reflect


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return try_reflect(java_class, lit(method_name), *double_args).cast("double")


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def student_t_two_sided(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t ``statistic`` with ``dof`` degrees of freedom."""
    beta_x = try_divide(dof, dof + statistic * statistic)
    return _call_special_function("Beta", "regularizedBeta", beta_x, dof / 2, lit(0.5))
