"""Exact quantiles and moments from value counts.

Spark's ``percentile`` holds all distinct values of a group in one task, and ``percentile_approx``
does not interpolate. This module first reduces rows to *counts*, ``(variable_name, value, n)``,
which are partially aggregated before the shuffle. Running sums turn those into a cumulative
*distribution*, over which every statistic is an ordinary aggregate.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from panelrisk.functions.sql import literal_array, measurement
from panelrisk.operators.frames import aggregate
from panelrisk.operators.ordering import with_running_sums


def aggregate_values(
    df: DataFrame, variables: Sequence[str], keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate each variable's non-null ``value``, grouped by ``keys``, in a single scan."""
    value_exprs = ", ".join(map(measurement, variables))
    id_columns = [key for key in keys if key != "value"]
    unpivoted_df = df.selectExpr(
        *id_columns, f"posexplode(array({value_exprs})) AS (_variable, value)"
    )
    aggregated_df = aggregate(
        unpivoted_df.filter("value IS NOT NULL"), ["_variable", *keys], *agg_exprs
    )
    name_expr = f"{literal_array(variables)}[_variable] AS variable_name"
    return aggregated_df.selectExpr(name_expr, "* EXCEPT (_variable)")


def value_counts(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per variable and ``by`` group."""
    return aggregate_values(df, variables, [*by, "value"], "count(*) AS n")


def merge_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll value counts up to ``keys``, summing over any other grouping columns."""
    if set(counts_df.columns) == {*keys, "value", "n"}:
        return counts_df
    return aggregate(counts_df, [*keys, "value"], "sum(n) AS n")


def distribution(
    counts_df: DataFrame, keys: Sequence[str] = ("variable_name",)
) -> DataFrame:
    """Build each group's cumulative distribution, the input to the aggregate expressions below."""
    weighted_df = merge_counts(counts_df, keys).selectExpr("*", "value * n AS mass")
    return with_running_sums(weighted_df, keys, ["value"], ["n", "mass"])


def quantile(level: float) -> str:
    """Return a SQL aggregate for a distribution's linearly interpolated quantile at ``level``.

    The position, ``level * (n - 1)``, uses integer arithmetic, so a quantile that falls on an
    observed value returns exactly that value.
    """
    numerator, denominator = Fraction(str(level)).as_integer_ratio()
    position = f"{numerator} * (n_total - 1)"
    lower = f"min(IF({denominator} * n_through > {position}, value, NULL))"
    upper = f"min(IF({denominator} * (n_through - 1) >= {position}, value, NULL))"
    fraction = f"{numerator} * (max(n_total) - 1) % {denominator} / {denominator}"
    return f"({lower} + ({upper} - {lower}) * ({fraction}))"


_SQUARED_DEVIATIONS = (
    "IF(count(*) = 1, 0D, sum(n * pow(value - mass_total / n_total, 2)))"
)

MEAN = "(sum(mass) / sum(n))"
STD = f"sqrt(try_divide({_SQUARED_DEVIATIONS}, sum(n) - 1))"
MEDIAN = quantile(0.5)
QUARTILES = (
    f"{quantile(0.25)} AS q1",
    f"{MEDIAN} AS median",
    f"{quantile(0.75)} AS q3",
)
