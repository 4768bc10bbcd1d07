"""Detection of statistical outliers and physiologically implausible readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrisk import clinical
from panelrisk.functions.sql import is_in, literal, measurement, percent
from panelrisk.operators.frames import aggregate, fill_grid
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.quantiles import QUARTILES

# The tolerance prevents rounding error from flagging a value exactly on an IQR fence as an outlier.
_IS_OUTLIER = "(value < fence_low - 1e-9 OR value > fence_high + 1e-9)"

# Recommended handling for a variable, based on its range violation and outlier percentages.
_ADVICE_EXPR = """
    CASE WHEN violation_pct > 0 THEN 'review'
         WHEN outlier_pct >= 10 THEN 'scale_or_clip'
         WHEN outlier_pct > 0 THEN 'keep'
         ELSE 'clean' END
"""


def box_plot_stats(distribution: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, 1.5 IQR fences, whiskers and outlier count per group of a distribution."""
    fences = aggregate(distribution, keys, *QUARTILES).selectExpr(
        "*", "q1 - 1.5D * (q3 - q1) AS fence_low", "q3 + 1.5D * (q3 - q1) AS fence_high"
    )
    inlier_value = f"IF({_IS_OUTLIER}, NULL, value)"
    return aggregate(
        join_lookup(distribution, fences, keys, spread_by=["value"]),
        fences.columns,
        "sum(n) AS n_values",
        f"sum(IF({_IS_OUTLIER}, n, 0)) AS n_outliers",
        f"least(q1, min({inlier_value})) AS whisker_low",
        f"greatest(q3, max({inlier_value})) AS whisker_high",
    )


def iqr_outliers(distribution: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count the values outside each variable's IQR fences."""
    stats = box_plot_stats(
        distribution.filter(is_in("variable_name", variables)), ["variable_name"]
    )
    filled = fill_grid(
        stats, [], {"variable_name": variables}, zeros=["n_values", "n_outliers"]
    )
    return filled.selectExpr(
        "variable_name",
        "n_values",
        "q1",
        "q3",
        "fence_low",
        "fence_high",
        "n_outliers",
        f"{percent('n_outliers', 'n_values')} AS outlier_pct",
    )


def range_violations(
    panel: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = clinical.PLAUSIBLE_RANGES,
) -> DataFrame:
    """Count the readings strictly below and strictly above each variable's plausible range."""

    def build_counts_expr(name: str) -> str:
        value = measurement(name)
        low, high = (literal(float(bound)) for bound in ranges[name])
        return f"""struct(
            {literal(name)} AS variable_name, {low} AS range_low, {high} AS range_high,
            count({value}) AS n_values,
            count_if({value} < {low}) AS n_below, count_if({value} > {high}) AS n_above)"""

    totals = panel.selectExpr(
        f"array({', '.join(map(build_counts_expr, ranges))}) AS rows"
    )
    return totals.selectExpr("inline(rows)").selectExpr(
        "*", f"{percent('n_below + n_above', 'n_values')} AS violation_pct"
    )


def outlier_advice(outliers: DataFrame, violations: DataFrame) -> DataFrame:
    """Recommend how to handle each variable. Range violations take precedence over outliers."""
    return outliers.join(violations, "variable_name", "left").selectExpr(
        "variable_name", "outlier_pct", "violation_pct", f"{_ADVICE_EXPR} AS advice"
    )
