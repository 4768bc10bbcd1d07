"""Per-variable distribution statistics: moments, percentiles, variability and histograms.

The ``counts`` and ``value_dist`` arguments are value counts and distributions from ``quantiles``,
which lets several reports share one scan of the panel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.sql import literal_array, percent, rank_by
from panelrisk.operators.frames import aggregate, fill_grid
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.quantiles import MEAN, STD, aggregate_values, quantile

PERCENTILES = {f"p{pct:02d}": pct / 100 for pct in (1, 5, 25, 50, 75, 95, 99)}

# A variable is near-constant if its mode accounts for at least this percentage of its values.
NEAR_CONSTANT_PCT = 95


def describe(
    value_dist: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact percentiles per variable and group."""
    stats = aggregate(
        value_dist,
        [*by, "variable_name"],
        "sum(n) AS n_values",
        f"{MEAN} AS mean",
        f"{STD} AS std",
        "min(value) AS min_value",
        *(f"{quantile(level)} AS {name}" for name, level in PERCENTILES.items()),
        "max(value) AS max_value",
    )
    return fill_grid(stats, by, {"variable_name": variables}, zeros=["n_values"])


def approximate_profile(
    panel: DataFrame, variables: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles and distinct counts, shuffling only fixed-size sketches.

    Percentiles have a relative rank error of at most ``rank_error``. The distinct count has a
    standard error of 0.8%.
    """
    levels = literal_array(PERCENTILES.values())
    accuracy = round(2 / rank_error)
    estimates = aggregate_values(
        panel,
        variables,
        [],
        "count(*) AS n_values",
        "hll_sketch_estimate(hll_sketch_agg(xxhash64(value + 0D), 14)) AS approx_distinct",
        f"percentile_approx(value, {levels}, {accuracy}) AS levels",
    )
    grid = {"variable_name": variables}
    percentile_exprs = (
        f"levels[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
    )
    filled = fill_grid(estimates, [], grid, zeros=["n_values", "approx_distinct"])
    return filled.selectExpr("* EXCEPT (levels)", *percentile_exprs)


def variability(value_dist: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute distinct count, stddev and mode frequency, and flag near-constant variables."""
    stats = aggregate(
        value_dist,
        ["variable_name"],
        "count(*) AS n_distinct",
        f"{STD} AS std",
        f"{percent('max(n)', 'sum(n)')} AS top_share_pct",
    )
    return fill_grid(
        stats, [], {"variable_name": variables}, zeros=["n_distinct"]
    ).selectExpr(
        "*", f"n_distinct <= 2 OR top_share_pct >= {NEAR_CONSTANT_PCT} AS near_constant"
    )


def skewness(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Rank variables by absolute bias-corrected sample skewness.

    Skewness is null for fewer than three values and 0 for a constant variable. The correction is
    needed because Spark's built-in function returns population skewness.
    """
    moments = aggregate_values(
        panel,
        variables,
        [],
        "count(*) AS n",
        "min(value) = max(value) AS constant",
        "skewness(value) AS population",
    )
    corrected = fill_grid(
        moments, [], {"variable_name": variables}, zeros=["n"]
    ).selectExpr(
        "variable_name",
        "n AS n_values",
        """CASE WHEN n < 3 THEN NULL WHEN constant THEN 0D
                ELSE population * sqrt(double(n) * (n - 1)) / (n - 2) END AS skewness""",
    )
    return corrected.selectExpr(
        "*", f"{rank_by('abs(skewness)', 6, 'variable_name')} AS skew_rank"
    )


def histogram(counts: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram per group: ``bin_no, bin_low, bin_high, n, density``.

    Empty bins are kept, the last bin includes its upper edge, and constant groups get a range of
    width 1. ``counts`` is scanned twice and may contain multiple rows for the same value.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate(
        counts,
        keys,
        f"min(value) - {padding} AS low",
        f"max(value) + {padding} AS high",
        "sum(n) AS total",
    )
    binned = join_lookup(counts, ranges, keys, spread_by=["value"]).selectExpr(
        "*",
        f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1})) AS bin_no",
    )
    group_cols = [*keys, "low", "high", "total"]
    bin_counts = aggregate(binned, [*group_cols, "bin_no"], "sum(n) AS n")
    return fill_grid(
        bin_counts, group_cols, {"bin_no": range(bins)}, zeros=["n"]
    ).selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
        "n",
        f"n / (total * (high - low) / {bins}) AS density",
    )


def variable_histograms(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram for each variable."""
    return histogram(counts, ["variable_name"], bins).selectExpr(
        "variable_name", "bin_no", "bin_low", "bin_high", "n AS n_values"
    )
