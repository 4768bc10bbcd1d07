"""Missing-value rates: overall, by variable family, by hospital, by outcome and over time.

Reports roll up the ``counts`` from :func:`missing_counts` to the granularity they need, so they can
all share a single scan of the panel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrisk import clinical
from panelrisk.functions.sql import (
    Scalar,
    bucket_index,
    literal,
    literal_array,
    look_up,
    percent,
    quoted,
    rank_by,
    balanced_sum,
)
from panelrisk.operators.frames import aggregate, fill_grid
from panelrisk.operators.quantiles import MEAN, MEDIAN, distribution, value_counts

# Missing-percentage thresholds: nearly complete up to the first, a drop candidate above the second.
NEARLY_COMPLETE_PCT = 5
DROP_PCT = 95

_MISSING_PCT = percent("sum(n_missing)", "sum(n_rows)")

# Recommended handling for a variable, based on the percentage of rows in which it is missing.
_ADVICE_EXPR = """
    CASE WHEN missing_pct >= 90 THEN 'discard'
         WHEN missing_pct >= 60 THEN 'study'
         WHEN missing_pct >= 30 THEN 'impute_with_indicator'
         WHEN missing_pct > 0 THEN 'impute'
         ELSE 'complete' END
"""


def _non_null_aggregates(variables: Sequence[str]) -> tuple[str, str]:
    count_exprs = ", ".join(f"count({quoted(name)})" for name in variables)
    return "count(*) AS n_rows", f"array({count_exprs}) AS present"


def _unpivot_missing_counts(
    totals: DataFrame, variables: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    unpivoted = totals.selectExpr(
        *keys, "n_rows", "posexplode(present) AS (_variable, n_values)"
    )
    return unpivoted.selectExpr(
        *keys,
        f"{literal_array(variables)}[_variable] AS variable_name",
        "n_rows",
        "n_rows - n_values AS n_missing",
        f"{percent('n_rows - n_values', 'n_rows')} AS missing_pct",
    )


def missing_counts(
    panel: DataFrame, variables: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_pct`` per group and variable in one pass."""
    return _unpivot_missing_counts(
        aggregate(panel, keys, *_non_null_aggregates(variables)), variables, keys
    )


def missing_counts_by_outcome(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute :func:`missing_counts` grouped by the patient-level ``septic`` outcome.

    Counts and outcome come from one per-patient aggregation, which avoids a join back to the rows.
    """
    outcome_expr = "max(sepsis_label) AS septic"
    patient_counts = aggregate(
        panel, ["patient_id"], outcome_expr, *_non_null_aggregates(variables)
    )
    sum_exprs = ", ".join(f"sum(present[{index}])" for index in range(len(variables)))
    totals = aggregate(
        patient_counts,
        ["septic"],
        "sum(n_rows) AS n_rows",
        f"array({sum_exprs}) AS present",
    )
    return _unpivot_missing_counts(totals, variables, ["septic"])


def missing_profile(counts: DataFrame) -> DataFrame:
    """Rank variables by missing count and recommend how to handle each."""
    overall = aggregate(
        counts,
        ["variable_name"],
        "sum(n_missing) AS n_missing",
        f"{_MISSING_PCT} AS missing_pct",
    )
    return overall.selectExpr(
        "variable_name",
        "n_missing",
        "missing_pct",
        f"missing_pct <= {NEARLY_COMPLETE_PCT} AS nearly_complete",
        f"missing_pct > {DROP_PCT} AS drop_candidate",
        f"{_ADVICE_EXPR} AS advice",
        f"{rank_by('n_missing', 0, 'variable_name')} AS missing_rank",
    )


def missing_by_family(counts: DataFrame, families: Mapping[str, str]) -> DataFrame:
    """Compute the unweighted mean missing percentage per family, given ``{variable: family}``."""
    family_expr = f"{look_up('variable_name', families)} AS family_name"
    missing_rates = missing_profile(counts).selectExpr(family_expr, "missing_pct")
    return aggregate(
        missing_rates,
        ["family_name"],
        "count(*) AS n_variables",
        "avg(missing_pct) AS mean_missing_pct",
    )


def _rank_missing_gaps(
    counts: DataFrame,
    variables: Sequence[str],
    pivot_column: str,
    pivot_values: Mapping[str, Scalar],
) -> DataFrame:
    """Pivot two groups' rates, given ``{column: group value}``, and rank by absolute difference."""
    left_column, right_column = pivot_values

    def build_rate_expr(column: str) -> str:
        filter_clause = (
            f"FILTER (WHERE {pivot_column} = {literal(pivot_values[column])})"
        )
        return f"{percent(f'sum(n_missing) {filter_clause}', f'sum(n_rows) {filter_clause}')} AS {column}"

    pivoted = aggregate(
        counts,
        ["variable_name"],
        build_rate_expr(left_column),
        build_rate_expr(right_column),
    )
    filled = fill_grid(pivoted, [], {"variable_name": variables})
    gaps = filled.selectExpr("*", f"abs({left_column} - {right_column}) AS gap")
    return gaps.selectExpr("*", f"{rank_by('gap', 6, 'variable_name')} AS gap_rank")


def missing_by_hospital(
    counts: DataFrame,
    variables: Sequence[str],
    hospitals: tuple[str, str] = clinical.HOSPITALS,
) -> DataFrame:
    """Rank variables by the difference in missing rate between two hospitals."""
    pivot_values = {"missing_pct_a": hospitals[0], "missing_pct_b": hospitals[1]}
    return _rank_missing_gaps(counts, variables, "hospital", pivot_values)


def missing_by_outcome(counts: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Rank variables by the difference in missing rate between septic and non-septic patients."""
    pivot_values = {"missing_pct_septic": 1, "missing_pct_other": 0}
    return _rank_missing_gaps(counts, variables, "septic", pivot_values)


def missing_over_time(
    panel: DataFrame,
    variables: Sequence[str],
    phase_ends: Sequence[int] = clinical.STAY_PHASE_ENDS,
) -> DataFrame:
    """Summarize the percentage of missing variables per row for each phase of the stay."""
    phase_starts = [1, *(end + 1 for end in phase_ends)]
    labels = [
        *(f"{start}-{end}" for start, end in zip(phase_starts, phase_ends)),
        f">{phase_ends[-1]}",
    ]
    null_count = balanced_sum([f"int({quoted(name)} IS NULL)" for name in variables])
    missing_rates = panel.filter("time_step >= 1").selectExpr(
        f"{bucket_index('time_step', phase_starts)} AS interval_no",
        f"100D * {null_count} / {len(variables)} AS missing_pct",
    )
    counts = value_counts(missing_rates, ["missing_pct"], ["interval_no"]).drop(
        "variable_name"
    )
    stats = aggregate(
        distribution(counts, ["interval_no"]),
        ["interval_no"],
        "sum(n) AS n_rows",
        f"{MEAN} AS mean_missing_pct",
        f"{MEDIAN} AS median_missing_pct",
    )
    filled = fill_grid(
        stats, [], {"interval_no": range(1, len(labels) + 1)}, zeros=["n_rows"]
    )
    return filled.selectExpr(
        "interval_no",
        f"element_at({literal_array(labels)}, interval_no) AS step_interval",
        "* EXCEPT (interval_no)",
    )
