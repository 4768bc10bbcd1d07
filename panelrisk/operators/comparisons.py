"""Compare key variables across hospitals, outcomes and labels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelrisk import clinical
from panelrisk.functions.sql import is_in, literal, look_up, rank_by
from panelrisk.operators.frames import (
    aggregate,
    checkpoint,
    fill_grid,
    union_all,
    with_columns,
)
from panelrisk.operators.joins import join_patients
from panelrisk.operators.outliers import box_plot_stats
from panelrisk.operators.quantiles import MEDIAN, distribution, value_counts

_GROUP_KEYS = ["comparison", "variable_name", "group_name"]


class Comparison(NamedTuple):
    """A comparison of ``variables`` between rows where ``column`` is ``first`` or ``second``."""

    name: str
    column: str
    first: str
    second: str
    variables: Sequence[str]


BY_HOSPITAL = Comparison(
    "hospital", "hospital", *clinical.HOSPITALS, clinical.COHORT_VARIABLES
)
BY_OUTCOME = Comparison("outcome", "septic", "0", "1", clinical.COHORT_VARIABLES)
BY_LABEL = Comparison("label", "sepsis_label", "0", "1", clinical.KEY_VARIABLES)
COMPARISONS = (BY_HOSPITAL, BY_OUTCOME, BY_LABEL)

# Value counts grouped by these columns can be rolled up to the groups of any comparison.
GROUPINGS = tuple(comp.column for comp in COMPARISONS)


def with_outcome(panel: DataFrame) -> DataFrame:
    """Add a ``septic`` column: 1 on every row of a patient with any positive label, else 0."""
    septic = (
        panel.filter("sepsis_label = 1")
        .selectExpr("patient_id", "1 AS septic")
        .distinct()
    )
    return with_columns(
        join_patients(panel, septic, "left"), {"septic": "coalesce(septic, 0)"}
    )


def _comparison_filter(comparisons: Sequence[Comparison]) -> str:
    return " OR ".join(
        f"(comparison = {literal(comp.name)} AND {is_in('variable_name', comp.variables)})"
        for comp in comparisons
    )


def _counts_per_group(
    counts: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(comp.name)}, string({comp.column})" for comp in comparisons
    )
    stacked = counts.selectExpr(
        "*", f"stack({len(comparisons)}, {stack_args}) AS (comparison, group_name)"
    )
    return aggregate(
        stacked.filter(_comparison_filter(comparisons)),
        [*_GROUP_KEYS, "value"],
        "sum(n) AS n",
    )


def _rank_median_gaps(
    medians: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    first_group = look_up("comparison", {comp.name: comp.first for comp in comparisons})
    second_group = look_up(
        "comparison", {comp.name: comp.second for comp in comparisons}
    )
    pivoted = aggregate(
        medians.filter(_comparison_filter(comparisons)),
        ["comparison", "variable_name"],
        f"max(IF(group_name = {first_group}, median, NULL)) AS median_first",
        f"max(IF(group_name = {second_group}, median, NULL)) AS median_second",
    )
    grid = {
        "comparison": [comp.name for comp in comparisons],
        "variable_name": sorted(
            {name for comp in comparisons for name in comp.variables}
        ),
    }
    filled = fill_grid(pivoted, [], grid).filter(_comparison_filter(comparisons))
    gaps = filled.selectExpr("*", "abs(median_first - median_second) AS gap")
    return gaps.selectExpr(
        "*", f"{rank_by('gap', 6, 'variable_name', 'comparison')} AS gap_rank"
    )


def median_gaps(
    counts: DataFrame, comparisons: Sequence[Comparison] = COMPARISONS
) -> DataFrame:
    """Rank each comparison's variables by the absolute difference between exact group medians."""
    value_dist = distribution(_counts_per_group(counts, comparisons), _GROUP_KEYS)
    return _rank_median_gaps(
        aggregate(value_dist, _GROUP_KEYS, f"{MEDIAN} AS median"), comparisons
    )


def box_stats(
    counts: DataFrame, patient_stays: DataFrame, hospital_plots: int = 4
) -> DataFrame:
    """Compute the statistics for three sets of box plots.

    The sets are key variables by label, the ``hospital_plots`` variables whose medians differ most
    by hospital, and ICU length of stay by outcome. ``counts`` is grouped by hospital and label.
    """
    by_label = BY_LABEL._replace(variables=clinical.LABEL_BOX_VARIABLES)
    outcomes = patient_stays.selectExpr(
        "'outcome' AS comparison", "string(max_label) AS group_name", "peak_iculos"
    )
    group_counts = [
        _counts_per_group(counts, [by_label, BY_HOSPITAL]),
        value_counts(outcomes, ["peak_iculos"], ["comparison", "group_name"]),
    ]
    stats = checkpoint(
        box_plot_stats(distribution(union_all(group_counts), _GROUP_KEYS), _GROUP_KEYS)
    )
    excluded = _rank_median_gaps(stats, [BY_HOSPITAL]).filter(
        f"gap_rank > {hospital_plots}"
    )
    return stats.join(
        excluded, ["comparison", "variable_name"], "left_anti"
    ).selectExpr(
        *_GROUP_KEYS,
        "n_values",
        "whisker_low",
        "q1",
        "median",
        "q3",
        "whisker_high",
        "n_outliers",
    )
