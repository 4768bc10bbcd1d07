"""Test cohort and profiling reports against hand-computed results for a small panel.

The four patients have 1, 2, 3 and 4 rows. ``A_2`` is always positive and ``B_4`` has mixed labels.
"""

import math

import pandas as pd
import pytest

from panelrisk.queries import cohort, correlation, preparation, profiling
from tests.support import assert_rows, copy_tables, write_rows

COLUMNS = "patient_id time_step iculos sepsis_label age hr o2sat resp lactate".split()
HOURLY_ROWS = [
    ("A_1", 1, 5, 0, 50, 19, 100, 1, None),
    ("A_2", 12, 1, 1, 50, 20, 100, 2, 1.0),
    ("A_2", 13, 2, 1, 50, 65, 100, 3, None),
    ("B_3", 1, 1, 0, 50, 70, 100, 4, None),
    ("B_3", 2, 2, 0, 50, 80, 100, 5, None),
    ("B_3", 3, 3, 0, 50, 80, 100, None, None),
    ("B_4", 119, 9, 0, 50, 90, 100, None, None),
    ("B_4", 120, 10, 1, 50, 95, 100, None, None),
    ("B_4", 121, 7, 1, 50, 135, 101, 7, None),
    ("B_4", 122, 8, 0, 50, 251, None, 6, None),
]


@pytest.fixture(scope="module")
def hours() -> list[dict]:
    return [
        dict(zip(COLUMNS, row), hospital=row[0][0], gender=1) for row in HOURLY_ROWS
    ]


@pytest.fixture(scope="module")
def report(spark, hours, tmp_path_factory):
    """Return a function that runs a query on the panel, optionally filtering by variable name."""
    input_dir = tmp_path_factory.mktemp("by_hand")
    copy_tables(input_dir, "panel_variables")
    write_rows(input_dir, "icu_hours", hours)
    splits = ["train"] * 7 + ["test"] * 3
    write_rows(
        input_dir, "feature_rows", [row | {"split": s} for row, s in zip(hours, splits)]
    )

    def run_query(query, *variables: str):
        result = query(spark, str(input_dir))
        return (
            result.where(result.variable_name.isin(*variables)) if variables else result
        )

    return run_query


def test_missing_value_recommendations_use_inclusive_lower_bounds(report):
    assert_rows(
        report(profiling.missing_profile, "hr", "lactate", "o2sat", "resp"),
        ("hr", 0, 0, True, False, "complete", 39),
        ("lactate", 9, 90, False, False, "discard", 34),
        ("o2sat", 1, 10, False, False, "impute", 36),
        ("resp", 3, 30, False, False, "impute_with_indicator", 35),
    )


def test_missing_values_by_family_hospital_and_outcome(report):
    assert_rows(
        report(profiling.missing_by_family),
        ("demographic", 6, 50),
        ("laboratory", 26, 2590 / 26),
        ("vital", 8, 540 / 8),
    )
    assert_rows(
        report(profiling.missing_by_hospital, "age", "lactate", "resp"),
        ("age", 0, 0, 0, 4),
        ("lactate", 200 / 3, 100, 100 / 3, 2),
        ("resp", 0, 300 / 7, 300 / 7, 1),
    )
    assert_rows(
        report(profiling.missing_by_outcome, "lactate", "o2sat", "resp"),
        ("lactate", 500 / 6, 100, 100 / 6, 1),
        ("o2sat", 100 / 6, 0, 100 / 6, 2),
        ("resp", 200 / 6, 25, 50 / 6, 3),
    )


def test_missing_over_time_uses_inclusive_bounds_and_keeps_empty_intervals(report):
    assert_rows(
        report(profiling.missing_over_time),
        (1, "1-12", 5, 85, 85),
        (2, "13-24", 1, 85, 85),
        (3, "25-48", 0, None, None),
        (4, "49-72", 0, None, None),
        (5, "73-120", 2, 87.5, 87.5),
        (6, ">120", 2, 86.25, 86.25),
    )


def test_stay_length_uses_row_count_not_time_step(report):
    assert_rows(
        report(cohort.stay_length_stats),
        ("iculos", 10, 1, 10, 4.8, 4),
        ("n_rows", 4, 1, 4, 2.5, 2.5),
    )
    assert_rows(
        report(cohort.stay_length_tails),
        ("A_1", 1, "short", 1.03, 50),
        ("B_4", 4, "long", 3.97, 50),
    )
    assert_rows(
        report(cohort.stay_by_outcome),
        (0, "n_rows", 2, 2, math.sqrt(2), 1, 1.5, 2, 2.5, 3),
        (0, "peak_iculos", 2, 4, math.sqrt(2), 3, 3.5, 4, 4.5, 5),
        (1, "n_rows", 2, 3, math.sqrt(2), 2, 2.5, 3, 3.5, 4),
        (1, "peak_iculos", 2, 6, math.sqrt(32), 2, 4, 6, 8, 10),
    )


def test_last_histogram_bin_includes_longest_stay(report):
    bins = report(cohort.stay_histograms)
    assert bins.count() == 150
    assert_rows(
        bins.where("measure = 'n_rows' AND n_patients > 0").drop("measure"),
        (0, 1, 1.06, 1),
        (16, 1.96, 2.02, 1),
        (33, 2.98, 3.04, 1),
        (49, 3.94, 4, 1),
    )


def test_hospital_onset_and_label_summaries(report):
    assert_rows(
        report(cohort.hospital_summary),
        ("A", 3, 2, 1, 1, 50, 50, 3.5, 3.5, 1.5, 1.5),
        ("B", 7, 2, 1, 1, 50, 50, 6.5, 6.5, 3.5, 3.5),
    )
    assert_rows(
        report(cohort.onset_summary),
        ("onset_iculos", 2, 4, math.sqrt(18), 1, 2.5, 4, 5.5, 7),
        ("onset_step", 2, 66, 54 * math.sqrt(2), 12, 39, 66, 93, 120),
    )
    assert_rows(
        report(cohort.label_trajectories),
        ("always_negative", 2, 50),
        ("always_positive", 1, 25),
        ("mixed", 1, 25),
    )
    assert_rows(
        report(cohort.class_balance),
        *[
            ("patient", 0, 2, 50),
            ("patient", 1, 2, 50),
            ("row", 0, 6, 60),
            ("row", 1, 4, 40),
        ],
    )


def test_patient_in_both_splits_is_counted_as_shared(report):
    assert_rows(
        report(preparation.split_balance),
        ("test", 3, 1, 200 / 3, 100, 0, 100, 1),
        ("train", 7, 4, 200 / 7, 25, 50, 50, 1),
    )


def test_median_gaps_rank_empty_groups_last(report):
    assert_rows(
        report(profiling.median_gaps, "hr", "lactate"),
        ("hospital", "hr", 20, 90, 70, 1),
        ("hospital", "lactate", 1, None, None, 6),
        ("label", "hr", 80, 80, 0, 3),
        ("label", "lactate", None, 1, None, 6),
        ("outcome", "hr", 75, 92.5, 17.5, 1),
        ("outcome", "lactate", None, 1, None, 6),
    )


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(report):
    assert_rows(
        report(profiling.box_stats, "hr").drop("variable_name"),
        ("hospital", "A", 3, 19, 19.5, 20, 42.5, 65, 0),
        ("hospital", "B", 7, 70, 80, 90, 115, 135, 1),
        ("label", "0", 6, 70, 72.5, 80, 87.5, 90, 2),
        ("label", "1", 4, 20, 53.75, 80, 105, 135, 0),
    )


def test_iqr_fences_and_range_bounds_are_inclusive(report):
    assert_rows(
        report(profiling.iqr_outliers, "age", "hr", "wbc"),
        ("age", 10, 50, 50, 50, 50, 0, 0),
        ("hr", 10, 66.25, 93.75, 25, 135, 3, 30),
        ("wbc", 0, None, None, None, None, 0, None),
    )
    assert_rows(
        report(profiling.range_violations, "hr", "o2sat", "wbc"),
        ("hr", 20, 250, 10, 1, 1, 20),
        ("o2sat", 50, 100, 9, 0, 1, 100 / 9),
        ("wbc", 0, 150, 0, 0, 0, None),
    )


def test_variability_handles_sparse_variables(report):
    assert_rows(
        report(profiling.variability, "lactate", "o2sat", "resp", "wbc"),
        ("lactate", 1, None, 100, True),
        ("o2sat", 2, 1 / 3, 800 / 9, True),
        ("resp", 7, math.sqrt(28 / 6), 100 / 7, False),
        ("wbc", 0, None, None, True),
    )


def test_rank_correlations_exclude_constant_and_all_null_variables(report, hours):
    rho = pd.DataFrame(hours)[COLUMNS[2:]].corr(method="spearman")
    label_rho = rho.sepsis_label.drop("sepsis_label").dropna().round(9)
    by_strength = sorted(label_rho.items(), key=lambda pair: (-abs(pair[1]), pair[0]))
    assert_rows(
        report(correlation.label_correlation).select(
            "strength_rank", "variable_name", "rho"
        ),
        *((rank, *pair) for rank, pair in enumerate(by_strength, 1)),
    )
    assert_rows(report(correlation.redundant_pairs), ("hr", "resp", 7, 27 / 28, 1))
