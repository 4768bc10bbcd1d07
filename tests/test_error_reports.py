"""Tests for error and delay reports against hand-computed results on a small dataset.

The model has no model card, so it uses the default alert threshold of 0.5 (inclusive).
"""

import pytest

from panelrisk.queries import errors, evaluation
from tests.support import assert_rows, copy_tables, write_rows

# (time step, label, score) tuples per patient.
SCORES = {
    "early_only": [(1, 0, 0.9), (2, 1, 0.2)],
    "late": [(1, 1, 0.1), (4, 0, 0.7)],
    "missed": [(1, 1, 0.4), (2, 1, None)],
    "on_time": [(1, 0, 0.7), (2, 1, 0.5)],
    "well": [(1, 0, 0.6), (2, None, 0.1)],
}

# Heart rate per evaluated hour. One scored hour is missing, and one hour has no score.
HEART_RATES = {
    "early_only": {1: 100, 2: 70},
    "late": {1: 80},
    "missed": {1: 120, 2: 60},
    "on_time": {1: 90, 2: 110},
    "well": {1: 50},
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    copy_tables(input_dir, "model_cards")
    scores = [
        dict(
            model_name="m",
            split="test",
            patient_id=patient,
            time_step=step,
            y_true=y,
            y_prob=p,
        )
        for patient, rows in SCORES.items()
        for step, y, p in rows
    ]
    hours = [
        dict(patient_id=patient, time_step=step, hr=hr)
        for patient, heart_rates in HEART_RATES.items()
        for step, hr in heart_rates.items()
    ]
    write_rows(input_dir, "model_scores", scores)
    write_rows(input_dir, "evaluated_hours", hours)
    return lambda query: query(spark, str(input_dir)).drop("model_name")


def test_threshold_is_inclusive_and_empty_confusion_cells_are_kept(report):
    assert_rows(
        report(evaluation.confusion_cells),
        *[("patient", 0, 0, 0, 0), ("patient", 0, 1, 1, 1)],
        *[("patient", 1, 0, 1, 0.25), ("patient", 1, 1, 3, 0.75)],
        *[
            ("row", 0, 0, 0, 0),
            ("row", 0, 1, 4, 1),
            ("row", 1, 0, 3, 0.75),
            ("row", 1, 1, 1, 0.25),
        ],
    )
    assert_rows(
        report(errors.error_score_summary),
        ("FN", 3, 0.7 / 3, 0.15, 0.2, 0.3),
        ("FP", 4, 0.725, 0.675, 0.7, 0.75),
        ("TN", 0, None, None, None, None),
        ("TP", 1, 0.5, 0.5, 0.5, 0.5),
    )


def test_alignment_counts_unmatched_scores_and_unscored_hours(report):
    assert_rows(report(errors.score_alignment), (9, 7, 2, 1, False))


def test_density_uses_unit_range_for_single_score(report):
    bins_df = report(errors.error_score_density)
    assert bins_df.count() == 120
    assert_rows(
        bins_df.filter("n_rows > 0 AND error_group <> 'FP'"),
        ("FN", 0, 0.1, 0.1075, 1, 400 / 9),
        ("FN", 13, 0.1975, 0.205, 1, 400 / 9),
        ("FN", 39, 0.3925, 0.4, 1, 400 / 9),
        ("TP", 20, 0.5, 0.525, 1, 40),
    )


def test_profiles_skip_unmatched_rows_and_top_errors_keep_them(report):
    assert_rows(
        report(errors.error_feature_profile)
        .filter("feature_name = 'hr'")
        .drop("feature_name"),
        *[
            ("FN", 3, 80, 90),
            ("FP", 3, 90, 80),
            ("TN", 0, None, None),
            ("TP", 1, 110, 110),
        ],
    )
    top_errors_df = report(errors.top_errors).select(
        "error_group", "error_rank", "patient_id", "hr"
    )
    assert_rows(
        top_errors_df,
        *[("FN", 1, "missed", 120), ("FN", 2, "early_only", 70), ("FN", 3, "late", 80)],
        *[
            ("FP", 1, "early_only", 100),
            ("FP", 2, "late", None),
            ("FP", 3, "on_time", 90),
        ],
        ("FP", 4, "well", 50),
    )


def test_alert_before_onset_counts_as_early_but_not_as_detection(report):
    assert_rows(report(errors.delay_summary), (4, 2, 2, 2, 1.5, 1.5, 3))
    assert_rows(
        report(errors.late_and_missed),
        ("early_only", "missed", 2, 2, None, 0.2),
        ("late", "detected", 1, 1, 3, 0.7),
        ("missed", "missed", 1, 1, None, 0.4),
        ("on_time", "detected", 2, 2, 0, 0.5),
    )
