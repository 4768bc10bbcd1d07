"""Detection delay: the timing of model alerts relative to sepsis onset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelrisk.functions.alerts import model_threshold_expr
from panelrisk.operators.frames import aggregate, checkpoint, keep
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.ordering import with_position
from panelrisk.operators.quantiles import MEAN, MEDIAN, distribution

_CASE_KEYS = ["model_name", "patient_id"]


def detection_delays(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute onset time, first alert times and detection delay per model and patient.

    Onset is the first time step with a positive label. Patients with no onset get nulls and false
    flags, even if the model raised an alert.
    """
    onsets = aggregate(
        predictions.filter("y_true = 1"), _CASE_KEYS, "min(time_step) AS onset"
    )
    joined = join_lookup(
        predictions, onsets, _CASE_KEYS, spread_by=["time_step"], how="left"
    )
    is_alert = f"y_prob >= {model_threshold_expr(thresholds)}"
    patients = aggregate(
        joined,
        _CASE_KEYS,
        "max(onset) AS onset_time",
        f"min(IF({is_alert} AND time_step >= onset, time_step, NULL)) AS first_detection_after_onset",
        f"min(IF({is_alert} AND onset IS NOT NULL, time_step, NULL)) AS first_detection_any",
        "max(IF(time_step >= onset, y_prob, NULL)) AS max_prob_after_onset",
        "count_if(y_true = 1) AS n_positive_rows",
    )
    return patients.selectExpr(
        *_CASE_KEYS,
        "int(onset_time IS NOT NULL) AS is_sepsis_patient",
        "onset_time",
        "first_detection_after_onset",
        "first_detection_after_onset - onset_time AS delay_hours",
        "first_detection_after_onset IS NOT NULL AS detected_after_onset",
        "first_detection_any",
        "coalesce(first_detection_any < onset_time, false) AS early_detection",
        "max_prob_after_onset",
        "n_positive_rows",
    )


def delay_summary(delays: DataFrame) -> DataFrame:
    """Count detected, missed and early-alerted septic patients per model, with delay statistics.

    An alert before onset does not count as a detection, so the early count overlaps the other two.
    Delay statistics cover detected patients only.
    """
    keys = ["model_name", "is_sepsis_patient", "early_detection", "delay_hours"]
    counts = checkpoint(aggregate(delays, keys, "count(*) AS n"))
    totals = aggregate(
        counts,
        ["model_name"],
        "sum(n * is_sepsis_patient) AS n_septic",
        "sum(IF(delay_hours IS NULL, 0, n)) AS n_detected",
        "sum(IF(delay_hours IS NULL, n * is_sepsis_patient, 0)) AS n_missed",
        "sum(IF(early_detection, n, 0)) AS n_early",
    )
    detected = counts.filter("delay_hours IS NOT NULL").selectExpr(
        "*", "double(delay_hours) AS value"
    )
    delay_stats = aggregate(
        distribution(detected, ["model_name"]),
        ["model_name"],
        f"{MEDIAN} AS median_delay",
        f"{MEAN} AS mean_delay",
        "bigint(max(value)) AS max_delay",
    )
    return totals.join(delay_stats, "model_name", "left")


def rank_for_review(delays: DataFrame) -> DataFrame:
    """Rank septic patients for review: detected cases by delay, missed cases by peak score."""
    septic = delays.filter("is_sepsis_patient = 1").selectExpr(
        *_CASE_KEYS,
        "IF(detected_after_onset, 'detected', 'missed') AS outcome",
        "onset_time",
        "delay_hours",
        "max_prob_after_onset",
        "IF(detected_after_onset, 0D, max_prob_after_onset) AS nearness",
    )
    order_by = ["delay_hours DESC", "nearness DESC", "patient_id"]
    ranked = with_position(septic, ["model_name", "outcome"], order_by)
    return keep(
        ranked.withColumnRenamed("position", "review_rank"),
        *_CASE_KEYS,
        "outcome",
        "review_rank",
        "onset_time",
        "delay_hours",
        "max_prob_after_onset",
    )
