"""DuckDB SQL implementations of the error analysis and detection delay queries."""

from panelrisk.clinical import CASE_VARIABLES
from panelrisk.queries.cohort_sql import histogram_sql
from panelrisk.queries.evaluation_sql import TEST_SCORES
from panelrisk.queries.preparation_sql import unpivot_sql

SCORE_ALIGNMENT = """
SELECT model_name, count(y_prob) AS n_scores,
       count(y_prob) FILTER (hours.patient_id NOTNULL) AS n_matched,
       n_scores - n_matched AS n_orphans, max(all_hours) - n_matched AS n_unscored,
       n_orphans = 0 AND n_unscored = 0 AS aligned
FROM (SELECT *, (SELECT count(*) FROM evaluated_hours) AS all_hours FROM model_scores)
LEFT JOIN evaluated_hours hours USING (patient_id, time_step) GROUP BY model_name
"""

ERROR_GROUPS = f"""
SELECT model_name, patient_id, time_step, y_true, y_prob, threshold,
       if((y_prob >= threshold) = (y_true = 1), 'T', 'F') || if(y_prob >= threshold, 'P', 'N')
           AS error_group
FROM {TEST_SCORES}
"""

_UNNEST_ERROR_GROUPS = "unnest(['TP', 'FN', 'FP', 'TN']) AS shown"

ERROR_SCORE_SUMMARY = f"""
SELECT model_name, shown AS error_group, count(score) AS n_rows, avg(score) AS mean,
       quantile_cont(score, 0.25) AS q1, median(score) AS median, quantile_cont(score, 0.75) AS q3
FROM (SELECT *, if(error_group = shown, y_prob, NULL) AS score
      FROM (SELECT *, {_UNNEST_ERROR_GROUPS} FROM ({ERROR_GROUPS})))
GROUP BY model_name, shown
"""

_SCORES = f"(SELECT *, y_prob AS value FROM ({ERROR_GROUPS}))"

ERROR_SCORE_DENSITY = f"""
SELECT * RENAME (n AS n_rows) FROM ({histogram_sql(_SCORES, "model_name, error_group", 40)})
"""

_ERRORS_WITH_HOURS = f"""(
    SELECT *, {_UNNEST_ERROR_GROUPS}
    FROM ({ERROR_GROUPS}) JOIN evaluated_hours USING (patient_id, time_step))"""

ERROR_FEATURE_PROFILE = f"""
SELECT model_name, shown AS error_group, variable_name AS feature_name,
       count(*) FILTER (belongs) AS n_rows, median(value) FILTER (belongs) AS median,
       avg(value) FILTER (belongs) AS mean
FROM {unpivot_sql(_ERRORS_WITH_HOURS, CASE_VARIABLES, "model_name, shown, error_group = shown AS belongs")}
GROUP BY model_name, shown, variable_name
"""

TOP_ERRORS = f"""
SELECT model_name, error_group,
       row_number() OVER (
           PARTITION BY model_name, error_group ORDER BY y_prob DESC, patient_id, time_step
       )::int AS error_rank,
       patient_id, time_step, y_prob, {", ".join(CASE_VARIABLES)}
FROM ({ERROR_GROUPS}) LEFT JOIN evaluated_hours USING (patient_id, time_step)
WHERE error_group IN ('FN', 'FP') QUALIFY error_rank <= 10
"""

DETECTION_DELAY = f"""
WITH hours AS (
    SELECT *, y_prob >= threshold AS alert,
           min(if(y_true = 1, time_step, NULL)) OVER (PARTITION BY model_name, patient_id) AS onset
    FROM {TEST_SCORES})
SELECT model_name, patient_id, max(y_true) AS is_sepsis_patient, onset AS onset_time,
       min(time_step) FILTER (alert AND time_step >= onset) AS first_detection_after_onset,
       first_detection_after_onset - onset AS delay_hours,
       first_detection_after_onset NOTNULL AS detected_after_onset,
       min(time_step) FILTER (alert AND onset NOTNULL) AS first_detection_any,
       count(*) FILTER (alert AND time_step < onset) > 0 AS early_detection,
       max(y_prob) FILTER (time_step >= onset) AS max_prob_after_onset,
       count(*) FILTER (y_true = 1) AS n_positive_rows
FROM hours GROUP BY model_name, patient_id, onset
"""

DELAY_SUMMARY = f"""
SELECT model_name, count(onset_time) AS n_septic, count(delay_hours) AS n_detected,
       count(onset_time) - count(delay_hours) AS n_missed,
       count(*) FILTER (early_detection) AS n_early, median(delay_hours) AS median_delay,
       avg(delay_hours) AS mean_delay, max(delay_hours) AS max_delay
FROM ({DETECTION_DELAY}) GROUP BY model_name
"""

LATE_AND_MISSED = f"""
SELECT model_name, patient_id, if(detected_after_onset, 'detected', 'missed') AS outcome,
       row_number() OVER (
           PARTITION BY model_name, detected_after_onset
           ORDER BY coalesce(delay_hours, max_prob_after_onset) DESC, patient_id) AS review_rank,
       onset_time, delay_hours, max_prob_after_onset
FROM ({DETECTION_DELAY}) WHERE is_sepsis_patient = 1
"""
