"""The evaluation queries in DuckDB SQL.

The areas come from ranks of single cases, not from counts per score as in the queries: AUROC from
the rank sum of the positives, and average precision as their mean precision.
"""

_METRICS = ["accuracy", "precision", "recall", "specificity", "f1", "auroc", "auprc"]

_VALID_SCORES = "(SELECT * FROM model_scores WHERE y_true NOTNULL AND y_prob NOTNULL)"

TEST_SCORES = f"""(
    SELECT scores.*, coalesce(threshold, 0.5) AS threshold
    FROM {_VALID_SCORES} scores LEFT JOIN model_cards USING (model_name) WHERE split = 'test')"""

_CASES_BY_LEVEL = f"""(
    SELECT model_name, threshold, 'row' AS case_level, y_true, y_prob FROM {TEST_SCORES}
    UNION ALL
    SELECT model_name, threshold, 'patient', max(y_true), max(y_prob)
    FROM {TEST_SCORES} GROUP BY model_name, threshold, patient_id)"""


def _metrics_sql(cases: str, keys: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(y_true) OVER (PARTITION BY {keys} ORDER BY y_prob DESC) AS precision_there
        FROM {cases} WINDOW rising AS (PARTITION BY {keys} ORDER BY y_prob)),
    counted AS (
        SELECT {keys}, count(*) AS n_cases, count(*) FILTER (y_true = 1) AS n_positives,
               count(*) FILTER (y_true = 1 AND y_prob >= threshold) AS tp,
               count(*) FILTER (y_true = 0 AND y_prob >= threshold) AS fp,
               count(*) FILTER (y_true = 1 AND y_prob < threshold) AS fn,
               count(*) FILTER (y_true = 0 AND y_prob < threshold) AS tn,
               avg(mid_rank) FILTER (y_true = 1) AS mean_rank,
               avg(precision_there) FILTER (y_true = 1) AS mean_precision
        FROM ranked GROUP BY {keys})
    SELECT * EXCLUDE (mean_rank, mean_precision), (tp + tn) / n_cases AS accuracy,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           (mean_rank - (n_positives + 1) / 2) / nullif(fp + tn, 0) AS auroc,
           if(fp + tn > 0, mean_precision, NULL) AS auprc
    FROM counted"""


def _threshold_sweep_sql(split: str) -> str:
    cases = f"""(
        SELECT *, threshold_pct / 100 AS threshold
        FROM (SELECT *, unnest(range(5, 96))::int AS threshold_pct FROM {_VALID_SCORES})
        WHERE split = '{split}')"""
    return _metrics_sql(cases, "model_name, threshold_pct, threshold")


_ROWS = f"(SELECT *, 0.5 AS threshold FROM {_VALID_SCORES})"
_PATIENTS = f"""(
    SELECT model_name, split, 0.5 AS threshold, max(y_true) AS y_true, max(y_prob) AS y_prob
    FROM {_VALID_SCORES} GROUP BY model_name, split, patient_id)"""

ROW_METRICS = f"SELECT * RENAME (n_cases AS n_rows) FROM ({_metrics_sql(_ROWS, 'model_name, split')})"

PATIENT_METRICS = f"""
SELECT * RENAME (n_cases AS n_patients) FROM ({_metrics_sql(_PATIENTS, "model_name, split")})
"""

_CURVE_POINTS = f"""(
    SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, y_prob,
           sum(y_true) OVER falling AS tp, sum(1 - y_true) OVER falling AS fp,
           sum(y_true) OVER model AS positives, sum(1 - y_true) OVER model AS negatives
    FROM {TEST_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           falling AS (PARTITION BY model_name ORDER BY y_prob DESC))"""

ROC_POINTS = f"""
SELECT model_name, point_no, y_prob AS threshold, fp / nullif(negatives, 0) AS fpr,
       tp / nullif(positives, 0) AS tpr
FROM {_CURVE_POINTS}
UNION ALL SELECT DISTINCT model_name, 0, NULL::double, 0, 0 FROM {TEST_SCORES}
"""

PRECISION_RECALL_POINTS = f"""
SELECT model_name, point_no, y_prob AS threshold, tp / greatest(positives, 1) AS recall,
       tp / (tp + fp) AS "precision", positives / (positives + negatives) AS prevalence
FROM {_CURVE_POINTS}
UNION ALL SELECT model_name, 0, NULL, 0, 1, avg(y_true) FROM {TEST_SCORES} GROUP BY model_name
"""

THRESHOLD_SWEEP = (
    f"SELECT * EXCLUDE (n_cases, n_positives) FROM ({_threshold_sweep_sql('oof')})"
)

BEST_THRESHOLD = f"""
WITH chosen AS (
    SELECT model_name, threshold, f1 AS oof_f1 FROM ({THRESHOLD_SWEEP})
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(f1, 4) DESC, threshold) = 1)
SELECT model_name, threshold, oof_f1, coalesce("precision", 0) AS test_precision,
       coalesce(recall, 0) AS test_recall, coalesce(f1, 0) AS test_f1
FROM chosen LEFT JOIN ({_threshold_sweep_sql("test")}) USING (model_name, threshold)
"""

CONFUSION_CELLS = f"""
SELECT model_name, case_level, actual AS y_true, predicted AS y_pred,
       count(*) FILTER (cases.y_true = actual AND (y_prob >= threshold)::int = predicted)
           AS n_cases,
       n_cases / greatest(count(*) FILTER (cases.y_true = actual), 1) AS class_share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_CASES_BY_LEVEL})
    cases
GROUP BY model_name, case_level, actual, predicted
"""

_LEVEL_METRICS = _metrics_sql(_CASES_BY_LEVEL, "model_name, case_level, threshold")

BEST_MODEL = f"""
SELECT * FROM (
    SELECT case_level, unnest({_METRICS}) AS metric, model_name,
           unnest([{", ".join(f'"{name}"' for name in _METRICS)}]) AS metric_value, threshold
    FROM ({_LEVEL_METRICS}))
WHERE metric_value NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY case_level, metric ORDER BY round(metric_value, 4) DESC, model_name) = 1
"""

_REPORT_COLUMNS = {"count": "n_cases", "positives": "n_positives"} | {
    name: name for name in _METRICS
}
_LEVEL_METRIC_EXPRS = ", ".join(
    f'by_{level}."{column}" AS {level}_{name}'
    for level in ("row", "patient")
    for name, column in _REPORT_COLUMNS.items()
)

EVALUATE_MODELS = f"""
WITH measured AS ({_LEVEL_METRICS})
SELECT model_name, threshold, {_LEVEL_METRIC_EXPRS},
       row_number() OVER (ORDER BY round(by_row.auprc, 4) DESC NULLS LAST, model_name)::int
           AS model_rank,
       model_rank = 1 AS is_best
FROM measured by_row JOIN measured by_patient USING (model_name, threshold)
WHERE by_row.case_level = 'row' AND by_patient.case_level = 'patient'
"""

PREDICTION_STORE = f"""
SELECT model_name, split, patient_id, time_step, iculos, hospital, y_true, y_prob,
       (y_prob >= threshold)::int AS y_pred
FROM {TEST_SCORES}
"""
