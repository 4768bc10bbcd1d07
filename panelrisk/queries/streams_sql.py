"""DuckDB SQL for each streaming job's expected output after all input has been processed."""

from panelrisk.queries.ingestion_sql import BUILD_DATASET
from panelrisk.queries.preparation_sql import serving_features_sql
from panelrisk.queries.scoring_sql import (
    SCORED_REQUESTS,
    PREDICTION_COLUMNS,
    build_scoring_sql,
)
from panelrisk.schema import INTEGER_COLUMNS, VARIABLES

# Detect NaN via a text cast: DuckDB may evaluate isnan() from Parquet statistics, which omit NaN.
_VALUES = ", ".join(
    (
        name
        if name in INTEGER_COLUMNS
        else f"if({name}::text LIKE '%nan', NULL, {name}) AS {name}"
    )
    for name in VARIABLES
)
_MESSAGES = f"""(
    SELECT DISTINCT patient_id, hospital, time_step, {_VALUES}, message_id, received_at
    FROM monitor_feed WHERE patient_id NOTNULL AND time_step NOTNULL)"""
_ARRIVALS = f"""(
    SELECT *, coalesce(time_step <= max(time_step) OVER (
        PARTITION BY patient_id ORDER BY received_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM {_MESSAGES})"""
_KEY = "message_id, patient_id, time_step"
_ON_TIME_FEATURES = serving_features_sql(
    f"(SELECT * FROM {_ARRIVALS} WHERE NOT is_late)", _KEY
)

STREAM_INGEST_FILES = BUILD_DATASET

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, record_no, patient_id, iculos, {PREDICTION_COLUMNS} FROM ({SCORED_REQUESTS}) WHERE status = 'ok'
"""

STREAM_ALERT_TOTALS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (status <> 'ok') AS n_rejected, count(alert) AS total_records,
       count(*) FILTER (alert) AS total_alerts
FROM ({SCORED_REQUESTS}) GROUP BY hour_start
"""

STREAM_FEATURES = f"""
SELECT * FROM (SELECT {_KEY}, is_late FROM {_ARRIVALS})
LEFT JOIN ({_ON_TIME_FEATURES}) USING ({_KEY})
"""

STREAM_RAW_SCORES = f"SELECT {_KEY}, {PREDICTION_COLUMNS} FROM ({build_scoring_sql(_ON_TIME_FEATURES, _KEY)})"

STREAM_PANEL_UPSERT = f"""
SELECT * FROM {_MESSAGES}
QUALIFY message_id = max(message_id) OVER (PARTITION BY patient_id, time_step)
"""
