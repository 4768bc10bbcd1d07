"""The scoring queries in DuckDB SQL, using a recursive CTE to traverse the stored trees."""

from panelrisk.queries.ingestion_sql import DECIMAL_PATTERN
from panelrisk.queries.preparation_sql import (
    APPLY_STORED_PREPROCESSING,
    DERIVED_FEATURES,
    RETAINED_VARIABLES,
    SERVING_FEATURES,
)

PREDICTION_COLUMNS = "sepsis_probability, threshold, alert, risk_level"


def build_scoring_sql(
    source_sql: str,
    keys: str,
    models: str = "model_name = 'boosted'",
    features: list[str] = SERVING_FEATURES,
) -> str:
    """Build SQL that scores each row of ``source_sql`` with each model matching ``models``.

    The query returns ``model_name``, the ``keys`` columns and the prediction columns.
    """
    return f"""
    WITH RECURSIVE
    cases AS MATERIALIZED (
        SELECT row_number() OVER () AS case_no, {keys},
               [{", ".join(f"{name}::double" for name in features)}] AS inputs
        FROM ({source_sql})),
    cards AS (SELECT * FROM model_cards WHERE {models}),
    nodes AS MATERIALIZED (
        SELECT *, list_position({features}, feature_name) AS place
        FROM tree_nodes SEMI JOIN cards USING (model_name)),
    walk(case_no, node_id) AS (
        SELECT case_no, unnest((SELECT list(node_id) FROM nodes WHERE node_id = root_id)) FROM cases
        UNION ALL
        SELECT case_no, if(coalesce(inputs[place] <= split_value, missing_left), left_id, right_id)
        FROM walk JOIN nodes USING (node_id) JOIN cases USING (case_no) WHERE NOT is_leaf),
    terms AS (
        SELECT case_no, model_name, leaf_value AS term
        FROM walk JOIN nodes USING (node_id) WHERE is_leaf
        UNION ALL
        SELECT case_no, model_name, weight * (value - center) / spread
        FROM (SELECT case_no, unnest({features}) AS feature_name, unnest(inputs) AS value
              FROM cases)
        JOIN model_inputs USING (feature_name) JOIN cards USING (model_name)
        WHERE model_kind = 'linear'),
    probabilities AS (
        SELECT case_no, model_name, coalesce(max(threshold), 0.5) AS threshold,
               if(max(model_kind) = 'tree_mean', avg(term),
                  1 / (1 + exp(-max(base_margin) - sum(term)))) AS sepsis_probability
        FROM terms JOIN cards USING (model_name) GROUP BY case_no, model_name)
    SELECT model_name, {keys}, sepsis_probability, threshold,
           sepsis_probability >= threshold AS alert,
           CASE WHEN alert THEN 'high' WHEN sepsis_probability >= 0.75 * threshold THEN 'medium'
                ELSE 'low' END AS risk_level
    FROM probabilities JOIN cases USING (case_no)"""


BATCH_SCORE = f"""
SELECT patient_id, time_step, iculos::double AS iculos, {PREDICTION_COLUMNS}, model_name
FROM ({build_scoring_sql("SELECT * FROM feature_rows", "patient_id, time_step, iculos")})
"""

SCORE_RAW_PANEL = f"""
SELECT patient_id, time_step, iculos::double AS iculos, {PREDICTION_COLUMNS}
FROM ({build_scoring_sql(APPLY_STORED_PREPROCESSING, "patient_id, time_step, iculos")})
"""

SCORE_STORED_MODELS = build_scoring_sql(
    "SELECT * FROM feature_rows WHERE split = 'test'",
    "patient_id, time_step",
    models="model_kind <> 'chance'",
    features=[*RETAINED_VARIABLES, *DERIVED_FEATURES],
)

_RECORD_VALUES = ", ".join(
    f"try_cast(entries['{name}'] AS double) AS {name}" for name in SERVING_FEATURES
)
_ACCEPTED_RECORDS = f"""
SELECT request_id, record_no, entries['patient_id'] AS patient_id, {_RECORD_VALUES}
FROM records JOIN statuses USING (request_id) LEFT JOIN (
    SELECT request_id, record_no, map(list(key), list(value)) AS entries
    FROM entries GROUP BY request_id, record_no) USING (request_id, record_no)
WHERE status = 'ok'
"""

SCORED_REQUESTS = f"""
WITH bodies AS MATERIALIZED (
    SELECT request_id, received_at, try_cast(body AS json) -> '$.records' AS listed
    FROM (SELECT DISTINCT * FROM score_requests)),
records AS MATERIALIZED (
    SELECT request_id, unnest(range(1, len(items) + 1))::int AS record_no, unnest(items) AS record
    FROM (SELECT request_id, listed -> '$[*]' AS items FROM bodies)),
entries AS MATERIALIZED (
    SELECT request_id, record_no, key, arg_max_null(value, place) AS value
    FROM (SELECT request_id, record_no, unnest(json_keys(record)) AS key,
                 unnest(record ->> '$.*') AS value, unnest(range(len(json_keys(record)))) AS place
          FROM records WHERE json_type(record) = 'OBJECT')
    GROUP BY request_id, record_no, key),
findings AS (
    SELECT request_id, count(DISTINCT key) AS features,
           bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) AS readable
    FROM entries WHERE key IN {tuple(SERVING_FEATURES)} GROUP BY request_id),
statuses AS MATERIALIZED (
    SELECT request_id, received_at,
           CASE WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' OR request_id IN (
                    SELECT request_id FROM records
                    WHERE json_type(record) IS DISTINCT FROM 'OBJECT')
                THEN 'malformed'
                WHEN json_array_length(listed) = 0 THEN 'empty'
                WHEN features IS DISTINCT FROM {len(SERVING_FEATURES)} THEN 'missing_feature'
                WHEN NOT readable THEN 'bad_value' ELSE 'ok' END AS status
    FROM bodies LEFT JOIN findings USING (request_id))
SELECT request_id, received_at, coalesce(record_no, 0) AS record_no, status, patient_id, iculos,
       {PREDICTION_COLUMNS}, model_name
FROM statuses LEFT JOIN ({build_scoring_sql(_ACCEPTED_RECORDS, "request_id, record_no, patient_id, iculos")})
    USING (request_id)
"""

SERVE_REQUESTS = f"SELECT * EXCLUDE (received_at) FROM ({SCORED_REQUESTS})"

REQUEST_TOTALS = f"""
SELECT request_id, received_at, count(*) AS total_records, count(*) FILTER (alert) AS total_alerts
FROM ({SCORED_REQUESTS}) WHERE status = 'ok' GROUP BY request_id, received_at
"""
