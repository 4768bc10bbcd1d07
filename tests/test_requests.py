"""Test JSON request validation and responses. The invalid request bodies are synthetic."""

import json
import math

import pyarrow as pa
import pytest

from panelrisk import schema
from panelrisk.operators.frames import create_local_dataframe
from panelrisk.queries import scoring, scoring_sql
from panelrisk.sources.requests import parse_requests
from panelrisk.sources.tables import read_table
from tests.odd_tables import START
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

VALID_RECORD = '{"hr": 1, "age": 2}'

EXPECTED_STATUS_BY_BODY = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "7": "malformed",
    "{}": "malformed",
    VALID_RECORD: "malformed",
    f'[{{"records": [{VALID_RECORD}]}}]': "malformed",
    f'{{"Records": [{VALID_RECORD}]}}': "malformed",
    f'{{"records": {VALID_RECORD}}}': "malformed",
    '{"records": ""}': "malformed",
    f'{{"records": [{VALID_RECORD}, 1]}}': "malformed",
    f'{{"records": ["text", {VALID_RECORD}]}}': "malformed",
    f'{{"records": [[{VALID_RECORD}]]}}': "malformed",
    f'{{"records": [{VALID_RECORD}, null]}}': "malformed",
    f'{{"records": [{VALID_RECORD}]': "malformed",
    f'{{"records": [{VALID_RECORD},]}}': "malformed",
    f'{{"records": [{VALID_RECORD}]}} junk': "malformed",
    f'{{"records": [{VALID_RECORD}]}}]}}': "malformed",
    f'{{"records": [{VALID_RECORD}]}}, {{}}': "malformed",
    "{'records': [{'hr': 1, 'age': 2}]}": "malformed",
    '{"records": [{"hr": NaN, "age": 2}]}': "malformed",
    '{"records": [{"hr": 01, "age": 2}]}': "malformed",
    f'{{"records": [{VALID_RECORD}], "records": 5}}': "malformed",
    f'{{"records": [{VALID_RECORD}], "records": null}}': "malformed",
    f'{{"records": 5, "records": {json.dumps(f"[{VALID_RECORD}]")}}}': "malformed",
    f'{{"records": 5, "records": [{VALID_RECORD}]}} junk': "malformed",
    f'{{"records": [{VALID_RECORD}], "\\u0072ecords": 5}}': "malformed",
    f'{{"records": [{VALID_RECORD}]}}]': "malformed",
    '{"records": []}': "empty",
    f'{{"records": [{VALID_RECORD}], "records": []}}': "empty",
    '{"records": [{}]}': "missing_feature",
    '{"records": [{"HR": 1, "age": "old"}]}': "missing_feature",
    '{"records": [{"age": 2, "bed": {"hr": 1}, "note": "\\"hr\\": 1"}]}': "missing_feature",
    **{
        f'{{"records": [{VALID_RECORD}, {{"hr": {value}}}]}}': "bad_value"
        for value in (
            "true",
            '""',
            '" 1"',
            '"1\\n"',
            '"1d"',
            '"NaN"',
            '"1,5"',
            "[1]",
            '{"v": 1}',
        )
    },
    '{"records": [{"hr": 1, "age": 2, "hr": "x"}]}': "bad_value",
    '{"records": [{"hr": "Infinity", "age": 2}]}': "bad_value",
    '{"records": [{"hr": "\\"Infinity\\"", "age": 2}]}': "bad_value",
    '{"records": [{"hr": "x", "age": 2, "hr": 1}]}': "ok",
    '{"records": [{"hr": 1e400, "age": -1e400}]}': "ok",
    '{"records": 5, "\\u0072ecords": [{"hr": "x", "h\\u0072": 1, "age": 2}]}': "ok",
    f'{{"records": 5, "records": [{VALID_RECORD}]}}': "ok",
    f'{{"records": [1, [2]], "about": {{"records": "x"}}, "records": [{VALID_RECORD}]}}': "ok",
    '{"records": [{"hr": null, "age": null, "age": null}]}': "ok",
    '{"records": [{"hr": 1}, {}, {"age": "-2.5e1"}]}': "ok",
    f' \n{{"id": [1], "seal": "x", "corrupt": 1, "records": [{VALID_RECORD}]}}\n': "ok",
}


def make_requests(spark, bodies):
    rows = [(request_id, START, body) for request_id, body in enumerate(bodies)]
    return create_local_dataframe(spark, rows, schema.SCORE_REQUESTS)


def test_each_request_gets_first_matching_status(spark):
    bodies = list(EXPECTED_STATUS_BY_BODY)
    records = parse_requests(make_requests(spark, bodies), ["hr", "age"]).collect()
    assert {
        bodies[row.request_id]: row.status for row in records
    } == EXPECTED_STATUS_BY_BODY
    rejected = [row for row in records if row.status != "ok"]
    assert len(rejected) == sum(
        status != "ok" for status in EXPECTED_STATUS_BY_BODY.values()
    )
    assert all(row.record_no == 0 and row.reason and row.hr is None for row in rejected)


def test_double_overflow_parses_as_infinity(spark):
    requests_df = make_requests(spark, ['{"records": [{"hr": 1e400, "age": -1e400}]}'])
    (record,) = parse_requests(requests_df, ["hr", "age"]).collect()
    assert (record.hr, record.age) == (math.inf, -math.inf)


def test_parsing_preserves_exact_values_and_record_order(spark):
    body = """{"records": [
        {"age": 0.30000000000000004, "hr": 9, "hr": "1e-7", "patient_id": "再測定", "iculos": 3},
        {"hr": 12345678901234567890}]}"""
    records_df = parse_requests(make_requests(spark, [body]), ["hr", "age"])
    assert collect_sorted_rows(
        records_df.select("record_no", "patient_id", "hr", "age", "iculos")
    ) == [
        (1, "再測定", 1e-7, 0.1 + 0.2, 3.0),
        (2, None, 12345678901234567890.0, None, None),
    ]


def test_json_responses_match_expected_predictions(spark, odd_dir):
    parsed = [
        {"request_id": request_id, "record_no": record_no, **prediction}
        for request_id, body in scoring.request_responses(spark, odd_dir).collect()
        for record_no, prediction in enumerate(json.loads(body)["predictions"], start=1)
    ]
    accepted_sql = f"SELECT * EXCLUDE (status) FROM ({scoring_sql.SERVE_REQUESTS}) WHERE status = 'ok'"
    assert_same_rows(pa.Table.from_pylist(parsed), run_sql(odd_dir, accepted_sql))
