"""Scoring requests: JSON bodies ``{"records": [{"patient_id": ..., "hr": 88, ...}, ...]}``.

A body is parsed once, into a VARIANT, and no check looks at its text. Values are taken from it as
strings, which is quick. Only where those leave a doubt are they taken again with their JSON types,
under which an absent key differs from a null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.numbers import is_decimal
from panelrisk.functions.sql import (
    without_whole_stage_codegen,
    literal,
    literal_array,
    quoted,
)

REQUEST_KEY = ("request_id", "received_at")

# Keeps the last value of a duplicate key. By default, Spark rejects the whole document.
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an
# array with a checksum as its second element. Any trailing text then fails the checksum check.
_JSON_WITH_CHECKSUM = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
_CHECKSUM_MATCHES = "try_variant_get(json, '$[1]', 'bigint') = xxhash64(body)"

_STATUS_AND_REASON = """
    CASE WHEN records IS NULL OR exists(records, record -> record IS NULL)
             THEN ('malformed', 'not a JSON object with a list of records')
         WHEN size(records) = 0 THEN ('empty', 'no records')
         WHEN size(absent) > 0
             THEN ('missing_feature', concat('no record has ', array_join(absent, ', ')))
         WHEN size(unreadable) > 0
             THEN ('bad_value', concat('not a number in ', array_join(unreadable, ', ')))
         ELSE ('ok', NULL) END
"""

# Every number passes the decimal check unless it overflows a double.
_IS_NUMBER = f"({is_decimal('string(value)')} OR schema_of_variant(value) = 'DOUBLE')"


def _records_expr(keys: Sequence[str], data_type: str) -> str:
    """Build SQL that extracts the records, with ``patient_id`` and ``keys`` as ``data_type``."""
    fields = ", ".join(f"{quoted(name)}: {data_type}" for name in ("patient_id", *keys))
    return (
        f"try_variant_get(json, '$[0].records', {literal(f'array<struct<{fields}>>')})"
    )


def _feature_values_expr(record: str, features: Sequence[str]) -> str:
    return f"array({', '.join(f'{record}.{quoted(name)}' for name in features)})"


def _matching_features_expr(condition: str, features: Sequence[str]) -> str:
    """Build SQL listing features whose VARIANT ``value`` meets ``condition`` in any record."""
    values_expr = f"cast({_feature_values_expr('record', features)} AS array<variant>)"
    name_expr = f"IF({condition}, string({literal_array(features)}[place]), NULL)"
    names_lambda = f"record -> transform({values_expr}, (value, place) -> {name_expr})"
    names_per_record = (
        f"transform({_records_expr(features, 'variant')}, {names_lambda})"
    )
    return f"array_compact(array_distinct(flatten({names_per_record})))"


def _missing_features_expr(features: Sequence[str]) -> str:
    """Build SQL listing features whose key is missing from all ``records``."""
    has_nulls = f"exists({_feature_values_expr('get(records, 0)', features)}, value -> value IS NULL)"
    present_features = _matching_features_expr("value IS NOT NULL", features)
    return f"IF({has_nulls}, array_except({literal_array(features)}, {present_features}), array())"


def _non_numeric_features_expr(features: Sequence[str]) -> str:
    """Build SQL listing features with a non-null, non-numeric value in any of the ``records``."""
    has_non_decimal = f"exists({_feature_values_expr('record', features)}, value -> NOT {is_decimal('value')})"
    invalid_features = _matching_features_expr(f"NOT {_IS_NUMBER}", features)
    return (
        f"IF(exists(records, record -> {has_non_decimal}), {invalid_features}, array())"
    )


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Validate requests and return one row per record, with ``features`` cast to double.

    ``status`` is the first of these that applies, and ``reason`` explains it:

    - ``malformed``: the body is not a JSON object whose ``records`` is a list of objects;
    - ``empty``: there are no records;
    - ``missing_feature``: a feature's key is missing from every record;
    - ``bad_value``: a feature value is not a number, a quoted number or null;
    - ``ok``.

    An invalid request is rejected in full, producing one row with ``record_no`` 0 and no values.
    Keys are case-sensitive regardless of escaping. Duplicate keys resolve to their last value, for
    which this function enables ``spark.sql.variant.allowDuplicateKeys`` on the session. Numbers
    that overflow a double become infinite.
    """
    requests_df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    numeric_cols = list(dict.fromkeys([*features, "iculos"]))
    parsed_df = requests_df.selectExpr(
        "*", f"{_JSON_WITH_CHECKSUM} AS json"
    ).selectExpr(
        *REQUEST_KEY,
        "json",
        f"IF({_CHECKSUM_MATCHES}, {_records_expr(numeric_cols, 'string')}, NULL) AS records",
    )
    validated_df = parsed_df.selectExpr(
        "*",
        f"{_missing_features_expr(features)} AS absent",
        f"{_non_numeric_features_expr(features)} AS unreadable",
    ).selectExpr(
        *REQUEST_KEY,
        "records",
        f"inline(array({_STATUS_AND_REASON})) AS (status, reason)",
    )
    records_df = validated_df.selectExpr(
        "* EXCEPT (records)",
        "posexplode_outer(IF(status = 'ok', records, NULL)) AS (at, record)",
    )
    return records_df.selectExpr(
        *REQUEST_KEY,
        f"{without_whole_stage_codegen('coalesce(at + 1, 0)')} AS record_no",
        "status",
        "reason",
        "record.patient_id",
        *(
            f"try_cast(record.{quoted(name)} AS double) AS {quoted(name)}"
            for name in numeric_cols
        ),
    )
