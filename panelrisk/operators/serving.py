"""Serving scoring requests. Everything except deduplication also supports streaming DataFrames."""

from pyspark.sql import DataFrame

from panelrisk.functions.sql import column_list
from panelrisk.model import StoredModel
from panelrisk.operators.frames import aggregate, ensure_parallelism
from panelrisk.operators.scoring import RESULT_COLUMNS, score
from panelrisk.sources.requests import REQUEST_KEY, parse_requests

_PREDICTION_COLUMNS = ("patient_id", "iculos", *RESULT_COLUMNS, "model_name")


def score_requests_with_duplicates(
    requests_df: DataFrame, model: StoredModel
) -> DataFrame:
    """Return a scored row per accepted record, and a row with null results per rejected request."""
    scored_df = score(parse_requests(requests_df, model.features), model)
    return scored_df.selectExpr(
        *REQUEST_KEY,
        "record_no",
        "status",
        "reason",
        "patient_id",
        "iculos",
        *(
            f"IF(status = 'ok', {name}, NULL) AS {name}"
            for name in (*RESULT_COLUMNS, "model_name")
        ),
    )


def score_unique_requests(requests_df: DataFrame, model: StoredModel) -> DataFrame:
    """Score requests, returning one set of results per ``request_id``.

    Duplicate requests produce identical results, so deduplication runs after scoring to avoid
    shuffling the large request bodies.
    """
    results_df = score_requests_with_duplicates(
        ensure_parallelism(requests_df, ["request_id"]), model
    )
    return results_df.distinct()


def request_totals(results_df: DataFrame) -> DataFrame:
    """Count records and alerts per accepted request."""
    agg_exprs = ("count(*) AS total_records", "count_if(alert) AS total_alerts")
    return aggregate(results_df.filter("status = 'ok'"), REQUEST_KEY, *agg_exprs)


def get_rejected_requests(results_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection reasons."""
    return results_df.filter("status <> 'ok'").selectExpr(
        *REQUEST_KEY, "status", "reason"
    )


def build_responses(results_df: DataFrame) -> DataFrame:
    """Build one response per accepted request, with its ordered predictions and totals.

    Collecting into one row is safe: a response is smaller than its request body, which was also a
    single value.
    """
    indexed_prediction = (
        f"struct(record_no, struct({column_list(_PREDICTION_COLUMNS)}) AS prediction)"
    )
    return aggregate(
        results_df.filter("status = 'ok'"),
        ["request_id"],
        f"sort_array(collect_list({indexed_prediction})).prediction AS predictions",
        "count(*) AS total_records",
        "count_if(alert) AS total_alerts",
    )
