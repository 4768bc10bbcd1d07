"""Streaming scoring of JSON requests. Requests are deduplicated, and late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.model import StoredModel
from panelrisk.operators import serving
from panelrisk.operators.frames import aggregate, checkpoint, ensure_parallelism
from panelrisk.streaming.latest_rows import LatestRows
from panelrisk.streaming.repeats import make_dedup_handler
from panelrisk.streaming.runtime import start
from panelrisk.streaming.sinks import append_batch

HOURLY_TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, total_records bigint, "
    "total_alerts bigint"
)


def _score_requests(requests: DataFrame, model: StoredModel) -> DataFrame:
    return serving.score_requests_with_duplicates(
        ensure_parallelism(requests, ["request_id"]), model
    )


def score_requests(
    requests: DataFrame, model: StoredModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append scored records to ``predictions`` and invalid requests to ``rejected``."""

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        scored = checkpoint(_score_requests(batch_df, model))
        accepted = scored.filter("status = 'ok'").drop("status", "reason")
        append_batch(
            serving.get_rejected_requests(scored), folder, "rejected", batch_id
        )
        append_batch(accepted, folder, "predictions", batch_id)

    return start(
        requests, folder, make_dedup_handler(folder, "request_id", write_outputs), every
    )


def hourly_totals(folder: str) -> LatestRows:
    """Return the table maintained by :func:`total_alerts`.

    An hour's request count only increases, so it serves as the row version.
    """
    return LatestRows(
        f"{folder}/hourly_totals", HOURLY_TOTALS_SCHEMA, ["hour_start"], "n_requests"
    )


def total_alerts(
    requests: DataFrame, model: StoredModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain request, rejection, record and alert counts per hourly window of ``received_at``."""
    table = hourly_totals(folder)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals = checkpoint(
            _score_requests(batch_df, model)
            .groupBy(F.window("received_at", "1 hour"))
            .agg(
                F.expr("count_if(record_no <= 1) AS n_requests"),
                F.expr("count_if(status <> 'ok') AS n_rejected"),
                F.expr("count_if(status = 'ok') AS total_records"),
                F.expr("count_if(alert) AS total_alerts"),
            )
            .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
        )
        if (previous_totals := table.look_up(totals, before=batch_id)) is not None:
            sum_exprs = (f"sum({name}) AS {name}" for name in totals.columns[1:])
            totals = aggregate(
                totals.unionByName(previous_totals), table.keys, *sum_exprs
            )
        table.merge(totals, batch_id)

    return start(
        requests, folder, make_dedup_handler(folder, "request_id", update_totals), every
    )
