"""Streaming jobs that process all available data in a source table and then stop.

Each job returns the contents of its output table. Rerunning with the same ``output`` resumes from
the checkpoint and processes only new source files. Set ``every`` to a trigger interval, such as
``"1 minute"``, to keep the job running.
"""

from pyspark.sql import DataFrame, SparkSession

from panelrisk import schema
from panelrisk.functions.sql import quoted
from panelrisk.operators.preprocessing import FeatureRecipe
from panelrisk.session import scratch_folder
from panelrisk.sources.catalogue import read_catalogue
from panelrisk.sources.models import load_inputs, load_model
from panelrisk.sources.tables import table_path
from panelrisk.streaming import files, requests, ward
from panelrisk.streaming.runtime import read_stream
from panelrisk.streaming.sinks import read_appended

_MESSAGE = "message_id bigint, patient_id string, time_step bigint"
_RECORD = "request_id bigint, record_no int, patient_id string, iculos double"


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "score_requests"), schema.SCORE_REQUESTS
    )


def _read_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monitor feed with no micro-batch size limit.

    Backlog files may be out of order, so they are read in one batch and sorted downstream.
    """
    path = table_path(data_dir, "monitor_feed")
    return read_stream(spark, path, schema.MONITOR_FEED, batch_bytes=None)


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming patient file to the panel."""
    output_dir = output or scratch_folder(spark, "ingest-stream")
    file_stream = read_stream(
        spark, table_path(data_dir, "patient_files"), schema.PATIENT_FILES
    )
    headers = read_catalogue(spark, data_dir).headers
    files.ingest_files(file_stream, output_dir, headers, every).awaitTermination()
    schema_ddl = f"{schema.PANEL_KEY_FIELDS}, {schema.columns_ddl(headers)}"
    return read_appended(spark, output_dir, "icu_hours", schema_ddl)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score the records of each valid request as it arrives."""
    output_dir = output or scratch_folder(spark, "request-stream")
    model = load_model(spark, model_location or data_dir)
    requests.score_requests(
        _read_request_stream(spark, data_dir), model, output_dir, every
    ).awaitTermination()
    predictions = read_appended(
        spark, output_dir, "predictions", f"{_RECORD}, {schema.PREDICTION_FIELDS}"
    )
    return predictions.drop("received_at", "model_name")


def stream_alert_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests, rejections, records and alerts."""
    output_dir = output or scratch_folder(spark, "totals-stream")
    model = load_model(spark, model_location or data_dir)
    requests.total_alerts(
        _read_request_stream(spark, data_dir), model, output_dir, every
    ).awaitTermination()
    return requests.hourly_totals(output_dir).read(spark)


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the serving model's features from each monitor message and the patient's history."""
    output_dir = output or scratch_folder(spark, "feature-stream")
    recipe = FeatureRecipe.of_inputs(load_inputs(spark, model_location or data_dir))
    feed = _read_monitor_feed(spark, data_dir)
    ward.engineer_features(feed, recipe, output_dir, every).awaitTermination()
    features_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in recipe.types.items()
    )
    return read_appended(
        spark, output_dir, "features", f"{_MESSAGE}, is_late boolean, {features_ddl}"
    )


def stream_raw_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute a probability, alert flag and risk level for each on-time monitor message."""
    output_dir = output or scratch_folder(spark, "alert-stream")
    model = load_model(spark, model_location or data_dir)
    ward.raise_alerts(
        _read_monitor_feed(spark, data_dir), model, output_dir, every
    ).awaitTermination()
    return read_appended(
        spark, output_dir, "scores", f"{_MESSAGE}, {schema.PREDICTION_FIELDS}"
    )


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the monitor feed into a raw panel so that corrections replace the original rows."""
    output_dir = output or scratch_folder(spark, "panel-stream")
    feed = read_stream(spark, table_path(data_dir, "monitor_feed"), schema.MONITOR_FEED)
    ward.upsert_panel(feed, output_dir, every).awaitTermination()
    return ward.current_panel_table(output_dir).read(spark)
