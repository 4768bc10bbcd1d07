"""Streaming ingestion of patient files into the panel."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelrisk import clinical
from panelrisk.operators.frames import checkpoint
from panelrisk.sources import patient_files, storage
from panelrisk.streaming.runtime import start
from panelrisk.streaming.sinks import append_batch


def _ingest_batch(
    folder: str, headers: Mapping[str, str], batch: DataFrame, batch_id: int
) -> None:
    lines_df = checkpoint(patient_files.parse_lines(batch, headers))
    append_batch(patient_files.bad_lines(lines_df), folder, "quarantine", batch_id)
    append_batch(patient_files.good_rows(lines_df), folder, "icu_hours", batch_id)


def ingest_files(
    files_df: DataFrame,
    folder: str,
    headers: Mapping[str, str] = clinical.HEADER_NAMES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to ``icu_hours`` and invalid lines to ``quarantine``, once per file."""
    return start(
        files_df, folder, partial(_ingest_batch, folder, headers), trigger_interval
    )


def watch_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest files from a ``{hospital: folder}`` mapping, as in :func:`ingest_files`.

    The streaming source skips file names that start with a dot or an underscore, and a name with a
    glob metacharacter makes Spark read other files twice. To avoid dropping or duplicating a
    patient, the job fails at startup or on the next batch and reports the offending files.
    """

    def validate_file_names() -> None:
        for folder in folders.values():
            if hidden_paths := patient_files.hidden_files(spark, folder):
                raise ValueError(
                    f"Rename these files to begin with a letter: {', '.join(hidden_paths)}"
                )
            if wildcard_paths := storage.glob_files(
                spark, rf"{folder}/*[\[\]\{{\}}\*\?]*"
            ):
                raise ValueError(
                    f"Rename these files without []{{}}*?: {', '.join(wildcard_paths)}"
                )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        validate_file_names()
        files_df = patient_files.with_large_files(checkpoint(batch), folders)
        _ingest_batch(output_dir, clinical.HEADER_NAMES, files_df, batch_id)

    validate_file_names()
    stream_df = patient_files.follow_hospital_folders(spark, folders)
    return start(stream_df, output_dir, handle_batch, trigger_interval)
