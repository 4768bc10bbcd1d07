"""Exactly-once Parquet sinks for streaming jobs.

Each micro-batch writes to its own ``batch_id`` partition, so a replay overwrites its previous
attempt without affecting rows from other batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.frames import create_local_dataframe
from panelrisk.sources import storage
from panelrisk.sources.tables import table_path


def write_batch(
    frame: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the batch's partition under ``path``, adding a ``_SUCCESS`` marker on completion."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    output_path = storage.register_output(frame.sparkSession, path)
    writer.parquet(
        f"{output_path}/batch_id={batch_id}", "overwrite", list(partition_by) or None
    )


def append_batch(frame: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Append a micro-batch to the table ``name``."""
    write_batch(frame, table_path(folder, name), batch_id)


def read_appended(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read all rows appended to the table ``name``.

    Return an empty DataFrame if ``schema`` is given and the table does not exist yet.
    """
    if schema and not storage.exists(spark, table_path(folder, name)):
        return create_local_dataframe(spark, [], schema)
    return spark.read.parquet(table_path(folder, name)).drop("batch_id")
