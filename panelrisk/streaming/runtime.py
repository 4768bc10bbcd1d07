"""Shared helpers for reading streaming sources and starting queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Cap the micro-batch size so that a job stopped during a large backlog loses little progress.
BATCH_BYTES = 64 * 2**30

# A foreachBatch callback that takes a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    If ``batch_bytes`` is None, each micro-batch includes all available data.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Use a glob pattern so the path can be a single file, which Spark would otherwise reject.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def start(
    stream: DataFrame, folder: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``folder`` if there is one.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available data and stops. A batch may be replayed, so ``handler`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
