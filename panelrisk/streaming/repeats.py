"""Deduplicate a stream by ID without a state store, however late the duplicates arrive.

A watermark would drop late rows, and without one the executors' state store would grow unbounded.
Seen IDs are instead stored in a compacted table in the job's directory. Each batch reads only the
buckets and Parquet pages that could contain its IDs.
"""

from pyspark.sql import DataFrame

from panelrisk.operators.frames import checkpoint
from panelrisk.operators.joins import join_lookup
from panelrisk.streaming.latest_rows import LatestRows
from panelrisk.streaming.runtime import BatchHandler

# This many consecutive IDs share a bucket, so a batch of sequential IDs touches few buckets.
_IDS_TOGETHER = 1 << 16


def seen_ids(folder: str, key: str) -> LatestRows:
    """Return the table of integer IDs that a job has already processed."""
    bucket_by = f"{key} div {_IDS_TOGETHER}"
    return LatestRows(
        f"{folder}/seen_ids", f"{key} bigint", [key], key, bucket_by=bucket_by
    )


def make_dedup_handler(folder: str, key: str, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to deduplicate its input by ``key``, within and across batches.

    Duplicates are dropped within each task before the shuffle, so a burst of retries cannot cause
    skew. A replayed batch ignores the IDs from its earlier attempt and yields the same rows.
    """
    seen_table = seen_ids(folder, key)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = checkpoint(batch_df.dropDuplicates([key]))
        if (seen_df := seen_table.look_up(deduped_df, before=batch_id)) is not None:
            flagged_df = join_lookup(
                deduped_df,
                seen_df.selectExpr(key, "true AS _seen"),
                [key],
                [key],
                "left",
            )
            deduped_df = flagged_df.filter("_seen IS NULL").select(*deduped_df.columns)
        handler(deduped_df, batch_id)
        seen_table.merge(deduped_df.select(key), batch_id)

    return handle_batch
