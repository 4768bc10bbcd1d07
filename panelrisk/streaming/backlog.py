"""Process an arbitrarily large micro-batch in bounded steps, ordered by arrival time.

Backlog files may contain out-of-order messages, so a job that needs ordered input cannot use
Spark's ``maxFilesPerTrigger`` to limit batch size. Instead, it reads all files as one batch and
range-partitions that once into *steps*. Each step is processed and committed separately, and a
restart resumes from the first step without a commit marker.
"""

import math

from pyspark.sql import DataFrame

from panelrisk.functions.sql import bucket_index, literal_array
from panelrisk.operators.frames import checkpoint
from panelrisk.session import target_step_rows
from panelrisk.sources import storage
from panelrisk.sources.tables import read_table, write_table
from panelrisk.streaming.runtime import BatchHandler

# Maximum steps per batch. A batch's step IDs start at batch_id * _MAX_STEPS.
_MAX_STEPS = 1 << 14

# Epoch microseconds, independent of the session time zone. Null timestamps sort first.
_ARRIVAL_MICROS = f"nvl(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', received_at), {-(2**62)})"


def make_stepwise_handler(folder: str, step_handler: BatchHandler) -> BatchHandler:
    """Return a batch handler that calls ``step_handler`` once per ``received_at`` range.

    Step IDs increase monotonically. A step may be replayed after a crash with the same rows and ID.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        messages_df = checkpoint(batch_df)
        first_step_id = batch_id * _MAX_STEPS
        backlog_dir = f"{folder}/backlog/{batch_id}"
        if not storage.exists(spark, f"{backlog_dir}/steps.json"):
            n_steps = min(
                math.ceil(messages_df.count() / target_step_rows(spark)), _MAX_STEPS
            )
            if n_steps <= 1:
                step_handler(messages_df, first_step_id)
                return
            storage.write_json(
                spark,
                f"{backlog_dir}/steps.json",
                _write_step_partitions(messages_df, n_steps, backlog_dir),
            )
        staged_df = read_table(
            spark, backlog_dir, "messages", f"{batch_df.schema.toDDL()}, step int"
        )
        for step in range(storage.read_json(spark, f"{backlog_dir}/steps.json")):
            commit_marker = f"{backlog_dir}/done-{step}.json"
            if not storage.exists(spark, commit_marker):
                step_handler(
                    staged_df.filter(f"step = {step}").drop("step"),
                    first_step_id + step,
                )
                storage.write_json(
                    spark, commit_marker, {"batch_id": first_step_id + step}
                )

    return handle_batch


def _write_step_partitions(
    messages_df: DataFrame, n_steps: int, backlog_dir: str
) -> int:
    """Write the messages partitioned by step and return the actual number of steps."""
    arrivals_df = messages_df.selectExpr("*", f"{_ARRIVAL_MICROS} AS _arrival")
    quantiles = literal_array(step / n_steps for step in range(1, n_steps))
    (boundaries,) = arrivals_df.selectExpr(
        f"percentile_approx(_arrival, {quantiles}, {20 * n_steps})"
    ).first()
    boundaries = sorted(set(boundaries))
    bucketed_df = arrivals_df.selectExpr(
        "* EXCEPT (_arrival)", f"{bucket_index('_arrival', boundaries)} AS step"
    )
    write_table(
        bucketed_df.hint("rebalance", "step"),
        backlog_dir,
        "messages",
        partition_by=["step"],
    )
    return len(boundaries) + 1
