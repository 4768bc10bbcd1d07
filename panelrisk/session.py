"""Spark session setup, shared storage paths and configurable size limits."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
GROUP_ROWS = "spark.panelrisk.groupRows"
BROADCAST_BYTES = "spark.panelrisk.broadcastBytes"
STEP_ROWS = "spark.panelrisk.stepRows"
MODEL_NODES = "spark.panelrisk.modelNodes"
BUCKET_ROWS = "spark.panelrisk.bucketRows"
WHOLE_FILE_BYTES = "spark.panelrisk.wholeFileBytes"

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and micro-batches repeat the same wide plans. These two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_DEFAULT_CONF = {"spark.sql.session.timeZone": "UTC"}


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("panelrisk").config(
        map=_STARTUP_CONF | (options or {})
    )
    spark = builder.getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key before operators split the key across tasks."""
    return max(2, int(spark.conf.get(GROUP_ROWS, "100000")))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(128 * 2**20)))


def target_step_rows(spark: SparkSession) -> int:
    """Return the target number of backlog messages a stream processes between commits."""
    return max(1, int(spark.conf.get(STEP_ROWS, "200000000")))


def max_model_nodes(spark: SparkSession) -> int:
    """Return the limit on tree nodes held in memory at once. A single tree may exceed it."""
    return max(1, int(spark.conf.get(MODEL_NODES, "500000")))


def target_bucket_rows(spark: SparkSession) -> int:
    """Return the target number of rows per bucket in streaming lookup tables."""
    return max(1, int(spark.conf.get(BUCKET_ROWS, "250000")))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a patient file that a single task reads in full."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(16 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables. All executors need access to it.

    It is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="panelrisk-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_in_parallel[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Submit independent Spark jobs concurrently so that short stages don't leave executors idle.

    Results keep the order of ``items``. The first failure is raised and cancels pending items.
    """
    inherit_properties = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inherit_properties(func), item) for item in items]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
