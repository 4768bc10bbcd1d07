"""Assign records to size-balanced shards using sampled splitters and built-in functions.

Records are ordered by a seeded hash, which also shuffles them for training. Splitters partition
that order into ranges, and each shard consists of consecutive whole ranges. A range that crosses a
shard boundary is subdivided until it is within tolerance. Tasks process ranges rather than whole
shards, so even a few large shards use the whole cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.splitters import (
    KeyRange,
    split_key_ranges,
    range_index,
    compute_key_stats,
)
from panelrisk.llm.tables import (
    column,
    constant,
    number_duplicates,
    pack_columns,
    unpack_columns,
)

# Each pass splits one shard's worth of records into at most this many ranges.
_FAN_OUT = 32


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: Column | str,
    group_by: Sequence[Column | str] = ("text",),
    id_columns: Sequence[Column | str] = ("doc_id",),
    tolerance: float = 0.01,
    range_rows: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Each shard's size deviates from the mean by at most ``tolerance`` times the mean or the size of
    the largest row, whichever is greater. Rows with equal ``group_by`` values get consecutive
    slots, and share a shard unless their total size exceeds that maximum deviation. No task numbers
    more than ``range_rows`` rows at a time. The result depends only on the rows and the arguments.

    A size that is null or below 1 counts as 1. Nulls are ordinary values in the other columns, and
    duplicate rows each get a slot. With fewer rows than shards, some shards stay empty. Columns
    named ``shard`` or ``slot`` are replaced, and all others pass through.
    """
    if n_shards < 1 or tolerance <= 0 or range_rows < 1:
        raise ValueError("shards, tolerance and range_rows must be positive")
    packed_df = pack_columns(
        records,
        key=F.xxhash64(F.lit(seed), *map(column, group_by)),
        tie=F.xxhash64(F.lit(seed), *map(column, id_columns)),
        size=F.greatest(column(size).cast("long"), F.lit(1)),
    )
    key_stats = compute_key_stats(packed_df)
    total_size, max_row_size = (
        value or 1 for value in key_stats.agg(F.sum("size"), F.max("largest")).first()
    )
    size_tolerance = tolerance * total_size / n_shards
    max_deviation = max(size_tolerance, max_row_size)
    hot_keys = key_stats.filter(
        (F.col("size") > max_deviation) | (F.col("rows") > range_rows)
    )
    if not hot_keys.isEmpty():
        packed_df = number_duplicates(packed_df, hot_keys.select("key", "tie"))
        packed_df = packed_df.withColumn("tie", F.xxhash64("tie", "copy"))
        key_stats = compute_key_stats(packed_df)

    def get_shard(offset: int) -> int:
        return offset * n_shards // total_size

    def count_splits(key_range: KeyRange) -> int:
        min_splits = (
            math.ceil(2 * key_range.rows / range_rows)
            if key_range.rows > range_rows
            else 1
        )
        crosses_boundary = get_shard(key_range.size_before) != get_shard(
            key_range.size_before + key_range.size - 1
        )
        if not crosses_boundary or key_range.size <= (
            max_deviation if key_range.has_one_key else size_tolerance
        ):
            return min_splits
        max_splits = _FAN_OUT * math.ceil(key_range.size * n_shards / total_size)
        return max(
            min_splits, min(max_splits, math.ceil(3 * key_range.size / size_tolerance))
        )

    ranges = split_key_ranges(key_stats, count_splits)
    assignments = []
    shard_offsets = {}
    for key_range in ranges:
        shard = get_shard(key_range.size_before + key_range.size // 2)
        first_slot = key_range.rows_before - shard_offsets.setdefault(
            shard, key_range.rows_before
        )
        assignments.append({"shard": shard, "first_slot": first_slot})
    assignment = F.get(
        constant(assignments, "array<struct<shard: int, first_slot: long>>"), "range"
    )
    range_window = Window.partitionBy("range").orderBy("key", "tie", "size")
    slot = assignment["first_slot"] + F.row_number().over(range_window) - 1
    with_range = packed_df.withColumn("range", range_index(ranges))
    return unpack_columns(
        with_range.withColumns({"shard": assignment["shard"], "slot": slot}),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet.

    Each shard is a ``shard=N`` partition whose files are sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
