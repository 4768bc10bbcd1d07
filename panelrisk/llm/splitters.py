"""Range partitioning using splitters drawn from a size-weighted sample.

Spark's range partitioner balances rows rather than bytes, and resamples in every job. These
splitters depend only on the records, so they are deterministic across clusters and retries.

Records are ordered by two longs: ``key`` and the tiebreaker ``tie``. Records with the same key are
split across ranges only if that key alone would make a range oversized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import constant, deterministic_uniform
from panelrisk.operators.frames import stored

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Together these cap each range's sample size, since a single task sorts the sample.
_SAMPLES_PER_SPLIT = 24
_MAX_SPLITS = 4096

# The driver and every task hold all splitters. At a million rows per range, this allows a trillion.
MAX_RANGES = 1 << 20


@dataclass(frozen=True)
class KeyRange:
    """Statistics for the records from ``start`` to the next range, plus totals of prior ranges."""

    start: tuple[int, int]
    rows: int
    size: int
    rows_before: int
    size_before: int
    has_one_key: bool
    is_divisible: bool


def compute_key_stats(records: DataFrame) -> DataFrame:
    """Materialize the ``rows``, ``size`` and ``largest`` aggregates per ``key`` and ``tie``."""
    agg_exprs = (
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    return stored(records.groupBy("key", "tie").agg(*agg_exprs), "keys")


def split_key_ranges(
    key_stats: DataFrame,
    count_splits: Callable[[KeyRange], int],
    most_ranges: int = MAX_RANGES,
) -> list[KeyRange]:
    """Subdivide the key space until ``count_splits`` returns at most 1 for every divisible range.

    ``key_stats`` comes from :func:`compute_key_stats` and must have positive sizes. Each pass
    computes exact statistics for all ranges and samples only the oversized ones. Only one row per
    range is collected, and a pass that requests more than ``most_ranges`` fails before collecting
    them.
    """
    splitters = []
    for iteration in count():
        ranges = _compute_range_stats(key_stats, splitters)
        split_counts = [
            min(count_splits(key_range), _MAX_SPLITS) if key_range.is_divisible else 1
            for key_range in ranges
        ]
        if max(split_counts, default=1) <= 1:
            return ranges
        if sum(split_counts) > most_ranges:
            raise ValueError(
                f"{sum(split_counts)} ranges are over {most_ranges}; ask for larger ones"
            )
        new_splitters = _sample_splitters(key_stats, ranges, split_counts, iteration)
        splitters = sorted(
            new_splitters.union(key_range.start for key_range in ranges[1:])
        )


def range_index(ranges: Sequence[KeyRange]) -> Column:
    """Return the index of the range that contains a row's ``key`` and ``tie``."""
    return _search_splitters([key_range.start for key_range in ranges[1:]])


def _search_splitters(splitters: Sequence[tuple[int, int]]) -> Column:
    """Count the splitters at or below a row by binary search. They must be in ascending order."""
    if not splitters:
        return F.lit(0)
    entries = [{"key": key, "tie": tie} for key, tie in splitters]
    splitter_array = constant(entries, "array<struct<key: long, tie: long>>")
    strides = F.lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(splitter_array, index + stride - 1) <= F.struct(
            "key", "tie"
        )
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _compute_range_stats(
    key_stats: DataFrame, splitters: Sequence[tuple[int, int]]
) -> list[KeyRange]:
    """Return statistics for the non-empty ranges between the splitters."""
    with_range = key_stats.withColumn("number", _search_splitters(splitters))
    totals = with_range.groupBy("number").agg(
        F.sum("rows"),
        F.sum("size"),
        F.min("key") == F.max("key"),
        F.min("tie") == F.max("tie"),
    )
    starts = [(_LOWEST, _LOWEST), *splitters]
    ranges = []
    rows_before = 0
    size_before = 0
    for range_id, n_rows, size, has_one_key, has_one_tie in sorted(totals.collect()):
        stats = (
            n_rows,
            size,
            rows_before,
            size_before,
            has_one_key,
            not (has_one_key and has_one_tie),
        )
        ranges.append(KeyRange(starts[range_id], *stats))
        rows_before = rows_before + n_rows
        size_before = size_before + size
    return ranges


def _sample_splitters(
    key_stats: DataFrame,
    ranges: Sequence[KeyRange],
    split_counts: Sequence[int],
    seed: int,
) -> set[tuple[int, int]]:
    """Return splitters at the quantiles of a sample drawn with probability proportional to size."""
    plans = [
        (
            {
                "pieces": n,
                "step": key_range.size / (n * _SAMPLES_PER_SPLIT),
                "by_tie": key_range.has_one_key,
            }
            if n > 1
            else None
        )
        for key_range, n in zip(ranges, split_counts)
    ]
    plan_array = constant(
        plans, "array<struct<pieces: long, step: double, by_tie: boolean>>"
    )
    sample = (
        key_stats.withColumn("number", range_index(ranges))
        .withColumn("plan", plan_array[F.col("number")])
        .filter(
            deterministic_uniform(F.lit(seed), "key", "tie") * F.col("plan.step")
            < F.col("size")
        )
        .withColumn(
            "tie", F.when(F.col("plan.by_tie"), F.col("tie")).otherwise(_LOWEST)
        )
        .groupBy("number", "plan.pieces", "key", "tie")
        .agg(F.sum(F.greatest("size", F.ceil("plan.step"))).alias("weight"))
    )
    range_window = Window.partitionBy("number")
    weight_per_split = F.sum("weight").over(range_window) / F.col("pieces")
    running_weight = F.sum("weight").over(range_window.orderBy("key", "tie"))
    quantiles = (
        sample.withColumns({"piece": weight_per_split, "through": running_weight})
        .filter(
            "floor((through - weight) / piece) < least(floor(through / piece), pieces - 1)"
        )
        .selectExpr("number", "key", "tie", "weight >= piece")
    )
    splitters = set()
    for range_id, key, tie, is_hot_key in quantiles.collect():
        splitters.add((key, tie))
        # Isolate a hot key in its own range if it fills a whole split.
        successor = (
            (key, tie + 1) if ranges[range_id].has_one_key else (key + 1, _LOWEST)
        )
        if is_hot_key and max(successor) <= _HIGHEST:
            splitters.add(successor)
    return splitters
