"""Running totals and row numbers within groups of any size.

A window partitioned by model or by variable processes each group in a single task. To avoid that,
large groups are range-partitioned into *slices*. The window runs within each slice, and offsets
from preceding slices are joined in from a table with one row per group and slice.

``order_by`` lists column names, each optionally followed by `` DESC``. It must order each group
without ties, and ``keys`` must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.frames import aggregate, checkpoint, exceeds
from panelrisk.session import max_group_rows, shuffle_partitions

_SLICE_COLUMN = "_slice"
_RUNNING_FRAME = "UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Slices are hash-partitioned across window tasks, so several per task are needed to balance load.
_SLICES_PER_TASK = 4


def _over_clause(
    keys: Sequence[str], order_by: Sequence[str], window_frame: str
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)} ROWS BETWEEN {window_frame})"


def _slices_needed(frame: DataFrame, keys: Sequence[str]) -> int:
    """Return a slice count targeting half the group row limit each, or 0 if all groups fit."""
    max_rows = max_group_rows(frame.sparkSession)
    if not exceeds(frame, max_rows):
        return 0
    group_sizes = aggregate(frame, keys, "count(*) AS _rows")
    largest_group_rows, total_rows = group_sizes.selectExpr(
        "max(_rows)", "sum(_rows)"
    ).first()
    return math.ceil(2 * total_rows / max_rows) if largest_group_rows > max_rows else 0


def _slice_if_large(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    always_slice: bool = False,
) -> DataFrame:
    """Checkpoint ``frame``, adding a slice ID if any group is too large for one task."""
    frame = checkpoint(frame)
    max_slices = _SLICES_PER_TASK * shuffle_partitions(frame.sparkSession)
    # Range partitioning collects a few hundred sampled rows per slice to the driver.
    n_slices = (
        max_slices if always_slice else min(max_slices, _slices_needed(frame, keys))
    )
    if not n_slices:
        return frame
    sort_columns = [
        F.desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else F.asc(term)
        for term in (*keys, *order_by)
    ]
    sliced = frame.repartitionByRange(n_slices, *sort_columns).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give every downstream read the same slices.
    return checkpoint(sliced)


def with_running_sums(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    always_slice: bool = False,
) -> DataFrame:
    """Add ``<column>_through`` (running sum including the current row) and ``<column>_total``.

    Set ``always_slice`` when a large group is expected, to skip the pass that checks group sizes.
    """
    sliced = _slice_if_large(frame, keys, order_by, always_slice)
    if _SLICE_COLUMN not in sliced.columns:
        return sliced.selectExpr(
            "*",
            *(
                f"sum({c}) {_over_clause(keys, order_by, _RUNNING_FRAME)} AS {c}_through"
                for c in columns
            ),
            *(
                f"sum({c}) {_over_clause(keys, order_by, _UNBOUNDED_FRAME)} AS {c}_total"
                for c in columns
            ),
        )
    slice_keys = [*keys, _SLICE_COLUMN]
    offsets = aggregate(
        sliced, slice_keys, *(f"sum({c}) AS {c}" for c in columns)
    ).selectExpr(
        *slice_keys,
        *(
            f"coalesce(sum({c}) {_over_clause(keys, [_SLICE_COLUMN], _PRECEDING_FRAME)}, 0) AS {c}_offset"
            for c in columns
        ),
        *(
            f"sum({c}) {_over_clause(keys, [_SLICE_COLUMN], _UNBOUNDED_FRAME)} AS {c}_total"
            for c in columns
        ),
    )
    return sliced.join(offsets, slice_keys).selectExpr(
        *frame.columns,
        *(
            f"{c}_offset + sum({c}) {_over_clause(slice_keys, order_by, _RUNNING_FRAME)} AS {c}_through"
            for c in columns
        ),
        *(f"{c}_total" for c in columns),
    )


def with_position(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = with_running_sums(
        frame.selectExpr("*", "1L AS _one"), keys, order_by, ["_one"]
    )
    return numbered.selectExpr(*frame.columns, "_one_through AS position")


def with_prior_max(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``prior_max``, the maximum ``column`` over the group's preceding rows (null if none)."""
    sliced = _slice_if_large(frame, keys, order_by)
    if _SLICE_COLUMN not in sliced.columns:
        return sliced.selectExpr(
            "*",
            f"max({column}) {_over_clause(keys, order_by, _PRECEDING_FRAME)} AS prior_max",
        )
    slice_keys = [*keys, _SLICE_COLUMN]
    prior_slice_max = aggregate(
        sliced, slice_keys, f"max({column}) AS _peak"
    ).selectExpr(
        *slice_keys,
        f"max(_peak) {_over_clause(keys, [_SLICE_COLUMN], _PRECEDING_FRAME)} AS _earlier_peak",
    )
    return sliced.join(prior_slice_max, slice_keys).selectExpr(
        *frame.columns,
        f"greatest(_earlier_peak, max({column}) {_over_clause(slice_keys, order_by, _PRECEDING_FRAME)}) AS prior_max",
    )
