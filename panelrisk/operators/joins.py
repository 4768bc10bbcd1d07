"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.sql import column_list
from panelrisk.operators.frames import aggregate, checkpoint, collect_small, exceeds
from panelrisk.session import max_broadcast_bytes, max_group_rows, shuffle_partitions

# Estimated size of one key or value in a broadcast hash table.
_BYTES_PER_FIELD = 48

# Only the most frequent keys are salted. Any other has less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 10_000

# Limits for key range filters: the approximate number of ranges and the key prefix length.
_MAX_KEY_RANGES = 64
_MAX_PREFIX_LENGTH = 24


def fits_broadcast(frame: DataFrame, row_bytes: int | None = None) -> bool:
    """Return whether a checkpointed DataFrame is small enough to broadcast."""
    row_bytes = row_bytes or _BYTES_PER_FIELD * len(frame.columns)
    return not exceeds(frame, max_broadcast_bytes(frame.sparkSession) // row_bytes)


def join_lookup(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``frame`` (inner or left) to a ``lookup`` table that has one row per key.

    The lookup is checkpointed first to check its size. A small lookup is broadcast to avoid
    shuffling ``frame``; a large one falls back to :func:`salted_join`.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return frame.join(F.broadcast(lookup), list(keys), how)
    return salted_join(frame, lookup, keys, spread_by, how)


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    The salt is hashed from ``spread_by``, columns of ``frame`` that vary within a key. Only lookup
    rows for hot keys are replicated, once per salt value. Rows with a null key match nothing and
    are distributed across all tasks. If the lookup already has each key's row count, pass that
    column as ``counted_in`` to save a pass over ``frame``.
    """
    spark, keys = frame.sparkSession, list(keys)
    max_rows = max_group_rows(spark)
    max_salts = 4 * shuffle_partitions(spark)
    if counted_in:
        key_counts = lookup.selectExpr(*keys, f"{counted_in} AS _rows")
    else:
        key_counts = aggregate(frame, keys, "count(*) AS _rows")
    hot_keys = (
        key_counts.filter(f"_rows > {max_rows}")
        .orderBy(F.desc("_rows"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = hot_keys.selectExpr(
        *keys, f"least(_rows div {max_rows} + 1, {max_salts}) AS _salts"
    )
    salt_counts = F.broadcast(checkpoint(salt_counts))

    def add_salt(join_side: DataFrame, salt_expr: str) -> DataFrame:
        return join_side.join(salt_counts, keys, "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
        )

    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    n_salts = f"if({has_null_key}, {max_salts}, coalesce(_salts, 1))"
    salted_frame = add_salt(
        frame, f"pmod(xxhash64({column_list(spread_by)}), {n_salts})"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_frame.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def build_key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a bounded-size predicate that matches every value of the string ``column`` in ``keys``.

    It has one range per prefix, using the longest prefix length within the range limit. Applied
    before a join with ``keys``, it lets the scan of a table sorted by ``column`` skip most pages.
    """
    prefixes = [
        F.substring(column, 1, length) for length in range(_MAX_PREFIX_LENGTH + 1)
    ]
    distinct_counts = keys.agg(
        *(F.approx_count_distinct(prefix, 0.15) for prefix in prefixes)
    ).first()
    prefix_length = max(
        length
        for length, count in enumerate(distinct_counts)
        if count <= _MAX_KEY_RANGES
    )
    ranges = collect_small(
        keys.groupBy(prefixes[prefix_length]).agg(F.min(column), F.max(column))
    )
    return reduce(
        or_, (F.col(column).between(low, high) for _, low, high in ranges), F.lit(False)
    )


def join_patients(
    frame: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join hourly rows to a table that has one row per patient."""
    return join_lookup(frame, patients, ["patient_id"], ["time_step"], how)
