"""Pairwise ranking of many sparse columns without materializing the column pairs.

Each pair is ranked over the rows where both columns are non-null, so a value's rank depends on the
partner column. Exploding every row into all of its pairs would shuffle about 70 times the size of
the panel. Instead:

1. A first pass counts, for each variable and value, the rows in which each partner is non-null.
2. Running sums convert those counts into the value's centred average rank for each partner.
3. A second pass looks up the ranks for each row and sums their products.

Measurements have low cardinality, so their rank tables are usually small enough to broadcast, which
avoids shuffling the rows. Only columns that exceed the broadcast limit fall back to a join.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelrisk.functions.sql import is_in, measurement, quoted
from panelrisk.operators.frames import (
    aggregate,
    checkpoint,
    collect_small,
    keep,
    union_all,
)
from panelrisk.operators.joins import salted_join
from panelrisk.operators.ordering import with_running_sums
from panelrisk.schema import ROW_KEY
from panelrisk.session import max_broadcast_bytes

# The indices of two columns, in ascending order.
IndexPair = tuple[int, int]

# Arrow batches that a task processes at once. More batches mean fewer partial counts to merge.
_BATCHES_PER_CHUNK = 16


def centred_rank(count: str) -> str:
    """Return SQL for ``2 * (average rank - middle rank)`` from the running sums of ``count``."""
    return f"double(2 * {count}_through - {count} - {count}_total)"


def rank_sums(
    panel: DataFrame,
    columns: Sequence[str],
    index_pairs: Sequence[IndexPair],
    cut_points: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Compute ``n_pairs`` and the sums of rank products and squares per pair ``(low, high)``.

    If ``cut_points`` are given for each column, bins are ranked instead of values. Each cut point
    gets its own odd-numbered bin, and the even-numbered bins hold the values in between. Each
    side's ``hidden`` is an upper bound on how much binning reduced its sum of squares.
    """
    keyed_df = panel.selectExpr(
        *ROW_KEY, *(f"{measurement(c)} AS {quoted(c)}" for c in columns)
    )
    values = keep(keyed_df, *columns)
    read_chunks = _make_chunk_reader(index_pairs, cut_points)
    ranks = checkpoint(_build_rank_table(values, read_chunks))
    # A column has about two bins per cut point, so binned ranks need no size check.
    large = [] if cut_points else _find_oversized_columns(ranks, len(columns))
    rows = _with_ranks_of(large, keyed_df, columns, ranks) if large else values
    products_df = _sum_rank_products(
        rows,
        ranks,
        large,
        _make_chunk_reader(index_pairs, cut_points, len(large)),
        index_pairs,
    )

    max_loss_expr = "IF(value % 2 = 0, (pow(n, 3) - n) / 3, 0D)" if cut_points else "0D"
    squares_df = ranks.selectExpr("*", "posexplode(counts) AS (partner, n)").selectExpr(
        "least(variable, partner) AS low",
        "greatest(variable, partner) AS high",
        "variable",
        "n",
        "n * pow(ranks[partner], 2) AS squares",
        f"{max_loss_expr} AS hidden",
    )
    return aggregate(
        union_all([squares_df, products_df]),
        ["low", "high"],
        "sum(IF(variable = low, n, 0)) AS n_pairs",
        "sum(product) AS product",
        *(
            f"sum(IF(variable = {side}, {term}, 0)) AS {side}_{term}"
            for side in ("low", "high")
            for term in ("squares", "hidden")
        ),
    )


def _make_chunk_reader(
    index_pairs: Sequence[IndexPair],
    cut_points: Sequence[Sequence[float]] | None,
    n_rank_columns: int = 0,
) -> Callable:
    """Return a function that reads a task's Arrow batches in dictionary-encoded chunks.

    It yields each chunk, each column's dictionary of distinct values or bins, and for each of the
    ``index_pairs`` both columns' dictionary codes for the rows where both are non-null. The last
    ``n_rank_columns`` columns hold joined ranks and are not encoded. The function is a closure, so
    executors do not need this package installed.
    """

    def encode(col_idx: int, column: pa.ChunkedArray) -> pa.DictionaryArray:
        encoded = column.combine_chunks().dictionary_encode()
        if cut_points is None:
            return encoded
        distinct_values = encoded.dictionary.to_numpy()
        bins = sum(
            np.searchsorted(cut_points[col_idx], distinct_values, side)
            for side in ("left", "right")
        )
        return pa.array(bins.astype(float)).take(encoded.indices).dictionary_encode()

    def read_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, list, Iterator]]:
        for batch_group in batched(
            batches, max(_BATCHES_PER_CHUNK // (1 + n_rank_columns), 1)
        ):
            chunk = pa.Table.from_batches(batch_group)
            columns = chunk.columns[: chunk.num_columns - n_rank_columns]
            encoded = [
                encode(col_idx, column) for col_idx, column in enumerate(columns)
            ]
            not_null = [
                column.is_valid().to_numpy(zero_copy_only=False) for column in encoded
            ]
            codes = [column.indices.fill_null(0).to_numpy() for column in encoded]
            complete_rows = (
                (a, b, np.flatnonzero(not_null[a] & not_null[b]))
                for a, b in index_pairs
            )
            pair_codes = (
                (a, b, codes[a][rows], codes[b][rows]) for a, b, rows in complete_rows
            )
            yield chunk, [
                column.dictionary.to_numpy() for column in encoded
            ], pair_codes

    return read_chunks


def _build_rank_table(values: DataFrame, read_chunks: Callable) -> DataFrame:
    """Build ``counts`` and ``ranks`` arrays, indexed by partner, per ``variable`` and ``value``."""
    n_columns = len(values.columns)

    def count_by_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, dictionaries, pair_codes in read_chunks(batches):
            sizes = [dictionary.size for dictionary in dictionaries]
            counts = [np.zeros((size, n_columns), np.int32) for size in sizes]
            for a, b, codes_a, codes_b in pair_codes:
                counts[a][:, b] = np.bincount(codes_a, minlength=sizes[a])
                counts[b][:, a] = np.bincount(codes_b, minlength=sizes[b])
            offsets = np.arange(sum(sizes) + 1, dtype=np.int32) * n_columns
            yield pa.record_batch(
                {
                    "variable": np.arange(n_columns, dtype=np.int32).repeat(sizes),
                    "value": np.concatenate(dictionaries),
                    "counts": pa.ListArray.from_arrays(
                        offsets, np.concatenate(counts).ravel()
                    ),
                }
            )

    partial_counts_df = values.mapInArrow(
        count_by_partner, "variable int, value double, counts array<int>"
    )
    count_columns = [f"n{partner}" for partner in range(n_columns)]
    sum_exprs = (
        f"sum(counts[{partner}]) AS {name}"
        for partner, name in enumerate(count_columns)
    )
    counts_df = aggregate(partial_counts_df, ["variable", "value"], *sum_exprs)
    # Ranks that are never looked up are stored as 0, which compresses well.
    rank_exprs = (f"IF({name} = 0, 0D, {centred_rank(name)})" for name in count_columns)
    return with_running_sums(
        counts_df, ["variable"], ["value"], count_columns
    ).selectExpr(
        "variable",
        "value",
        f"array({', '.join(count_columns)}) AS counts",
        f"array({', '.join(rank_exprs)}) AS ranks",
    )


def _find_oversized_columns(ranks: DataFrame, n_columns: int) -> list[int]:
    """Return the indices of columns that exceed the broadcast limit when added smallest first."""
    cardinalities = collect_small(
        aggregate(ranks, ["variable"], "count(*) AS n").orderBy("n", "variable")
    )
    max_rows = max_broadcast_bytes(ranks.sparkSession) // (8 * (n_columns + 1))
    running_totals = accumulate(row.n for row in cardinalities)
    return [
        row.variable
        for row, total in zip(cardinalities, running_totals)
        if total > max_rows
    ]


def _with_ranks_of(
    large: Sequence[int], rows: DataFrame, columns: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Return ``columns`` followed by a rank array for each column index in ``large``.

    The last large column's ranks are joined directly. The others are unpivoted, joined and
    regrouped by row key, so rows are shuffled at most twice however many columns are large.
    """
    *other_indices, last_idx = large
    if other_indices:
        stacked = ", ".join(
            f"{col_idx}, {quoted(columns[col_idx])}" for col_idx in other_indices
        )
        stacked = rows.selectExpr(
            *ROW_KEY, f"stack({len(other_indices)}, {stacked}) AS (variable, value)"
        )
        other_ranks_df = ranks.filter(is_in("variable", other_indices)).drop("counts")
        ranked_df = salted_join(
            stacked.dropna(), other_ranks_df, ["variable", "value"], spread_by=ROW_KEY
        )
        rank_map_expr = (
            "map_from_entries(collect_list(struct(variable, ranks))) AS _others"
        )
        rows = rows.join(
            aggregate(ranked_df, ROW_KEY, rank_map_expr), list(ROW_KEY), "left"
        )
    last_ranks_df = ranks.filter(f"variable = {last_idx}").selectExpr(
        "value AS _value", "ranks AS _last", "array_max(counts) AS _count"
    )
    rows = rows.selectExpr("*", f"{quoted(columns[last_idx])} AS _value")
    joined_df = salted_join(
        rows, last_ranks_df, ["_value"], ROW_KEY, "left", counted_in="_count"
    )
    return joined_df.selectExpr(
        *map(quoted, columns), *(f"_others[{i}]" for i in other_indices), "_last"
    )


def _sum_rank_products(
    rows: DataFrame,
    ranks: DataFrame,
    large: Sequence[int],
    read_chunks: Callable,
    index_pairs: Sequence[IndexPair],
) -> DataFrame:
    """Sum rank products within each partition, emitting one partial ``product`` per column pair."""
    n_columns = len(rows.columns) - len(large)
    small_ranks_df = ranks.filter(f"NOT {is_in('variable', large)}")
    rank_table = (
        keep(small_ranks_df, "variable", "value", "ranks").toArrow().sort_by("value")
    )
    col_indices = rank_table["variable"].to_numpy()
    sorted_values = rank_table["value"].to_numpy()

    def to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
        return list_array.combine_chunks().flatten().to_numpy().reshape(-1, n_columns)

    matrix = to_matrix(rank_table["ranks"])
    broadcast_ranks = rows.sparkSession.sparkContext.broadcast(
        [
            (
                sorted_values[col_indices == i],
                np.ascontiguousarray(matrix[col_indices == i].T),
            )
            for i in range(n_columns)
        ]
    )

    def look_up_ranks(chunk: pa.Table, col_idx: int, values: np.ndarray) -> np.ndarray:
        if col_idx in large:
            first_rows = pc.index_in(values, chunk.column(col_idx).combine_chunks())
            return to_matrix(
                chunk.column(n_columns + large.index(col_idx)).take(first_rows)
            ).T
        lookup_values, ranks_by_partner = broadcast_ranks.value[col_idx]
        return ranks_by_partner[:, np.searchsorted(lookup_values, values)]

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(index_pairs))
        for chunk, dictionaries, pair_codes in read_chunks(batches):
            chunk_ranks = [
                look_up_ranks(chunk, col_idx, values)
                for col_idx, values in enumerate(dictionaries)
            ]
            sums += [
                (chunk_ranks[a][b][codes_a] * chunk_ranks[b][a][codes_b]).sum()
                for a, b, codes_a, codes_b in pair_codes
            ]
        low, high = np.array(index_pairs, np.int32).T
        yield pa.record_batch({"low": low, "high": high, "product": sums})

    return rows.mapInArrow(sum_products, "low int, high int, product double")
