"""Nearest-neighbour search by cosine similarity, with one vantage-point tree per shard.

Vectors are hash-partitioned into shards of bounded size, and identical vectors and duplicate rows
do not cause skew. Once built, the trees are never shuffled. Queries are broadcast in batches based
on their measured size, and only each tree's top ``k`` rows per query are shuffled and merged.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import (
    join_sized_lookup,
    column,
    number_duplicates,
    pack_columns,
    unpack_columns,
)
from panelrisk.llm.vantage_tree import KnnSearch, VantageTree
from panelrisk.operators.frames import collect_small, stored, union_all
from panelrisk.operators.ordering import with_running_sums
from panelrisk.session import max_broadcast_bytes

_TREE = "dimensions int, shard long, leaf_rows long, ids binary, vectors binary, radii binary"
_BLOCK = "dimensions int, block long, query_keys binary, query_ids binary, query_vectors binary"
_FOUND = "key long, query_id long, vec_id long, score double"

# Approximate limit on vector components per shard or block, regardless of dimensionality.
_MOST_VALUES = 1 << 21


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    leaf_rows: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build and materialize an index of all valid vectors, with one row per tree.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or
    non-finite component. Duplicate rows are indexed separately. Other columns are ignored.
    """
    if min(shard_rows, leaf_rows) < 1:
        raise ValueError("shard_rows and leaf_rows must be positive")

    def build_tree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(rows["id"].to_numpy(), _to_matrix(rows), leaf_rows)
        header = {"dimensions": key[0], "shard": key[1], "leaf_rows": leaf_rows}
        return _to_single_row_table(
            header, ids=tree.ids, vectors=tree.vectors, radii=tree.radii
        )

    partitioned = _assign_partitions(
        _filter_valid_vectors(vectors, id_column, vector_column), shard_rows
    )
    return stored(
        partitioned.groupBy("dimensions", "part").applyInArrow(build_tree, _TREE),
        "trees",
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.5,
    block_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    A ``relaxation`` of 1 gives an exact search. Larger values prune more, and the ``k``-th result
    is then at most ``relaxation`` times as far away as the true ``k``-th neighbour. Scores are
    always exact, ranks start at 1, and ties are broken by the smaller id.

    Candidates are the indexed vectors with the query's dimensionality, excluding those with the
    query's id. If there are fewer than ``k``, all are returned. Queries that :func:`build_index`
    would drop produce no rows. Identical queries are deduplicated, and different vectors with the
    same id are ranked separately.
    """
    if k < 1 or relaxation < 1 or block_rows < 1:
        raise ValueError("k, relaxation and block_rows must be at least 1")

    def serialize_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _to_single_row_table(
            {"dimensions": key[0], "block": key[1]},
            query_keys=rows["key"].to_numpy(),
            query_ids=rows["id"].to_numpy(),
            query_vectors=_to_matrix(rows),
        )

    def search_batch(query_batch: DataFrame) -> DataFrame:
        broadcast_blocks = index.sparkSession.sparkContext.broadcast(
            query_batch.toArrow().to_pylist()
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                (tree,) = row.to_pylist()
                for block in broadcast_blocks.value:
                    if block["dimensions"] == tree["dimensions"]:
                        yield _search_tree(tree | block, k, relaxation)

        rank_window = Window.partitionBy("query_id", "key").orderBy(
            F.desc("score"), "vec_id"
        )
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = index.mapInArrow(search_partition, _FOUND).select(
            "query_id", rank, "vec_id", "score"
        )
        top_k = stored(ranked.filter(F.col("rank") <= k), "neighbours")
        broadcast_blocks.destroy()
        return top_k

    partitioned = _assign_partitions(
        _filter_valid_vectors(queries, id_column, vector_column).distinct(), block_rows
    )
    blocks = stored(
        partitioned.groupBy("dimensions", "part").applyInArrow(serialize_block, _BLOCK),
        "query-blocks",
    )
    return union_all(map(search_batch, _iter_broadcast_batches(blocks)))


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs that were retrieved."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(*join_keys, F.lit(1.0).alias("hit")).distinct()
    hit_rate = (
        ground_truth.join(hits, join_keys, "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    projected = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = (
        "forall(vector, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    )
    return projected.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _assign_partitions(rows: DataFrame, partition_rows: int) -> DataFrame:
    """Add ``dimensions``, a row hash ``key`` and a partition id (``part``) per dimensionality."""
    rows = rows.withColumns(
        {"dimensions": F.size("vector"), "key": F.xxhash64("id", "vector")}
    )
    key_counts = stored(rows.groupBy("dimensions", "key").count(), "vector-keys")
    target_rows = F.least(
        F.lit(partition_rows), F.ceil(_MOST_VALUES / F.col("dimensions"))
    )
    partition_counts = key_counts.groupBy("dimensions").agg(
        F.ceil(F.sum("count") / target_rows).alias("parts")
    )
    numbered = number_duplicates(
        pack_columns(rows, key=F.col("key")),
        key_counts.filter("count > 1").select("key"),
    )
    joined = join_sized_lookup(
        unpack_columns(numbered, "copy"),
        partition_counts,
        ["dimensions"],
        ["key", "copy"],
    )
    return joined.withColumn("part", F.pmod(F.xxhash64("key", "copy"), "parts"))


def _iter_broadcast_batches(blocks: DataFrame) -> Iterator[DataFrame]:
    """Yield one or more batches, each at most one block over the session's broadcast limit."""
    block_keys = ["dimensions", "block"]
    max_bytes = max(max_broadcast_bytes(blocks.sparkSession), 1)
    size_expr = (
        "bigint(length(query_keys)) + length(query_ids) + length(query_vectors) AS size"
    )
    cumulative_sizes = with_running_sums(
        blocks.selectExpr(*block_keys, size_expr), [], block_keys, ["size"]
    )
    assignments = cumulative_sizes.selectExpr(
        *block_keys, f"(size_through - size) div {max_bytes} AS batch"
    )
    for (batch_id,) in sorted(
        collect_small(assignments.select("batch").distinct())
    ) or [(0,)]:
        yield blocks.join(
            assignments.filter(f"batch = {batch_id}"), block_keys, "left_semi"
        )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the vectors to a matrix, preserving float32 and casting other types to float64."""
    values = rows["vector"].combine_chunks().flatten()
    values = (
        values if values.type == pa.float32() else values.cast(pa.float64(), safe=False)
    )
    return values.to_numpy().reshape(len(rows), -1)


def _to_single_row_table(header: dict, **arrays: np.ndarray) -> pa.Table:
    cells = header | {name: values.tobytes() for name, values in arrays.items()}
    return pa.table({name: [cell] for name, cell in cells.items()})


def _deserialize_vectors(
    ids: bytes, vectors: bytes, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    id_array = np.frombuffer(ids, np.int64)
    item_size = len(vectors) // (len(id_array) * dimensions)
    return id_array, np.frombuffer(vectors, f"<f{item_size}").reshape(-1, dimensions)


def _search_tree(tree_and_block: dict, k: int, relaxation: float) -> pa.RecordBatch:
    tree_arrays = _deserialize_vectors(
        tree_and_block["ids"], tree_and_block["vectors"], tree_and_block["dimensions"]
    )
    tree = VantageTree(
        *tree_arrays,
        np.frombuffer(tree_and_block["radii"]),
        tree_and_block["leaf_rows"],
    )
    query_ids, query_vectors = _deserialize_vectors(
        tree_and_block["query_ids"],
        tree_and_block["query_vectors"],
        tree_and_block["dimensions"],
    )
    top_k = KnnSearch(tree, query_ids, query_vectors, k, relaxation)
    query_indices, neighbour_indices = np.nonzero(top_k.scores > -np.inf)
    return pa.record_batch(
        {
            "key": np.frombuffer(tree_and_block["query_keys"], np.int64)[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": top_k.ids[query_indices, neighbour_indices],
            "score": top_k.scores[query_indices, neighbour_indices],
        }
    )
