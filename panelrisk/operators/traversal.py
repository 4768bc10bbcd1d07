"""Vectorized tree traversal for ensembles that are too large to compile into a query."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.sql import measurement
from panelrisk.model import StoredModel
from panelrisk.operators.frames import aggregate, stored
from panelrisk.schema import require_columns
from panelrisk.sources.trees import (
    TreeGroup,
    read_node_table,
    build_tree_fields,
    make_tree_group_loader,
)

# Rows that a task buffers before each pass over the trees, since a pass may have to reload them.
_ROWS_AT_ONCE = 250_000
# Nodes whose cover counts a task accumulates in memory. Further counts are emitted immediately.
_COVERS_AT_ONCE = 32_000_000
# For trees up to this many nodes, evaluating every split for every row is faster than traversal.
_SMALL_TREE = 255


def _make_traversal_helpers() -> tuple[Callable, Callable]:
    """Return buffering and traversal helpers as closures, so executors do not need this package."""

    def buffer_batches(
        batches: Iterable[Sequence[pa.Array]],
    ) -> Iterator[list[np.ndarray]]:
        """Yield lists of matrices, one per batch, shaped (features, rows) with NaN for null."""
        buffer = []
        for columns in batches:
            buffer.append(
                np.stack([values.to_numpy(zero_copy_only=False) for values in columns])
            )
            if sum(matrix.shape[1] for matrix in buffer) >= _ROWS_AT_ONCE:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    def flatten_small_tree(
        nodes: TreeGroup, root: int
    ) -> tuple[np.ndarray, list[tuple]] | None:
        """Return a tree's nodes and splits in breadth-first order, or None if it is too large."""
        node_indices, splits = [root], []
        for position, node in enumerate(node_indices):
            if len(node_indices) > _SMALL_TREE:
                return None
            if nodes["left"][node] != nodes["right"][node]:
                condition = (
                    nodes[field][node]
                    for field in ("feature", "split_value", "missing_left")
                )
                splits.append((position, len(node_indices), *condition))
                node_indices += nodes["left"][node], nodes["right"][node]
        return np.array(node_indices), splits

    def evaluate_small_tree(
        matrix: np.ndarray, node_indices: np.ndarray, splits: Sequence[tuple]
    ) -> np.ndarray:
        """Return each row's leaf index in a small tree. Both comparisons are false for NaN."""
        subtree_leaves = list(np.arange(node_indices.size, dtype=np.uint8))
        for position, first_child, feature, split_value, missing_left in reversed(
            splits
        ):
            left, right = subtree_leaves[first_child : first_child + 2]
            del subtree_leaves[first_child:]
            is_non_default = (
                matrix[feature] > split_value
                if missing_left
                else matrix[feature] <= split_value
            )
            subtree_leaves[position] = (
                left if missing_left else right
            ) ^ is_non_default.view(np.uint8) * (left ^ right)
        return node_indices.take(np.broadcast_to(subtree_leaves[0], matrix.shape[1]))

    def find_leaves(
        nodes: TreeGroup, matrices: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the batch index and each row's leaf index, for every batch and tree."""
        children = np.stack([nodes["right"], nodes["left"]], axis=1).ravel()
        is_internal = nodes["left"] != nodes["right"]
        feature_offsets = {
            n: nodes["feature"].astype(np.intp) * n
            for n in {m.shape[1] for m in matrices}
        }
        small_trees = {root: flatten_small_tree(nodes, root) for root in nodes["roots"]}
        for batch_idx, matrix in enumerate(matrices):
            n_rows = matrix.shape[1]
            has_missing = np.isnan(matrix).any()
            for root in nodes["roots"]:
                if small_trees[root]:
                    yield batch_idx, evaluate_small_tree(matrix, *small_trees[root])
                    continue
                rows = np.arange(n_rows)
                current_nodes = np.full(n_rows, root)
                leaf_indices = np.empty(n_rows, np.intp)
                while rows.size:
                    values = matrix.take(
                        feature_offsets[n_rows].take(current_nodes) + rows
                    )
                    goes_left = values <= nodes["split_value"].take(current_nodes)
                    if has_missing:
                        goes_left |= np.isnan(values) & nodes["missing_left"].take(
                            current_nodes
                        )
                    current_nodes = children.take(2 * current_nodes + goes_left)
                    # Leaves point to themselves, so finished rows can be dropped later in bulk.
                    is_active = is_internal.take(current_nodes)
                    if np.count_nonzero(is_active) < 0.7 * rows.size:
                        leaf_indices[rows], active_indices = (
                            current_nodes,
                            np.flatnonzero(is_active),
                        )
                        rows = rows.take(active_indices)
                        current_nodes = current_nodes.take(active_indices)
                yield batch_idx, leaf_indices

    return buffer_batches, find_leaves


def leaf_sum(spark: SparkSession, model: StoredModel, inputs: Sequence[str]) -> Column:
    """Sum each row's leaf values across trees. ``inputs`` names feature columns of type double."""
    load_tree_groups, (buffer_batches, find_leaves) = (
        make_tree_group_loader(spark, model),
        _make_traversal_helpers(),
    )

    @F.arrow_udf("double")
    def sum_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrices in buffer_batches(batch.flatten() for batch in batches):
            totals = [np.zeros(matrix.shape[1]) for matrix in matrices]
            for nodes in load_tree_groups():
                for batch_idx, leaf_indices in find_leaves(nodes, matrices):
                    totals[batch_idx] += nodes["leaf_value"].take(leaf_indices)
            yield from map(pa.array, totals)

    return sum_leaf_values(F.struct(*inputs))


def with_covers(model: StoredModel, df: DataFrame) -> StoredModel:
    """Return the model with a node table whose ``cover`` counts the rows of ``df`` at each node.

    A forest's original counts come from each tree's bootstrap sample, which duplicates some
    training rows and omits others.
    """
    require_columns(df, model.features, f"The input of model {model.name}")
    spark = df.sparkSession
    load_tree_groups, (buffer_batches, find_leaves) = (
        make_tree_group_loader(spark, model),
        _make_traversal_helpers(),
    )

    def compute_covers(nodes: TreeGroup, matrices: Sequence[np.ndarray]) -> np.ndarray:
        cover = np.zeros(nodes["node_id"].size, np.int64)
        for _, leaf_indices in find_leaves(nodes, matrices):
            np.add.at(cover, leaf_indices, 1)
        levels, frontier = [], nodes["roots"]
        while (
            frontier := frontier[nodes["left"][frontier] != nodes["right"][frontier]]
        ).size:
            levels.append(frontier)
            frontier = np.hstack([nodes["left"][frontier], nodes["right"][frontier]])
        for frontier in reversed(levels):
            cover[frontier] = (
                cover[nodes["left"][frontier]] + cover[nodes["right"][frontier]]
            )
        return cover

    def to_record_batch(nodes: TreeGroup, cover: np.ndarray) -> pa.RecordBatch:
        batch = pa.record_batch(
            {"node_id": nodes["node_id"], "n": cover.astype(np.int64)}
        )
        return batch.filter(cover > 0)

    def count_rows_per_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_covers = {}
        for matrices in buffer_batches(batch.columns for batch in batches):
            for group_idx, nodes in enumerate(load_tree_groups()):
                if (
                    group_idx in group_covers
                    or sum(map(len, group_covers.values())) < _COVERS_AT_ONCE
                ):
                    group_covers[group_idx] = group_covers.get(
                        group_idx, 0
                    ) + compute_covers(nodes, matrices).astype(np.uint32)
                else:
                    yield to_record_batch(nodes, compute_covers(nodes, matrices))
        yield from map(to_record_batch, load_tree_groups(), group_covers.values())

    feature_exprs = (
        f"{measurement(name)} AS _x{index}" for index, name in enumerate(model.features)
    )
    partial_counts_df = df.selectExpr(*feature_exprs).mapInArrow(
        count_rows_per_node, "node_id bigint, n bigint"
    )
    counts_df = stored(
        aggregate(partial_counts_df, ["node_id"], "sum(n) AS n"), "covers"
    )
    joined_df = read_node_table(spark, model.node_table).join(
        counts_df, "node_id", "left"
    )
    nodes_df = joined_df.selectExpr("* EXCEPT (cover, n)", "coalesce(n, 0L) AS cover")
    return replace(model, **build_tree_fields(nodes_df, model.features, as_table=True))
