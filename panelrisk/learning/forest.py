"""A scalable random forest whose executors write nodes directly to a node table.

Large nodes are split using histograms aggregated across all partitions. Once a node's rows fit in
one task, they are shuffled to that task, which grows the entire subtree. In contrast, MLlib
shuffles a histogram per node and partition at every level and keeps all nodes on the driver.
Distributed and local splitting produce the same tree, so the subtree size does not affect results.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.sql import literal_array
from panelrisk.learning.binning import BinnedDataset, Block, add_up, row_draws
from panelrisk.learning.ensembles import (
    NODE_BITS,
    ROOT,
    FittedTrees,
    SplitRule,
    TreeEnsemble,
)
from panelrisk.operators.frames import aggregate, collect_small
from panelrisk.session import max_group_rows, scratch_folder
from panelrisk.sources.trees import build_tree_fields

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate rows emitted per map task for each batch of trees. Batching bounds the shuffle size.
_WAVE_ROWS = 5_000_000
# Target number of rows per task, summed over its subtrees.
_TASK_ROWS = 1_000_000
# Binned rows are compact, so a subtree's row limit is this multiple of ``max_group_rows``.
_SUBTREE_GROUPS = 3

_NUMBER = 2**NODE_BITS - 1
_GROWN = """node_id bigint, feature bigint, last_bin bigint, gain double, share double,
    cover bigint, went_left bigint"""

# One array per column of the ``_GROWN`` schema. Nodes with zero ``gain`` are leaves.
_Nodes = dict[str, np.ndarray]


class _Frontier(NamedTuple):
    """Pending ``nodes`` and the ``splits`` chosen so far, as (feature, last left bin) pairs."""

    rule: SplitRule
    n_bins: int
    max_depth: int
    splits: Mapping[int, tuple[int, int]]
    nodes: Sequence[int]


class RandomForest(TreeEnsemble):
    """Random forest using Gini impurity, Poisson bootstrap and sqrt feature sampling per node."""

    def grow(self, spark: SparkSession, rows: BinnedDataset) -> FittedTrees:
        # Gini impurity is twice the variance of a 0/1 label.
        n_sampled = math.ceil(math.sqrt(len(rows.features)))
        rule = self._split_rule(rows, n_sampled, self.getMinInfoGain() / 2)
        tree_config = (
            rule,
            max(edges.size for edges in rows.edges) + 1,
            self.getMaxDepth(),
        )
        folder = scratch_folder(spark, "forest")
        trees = range(self.getOrDefault(self.numTrees))
        blocks = rows.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        batch_size = math.ceil(_WAVE_ROWS * blocks.getNumPartitions() / rows.n_rows)
        try:
            for batch in batched(trees, batch_size):
                roots = _Frontier(
                    *tree_config, {}, [(tree << NODE_BITS) + ROOT for tree in batch]
                )
                _grow_tree_batch(spark, blocks, roots, folder)
        finally:
            blocks.unpersist()

        raw_nodes_df = spark.read.schema(_GROWN).parquet(folder)
        nodes_df = raw_nodes_df.selectExpr(
            "*", f"node_id - (node_id & {_NUMBER}) + {ROOT} AS root_id"
        )
        tree_gains_df = aggregate(
            nodes_df.filter("gain > 0"), ["root_id", "feature"], "sum(gain) AS gain"
        )
        importances_df = tree_gains_df.selectExpr(
            "feature", "gain / sum(gain) OVER (PARTITION BY root_id) part"
        )
        gains = np.zeros(rule.n_features)
        for feature, total in collect_small(
            aggregate(importances_df, ["feature"], "sum(part)")
        ):
            gains[feature] = total
        return FittedTrees(
            self,
            build_tree_fields(_forest_to_nodes(nodes_df, rows), rows.features),
            gains,
        )


def _grow_tree_batch(
    spark: SparkSession, blocks: RDD, frontier: _Frontier, folder: str
) -> None:
    """Grow complete trees from the frontier's roots and append their nodes to ``folder``."""
    max_subtree_rows = _SUBTREE_GROUPS * max_group_rows(spark)
    subtree_sizes = {}
    top_levels = []
    while frontier.nodes:
        counts = add_up(blocks, partial(_compute_histograms, frontier))
        ids = np.array(frontier.nodes)
        splits = dict(frontier.splits)
        large_nodes = []
        top_levels.append(
            level := _choose_splits(
                frontier, ids, frontier.rule.drawn_features(ids), counts
            )
        )
        split_cols = ("node_id", "feature", "last_bin", "cover", "went_left")
        internal_nodes = (
            level[name][level["gain"] > 0].tolist() for name in split_cols
        )
        for node, *split, cover, n_left in zip(*internal_nodes):
            splits[node] = tuple(split)
            for child, size in enumerate(
                (n_left, cover - n_left), start=_left_child(node)
            ):
                if size > max_subtree_rows:
                    large_nodes.append(child)
                else:
                    subtree_sizes[child] = size
        frontier = frontier._replace(splits=splits, nodes=large_nodes)

    total_rows = sum(subtree_sizes.values())
    sc = spark.sparkContext
    n_partitions = max(
        min(total_rows // 50_000, sc.defaultParallelism), total_rows // _TASK_ROWS + 1
    )
    partition_by_node = {
        node: i % n_partitions
        for i, node in enumerate(sorted(subtree_sizes, key=subtree_sizes.get))
    }
    frontier = frontier._replace(nodes=sorted(subtree_sizes))
    shuffled_rdd = blocks.flatMap(
        partial(_partition_rows_by_node, frontier)
    ).partitionBy(n_partitions, partition_by_node.get)
    subtrees_rdd = shuffled_rdd.mapPartitions(partial(_grow_subtrees, frontier))
    serialized_df = spark.createDataFrame(
        subtrees_rdd, "nodes binary", verifySchema=False
    )
    top_nodes_df = spark.createDataFrame(
        pa.concat_tables(map(pa.table, top_levels))
    ).coalesce(1)
    serialized_df.mapInArrow(_deserialize_nodes, _GROWN).unionByName(
        top_nodes_df
    ).write.parquet(folder, mode="append")
    shuffled_rdd.cleanShuffleDependencies()


def _left_child(node: int | np.ndarray) -> int | np.ndarray:
    return node + (node & _NUMBER)


def _choose_splits(
    frontier: _Frontier, ids: np.ndarray, drawn: np.ndarray, counts: np.ndarray
) -> _Nodes:
    """Split nodes or mark them as leaves, given counts by sampled feature, node, label and bin."""
    rule = frontier.rule
    node_idx = np.arange(ids.size)
    cum_counts = (
        counts.reshape(-1, ids.size, 2, frontier.n_bins)
        .transpose(2, 1, 0, 3)
        .cumsum(axis=3)
    )
    feature_idx, last_bins, gains = rule.best_splits(
        cum_counts, rule.class_weights[1] * cum_counts[1]
    )
    totals = cum_counts[:, :, 0, -1]
    return {
        "node_id": ids,
        "feature": drawn[node_idx, feature_idx],
        "last_bin": last_bins,
        "gain": np.where((ids & _NUMBER) >> frontier.max_depth, 0, gains),
        "share": rule.class_weights[1]
        * totals[1]
        / np.where(totals[1], rule.weigh(totals), 1),
        "cover": totals.sum(axis=0).astype(np.int64),
        "went_left": cum_counts[:, node_idx, feature_idx, last_bins]
        .sum(axis=0)
        .astype(np.int64),
    }


def _members(
    frontier: _Frontier, block: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block's row indices and their bootstrap counts for each frontier node."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    poisson_lookup = np.arange(9, dtype=np.uint8).repeat(
        np.diff([0, *map(round, poisson_cdf * 2**16)])
    )

    @cache
    def get_node_rows(node: int) -> tuple[np.ndarray, np.ndarray]:
        if node & _NUMBER == ROOT:
            draws = row_draws(block["hashes"], frontier.rule.seed, node >> NODE_BITS)
            weights = poisson_lookup.take(draws >> 16)
            rows = np.flatnonzero(weights > 0)
            return rows, weights.take(rows)
        parent = node - (node & _NUMBER) + (node & _NUMBER) // 2
        (feature, last_bin), (rows, weights) = frontier.splits[parent], get_node_rows(
            parent
        )
        goes_right = block["bins"][feature].take(rows) > last_bin
        selected = np.flatnonzero(goes_right if node % 2 else ~goes_right)
        return rows.take(selected), weights.take(selected)

    for prev_node, node in zip([0, *frontier.nodes], frontier.nodes):
        if prev_node >> NODE_BITS != node >> NODE_BITS:
            get_node_rows.cache_clear()
        yield get_node_rows(node)
    get_node_rows.cache_clear()


def _compute_histograms(frontier: _Frontier, blocks: Iterable[Block]) -> np.ndarray:
    sampled_features = frontier.rule.drawn_features(np.array(frontier.nodes))
    hist_size = 2 * frontier.n_bins
    counts = np.zeros((len(sampled_features), frontier.rule.n_drawn, hist_size))
    for block in blocks:
        for node_counts, features, (rows, weights) in zip(
            counts, sampled_features, _members(frontier, block)
        ):
            offsets = block["labels"].take(rows) * np.min_scalar_type(hist_size).type(
                frontier.n_bins
            )
            weights = weights.astype(float)
            for hist, feature in zip(node_counts, features):
                hist += np.bincount(
                    offsets + block["bins"][feature].take(rows), weights, hist_size
                )
    return counts.swapaxes(0, 1)


def _partition_rows_by_node(
    frontier: _Frontier, block: Block
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    row_bins = np.ascontiguousarray(block["bins"].T)
    for node, (rows, weights) in zip(frontier.nodes, _members(frontier, block)):
        if rows.size:
            yield node, (
                row_bins.take(rows, axis=0),
                block["labels"].take(rows),
                weights,
            )


def _grow_subtrees(
    frontier: _Frontier, dealt: Iterable[tuple]
) -> Iterator[tuple[bytes]]:
    chunks_by_node = defaultdict(list)
    for node, chunk in dealt:
        chunks_by_node[node].append(chunk)
    while chunks_by_node:
        node, chunks = chunks_by_node.popitem()
        levels = list(_grow_levels(frontier, node, *map(np.concatenate, zip(*chunks))))
        nodes = pa.table(
            {name: np.hstack([level[name] for level in levels]) for name in levels[0]}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, nodes.schema) as stream:
            stream.write_table(nodes)
        yield (sink.getvalue().to_pybytes(),)


def _deserialize_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized in batch["nodes"].to_pylist():
            yield from pa.ipc.open_stream(serialized)


def _grow_levels(
    frontier: _Frontier,
    node: int,
    row_bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Iterator[_Nodes]:
    """Yield each level of the subtree at ``node``. ``row_bins`` has shape (rows, features)."""
    bins, row_offsets = row_bins.ravel(), np.arange(0, row_bins.size, row_bins.shape[1])
    ids, node_idx, weights = (
        np.array([node]),
        np.zeros(labels.size, np.intp),
        weights.astype(float),
    )
    while ids.size:
        sampled_features = frontier.rule.drawn_features(ids)
        hist_offsets, hist_size = (
            2 * node_idx + labels
        ) * frontier.n_bins, 2 * ids.size * frontier.n_bins
        hist_indices = (
            hist_offsets + bins.take(row_offsets + features.take(node_idx))
            for features in sampled_features.T
        )
        counts = np.stack(
            [np.bincount(indices, weights, hist_size) for indices in hist_indices]
        )
        yield (level := _choose_splits(frontier, ids, sampled_features, counts))

        is_split = level["gain"] > 0
        if not is_split.all():
            active_rows = np.flatnonzero(is_split.take(node_idx))
            row_offsets, node_idx, labels, weights = (
                arr.take(active_rows)
                for arr in (row_offsets, node_idx, labels, weights)
            )
        goes_right = bins.take(row_offsets + level["feature"].take(node_idx)) > level[
            "last_bin"
        ].take(node_idx)
        node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + goes_right
        ids = (_left_child(ids[is_split])[:, None] + (0, 1)).ravel()


def _forest_to_nodes(nodes_df: DataFrame, rows: BinnedDataset) -> DataFrame:
    """Convert the forest's nodes to ``sources.trees.NODE_SCHEMA``."""
    edge_offsets = F.lit(np.cumsum([0, *(edges.size for edges in rows.edges)]))
    edge_idx = F.get(edge_offsets, F.col("feature")) + F.col("last_bin")
    edges = F.expr(literal_array([*np.hstack(rows.edges).tolist(), 0.0]))
    left_id_expr = f"node_id + (node_id & {_NUMBER})"
    return nodes_df.withColumn("edge", F.get(edges, edge_idx)).selectExpr(
        "node_id",
        "root_id",
        "gain = 0 AS is_leaf",
        f"IF(gain = 0, '', {literal_array(rows.features)}[feature]) AS feature_name",
        "IF(gain = 0, 0D, edge) AS split_value",
        # The training data has no nulls, so route missing values to the larger child.
        "gain = 0 OR 2 * went_left >= cover AS missing_left",
        f"IF(gain = 0, node_id, {left_id_expr}) AS left_id",
        f"IF(gain = 0, node_id, {left_id_expr} + 1) AS right_id",
        "IF(gain = 0, share, 0D) AS leaf_value",
        "cover",
    )
