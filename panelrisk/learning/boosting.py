"""Histogram-based gradient-boosted trees with logistic loss, grown level by level on Spark.

The model matches MLlib's ``GBTClassifier``: the first regression tree fits the labels -1 and 1, and
later trees fit the negative gradient, each scaled by the step size. It does far less work per row:
only the smaller child of a split is aggregated, with its sibling derived by histogram subtraction,
and several features are aggregated at once in a joint histogram.
"""

import math
import sys
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from panelrisk.learning.binning import BinnedDataset, Block, add_up, row_draws
from panelrisk.learning.ensembles import (
    NODE_BITS,
    ROOT,
    FittedTrees,
    SplitRule,
    TreeEnsemble,
    float_param,
)
from panelrisk.model import Node

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Targets are quantized to integer multiples of this unit, so their sums are exact in any order.
_UNIT = 2.0**-30
# Target magnitudes are at most 4, so a double can sum this many of them exactly.
_EXACT_ROWS = 2**21
# The JVM already holds Python blocks as bytes. Other storage levels deserialize a copy per pass.
_AS_THEY_ARE = StorageLevel.MEMORY_AND_DISK_DESER
# Intervals, in boosting rounds, for updating and checkpointing the cached margins.
_CACHE_ROUNDS = 5
_CHECKPOINT_ROUNDS = 25
# Features share a joint histogram as long as it has at most this many cells.
_JOINT_CELLS = 2**14


class _Tree(NamedTuple):
    """Splits as (feature, last left bin) and leaf margin contributions, both keyed by node ID."""

    splits: dict[int, tuple[int, int]]
    leaves: dict[int, float]


class _BitField(NamedTuple):
    """The position of a feature's bin index in a bit-packed row, and its number of bins."""

    word: int
    shift: int
    size: int

    def of(self, words: np.ndarray) -> np.ndarray:
        """Extract the feature's bin index from each row."""
        return (words[self.word] >> self.shift) & self.mask

    def exceeds(self, words: np.ndarray, split_bin: int) -> np.ndarray:
        """Return 1 for each row whose bin index is greater than ``split_bin``, otherwise 0."""
        return (
            (words[self.word] & (self.mask << self.shift)) > split_bin << self.shift
        ).view(np.uint8)

    @property
    def mask(self) -> int:
        """The unshifted bit mask for a bin index."""
        return 2 ** (self.size - 1).bit_length() - 1


class _RoundState(NamedTuple):
    """Per-round state sent to tasks. Cached margins do not yet include the ``pending`` trees."""

    number: int
    seed: int
    row_fraction: float
    fields: Sequence[_BitField]
    pending: Sequence[_Tree]


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted trees with per-round row subsampling and per-node feature subsampling."""

    stepSize = float_param("stepSize", "factor on each tree after the first")
    subsamplingRate = float_param(
        "subsamplingRate", "share of the rows that a round draws"
    )
    featureFraction = float_param(
        "featureFraction", "share of the features that a node draws"
    )

    def grow(self, spark: SparkSession, rows: BinnedDataset) -> FittedTrees:
        get_param = self.getOrDefault
        fields = _fields([edges.size + 1 for edges in rows.edges])
        n_sampled_features = math.ceil(get_param(self.featureFraction) * len(fields))
        rule = self._split_rule(rows, n_sampled_features, self.getMinInfoGain())
        nodes = []
        roots = []
        pending = ()
        gains = np.zeros(len(fields))
        cached_rdds = [
            rows.blocks.map(partial(_pack_block, fields)).persist(_AS_THEY_ARE)
        ]
        try:
            for round_index in range(get_param(self.numTrees)):
                if len(pending) == _CACHE_ROUNDS:
                    updated_rdd, pending = (
                        cached_rdds[-1].map(partial(_update_margins, fields, pending)),
                        (),
                    )
                    cached_rdds.append(updated_rdd.persist(_AS_THEY_ARE))
                    if round_index % _CHECKPOINT_ROUNDS == 0:
                        updated_rdd.checkpoint()
                state = _RoundState(
                    round_index,
                    self.getSeed(),
                    get_param(self.subsamplingRate),
                    fields,
                    pending,
                )
                tree, node_counts, tree_gains = self._grow_tree(
                    cached_rdds[-1], state, rule
                )
                pending, gains = (*pending, tree), gains + tree_gains
                roots.append(len(nodes))
                nodes += _tree_to_nodes(tree, node_counts, rows.edges, first=len(nodes))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
        return FittedTrees(self, {"nodes": nodes, "roots": roots}, gains)

    def _grow_tree(
        self, blocks: RDD, this: _RoundState, rule: SplitRule
    ) -> tuple[_Tree, dict[int, int], np.ndarray]:
        """Grow one tree and return it with the sampled row count per node and gain per feature."""
        step_size = self.getOrDefault(self.stepSize) if this.number else 1.0
        tree = _Tree({}, {})
        node_counts = {}
        gains = np.zeros(rule.n_features)

        def build_cumulative_histograms(nodes: Sequence[int]) -> dict[int, np.ndarray]:
            totals = add_up(
                blocks, partial(_compute_histograms, this, tree.splits, nodes)
            )
            return dict(
                zip(
                    nodes,
                    totals.reshape(len(nodes), 2, 2, rule.n_features, -1).cumsum(4),
                )
            )

        def add_leaf(node: int, rows: np.ndarray, target_sums: np.ndarray) -> None:
            node_counts[node] = int(rows.sum())
            tree.leaves[node] = float(
                step_size * _UNIT * rule.weigh(target_sums) / (rule.weigh(rows) or 1)
            )

        level_hists = build_cumulative_histograms([ROOT])
        add_leaf(ROOT, *level_hists[ROOT][..., 0, -1])
        for remaining_levels in reversed(range(self.getMaxDepth())):
            feature_subsets = rule.drawn_features(
                (this.number << NODE_BITS) + np.array(list(level_hists))
            )
            row_counts, target_sums = np.stack(
                [
                    hist[:, :, subset]
                    for hist, subset in zip(level_hists.values(), feature_subsets)
                ],
                axis=2,
            )
            best_splits = rule.best_splits(row_counts, _UNIT * rule.weigh(target_sums))
            smaller_children = []
            for (node, cum_hist), features, subset_index, split_bin, gain in zip(
                level_hists.items(), feature_subsets, *best_splits
            ):
                if gain:
                    feature = int(features[subset_index])
                    children = (2 * node, 2 * node + 1)
                    left_totals = cum_hist[..., feature, split_bin]
                    parent_totals = cum_hist[..., feature, -1]
                    tree.splits[node] = feature, int(split_bin)
                    gains[feature] += gain
                    del tree.leaves[node]
                    for child, totals in zip(
                        children, (left_totals, parent_totals - left_totals)
                    ):
                        add_leaf(child, *totals)
                    smaller_children.append(min(children, key=node_counts.get))
            if not (smaller_children and remaining_levels):
                break
            child_hists = build_cumulative_histograms(smaller_children)
            level_hists = child_hists | {
                node ^ 1: level_hists[node // 2] - hist
                for node, hist in child_hists.items()
            }
        return tree, node_counts, gains


def _fields(bins_per_feature: Sequence[int]) -> list[_BitField]:
    """Lay out features in 16-bit words, since transferring rows to tasks dominates each pass."""
    fields = []
    used_bits = [0] * len(bins_per_feature)
    for n_bins in bins_per_feature:
        n_bits = (n_bins - 1).bit_length()
        word = next(
            word
            for word, used in enumerate(used_bits)
            if not used or used + n_bits <= 16
        )
        fields.append(_BitField(word, used_bits[word], n_bins))
        used_bits[word] += n_bits
    return fields


def _pack_block(fields: Sequence[_BitField], block: Block) -> Block:
    dtype = np.promote_types(block["bins"].dtype, np.uint16)
    words = np.zeros(
        (max(field.word for field in fields) + 1, block["labels"].size), dtype
    )
    for field, bins in zip(fields, block["bins"]):
        words[field.word] |= bins.astype(dtype) << field.shift
    passthrough = {name: block[name] for name in ("labels", "hashes")}
    return passthrough | {"words": words, "margins": np.zeros(words.shape[1])}


def _assign_rows_to_nodes(
    words: np.ndarray,
    fields: Sequence[_BitField],
    splits: Mapping[int, tuple],
    nodes: Iterable[int],
) -> np.ndarray:
    """Return the 1-based position in ``nodes`` of the node each row reaches, or 0 if none."""
    dtype = np.min_scalar_type(len(splits) + 1).type
    assignments = {
        node: dtype(position) for position, node in enumerate(nodes, start=1)
    }
    for node, (feature, split_bin) in sorted(splits.items(), reverse=True):
        if 2 * node in assignments or 2 * node + 1 in assignments:
            left, right = (
                assignments.pop(child, dtype(0)) for child in (2 * node, 2 * node + 1)
            )
            # A branchless select is many times faster than ``np.where``.
            assignments[node] = left ^ fields[feature].exceeds(words, split_bin) * (
                left ^ right
            )
    return np.broadcast_to(assignments[ROOT], words.shape[1])


def _update_margins(
    fields: Sequence[_BitField], trees: Sequence[_Tree], block: Block
) -> Block:
    margins = block["margins"].copy()
    for splits, leaves in trees:
        margins += np.take(
            [0, *leaves.values()],
            _assign_rows_to_nodes(block["words"], fields, splits, leaves),
        )
    return block | {"margins": margins}


def _compute_histograms(
    this: _RoundState,
    splits: Mapping[int, tuple],
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> np.ndarray:
    """Return sampled row counts and target sums, shaped (node, statistic, label, feature, bin)."""
    bins_per_feature = [field.size for field in this.fields]
    n_slots = 2 * len(nodes)
    groups = []
    for feature in sorted(
        range(len(bins_per_feature)), key=bins_per_feature.__getitem__, reverse=True
    ):
        capacity = _JOINT_CELLS / (n_slots * bins_per_feature[feature])
        if not (
            group := next((g for g in groups if math.prod(g.values()) <= capacity), {})
        ):
            groups.append(group)
        group[feature] = bins_per_feature[feature]
    # The real part holds row counts and the imaginary part target sums, so one add updates both.
    joint_hists = [
        np.zeros(n_slots * math.prod(group.values()), complex) for group in groups
    ]
    dtype = np.promote_types(
        np.min_scalar_type(max(hist.size for hist in joint_hists)), np.uint16
    )

    def flush_histograms() -> np.ndarray:
        marginals = np.zeros(
            (len(nodes), 2, len(bins_per_feature), max(bins_per_feature)), complex
        )
        for group, joint_hist in zip(groups, joint_hists):
            remaining = joint_hist
            for feature, n_bins in group.items():
                remaining = remaining.reshape(len(nodes), 2, n_bins, -1)
                marginals[..., feature, :n_bins], remaining = remaining.sum(
                    axis=3
                ), remaining.sum(axis=2)
            joint_hist.fill(0)
        return np.stack([marginals.real, marginals.imag], axis=1).astype(np.int64)

    histograms, n_buffered = 0, 0
    for block in blocks:
        node_positions = _assign_rows_to_nodes(
            block["words"], this.fields, splits, nodes
        )
        is_sampled = row_draws(block["hashes"], this.seed, this.number) < int(
            this.row_fraction * 2**32
        )
        row_indices = np.flatnonzero(is_sampled & (node_positions > 0))
        if (n_buffered := n_buffered + row_indices.size) > _EXACT_ROWS:
            histograms = histograms + flush_histograms()
            n_buffered = row_indices.size
        rows = {
            name: values.take(row_indices, axis=-1, mode="clip")
            for name, values in block.items()
        }
        targets = 2.0 * rows["labels"] - 1
        if this.number:
            margins = _update_margins(this.fields, this.pending, rows)["margins"]
            targets = 2 * (targets - np.tanh(margins))
        increments = np.ones(row_indices.size, complex)
        increments.imag = np.rint(targets / _UNIT)
        slot_indices = (
            2 * (node_positions.take(row_indices).astype(dtype) - 1) + rows["labels"]
        )
        for group, joint_hist in zip(groups, joint_hists):
            cell_indices = slot_indices
            for feature, n_bins in group.items():
                cell_indices = cell_indices * n_bins + this.fields[feature].of(
                    rows["words"]
                )
            np.add.at(joint_hist, cell_indices.astype(np.intp), increments)
    return histograms + flush_histograms()


def _tree_to_nodes(
    tree: _Tree, node_counts: Mapping[int, int], edges: Sequence[np.ndarray], first: int
) -> list[Node]:
    """Convert a tree to stored model nodes, doubling leaf values to express margins as log-odds."""
    node_indices = {
        node: index for index, node in enumerate(sorted(node_counts), start=first)
    }

    def build_node(node: int) -> Node:
        if node in tree.leaves:
            return Node(
                0,
                0.0,
                True,
                node_indices[node],
                node_indices[node],
                2 * tree.leaves[node],
                node_counts[node],
            )
        # Training data has no nulls, so route nulls to the child with the most rows.
        feature, split_bin = tree.splits[node]
        split = (
            feature,
            float(edges[feature][split_bin]),
            2 * node_counts[2 * node] >= node_counts[node],
        )
        return Node(
            *split,
            node_indices[2 * node],
            node_indices[2 * node + 1],
            0.0,
            node_counts[node],
        )

    return [build_node(node) for node in node_indices]
