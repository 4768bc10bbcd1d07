"""Exact verification of candidate sets without enumerating the pairs in each bucket.

``members`` maps each ``node`` to a ``bucket``, with its ``size`` and whether it ``probes`` that
bucket. Two nodes are a candidate pair if they share a bucket that at least one of them probes.
``sets`` holds each node's ``tokens``.

Nodes are packed into *blocks* of bounded size, co-locating those that share buckets. A *tile* is a
pair of blocks, and a node is assigned to it only if it has a candidate in the other block. Two
near-duplicates are therefore shuffled once, however many buckets they share, and a task holds at
most two blocks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.components import connected_components
from panelrisk.llm.segments import JaccardConfig
from panelrisk.llm.set_tiles import count_intersections, find_component_roots
from panelrisk.llm.tables import join_sized_lookup
from panelrisk.operators.frames import aggregate, stored
from panelrisk.operators.ordering import with_running_sums

# Token budget per block. Each set adds a fixed overhead, which also caps the sets per block.
BLOCK_TOKENS = 1 << 18
_WEIGHT = "size + 256"

_PAIRS = "node long, other long, n_shared long, n_either long"


def find_linked_pairs(
    members: DataFrame, sets: DataFrame, resemblance: JaccardConfig, block_tokens: int
) -> DataFrame:
    """Return each matching pair once: ``node``, ``other``, ``n_shared`` and ``n_either``."""
    members = _prune_unmatchable_sets(members, sets, resemblance, block_tokens)
    block_members = _assign_blocks(members, block_tokens, "max(reach)")
    return _verify(
        _find_candidate_blocks(block_members, "true"),
        sets,
        resemblance,
        lambda pairs: pairs,
        _PAIRS,
    )


def find_linked_components(
    members: DataFrame, sets: DataFrame, resemblance: JaccardConfig, block_tokens: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node ID.

    The first pass compares each block with itself and with the first block of each of its buckets.
    This is linear work and merges the copies of one original. Buckets spanning more than two blocks
    are then compared exhaustively, skipping pairs within the bucket's largest component because
    they are already connected.
    """
    members = _prune_unmatchable_sets(members, sets, resemblance, block_tokens)
    block_members = _assign_blocks(members, block_tokens, "max(reach)")
    agg_exprs = "min(block) AS first_block", "count(DISTINCT block) AS n_blocks"
    block_members = stored(_with_bucket_stats(block_members, *agg_exprs), "placed")
    diagonal_tiles = block_members.selectExpr("node", "block", "block AS other_block")
    roots = _compute_components(
        _find_candidate_blocks(block_members, "block = first_block").union(
            diagonal_tiles
        ),
        sets,
        resemblance,
    )

    large_buckets = block_members.filter("n_blocks > 2").select(*members.columns)
    if large_buckets.isEmpty():
        return roots
    large_buckets = large_buckets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unmerged_buckets = stored(
        _with_main_component(stored(large_buckets, "wide-buckets")), "divided-buckets"
    )
    if unmerged_buckets.isEmpty():
        return roots
    assignments = _find_candidate_blocks(
        _assign_blocks(unmerged_buckets, block_tokens, "max(root)"), "root != main"
    )
    return _compute_components(
        assignments, sets, resemblance, [roots.selectExpr("node", "root AS parent")]
    )


def _with_bucket_stats(members: DataFrame, *agg_exprs: str) -> DataFrame:
    bucket_stats = aggregate(members, ["bucket"], "count(*) AS n", *agg_exprs)
    return join_sized_lookup(
        members, bucket_stats, ["bucket"], ["node"], counted_in="n"
    ).drop("n")


def _with_main_component(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets and add the largest component's root as ``main``."""
    component_sizes = aggregate(members, ["bucket", "root"], "count(*) AS n")
    largest = aggregate(
        component_sizes,
        ["bucket"],
        "max(struct(n, root)).root AS main",
        "count(*) AS n",
    )
    return join_sized_lookup(
        members, largest.filter("n > 1").drop("n"), ["bucket"], ["node"]
    )


def _prune_unmatchable_sets(
    members: DataFrame, sets: DataFrame, resemblance: JaccardConfig, block_tokens: int
) -> DataFrame:
    """In buckets larger than one block, drop the sets that cannot match any other member.

    A set's overlap is bounded by how many of its tokens also occur in another set of an oversized
    bucket. This gives an upper bound on the size of a match, which is added as ``reach``. Texts
    that only share a passage are filtered out here.
    """
    flagged = _with_bucket_stats(
        members, f"sum({_WEIGHT}) > {block_tokens} AS is_crowded"
    )
    oversized = stored(flagged.filter("is_crowded").drop("is_crowded"), "crowded")
    if oversized.isEmpty():
        return members.selectExpr("*", "0L AS reach")
    member_sets = join_sized_lookup(
        sets, oversized.select("node").distinct(), ["node"], ["node"]
    )
    tokens = member_sets.selectExpr("node", "explode(tokens) AS token")
    token_counts = aggregate(tokens, ["token"], "min(node) AS node", "count(*) AS n")
    singleton_counts = aggregate(
        token_counts.filter("n = 1"), ["node"], "count(*) AS n_private"
    )
    numerator, denominator = resemblance.ratio
    max_overlap = "(size - coalesce(n_private, 0))"
    candidates = oversized.join(singleton_counts, "node", "left").filter(
        f"{denominator} * {max_overlap} >= {numerator} * size"
    )
    max_match_size = (
        f"{max_overlap} * {numerator + denominator} div {numerator} - size AS reach"
    )
    candidates = stored(
        candidates.selectExpr(*members.columns, max_match_size), "hopeful"
    )
    with_bounds = _with_bucket_stats(
        candidates, "min(size) AS smallest", "max(reach) AS furthest"
    )
    matchable = with_bounds.filter("smallest <= reach AND size <= furthest").select(
        *candidates.columns
    )
    return matchable.union(
        flagged.filter("NOT is_crowded").selectExpr(*members.columns, "0L AS reach")
    )


def _assign_blocks(members: DataFrame, block_tokens: int, rank_expr: str) -> DataFrame:
    """Add ``block``, sorting nodes by their buckets' minimum node ID, then by descending rank."""
    with_leader = stored(_with_bucket_stats(members, "min(node) AS leader"), "led")
    agg_exprs = (
        "min(leader) AS leader",
        f"{rank_expr} AS rank",
        f"max({_WEIGHT}) AS weight",
    )
    running_weights = with_running_sums(
        aggregate(with_leader, ["node"], *agg_exprs),
        [],
        ["leader", "rank DESC", "node"],
        ["weight"],
    )
    blocks = running_weights.selectExpr(
        "node", f"(weight_through - weight) div {block_tokens} AS block"
    )
    return join_sized_lookup(with_leader.drop("leader"), blocks, ["node"], ["bucket"])


def _find_candidate_blocks(block_members: DataFrame, predicate: str) -> DataFrame:
    """Map each node to its candidates' blocks, for pairs where either satisfies ``predicate``."""
    # A pair needs verification if the bitwise OR of its flags has both bits set.
    flagged = block_members.selectExpr(
        "*", f"int(probes) + 2 * int({predicate}) AS bits"
    )
    matching_bits = (
        "explode(filter(sequence(0, 3), theirs -> theirs | bits = 3)) AS bits"
    )
    block_lookup = flagged.select("bucket", "block", "bits").distinct()
    block_lookup = block_lookup.selectExpr(
        "bucket", "block AS other_block", matching_bits
    ).distinct()
    assignments = join_sized_lookup(flagged, block_lookup, ["bucket", "bits"], ["node"])
    return assignments.select("node", "block", "other_block")


def _compute_components(
    seats: DataFrame,
    sets: DataFrame,
    resemblance: JaccardConfig,
    known_edges: Sequence[DataFrame] = (),
) -> DataFrame:
    def build_spanning_edges(pairs: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [pairs["node"], pairs["other"]], return_inverse=True
        )
        nodes = nodes.astype(np.int64)
        parents = nodes[
            find_component_roots(nodes.size, *endpoints.reshape(2, len(pairs)))
        ]
        return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)

    edges = _verify(
        seats, sets, resemblance, build_spanning_edges, "node long, parent long"
    )
    for prior_edges in known_edges:
        edges = edges.union(prior_edges)
    return connected_components(edges)


def _verify(
    seats: DataFrame,
    sets: DataFrame,
    resemblance: JaccardConfig,
    report: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each tile's matching pairs. ``seats`` assigns nodes to tiles."""
    numerator, denominator = resemblance.ratio

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_high = tile["is_high"].to_numpy()
        left = tile.filter(~is_high).combine_chunks().to_batches()[0]
        right = (
            tile.filter(is_high).combine_chunks().to_batches()[0]
            if is_high.any()
            else left
        )
        intersection_sizes = count_intersections(left["tokens"], right["tokens"])
        sizes = [side["tokens"].value_lengths().to_numpy() for side in (left, right)]
        union_sizes = np.add.outer(*sizes) - intersection_sizes
        is_match = denominator * intersection_sizes >= numerator * union_sizes
        indices = np.nonzero(is_match if is_high.any() else np.triu(is_match, 1))
        arrays = [
            left["node"].take(indices[0]),
            right["node"].take(indices[1]),
            intersection_sizes[indices],
            union_sizes[indices],
        ]
        return report(pa.table(arrays, ["node", "other", "n_shared", "n_either"]))

    tiles = join_sized_lookup(sets, seats.distinct(), ["node"], ["node"]).selectExpr(
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        "block > other_block AS is_high",
        "node",
        "tokens",
    )
    return tiles.groupBy("low", "high").applyInArrow(verify_tile, schema)
