"""Candidate pair pruning for candidate groups that are too large for a single task.

A shingle unique to one text cannot contribute to any overlap. Counting these once gives each member
an overlap profile: ``own``, the fraction of its ``weight`` on unique shingles, and ``shared``, the
number of its other distinct shingles. Profiles identify the member that the others were most likely
copied from, and bound the similarity between sets of members without comparing any text.

Shingles with the same count in every text form a *shingle group*, such as the boilerplate of a form
or a single field value. Summing the weights within a shingle group preserves probability Jaccard
similarity, so the remaining candidates are compared on their shingle groups instead of their texts.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import iter_text_chunks
from panelrisk.llm.components import connected_components
from panelrisk.llm.probminhash import ROUNDING_TOLERANCE, ShingleBags, SimilarityConfig
from panelrisk.llm.tables import join_sized_lookup
from panelrisk.operators.frames import aggregate, stored
from panelrisk.operators.joins import salted_join
from panelrisk.operators.ordering import with_running_sums

# A group's core and non-core members are each split into at most this many block ranges (strata).
_NUM_STRATA = 64


def find_shingle_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each shingle group's minimum ``shingle``, ``n_shingles`` and text count (``holders``).

    If only one text has the group, ``node`` is that text and ``repeats`` is its count per shingle.
    """
    stats = {
        "vector": "bit_xor(xxhash64(node, repeats))",
        "holders": "count(*)",
        "node": "max(node)",
        "repeats": "max(repeats)",
    }
    agg_exprs = (f"{expr} AS {name}" for name, expr in stats.items())
    shingles = aggregate(_explode_shingles(texts, similarity), ["shingle"], *agg_exprs)
    shingle_groups = aggregate(
        shingles, list(stats), "min(shingle) AS shingle", "count(*) AS n_shingles"
    )
    return stored(shingle_groups.drop("vector"), "traits")


def build_shingle_group_bags(
    texts: DataFrame, shingle_groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with its sorted shingle groups (``traits``) and their ``weights``."""
    group_lookup = shingle_groups.select("shingle", "n_shingles", "holders")
    node_shingles = _explode_shingles(texts, similarity)
    node_shingles = join_sized_lookup(
        node_shingles, group_lookup, ["shingle"], ["node"], counted_in="holders"
    )
    bag_expr = "sort_array(collect_list(struct(shingle, repeats * n_shingles AS weight))) AS bag"
    bags = aggregate(node_shingles, ["node"], bag_expr)
    return bags.selectExpr("node", "bag.shingle AS traits", "bag.weight AS weights")


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            bags = ShingleBags(chunk["text"], similarity.shingle_words)
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(bags.bounds))
            columns = [
                chunk["node"].take(row_indices),
                bags.shingles.view(np.int64),
                bags.weights,
            ]
            yield pa.record_batch(columns, names=["node", "shingle", "repeats"])

    return texts.mapInArrow(count_shingles, "node long, shingle long, repeats long")


def build_overlap_profiles(
    shingle_groups: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return overlap profiles for the nodes with enough shared weight to reach the threshold."""
    agg_exprs = (
        "sum(repeats * n_shingles) AS own_weight",
        "sum(n_shingles) AS own_shingles",
    )
    unique_totals = aggregate(
        shingle_groups.filter("holders = 1"), ["node"], *agg_exprs
    )
    profiles = nodes.join(unique_totals, "node", "left").selectExpr(
        "node",
        "weight",
        "coalesce(own_weight, 0) / weight AS own",
        "shingles - coalesce(own_shingles, 0) AS shared",
    )
    return profiles.filter(
        1 - F.col("own") >= similarity.threshold - ROUNDING_TOLERANCE
    )


def select_hub_nodes(groups: DataFrame) -> DataFrame:
    """Return each group's ``blocks`` and hub ``node``: lowest ``own``, then highest ``shared``."""
    return aggregate(
        groups, ["leader", "blocks"], "min_by(node, (own, -shared, node)) AS node"
    )


def assign_non_core_to_blocks(
    groups: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Pair the members outside a group's largest class with every block that may hold a match."""
    members = _assign_strata(
        _merge_overlapping_groups(groups.drop("blocks")), block_size
    )
    strata = aggregate(
        members,
        ["leader", "stratum"],
        "count(*) AS n_members",
        "struct(min(block) AS first, max(block) AS last) AS blocks",
        "min(own) AS least_own",
        "min(shared) AS least_shared",
        "max(shared) AS most_shared",
        "max(weight) AS most_weight",
    )
    has_non_core = F.expr("one.stratum >= 0 OR other.stratum >= 0")
    candidate_blocks = (
        strata.alias("one")
        .join(strata.alias("other"), "leader")
        .filter(
            has_non_core
            & _can_reach_threshold(similarity.threshold - ROUNDING_TOLERANCE)
        )
        .groupBy("leader", "one.stratum", "one.n_members")
        .agg(F.collect_list("other.blocks").alias("partners"))
    )
    join_keys = ["leader", "stratum"]
    return (
        salted_join(
            members,
            stored(candidate_blocks, "strata"),
            join_keys,
            ["node"],
            counted_in="n_members",
        )
        .selectExpr("leader", "node", "root", "block", "inline(partners)")
        .selectExpr("*", "explode(sequence(first, last)) AS partner")
        .selectExpr(
            "leader",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "node",
            "root",
            "if(block = partner, node, block) AS side",
        )
    )


def _find_core_classes(groups: DataFrame, *keys: str) -> DataFrame:
    """Find each multi-class group's largest class (``core``) and count its non-core ``pairs``."""
    classes = aggregate(
        groups, [*keys, "root"], "sum(places) AS places", "count(*) AS n"
    )
    pairs_expr = "(sum(places) - max(places)) * sum(places) AS pairs"
    agg_exprs = (
        "max_by(root, places) AS core",
        "count(*) AS n_classes",
        "sum(n) AS n_members",
        pairs_expr,
    )
    return aggregate(classes, keys, *agg_exprs).filter("n_classes > 1")


def _get_multi_class_members(groups: DataFrame) -> DataFrame:
    """Return the members of multi-class groups, joined with their group's ``core`` class."""
    cores = stored(_find_core_classes(groups, "leader"), "cores")
    return salted_join(groups, cores, ["leader"], ["node"], counted_in="n_members")


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge groups that share members when doing so reduces the number of candidate pairs.

    A cluster of similar texts lands in many buckets and would otherwise be compared in each one.
    """
    members = stored(
        _get_multi_class_members(groups).select(groups.columns), "divided-crowds"
    )
    # A node belongs to at most one group per band.
    node_groups = aggregate(
        members, ["node"], "collect_list(leader) AS leaders", "min(leader) AS parent"
    )
    edges = node_groups.selectExpr("explode(leaders) AS node", "parent").filter(
        "node != parent"
    )
    components = connected_components(edges.distinct()).selectExpr(
        "node AS leader", "root AS pool"
    )
    members = join_sized_lookup(members, components, ["leader"], ["node"], "left")
    members = members.withColumn("pool", F.coalesce("pool", "leader"))
    unmerged_costs = aggregate(
        _find_core_classes(members, "pool", "leader"),
        ["pool"],
        "sum(pairs) AS pairs_apart",
    )
    merged_costs = _find_core_classes(members.drop("leader").distinct(), "pool")
    merge_flags = merged_costs.join(unmerged_costs, "pool").selectExpr(
        "pool", "pairs < pairs_apart AS pays"
    )
    members = join_sized_lookup(members, merge_flags, ["pool"], ["node"])
    members = members.withColumn("leader", F.expr("if(pays, pool, leader)"))
    return stored(members.select(groups.columns).distinct(), "pooled-crowds")


def _assign_strata(groups: DataFrame, block_size: int) -> DataFrame:
    """Assign a ``block`` and ``stratum`` to members of multi-class groups, ordered by profile.

    Both indices are negative for the core class and start at 0 for non-core members.
    """
    members = _get_multi_class_members(groups).withColumn(
        "in_core", F.expr("root = core")
    )
    sort_keys = ["own", "shared", "node"]
    ranked = with_running_sums(members, ["leader", "in_core"], sort_keys, ["places"])
    block = f"floor((places_through - places) / {block_size})"
    stratum = f"{block} div ceil(places_total / {block_size * _NUM_STRATA})"
    assignments = ranked.selectExpr(
        *groups.columns,
        f"if(in_core, -1 - {block}, {block}) AS block",
        f"if(in_core, -1 - {stratum}, {stratum}) AS stratum",
    )
    return stored(assignments, "crowd-blocks")


def _can_reach_threshold(threshold: float) -> Column:
    """Return whether a pair of texts from strata ``one`` and ``other`` can reach ``threshold``.

    A text cannot overlap on its unique shingles, or on more shared shingles than the other text
    has. With weight fractions ``a`` and ``b`` in common, similarity is at most ``ab / (a + b - ab)``.
    """

    def max_overlap_fraction(alias: str, other_alias: str) -> Column:
        excess_shingles = (
            f"greatest({alias}.least_shared - {other_alias}.most_shared, 0)"
        )
        return F.expr(
            f"1 - {alias}.least_own - {excess_shingles} / {alias}.most_weight"
        )

    a = max_overlap_fraction("one", "other")
    b = max_overlap_fraction("other", "one")
    return a * b >= threshold * (a + b - a * b)
