"""Find exact and near duplicates using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard of their count-weighted word shingles meets the
threshold. A duplicate class is a connected component of the resulting graph.

1. Identical texts are deduplicated into one *node*, so even a billion copies are compared once.
2. Nodes whose signatures match in a band share a bucket. Buckets with the same smallest node form
   a *candidate group*, so a text is shuffled once for all the bands it shares with a candidate.
3. Each task verifies a *tile* of bounded size and returns a spanning forest instead of all pairs.
   A candidate group is normally one tile. An oversized group is split into slightly overlapping
   blocks that all include its hub, the node most likely to be the original.
4. This usually leaves an oversized group with one large class, its core. Non-core nodes are then
   compared with every block that ``crowds`` cannot prove too dissimilar, so no edge is lost. Only
   this step can scale superlinearly, and only for texts whose similarity is just below the
   threshold. It shuffles stored signatures and the shingle groups from ``crowds``, not raw text.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    lengths_to_offsets,
    chunked_text_udf,
    to_struct_array,
    iter_text_chunks,
)
from panelrisk.llm.components import connected_components
from panelrisk.llm.crowds import (
    find_shingle_groups,
    select_hub_nodes,
    assign_non_core_to_blocks,
    build_overlap_profiles,
    build_shingle_group_bags,
)
from panelrisk.llm.probminhash import (
    ShingleBag,
    ShingleBags,
    SimilarityConfig,
    merge_labels,
    compute_signatures,
)
from panelrisk.llm.tables import (
    join_sized_lookup,
    column,
    fingerprint,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_struct_fields,
)
from panelrisk.operators.frames import stored
from panelrisk.operators.joins import salted_join

BLOCK_TEXTS = 512

# A text occupies one block slot per this many distinct shingles.
_SHINGLES_PER_SLOT = 1024

# Blocks form a binary tree. One in this many members is replicated to the parent block.
_BRIDGE_INTERVAL = 8

_TILE_KEYS = ["leader", "low_block", "high_block"]

# Batches of tile assignments, with each row's shingle bag and signature.
_BagBatches = Iterator[tuple[pa.RecordBatch, list[ShingleBag], np.ndarray]]


def find_near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the id, ``class_id`` (smallest id in the class) and ``keep`` for each input row.

    ``keep`` is true if the row has that smallest id. A text shorter than a shingle counts as one
    shingle. Null text is treated as empty, and a text without words matches only identical texts.
    Classes depend only on text: rows with null or duplicate ids are grouped like any other, and a
    class with only null ids has a null ``class_id``. Texts are never truncated, other columns are
    ignored, and empty input produces empty output. ``block_texts`` limits the data held by one
    task and never affects the result.
    """
    corpus = _prepare_corpus(docs, id_column, text_column).drop("row")
    sketches = _compute_sketches(corpus, similarity)
    classes = _build_duplicate_classes(sketches, corpus, similarity, block_texts)
    rows = sketches.select("id", "fingerprint")
    rows = salted_join(
        rows, classes, ["fingerprint"], ["id"], "left", counted_in="n_rows"
    )
    class_id = F.coalesce("class_id", "id")
    keep = class_id.eqNullSafe(F.col("id"))
    return rows.select(
        F.col("id").alias(id_column), class_id.alias("class_id"), keep.alias("keep")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row, with all columns, per class from :func:`find_near_duplicate_classes`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row content.
    """
    corpus = _prepare_corpus(docs, id_column, text_column)
    sketches = _compute_sketches(corpus, similarity)
    classes = _build_duplicate_classes(
        sketches, corpus.drop("row"), similarity, block_texts
    )
    canonical_rows = join_sized_lookup(
        corpus, classes, ["fingerprint"], ["id"], "left", counted_in="n_rows"
    ).filter("is_kept_text IS NULL OR (is_kept_text AND id <=> class_id)")
    if sketches.groupBy("fingerprint", "id").count().filter("count > 1").isEmpty():
        return unpack_columns(canonical_rows)
    lowest_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        canonical_rows.filter("n_rows > 1").groupBy("fingerprint").agg(lowest_hash_row)
    )
    return unpack_columns(canonical_rows.filter("coalesce(n_rows, 1) = 1")).union(
        unpack_columns(deduplicated)
    )


def _prepare_corpus(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    return pack_columns(
        docs, id=column(id_column), text=text, fingerprint=fingerprint(text)
    )


def _compute_sketches(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``id``, ``fingerprint``, ``shingles``, ``weight`` and ``signature``.

    ``shingles`` is the distinct shingle count and ``weight`` is the total shingle count.
    """

    def sketch_texts(texts: pa.Array) -> pa.Array:
        bags = ShingleBags(texts, similarity.shingle_words)
        signatures = pa.array(
            [row.tobytes() for row in compute_signatures(bags, similarity)], pa.binary()
        )
        return to_struct_array(
            shingles=np.diff(bags.bounds), weight=bags.totals(), signature=signatures
        )

    sketch_struct = chunked_text_udf(
        sketch_texts, "shingles long, weight long, signature binary"
    )("text")
    return stored(
        with_struct_fields(corpus, sketch_struct).drop("row", "text"), "sketches"
    )


def _build_duplicate_classes(
    sketches: DataFrame,
    corpus: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Return ``fingerprint``, ``n_rows``, ``class_id`` and ``is_kept_text`` per duplicated text."""
    distinct_texts = sketches.groupBy(
        "fingerprint", "shingles", "weight", "signature"
    ).agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
    nodes = stored(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    roots = _find_component_roots(nodes, corpus, similarity, block_texts)
    texts = _with_root(nodes.select("node", "fingerprint", "id", "n_rows"), roots)
    canonical_text = F.min(F.struct(F.isnull("id"), "id", "fingerprint"))
    classes = texts.groupBy("root").agg(
        canonical_text.alias("first"),
        F.count("*").alias("n_texts"),
        F.sum("n_rows").alias("class_rows"),
    )
    classes = stored(classes.filter("class_rows > 1"), "classes")
    text_classes = salted_join(
        texts, classes, ["root"], ["node"], counted_in="n_texts"
    ).selectExpr(
        "fingerprint",
        "n_rows",
        "first.id AS class_id",
        "fingerprint = first.fingerprint AS is_kept_text",
    )
    return stored(text_classes, "classed-texts")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_component_roots(
    nodes: DataFrame, corpus: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    members = _build_candidate_groups(nodes, similarity, block_texts)
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "fingerprint", "node", "n_rows"
    )
    texts = join_sized_lookup(
        corpus, candidate_nodes, ["fingerprint"], ["id"], counted_in="n_rows"
    )
    texts = stored(texts.select("node", "text").distinct(), "candidate-texts")

    group_sizes = members.groupBy("leader").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.sum("places") / block_texts).alias("blocks"),
    )
    oversized_groups = stored(group_sizes.filter("blocks > 1"), "crowded")
    members = salted_join(
        members, oversized_groups, ["leader"], ["node"], "left", counted_in="n_members"
    )
    if oversized_groups.isEmpty():
        return connected_components(
            _verify(
                _assign_initial_blocks(members), texts, _bags_from_texts, similarity
            )
        )
    oversized_members = members.filter("blocks > 1").select(
        "leader", "blocks", "node", "places"
    )
    member_texts, member_nodes = (
        df.join(oversized_members, "node", "left_semi") for df in (texts, nodes)
    )
    shingle_groups = find_shingle_groups(member_texts, similarity)
    oversized_members = stored(
        oversized_members.join(
            build_overlap_profiles(shingle_groups, member_nodes, similarity), "node"
        ),
        "crowds",
    )
    assignments = _assign_initial_blocks(members).union(
        _assign_to_blocks(
            select_hub_nodes(oversized_members), F.expr("sequence(0L, blocks - 1)")
        )
    )
    roots = connected_components(
        _verify(assignments, texts, _bags_from_texts, similarity)
    )

    assignments = assign_non_core_to_blocks(
        _with_root(oversized_members, roots), similarity, block_texts
    )
    assigned_nodes = stored(assignments.select("node").distinct(), "seated")
    bags = build_shingle_group_bags(
        texts.join(assigned_nodes, "node", "left_semi"), shingle_groups, similarity
    )
    bags_with_signatures = bags.join(
        nodes.join(assigned_nodes, "node", "left_semi").select("node", "signature"),
        "node",
    )
    merged_roots = connected_components(
        _verify(
            assignments, bags_with_signatures, _bags_from_shingle_groups, similarity
        )
    )
    remapped_roots = roots.join(
        merged_roots.selectExpr("node AS root", "root AS lower"), "root", "left"
    )
    return remapped_roots.selectExpr("node", "coalesce(lower, root) AS root").union(
        merged_roots
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return ``leader``, ``node`` and block slots (``places``) for nodes sharing an LSH bucket."""
    band_bytes = 2 * similarity.band_rows
    slots = F.greatest(F.col("shingles") / _SHINGLES_PER_SLOT, F.lit(1.0))
    banded = nodes.filter("shingles > 0").select(
        "node",
        "signature",
        F.least(slots, F.lit(block_texts / 2)).alias("places"),
        F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band"),
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    banded = banded.selectExpr(bucket_expr, "node", "places")
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_nodes")
    )
    shared_buckets = stored(buckets.filter("n_nodes > 1"), "buckets")
    members = salted_join(
        banded, shared_buckets, ["bucket"], ["node"], counted_in="n_nodes"
    )
    return stored(
        members.select("leader", "node", "places").distinct(), "neighbourhoods"
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, replicating a few to the parent block."""
    primary_block = F.pmod(F.xxhash64("leader", "node"), F.coalesce("blocks", F.lit(1)))
    is_bridge = (primary_block > 0) & (
        F.pmod(F.xxhash64("node"), F.lit(_BRIDGE_INTERVAL)) == 0
    )
    blocks = F.when(
        is_bridge, F.array(primary_block, F.shiftright(primary_block, 1))
    ).otherwise(F.array(primary_block))
    return _assign_to_blocks(members, blocks)


def _assign_to_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Assign each member to each of its ``blocks`` as a singleton class."""
    assignments = members.select("leader", F.explode(blocks).alias("low_block"), "node")
    return assignments.selectExpr(
        "*", "low_block AS high_block", "node AS root", "node AS side"
    )


def _bags_from_texts(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> _BagBatches:
    for chunk in iter_text_chunks(batches):
        bags = ShingleBags(chunk["text"], similarity.shingle_words)
        yield chunk, bags.each(), compute_signatures(bags, similarity)


def _bags_from_shingle_groups(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> _BagBatches:
    for batch in batches:
        shingle_groups, weights = (
            batch[name].flatten().to_numpy() for name in ("traits", "weights")
        )
        spans = pairwise(
            lengths_to_offsets(batch["traits"].value_lengths().to_numpy()).tolist()
        )
        bags = [
            ShingleBag(shingle_groups[start:stop], weights[start:stop])
            for start, stop in spans
        ]
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2")
        yield batch, bags, signatures.reshape(-1, similarity.registers)


def _verify(
    assignments: DataFrame,
    payloads: DataFrame,
    read_bags: Callable[..., _BagBatches],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify each tile and return edges (``node``, ``parent``) between the roots it connects.

    ``payloads`` holds the data for each node, which ``read_bags`` converts to shingle bags.
    """

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, bags, signatures in read_bags(batches, similarity):
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            yield from zip(
                tile_keys,
                bags,
                signatures,
                batch["root"].to_pylist(),
                batch["side"].to_pylist(),
            )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for _, tile in groupby(iter_members(batches), itemgetter(0)):
            _, bags, *fields = zip(*tile)
            signatures, roots, sides = map(np.array, fields)
            merged_roots = merge_labels(bags, signatures, roots, sides, similarity)
            changed = merged_roots != roots
            edges.update(zip(roots[changed].tolist(), merged_roots[changed].tolist()))
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["node", "parent"])

    tiles = assignments.join(payloads, "node").drop("node").repartition(*_TILE_KEYS)
    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        verify_partition, "node long, parent long"
    )
