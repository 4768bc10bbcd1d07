"""Exact Jaccard similarity self-join of texts on their word shingles.

1. Index each text by its segment subsets and their one-deletion neighbourhoods (``segments``).
   A single shuffle drops signatures that occur in only one text, which is nearly all of them.
2. Compute the exact cost of each probe unit: the number of candidates it would generate. Each text
   skips as many of its most expensive units as it can spare, which avoids probing common passages.
3. Verify the candidates against their full shingle sets (``set_verification``).

Words are split on space, tab, line feed, vertical tab, form feed and carriage return, and only
A to Z are lower-cased. Each text is represented by its set of distinct shingles, compared as 64-bit
hashes. A non-blank text with fewer words than the shingle size yields a single shingle. Texts are
never truncated. Null, empty and blank texts yield the empty set and never match, even each other.
The threshold is inclusive. Columns other than the ID and text are ignored, and empty input produces
no rows. The input is scanned three times, so it should be materialised.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import to_list_array, chunked_text_udf, to_struct_array
from panelrisk.llm.segments import (
    DELETION,
    ENTRIES_SCHEMA,
    FLAG_BITS,
    GUEST,
    REPEATED,
    JaccardConfig,
    index_entries,
)
from panelrisk.llm.set_verification import (
    BLOCK_TOKENS,
    find_linked_components,
    find_linked_pairs,
)
from panelrisk.llm.tables import join_sized_lookup, column, fingerprint, text_or_empty
from panelrisk.operators.frames import aggregate, stored

_IS_DELETION = f"(code & {DELETION} != 0)"


def find_similarity_components(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Return each row's ID, ``n_shingles`` and ``component_id``, the minimum ID in its component.
    Duplicate rows are preserved, and rows sharing an ID are each assigned by their own text. The
    minimum ignores nulls, so ``component_id`` is null only if every ID in the component is null.
    """
    docs = _prepare_docs(docs, id_column, text_column)
    rows, texts = _deduplicate_texts(docs, config)
    roots = find_linked_components(
        *_generate_candidates(docs, texts, config), config, block_tokens
    )
    text_roots = texts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    text_roots = stored(
        text_roots.select("fingerprint", "id", "n_copies", "root"), "rooted"
    )
    components = aggregate(
        text_roots, ["root"], "min(id) AS smallest", "sum(n_copies) AS n_rows"
    )
    duplicates = join_sized_lookup(
        text_roots, components.filter("n_rows > 1"), ["root"], ["fingerprint"]
    )
    labels = duplicates.select("fingerprint", "smallest", "n_copies")
    return join_sized_lookup(
        rows, labels, ["fingerprint"], ["id"], "left", counted_in="n_copies"
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from row IDs to text IDs.

    A text's ID is the minimum ID among its rows. The pairs have ``text_id``, ``other_text_id``
    (the larger ID), ``n_shared``, ``n_either`` and ``jaccard``. The mapping has each row's ID and
    its ``text_id``, which is null if the text has no words. Pair count grows quadratically with
    near-duplicate cluster size; :func:`find_similarity_components` avoids enumerating the pairs.
    """
    docs = _prepare_docs(docs, id_column, text_column)
    rows, texts = _deduplicate_texts(docs, config)
    pairs = find_linked_pairs(
        *_generate_candidates(docs, texts, config), config, block_tokens
    )
    pairs = stored(pairs, "pairs")
    for join_key, other_key in (("node", "other"), ("other", "node")):
        id_lookup = texts.selectExpr(f"node AS {join_key}", f"id AS {join_key}_id")
        pairs = join_sized_lookup(pairs, id_lookup, [join_key], [other_key])
    scored_pairs = pairs.selectExpr(
        "*", "sort_array(array(node_id, other_id)) AS ids"
    ).selectExpr(
        "ids[0] AS text_id",
        "ids[1] AS other_text_id",
        "n_shared",
        "n_either",
        "n_shared / n_either AS jaccard",
    )
    id_lookup = texts.selectExpr("fingerprint", "id AS text_id", "n_copies")
    id_mapping = join_sized_lookup(
        rows, id_lookup, ["fingerprint"], ["id"], "left", counted_in="n_copies"
    )
    return scored_pairs, id_mapping.select(F.col("id").alias(id_column), "text_id")


def _prepare_docs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ID and text, adding a ``fingerprint`` and a short ``tag`` hash for the index.

    Tag collisions are harmless: the colliding texts only share candidates.
    """
    text = text_or_empty(text_column)
    columns = {"text": text, "tag": F.xxhash64(text), "fingerprint": fingerprint(text)}
    return docs.select(
        column(id_column).alias("id"), *(v.alias(k) for k, v in columns.items())
    )


def _deduplicate_texts(
    docs: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row metadata without the text, and one ``node`` per distinct non-blank text."""

    def compute_set_stats(texts: pa.Array) -> pa.Array:
        sizes = np.diff(config.shingle_sets(texts)[1])
        return to_struct_array(size=sizes, spare=config.spare_units(sizes))

    with_stats = docs.withColumn(
        "set", chunked_text_udf(compute_set_stats, "size long, spare long")("text")
    )
    rows = stored(with_stats.select("id", "tag", "fingerprint", "set.*"), "set-sizes")
    group_keys = ["fingerprint", "tag", "size", "spare"]
    texts = aggregate(
        rows.filter("size > 0"), group_keys, "min(id) AS id", "count(*) AS n_copies"
    )
    # Sort within partitions so that a retried task assigns the same node IDs.
    nodes = texts.sortWithinPartitions("fingerprint").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return rows, stored(nodes, "texts")


def _generate_candidates(
    docs: DataFrame, texts: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of every probed bucket and their shingle sets."""
    shared_entries = _find_shared_entries(docs, config)
    probes = stored(_allocate_probes(shared_entries, texts, config), "probes")
    # Bucket subsets and deletion variants separately; two deletion variants never need to match.
    index = shared_entries.selectExpr(
        f"IF({_IS_DELETION}, ~signature, signature) AS bucket", "tag"
    )
    matches = join_sized_lookup(
        index, probes.select("bucket").distinct(), ["bucket"], ["tag"]
    )
    combined = matches.selectExpr("*", "false AS probes").union(
        probes.selectExpr("*", "true")
    )
    members = stored(
        aggregate(combined, ["bucket", "tag"], "max(probes) AS probes"), "buckets"
    )
    members = _deduplicate_buckets(members).join(texts, "tag")
    members = stored(members.select("bucket", "node", "size", "probes"), "members")
    return members, _get_token_sets(
        docs, texts.join(members, "node", "left_semi"), config
    )


def _find_shared_entries(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the index entries whose signature occurs in at least two texts."""
    entries = docs.select("tag", "text").mapInArrow(
        partial(index_entries, config), ENTRIES_SCHEMA
    )
    is_repeated = f"code & {REPEATED} != 0"
    window = f"OVER (PARTITION BY signature, IF({is_repeated}, tag, 0L))"
    is_shared = f"{is_repeated} OR min(tag) {window} != max(tag) {window} AS is_shared"
    shared_entries = entries.selectExpr("*", is_shared).filter("is_shared")
    normalised = shared_entries.selectExpr(
        "signature", "tag", f"code & ~{REPEATED} AS code"
    )
    return stored(normalised.distinct(), "shared-entries")


def _allocate_probes(
    shared_entries: DataFrame, texts: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the ``(bucket, tag)`` probes each text needs, omitting those with no candidates.

    A unit with no shared entry has zero cost and is always selected. Costs are cumulative within a
    segment, so its second unit is never selected without its first.
    """
    counts = f"count_if(NOT {_IS_DELETION}) AS n_subsets", "count(*) AS n_entries"
    counts = aggregate(shared_entries, ["signature"], *counts).filter("n_subsets > 0")
    probe_entries = shared_entries.filter(f"code & {GUEST} = 0").selectExpr(
        "*", f"code >> {FLAG_BITS} AS segment"
    )
    with_counts = join_sized_lookup(
        probe_entries, counts, ["signature"], ["tag"], counted_in="n_entries"
    )
    can_probe_deletions = (
        f"NOT {_IS_DELETION} AND segment % {config.deletion_stride} = 0"
    )
    probes_expr = f"""stack(3,
        NOT {_IS_DELETION}, 1, signature, n_subsets - 1,
        {_IS_DELETION}, 2, signature, n_subsets,
        {can_probe_deletions}, 2, ~signature, n_entries - n_subsets) AS (applies, unit, bucket, cost)"""
    probes = (
        with_counts.selectExpr("tag", "segment", probes_expr)
        .filter("applies")
        .repartition("tag")
    )
    with_costs = probes.join(texts.select("tag", "node", "spare"), "tag").selectExpr(
        "*", "sum(cost) OVER (PARTITION BY tag, node, segment ORDER BY unit) AS price"
    )
    cost_window = "PARTITION BY tag, node ORDER BY price DESC, unit DESC, segment"
    ranked = with_costs.selectExpr("*", f"dense_rank() OVER ({cost_window}) AS rank")
    return ranked.filter("rank > spare AND cost > 0").select("bucket", "tag")


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since near-duplicates share most buckets."""
    digest_exprs = (
        "min(tag) AS low",
        "max(tag) AS high",
        "bit_xor(xxhash64(tag, probes)) AS mix",
    )
    digests = aggregate(members, ["bucket"], *digest_exprs)
    unique_buckets = aggregate(
        digests, ["low", "high", "mix"], "min(bucket) AS bucket"
    ).select("bucket")
    return join_sized_lookup(members, unique_buckets, ["bucket"], ["tag"])


def _get_token_sets(
    docs: DataFrame, nodes: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the ``tokens`` of each given ``node``, using only rows with its canonical ID."""

    def tokenise(texts: pa.Array) -> pa.Array:
        tokens, offsets = config.shingle_sets(texts)
        return to_list_array(tokens.view(np.int64), offsets)

    row_key = "xxhash64(id, tag) AS row_key"
    lookup = nodes.selectExpr(row_key, "node", "fingerprint AS wanted")
    matches = join_sized_lookup(
        docs.selectExpr(row_key, "text"), lookup, ["row_key"], ["row_key"]
    )
    matches = matches.filter(fingerprint(F.col("text")) == F.col("wanted"))
    tokens = chunked_text_udf(tokenise, "array<long>")("text").alias("tokens")
    return stored(
        matches.select("node", "text").distinct().select("node", tokens), "sets"
    )
