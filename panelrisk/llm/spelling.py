"""Group the spelling variants in a corpus under their canonical forms.

Words at edit distance 1 are identical except around the edit, so each word is bucketed by its first
half and by its second half. An oversized bucket is split by halving the window in which its words
may differ, down to a single position, where the alphabet bounds the bucket size. Every pair of
neighbours therefore lands in exactly one bucket, where ``edit_tiles`` finds it. Tasks return a
count and the best neighbour per bucket assignment, never the pairs themselves.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.edit_tiles import BUCKET_KEYS, NEIGHBOURS_SCHEMA, neighbours
from panelrisk.llm.tables import join_sized_lookup, column, text_or_empty
from panelrisk.operators.frames import stored, union_all

# Word characters, as the body of a regex character class: ASCII letters and upper Latin-1.
LETTERS = r"A-Za-z\xC0-\xFF"

# In shorter words, a single edit too often produces another valid word.
MIN_WORD_LENGTH = 7


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    letters: str = LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document ID and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased, and texts are never truncated. Null texts, empty texts and empty
    input produce no rows. Duplicate rows each produce their own occurrences. Other columns are
    ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(text_column), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    words = docs.select(column(id_column), F.explode(matches).alias("word"))
    # ``lower`` is faster but also changes non-ASCII letters, so use it only for ASCII words.
    lowered = F.when(
        F.length("word") == F.octet_length("word"), F.lower("word")
    ).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase))
    return words.withColumn("word", lowered)


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    bucket_words: int = 1024,
) -> DataFrame:
    """Return a row per word with at least ``min_length`` code points and ``min_count`` occurrences.

    - ``n`` is the occurrence count, and ``n_near`` the number of words at edit distance 1 (one
      inserted, deleted or substituted code point).
    - ``form`` is the most frequent neighbour, if it occurs at least ``dominance`` times as often,
      and ``form_n`` its count; otherwise both are null. Ties go to the first in code-point order.
    - ``root`` is the end of the ``form`` chain, or the word itself if it has no form.

    ``occurrences`` has one row per occurrence of a ``word`` of any length. Null words and other
    columns are ignored, and empty input produces no rows. ``bucket_words`` only affects performance.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could circle"
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = stored(
        counts.filter(f"length(word) >= {min_length} AND n >= {min_count}"), "words"
    )
    assignments = (
        _assign_buckets(words, bucket_words)
        .repartition(*BUCKET_KEYS)
        .sortWithinPartitions(*BUCKET_KEYS)
    )
    neighbour_stats = (
        assignments.mapInArrow(neighbours, NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(
            F.expr("sum(n_near) AS n_near"),
            F.expr("min(struct(-best_n, best, best_n)) AS top"),
        )
    )
    is_variant = f"top.best_n >= {dominance} * n"
    word_forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"IF({is_variant}, top.best, NULL) AS form",
        "n",
        "coalesce(n_near, 0L) AS n_near",
        f"IF({is_variant}, top.best_n, NULL) AS form_n",
    )
    word_forms = stored(word_forms, "forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_buckets(words: DataFrame, bucket_words: int) -> DataFrame:
    """Assign each word to bounded-size buckets, as both the longer and shorter word of a pair."""
    with_lengths = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    assignments = _split_windows(
        with_lengths.selectExpr("*", "0 AS low", "longer AS high")
    )
    finalized = []
    while True:
        bucket_sizes = assignments.groupBy(*BUCKET_KEYS).agg(
            F.count("*").alias("n_seats")
        )
        oversized = stored(
            bucket_sizes.filter(f"n_seats > {bucket_words} AND high - low > 1"),
            "overfull",
        )
        if oversized.isEmpty():
            return union_all([*finalized, assignments])
        flagged = join_sized_lookup(
            assignments, oversized, BUCKET_KEYS, ["word"], "left", counted_in="n_seats"
        )
        finalized.append(flagged.filter("n_seats IS NULL").drop("n_seats"))
        assignments = stored(
            _split_windows(flagged.filter("n_seats IS NOT NULL")), "seats"
        )


def _split_windows(assignments: DataFrame) -> DataFrame:
    """Replace each bucket assignment with one per non-empty half of its edit window."""
    midpoint = "int((low + high) div 2)"
    halves = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
    context_hash = "xxhash64(left(word, low), right(word, longer - high)) AS rest"
    return (
        assignments.selectExpr("word", "n", "longer", halves)
        .filter("low < high")
        .selectExpr("*", context_hash)
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping, which doubles the hops on every pass."""
    edges = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = stored(
            join_sized_lookup(edges, next_hops, ["root"], ["word"], "left"), "roots"
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
