"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import random
from collections import Counter
from collections.abc import Mapping
from itertools import product

import pytest

from panelrisk.llm import spelling
from panelrisk.llm.edit_tiles import BUCKET_KEYS
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import configured, collect_sorted_rows, small_limits


def one_edit_apart(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) - len(shorter) == 1 and shorter in deletions


def reference_variants(counts: Mapping[str, int]) -> list[tuple]:
    """Return the expected ``find_spelling_variants`` rows, sorted. Assumes all words qualify."""
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: top
        for word, top in top_neighbour.items()
        if counts[top] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def occurrences(spark, counts: Mapping[str | None, int]):
    words = create_local_dataframe(spark, counts.items(), "word string, n int")
    return with_conflicting_columns(
        words.selectExpr("word", "explode(sequence(1, n)) AS n")
    )


@pytest.mark.parametrize("bucket_words", [3, 1024])
def test_dense_vocabulary_matches_brute_force(spark, bucket_words):
    rng = random.Random(5)
    words = ["".join(rng.choices("aé😀", k=rng.randint(0, 7))) for _ in range(1200)]
    words += [f"international{a}{b}{c}" for a, b, c in product("abcde\0￿", repeat=3)]
    counts = {
        word: rng.choice([1, 1, 9, 10, 10, 100]) for word in [*words, "internationalaa"]
    }
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}
    with small_limits(spark, group_rows=50), configured(spark, small_batch_conf):
        occurrences_df = occurrences(spark, counts | {None: 5})
        result = spelling.find_spelling_variants(
            occurrences_df, 0, 1, bucket_words=bucket_words
        )
        assert collect_sorted_rows(result) == reference_variants(counts)


def test_handles_ties_thresholds_chains_and_very_long_words(spark):
    long_word = "ab" * 4000
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2000,
        "aaabbbb": 20000,
    }
    counts |= {
        "tiedword": 3,
        "tiedwords": 30,
        "tiedwore": 30,
        "justshy": 3,
        "justshyy": 29,
    }
    counts |= {
        long_word: 20,
        long_word[:-1]: 2,
        long_word[:77] + "x" + long_word[78:]: 2,
    }
    excluded = {"aaaaaa": 50, "tiedwork": 1}
    result = collect_sorted_rows(
        spelling.find_spelling_variants(occurrences(spark, counts | excluded))
    )
    assert result == reference_variants(counts)
    assert {
        ("aaaaaaa", "aaaaaab", "aaabbbb"),
        ("tiedword", "tiedwords", "tiedwords"),
    } < {row[:3] for row in result}


def test_common_prefix_does_not_cause_bucket_skew(spark):
    words = [
        ("international" + "".join(suffix), 2)
        for suffix in product("abcdefgh", repeat=4)
    ]
    bucketed_df = spelling._assign_buckets(
        create_local_dataframe(spark, words, "word string, n long"), bucket_words=100
    )
    sizes = [
        row["count"] for row in bucketed_df.groupBy(*BUCKET_KEYS).count().collect()
    ]
    assert max(sizes) <= 100 and sum(sizes) < 12 * len(words)


def test_extracts_runs_of_latin_letters_as_words(spark):
    text = "HEllo, WONDERFUL-Éléphant's ÉLÉPHANT7abcdefg ābcdefg"
    rows = [
        (1, text),
        (1, text),
        (2, None),
        (None, ""),
        (3, "x " * 200_000 + "finally"),
    ]
    result = spelling.extract_word_occurrences(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    duplicate_counts = dict.fromkeys(
        product([1], ["wonderful", "Éléphant", "ÉlÉphant", "abcdefg"]), 2
    )
    assert Counter(map(tuple, result)) == duplicate_counts | {(3, "finally"): 1}


def test_empty_input_returns_no_variants(spark):
    occurrences_df = spelling.extract_word_occurrences(documents(spark, []))
    assert spelling.find_spelling_variants(occurrences_df).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        spelling.find_spelling_variants(occurrences_df, dominance=1)
