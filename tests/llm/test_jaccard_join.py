"""Tests that the Jaccard join matches brute force and scales to shared passages and large clusters."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm import jaccard_join, set_verification
from panelrisk.llm.jaccard_join import find_similar_pairs, find_similarity_components
from panelrisk.llm.segments import DELETION, FLAG_BITS, GUEST, JaccardConfig
from panelrisk.llm.set_tiles import count_intersections
from tests.llm.corpora import documents, replace_words, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, small_limits


def reference_shingles(text: str | None, width: int = 4) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    texts: list[str], config: JaccardConfig = JaccardConfig()
) -> list[tuple]:
    sets = [reference_shingles(text, config.shingle_words) for text in texts]
    return [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= Fraction(str(config.threshold)) * len(a | b)
    ]


def reference_components(texts: list[str]) -> list[tuple]:
    labels = list(range(len(texts)))
    for left_id, right_id, *_ in reference_similar_pairs(texts):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(reference_shingles(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def families() -> list[str]:
    """Generate distinct texts with similarities above and below the threshold.

    Covers word edits, truncations, sliding windows, shared passages and templated text.
    """
    rng, texts = random.Random(3), []
    for size in (5, 9, 12, 20, 33, 60, 90, 140, 400):
        words = prose(size, size).split()
        texts += [
            " ".join(words[: round(size * fraction)])
            for fraction in (1, 0.93, 0.86, 0.7)
        ]
        texts += [
            replace_words(texts[-4], seed, 1 + seed * size // 150) for seed in range(5)
        ]
    texts += [
        " ".join(prose("chain", 400).split()[i : i + 100]) for i in range(0, 280, 7)
    ]
    texts += [
        f"{prose('passage', 120)} {prose(-n, rng.randint(3, 40))}" for n in range(1, 60)
    ]
    for _ in range(90):
        texts.append(
            " ".join(f"{prose(f'f{n}', 9)} {rng.choice('ab')}" for n in range(9))
        )
    texts = list(dict.fromkeys(texts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "how", [JaccardConfig(), JaccardConfig(0.5, 2, 1), JaccardConfig(1, 1)], ids=str
)
def test_probe_allocation_has_no_false_negatives(how):
    """In every similar pair, the smaller set has more matching units than an allocation may skip."""
    texts = [*families(), "b a", "a b"]
    tokens, offsets = how.shingle_sets(pa.array(texts))
    sizes = np.diff(offsets)
    entries = [[] for _ in texts]
    assert sizes.tolist() == [
        len(reference_shingles(text, how.shingle_words)) for text in texts
    ]
    for signatures, set_ids, codes in how.entries(tokens, offsets):
        for signature, set_id, code in zip(
            signatures.tolist(), set_ids.tolist(), codes.tolist()
        ):
            entries[set_id].append((signature, code))
    for pair in reference_similar_pairs(texts, how):
        smaller, larger = sorted(pair[:2], key=sizes.__getitem__)
        index = {signature: code & DELETION for signature, code in entries[larger]}
        units = Counter()
        for signature, code in entries[smaller]:
            segment = code >> FLAG_BITS
            distance = (code & DELETION) + index.get(signature, 2)
            if distance < 2 and not code & GUEST:
                units[segment] = 1 + (segment % how.deletion_stride == 0) - distance
        assert units.total() > how.spare_units(sizes)[smaller]


def test_intersections_of_rare_and_frequent_tokens_are_exact():
    rng = random.Random(1)
    sets = [set(rng.sample(range(5000), 3000)) | {-n // 2 - 1} for n in range(30)] + [
        {10**12}
    ]
    token_lists = pa.array(map(list, sets), pa.list_(pa.int64()))
    expected = [[len(a & b) for b in sets[11:]] for a in sets[:20]]
    assert count_intersections(token_lists[:20], token_lists[11:]).tolist() == expected


@pytest.mark.parametrize("block_tokens", [1500, set_verification.BLOCK_TOKENS])
def test_components_match_brute_force(spark, block_tokens):
    texts = families()
    with small_limits(spark, group_rows=30):
        result = find_similarity_components(
            documents(spark, enumerate(texts)), block_tokens=block_tokens
        )
        assert collect_sorted_rows(result) == reference_components(texts)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = families()
    config = JaccardConfig(0.7, 3, 1)
    docs = documents(spark, [*enumerate(texts), (900, texts[5]), (901, None)])
    pairs, membership = find_similar_pairs(docs, config, block_tokens=6000)
    assert sorted(pairs.drop("jaccard").collect()) == reference_similar_pairs(
        texts, config
    )
    assert collect_sorted_rows(membership) == [
        *enumerate(range(len(texts))),
        (900, 5),
        (901, None),
    ]


def test_assigns_expected_components_to_edge_case_rows(spark):
    long_text = prose("long", 150_000)
    words = prose("tie", 23).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " \t\n"),
        (None, None),
        (None, "Two  words"),
    ]
    rows += [
        (5, "two\x0bWORDS"),
        (6, "two words\0"),
        (7, "two\xa0words"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [
        (10, long_text),
        (11, replace_words(long_text, 1, 100)),
        *[(12, "a a a a a a")] * 50,
        (12, "é"),
    ]
    rows += [
        (13, " ".join(words)),
        (14, " ".join(words[:20])),
        (15, " ".join(words[4:])),
    ]
    result = find_similarity_components(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (None, 0, None),
        (None, 1, 5),
        (5, 1, 5),
    ]
    expected += [
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 9),
        (10, 149_997, 10),
        (11, 149_997, 10),
    ]
    expected += [
        *[(12, 1, 12)] * 50,
        (12, 1, 9),
        (13, 20, 13),
        (14, 17, 13),
        (15, 16, 15),
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_empty_input_has_no_components(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_verification_input_is_bounded_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    base_text = prose(1, 200)
    passage = prose(2, 150)
    original_verify = set_verification._verify
    row_counts = []

    def spy_verify(assignments, *args):
        row_counts.append(assignments.distinct().count())
        return original_verify(assignments, *args)

    monkeypatch.setattr(set_verification, "_verify", spy_verify)
    texts = [
        base_text,
        *(replace_words(base_text, seed, 1 + seed % 3) for seed in range(600)),
    ]
    texts += [
        f"{passage} {prose(f'own{n}', 30, 'abcdefghijklmnopqrstuvwxyz')}"
        for n in range(600)
    ]
    result = find_similarity_components(
        documents(spark, enumerate(texts)), block_tokens=4000
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [0] * 601 + list(
        range(601, 1201)
    )
    assert sum(row_counts) < 5 * len(texts)


def test_probe_allocation_avoids_shared_passage(spark):
    texts = [f"{prose('passage', 200)} {prose(n, 200)}" for n in range(300)]
    docs = jaccard_join._prepare_docs(
        documents(spark, enumerate(texts)), "doc_id", "text"
    )
    shared_entries = jaccard_join._find_shared_entries(docs, JaccardConfig())
    _, distinct_texts = jaccard_join._deduplicate_texts(docs, JaccardConfig())
    probes = jaccard_join._allocate_probes(
        shared_entries, distinct_texts, JaccardConfig()
    )
    n_sharing, n_probing = (
        df.select("tag").distinct().count() for df in (shared_entries, probes)
    )
    assert n_sharing > 290 and n_probing < 10
