"""Test that source mixing meets its targets and samples documents without bias."""

import math
import random
from collections import defaultdict

import pandas as pd
import pytest

from panelrisk.llm.mixing import mix_sources, repeat_rows
from panelrisk.llm.recipe import source_weights, word_count
from panelrisk.operators.frames import create_local_dataframe, stored
from tests.llm.corpora import chained_hash, documents, with_conflicting_columns
from tests.support import configured, small_limits

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, words long"


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sources_meet_capped_targets_with_deep_reduction_tree(spark):
    rng = random.Random(4)
    counts = {"big": 3000, "capped later": 330, "plain": 500, "tiny": 5, "wordless": 3}
    weights = {"big": 1, "capped later": 2, "plain": 2, "tiny": 5, "wordless": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, s, rng.randint(1, 60) * (s != "wordless")) for n, s in enumerate(sources)
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SIZE_SCHEMA)
    with small_limits(spark):
        result = mix_sources(docs, weights, "words", fan_in=8).toPandas()
    rerun = mix_sources(docs.repartition(5), weights, "words", fan_in=8).toPandas()
    assert dict(zip(result.doc_id, result.copies)) == dict(
        zip(rerun.doc_id, rerun.copies)
    )
    targets = reference_capped_targets(
        result.groupby("source").words.sum().to_dict(), weights
    )
    for source, group in result.groupby("source"):
        assert group.target.tolist() == pytest.approx(
            [targets[source]] * counts[source]
        )
        assert set(group.source_size) == {group.words.sum()}
        assert abs((group.copies * group.words).sum() - targets[source]) <= 30
        assert group.copies.max() <= min(3, group.copies.min() + 1)
    assert set(result.copies[result.source == "capped later"]) == {3}


def reference_pivotal_rounding(
    sizes: dict[int, int], rate: float, fan_in: int
) -> dict[int, int]:
    """Return the copy count for each row key using sequential pairwise pivotal rounding."""
    mass = {key: rate % 1 * size for key, size in sizes.items()}
    undecided, level = list(sizes), 0
    while len(undecided) > 1:
        level, groups = level + 1, defaultdict(list)
        for key in sorted(undecided, key=lambda key: (-sizes[key], key)):
            groups[
                chained_hash(level, key, 1) % math.ceil(len(sizes) / fan_in**level)
            ].append(key)
        undecided = []
        for pivot, *candidates in groups.values():
            for candidate in candidates:
                gain = min(sizes[pivot] - mass[pivot], mass[candidate])
                loss = min(sizes[candidate] - mass[candidate], mass[pivot])
                uniform_draw = chained_hash(-level, candidate, 1) % 2**64 / 2**64
                delta = gain if uniform_draw * (gain + loss) < loss else -loss
                mass[pivot], mass[candidate] = (
                    mass[pivot] + delta,
                    mass[candidate] - delta,
                )
                pivot = candidate if mass[pivot] in (0, sizes[pivot]) else pivot
            if mass[pivot]:
                undecided.append(pivot)
    return {key: int(rate) + (2 * mass[key] >= size) for key, size in sizes.items()}


def test_copy_counts_match_sequential_pivotal_rounding(spark):
    rng = random.Random(6)
    rows = [(n, "only", rng.randint(1, 60)) for n in range(500)]
    mixed = mix_sources(
        create_local_dataframe(spark, rows, DOCUMENT_SIZE_SCHEMA),
        {"only": 1},
        "words",
        1.375,
        fan_in=5,
    )
    keys = [chained_hash(42, "=only", doc_id) for doc_id, _, _ in rows]
    expected = reference_pivotal_rounding(
        {key: row[2] for key, row in zip(keys, rows)}, 1.375, fan_in=5
    )
    assert [row.copies for row in sorted(mixed.collect())] == [
        expected[key] for key in keys
    ]


def test_broadcasts_small_sampling_results_to_avoid_shuffling_texts(spark):
    docs = stored(
        documents(spark, [(n, "some words", None, "s") for n in range(20)]), "docs"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mixed = mix_sources(docs, {"s": 1}, word_count(), budget_share=1.5)
        plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sum(row.copies for row in mixed.collect()) == 30


def test_very_long_text_is_counted_and_sampled_without_truncation(spark):
    docs = documents(
        spark, [(1, "word " * 500_000, None, "s"), (2, "two words", None, "s")]
    )
    mixed = mix_sources(docs, {"s": 1}, word_count(), budget_share=2.0)
    result = sorted(mixed.selectExpr("size", "copies", "length(text)").collect())
    assert [tuple(row) for row in result] == [(2, 2, 9), (500_000, 2, 2_500_000)]


def test_inclusion_probability_is_independent_of_document_size(spark):
    rows = [(n, "only", (1, 10, 100)[n % 3]) for n in range(18_000)]
    mixed = mix_sources(
        create_local_dataframe(spark, rows, DOCUMENT_SIZE_SCHEMA),
        {"only": 1},
        "words",
        budget_share=0.3,
    )
    inclusion_rates = mixed.toPandas().groupby("words").copies.mean()
    assert inclusion_rates.tolist() == pytest.approx([0.3] * 3, abs=0.02)


def test_samples_and_repeats_edge_case_rows_individually(spark):
    rows = [(None, "a b", None, None)] * 40 + [
        (1, None, None, "s"),
        (1, " \t\n", None, "s"),
    ]
    rows += [(2, "a\N{NO-BREAK SPACE}b c", None, "s")] * 20 + [
        (3, "w " * 40, None, "unweighted")
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mix_sources(docs, {None: 1, "s": 3, "absent": 9}, word_count())
    result = repeat_rows(mixed).toArrow().to_pandas()
    assert result.source.value_counts(dropna=False).to_dict() == {"s": 60, None: 20}
    assert set(result["size"]) == {2} and set(result.key) == {"mine"}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, source_weights(docs), word_count()).collect() == []


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["b", None, "Z", "a10", "a2", "😀", "￮"]
    weights = source_weights(
        documents(spark, [(1, "", None, name) for name in names])
    ).toPandas()
    expected = pd.Series(
        [5, 2, 1, 5, 2, 1, 5], ["Z", "a10", "a2", "b", "￮", "😀", None]
    )
    assert dict(zip(weights.source, weights.weight)) == expected.to_dict()
