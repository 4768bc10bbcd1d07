"""Test that shard assignment is balanced and deterministic, with contiguous slots."""

import random

import pandas as pd
import pytest

from panelrisk.llm.recipe import record_bytes
from panelrisk.llm.sharding import assign_shards, write_shards
from panelrisk.llm.splitters import split_key_ranges, compute_key_stats
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import chained_hash, documents, with_conflicting_columns
from tests.support import small_limits


def assert_balanced(df: pd.DataFrame, num_shards: int) -> None:
    sizes = df.text.fillna("").str.encode("utf-8").str.len() + 8
    totals = sizes.groupby(df.shard).sum()
    mean = sizes.sum() / num_shards
    assert set(totals.index) <= set(range(num_shards))
    assert (totals.reindex(range(num_shards)).fillna(0) - mean).abs().max() <= max(
        mean / 100, *sizes
    )
    for _, slots in df.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balances_shards_by_bytes_without_splitting_small_groups(spark, capsys):
    rng = random.Random(2)
    texts = [f"{n}{'é' * int(rng.paretovariate(2) * 10)}" for n in range(6000)]
    docs = documents(spark, enumerate(texts + texts[:1500]))
    sharded_df, rerun_df = (
        assign_shards(docs.repartition(n), 7, record_bytes()) for n in (1, 5)
    )
    result = sharded_df.toPandas().sort_values("doc_id", ignore_index=True)
    assert_balanced(result, 7)
    assert result.doc_id.tolist() == list(range(7500))
    assert result.groupby("text").shard.nunique().max() == 1
    assert result.equals(rerun_df.toPandas().sort_values("doc_id", ignore_index=True))
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_near_zero_tolerance_matches_sequential_range_partitioning(spark):
    rng = random.Random(5)
    texts = [f"{n} {'x' * rng.randint(0, 80)}" for n in range(1500)]
    result = assign_shards(
        documents(spark, enumerate(texts)), 9, record_bytes(), tolerance=1e-9
    )
    total_bytes = sum(len(text) + 8 for text in texts)
    offset = 0
    next_slot = [0] * 9
    expected = {}
    for text in sorted(texts, key=lambda text: chained_hash(42, text)):
        size = len(text) + 8
        shard = (offset + size // 2) * 9 // total_bytes
        expected[text] = shard, next_slot[shard]
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    assert {row.text: (row.shard, row.slot) for row in result.collect()} == expected


def test_skewed_texts_and_duplicate_rows_are_spread_across_shards(spark):
    rows = [(n, f"text {n}") for n in range(900)] + [
        (n, "the same") for n in range(900, 1800)
    ]
    docs = with_conflicting_columns(documents(spark, rows + [(None, None)] * 900))
    with small_limits(spark, group_rows=100):
        result = (
            assign_shards(docs, 12, record_bytes(), range_rows=50).toArrow().to_pandas()
        )
    assert len(result) == 2700 and set(result["size"]) == {"mine"}
    assert_balanced(result, 12)


@pytest.mark.parametrize(
    "texts", [[], [""], ["x" * 2_000_000, "a", "b", None]], ids=len
)
def test_fewer_rows_than_shards(spark, texts):
    result = assign_shards(
        documents(spark, enumerate(texts)), 24, record_bytes()
    ).toPandas()
    assert len(result) == len(texts)
    if texts:
        assert_balanced(result, 24)


def test_oversized_ranges_are_split_down_to_single_records(spark):
    rows = [(key, 0, 1) for key in range(2000)] + [(7, tie, 1) for tie in range(1, 800)]
    rows += [(-(2**63), 0, 500), (2**63 - 1, 2**63 - 1, 500)]
    key_stats = compute_key_stats(
        create_local_dataframe(spark, rows, "key long, tie long, size long")
    )
    ranges = split_key_ranges(
        key_stats, lambda key_range: 4 if key_range.size > 100 else 1
    )
    assert sum(key_range.rows for key_range in ranges) == len(rows)
    assert [key_range.rows for key_range in ranges if key_range.size > 100] == [1, 1]


def test_raises_when_range_count_exceeds_driver_limit(spark):
    key_stats = compute_key_stats(
        spark.range(500).selectExpr("id AS key", "0L AS tie", "1L AS size")
    )
    with pytest.raises(ValueError, match="500 ranges are over 100"):
        split_key_ranges(key_stats, lambda key_range: key_range.rows, most_ranges=100)


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs = documents(spark, ((n, f"text {n}") for n in range(60)))
    write_shards(assign_shards(docs, 3, record_bytes()), f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert_balanced(spark.read.parquet(f"{tmp_path}/shards").toPandas(), 3)
