"""Tests for running aggregates, joins, quantiles and helpers, with and without group splitting."""

import random
from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from panelrisk.functions.sql import bucket_index, literal
from panelrisk.operators import ordering, quantiles
from panelrisk.operators.frames import (
    aggregate,
    collect_small,
    exceeds,
    fill_grid,
    create_local_dataframe,
    union_all,
)
from panelrisk.operators.joins import join_patients, salted_join
from tests.support import (
    assert_same_rows,
    configured,
    collect_sorted_rows,
    small_limits,
)


@pytest.fixture(params=["whole", "split"])
def any_size(request, spark):
    """Run a test once with the default plans and once with the plans for oversized groups."""
    with small_limits(spark) if request.param == "split" else nullcontext():
        yield


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = random.Random(7)
    return pd.DataFrame(
        {
            "key": [rng.choice(["hot"] * 8 + ["a", "b"]) for _ in range(300)]
            + ["alone"],
            "size": [rng.randint(-5, 5) for _ in range(301)],
            "name": [f"n{number:03d}" for number in rng.sample(range(301), 301)],
        }
    )


def as_arrow(pdf: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(pdf, preserve_index=False)


def test_running_sums_and_positions(spark, any_size, skewed):
    df = spark.createDataFrame(as_arrow(skewed))
    order_by = ["size DESC", "name"]
    sorted_pdf = skewed.sort_values(["size", "name"], ascending=[False, True])
    sizes = sorted_pdf.groupby("key")["size"]
    expected_sums = sorted_pdf.assign(
        size_through=sizes.cumsum(), size_total=sizes.transform("sum")
    )
    assert_same_rows(
        ordering.with_running_sums(df, ["key"], order_by, ["size"]),
        as_arrow(expected_sums),
    )
    expected_positions = sorted_pdf.assign(position=range(1, len(sorted_pdf) + 1))
    assert_same_rows(
        ordering.with_position(df, [], order_by), as_arrow(expected_positions)
    )


def test_prior_max_excludes_current_row(spark, any_size, skewed):
    trending_pdf = skewed.sort_values("name").assign(
        size=lambda pdf: pdf["size"] + np.arange(301) // 9
    )
    expected_max = trending_pdf.groupby("key")["size"].transform(
        lambda sizes: sizes.cummax().shift()
    )
    df = spark.createDataFrame(as_arrow(trending_pdf))
    actual_df = ordering.with_prior_max(df, ["key"], ["name"], "size")
    assert_same_rows(actual_df, as_arrow(trending_pdf.assign(prior_max=expected_max)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    skewed_key_expr = "IF(id < 200, id % 2, id % 9) AS patient_id"
    hours_df = spark.range(300).selectExpr(skewed_key_expr, "id AS time_step")
    patients_df = spark.range(1, 12).selectExpr("id AS patient_id", "id * 10 AS fact")
    assert_same_rows(
        join_patients(hours_df, patients_df, how),
        hours_df.join(patients_df, "patient_id", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("0L AS key", "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with small_limits(spark):
            joined_df = salted_join(
                df, spark.range(1).toDF("key"), ["key"], spread_by=["id"]
            )
            partition_counts = (
                joined_df.selectExpr("spark_partition_id() AS id")
                .groupBy("id")
                .count()
                .collect()
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 4000 / 3


def test_quantiles_and_moments_match_numpy(spark, any_size):
    rng = np.random.default_rng(8)
    groups = {
        "tied": rng.integers(0, 9, 701).astype(float),
        "far_from_zero": 1e9 + rng.integers(0, 64, 50) / 64,
        "four": np.array([1.0, 2.0, 4.0, 10.0]),
        "constant": np.full(3, 0.1),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = create_local_dataframe(
        spark, [*rows, ("four", None), ("four", np.nan)], "name string, x double"
    )
    probabilities = (0, 0.01, 0.25, 0.5, 0.75, 0.99, 1)
    distribution_df = quantiles.distribution(
        quantiles.value_counts(df, ["x"], ["name"]), ["name"]
    )
    statistics = (
        quantiles.MEAN,
        quantiles.STD,
        *map(quantiles.quantile, probabilities),
    )
    for name, *actual in aggregate(distribution_df, ["name"], *statistics).collect():
        values = groups[name]
        expected = [
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, probabilities),
        ]
        assert actual == pytest.approx(expected, rel=1e-12, abs=1e-9)


RECORDS = st.dictionaries(
    st.tuples(
        st.sampled_from("aaab"), st.one_of(st.integers(-6, 30), st.integers(0, 300))
    ),
    st.tuples(*[st.one_of(st.none(), st.none(), st.integers(0, 99).map(float))] * 2),
    min_size=12,
    max_size=60,
)


def test_fill_grid_adds_missing_cells(spark):
    report_df = create_local_dataframe(
        spark, [("m", "b", 3, 0.5)], "key string, cell string, n int, mean double"
    )
    filled_df = fill_grid(report_df, ["key"], {"cell": ["a", "b"]}, zeros=["n"])
    assert collect_sorted_rows(filled_df, "cell") == [
        ("m", "a", 0, None),
        ("m", "b", 3, 0.5),
    ]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 4 AS c, 3 AS a")
    assert collect_sorted_rows(union_all([first_df, first_df, second_df])) == [
        (1, 2, None),
        (1, 2, None),
        (3, None, 4),
    ]


def test_row_limit_checks(spark):
    assert exceeds(spark.range(10), 9) and not exceeds(spark.range(10), 10)
    with pytest.raises(ValueError, match="at most 9 rows"):
        collect_small(spark.range(10), 9)


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "再測定",
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        -7,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_bucket_index_lower_bound_is_inclusive(spark):
    bucketed_df = spark.range(0, 8).selectExpr(
        "id", bucket_index("id", [1, 2, 5, 6, 6.5])
    )
    assert [bucket for _, bucket in collect_sorted_rows(bucketed_df)] == [
        0,
        1,
        2,
        2,
        2,
        3,
        4,
        5,
    ]


def test_salted_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "IF(id < 10, id, NULL) AS key")
    lookup_df = spark.range(10).selectExpr("id AS key", "true AS found")
    with small_limits(spark), configured(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(df, lookup_df, ["key"], ["id"], "left")
        result_pdf = joined_df.selectExpr(
            "spark_partition_id() AS task", "found"
        ).toPandas()
    assert (len(result_pdf), result_pdf.found.count()) == (4000, 10)
    assert result_pdf.task.value_counts().max() < 1500
