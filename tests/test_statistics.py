"""Test correlations and approximate statistics against pandas and NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.operators import correlation, distributions, pairwise_ranks
from panelrisk.queries import cohort, correlation_sql, profiling, profiling_sql
from panelrisk.queries.correlation import approx_spearman_matrix
from panelrisk.session import BROADCAST_BYTES
from tests.support import (
    configured,
    read_csv_report,
    collect_sorted_rows,
    run_sql,
    small_limits,
)


def make_panel(spark, pdf: pd.DataFrame):
    keyed = pdf.assign(patient_id="p", time_step=range(len(pdf)))
    return spark.createDataFrame(
        pa.Table.from_pandas(keyed, preserve_index=False)
    ).repartition(3)


@pytest.fixture(scope="module")
def sparse() -> pd.DataFrame:
    """Return continuous, tied, constant and all-null columns with different null patterns."""
    rng = np.random.default_rng(9)
    base = rng.normal(size=6000)
    pdf = pd.DataFrame(
        {
            "smooth": base,
            "skewed": np.exp(3 * base + rng.normal(size=6000)),
            "tied": np.round(-base + rng.normal(size=6000)),
            "flag": (base + rng.normal(size=6000) > 2).astype(float),
            "constant": 1.5,
            "empty": np.nan,
        }
    )
    return pdf.mask(rng.random(pdf.shape) < [0.1, 0.4, 0.3, 0, 0.2, 0])


def as_matrix(result, columns) -> np.ndarray:
    rho_by_pair = {(a, b): rho for a, b, _, rho in result.collect()}
    return np.array(
        [rho_by_pair[pair] for pair in correlation.all_pairs(columns)], dtype=float
    )


def pandas_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.corr(method="spearman").to_numpy()[np.triu_indices(pdf.shape[1], 1)]


def test_spearman_ranks_pairwise_complete_rows(spark):
    panel = make_panel(
        spark, pd.DataFrame({"x": [1, 2, 3, 4, 5], "y": [1, None, None, 3, 2]})
    )
    actual = correlation.spearman(panel, [("x", "y"), ("y", "x"), ("x", "unknown")])
    assert collect_sorted_rows(actual) == [("x", "y", 3, 0.5), ("y", "x", 3, 0.5)]


def test_spearman_matches_pandas_on_broadcast_and_join_paths(spark, sparse):
    panel = make_panel(spark, sparse)
    pairs = correlation.all_pairs(sparse.columns)
    broadcast = as_matrix(correlation.spearman(panel, pairs), sparse.columns)
    with small_limits(spark, group_rows=500):
        joined = as_matrix(correlation.spearman(panel, pairs), sparse.columns)
    np.testing.assert_allclose(broadcast, pandas_matrix(sparse), atol=1e-12)
    np.testing.assert_allclose(joined, pandas_matrix(sparse), atol=1e-12)


def test_spearman_joins_ranks_only_for_high_cardinality_columns(
    spark, sparse, monkeypatch
):
    pdf = sparse.drop(columns="skewed")
    joined = []
    original_join = pairwise_ranks._with_ranks_of

    def join_spy(large_columns, *args):
        joined.extend(large_columns)
        return original_join(large_columns, *args)

    monkeypatch.setattr(pairwise_ranks, "_with_ranks_of", join_spy)
    with configured(spark, {BROADCAST_BYTES: 10_000}):
        actual = correlation.spearman(
            make_panel(spark, pdf), correlation.all_pairs(pdf)
        )
    np.testing.assert_allclose(as_matrix(actual, pdf), pandas_matrix(pdf), atol=1e-12)
    assert joined == [0]


@pytest.mark.parametrize("bins", [512, 4], ids=["fine bins", "bins too coarse"])
def test_approximate_spearman_is_within_tolerance(spark, sparse, bins):
    pairs = correlation.all_pairs(sparse.columns)
    actual = correlation.approximate_spearman(
        make_panel(spark, sparse), pairs, bins=bins
    )
    np.testing.assert_allclose(
        as_matrix(actual, sparse.columns), pandas_matrix(sparse), atol=0.02
    )


def test_approximate_percentiles_and_distinct_counts(spark, sparse):
    profile = distributions.approximate_profile(
        make_panel(spark, sparse), list(sparse.columns)
    )
    for row in profile.collect():
        values = sparse[row.variable_name].dropna()
        assert row.n_values == len(values)
        assert abs(row.approx_distinct - values.nunique()) <= 0.05 * values.nunique()
        for name, quantile in distributions.PERCENTILES.items():
            if values.empty:
                assert row[name] is None
            else:
                assert (values < row[name]).sum() <= (quantile + 0.001) * len(
                    values
                ) + 1
                assert (values <= row[name]).sum() >= (quantile - 0.001) * len(
                    values
                ) - 1


def test_approximations_match_exact_sql_on_edge_cases(spark, odd_dir):
    exact = run_sql(odd_dir, correlation_sql.SPEARMAN_MATRIX).to_pandas()
    pairs = approx_spearman_matrix(spark, odd_dir).toPandas().merge(exact)
    assert len(pairs) == 703
    np.testing.assert_allclose(pairs.approx_rho, pairs.rho, atol=0.02)
    exact = run_sql(odd_dir, profiling_sql.VARIABILITY).to_pandas()
    variables = (
        profiling.approx_variable_profile(spark, odd_dir).toPandas().merge(exact)
    )
    assert len(variables) == 40
    np.testing.assert_allclose(
        variables.approx_distinct, variables.n_distinct, rtol=0.05
    )


def test_skewness_is_bias_corrected(spark):
    pdf = pd.DataFrame({"x": [1, 2, 4, 10], "flat": 0.1, "few": [1, 2, None, None]})
    actual = collect_sorted_rows(
        distributions.skewness(make_panel(spark, pdf), list(pdf)), "skew_rank"
    )
    expected = pytest.approx(pdf.x.skew())
    assert actual == [("x", 4, expected, 1), ("flat", 4, 0, 2), ("few", 2, None, 3)]


def test_patient_timeline_returns_requested_patient(spark, odd_dir):
    timeline = cohort.patient_timeline(spark, odd_dir, "C_élan")
    summary = timeline.select(
        "time_step", "n_rows", "first_step", "last_step", "onset_step"
    )
    assert collect_sorted_rows(summary) == [
        (step, 3, 12, 14, None) for step in (12, 13, 14)
    ]


def test_exploratory_report_matches_standalone_queries(spark, odd_dir, tmp_path):
    profiling.exploratory_report(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 26
    assert len(read_csv_report(tmp_path, "spearman_matrix")) == 703
    shared_count_queries = (
        profiling.box_stats,
        profiling.median_gaps,
        profiling.outlier_advice,
        profiling.variable_histograms,
    )
    for query in shared_count_queries:
        expected = query(spark, odd_dir).toPandas()
        actual = read_csv_report(tmp_path, query.__name__)
        sort_columns = list(expected.columns[:3])
        pd.testing.assert_frame_equal(
            actual.sort_values(sort_columns, ignore_index=True),
            expected.sort_values(sort_columns, ignore_index=True),
            check_dtype=False,
        )
