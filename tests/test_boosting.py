"""Tests for histogram-based boosting: MLlib parity, partitioning invariance and resource use."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrameWriter

from panelrisk.learning import binning, boosting, fitting
from panelrisk.learning.learners import BOOSTED, BOOSTED_DEEP, Learner
from panelrisk.schema import ROW_KEY
from panelrisk.sources.tables import read_features


def test_matches_mllib_without_subsampling(spark, cohort_dir):
    features_df = read_features(spark, cohort_dir)
    model = fitting.fit_all_rows(
        BOOSTED_DEEP, features_df, trees=7, row_fraction=1, feature_fraction=1
    )
    mllib_params = {"maxIter": 7, "maxDepth": 5, "minInstancesPerNode": 20}
    mllib_model = fitting.fit_all_rows(
        Learner.supplied("gbt", GBTClassifier, {}), features_df, **mllib_params
    )
    actual, expected = (
        fitted.predict(features_df).sort(*ROW_KEY).toPandas().y_prob
        for fitted in (model, mllib_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-8)
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=1e-6)


def test_boosted_trees_are_independent_of_partitioning(spark, cohort_dir, monkeypatch):
    def fit_nodes(num_partitions: int) -> list:
        features_df = read_features(spark, cohort_dir).repartition(num_partitions, "hr")
        return (
            fitting.fit_all_rows(BOOSTED, features_df, trees=6).to_stored(spark).nodes
        )

    single_block_nodes = fit_nodes(1)
    monkeypatch.setattr(binning, "_PIECE_ROWS", 100)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 200)
    assert fit_nodes(5) == single_block_nodes


def test_blocks_are_cached_deserialized_for_every_pass(spark, cohort_dir, monkeypatch):
    storage_levels = []

    def record_storage_level(blocks, count):
        storage_levels.append(blocks.getStorageLevel())
        return binning.add_up(blocks, count)

    monkeypatch.setattr(boosting, "add_up", record_storage_level)
    fitting.fit_all_rows(BOOSTED, read_features(spark, cohort_dir), trees=6, depth=1)
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 6


def test_partial_histogram_aggregation_produces_same_trees(
    spark, cohort_dir, monkeypatch
):
    def fit_nodes() -> list:
        features_df = read_features(spark, cohort_dir)
        return (
            fitting.fit_all_rows(BOOSTED, features_df, trees=2).to_stored(spark).nodes
        )

    baseline_nodes = fit_nodes()
    monkeypatch.setattr(binning, "_PIECE_ROWS", 20)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 20)
    monkeypatch.setattr(boosting, "_EXACT_ROWS", 40)
    assert fit_nodes() == baseline_nodes


def test_single_fit_does_not_write_training_data(spark, cohort_dir, monkeypatch):
    written_paths = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda _, path: written_paths.append(path)
    )
    fitted = fitting.fit_all_rows(
        BOOSTED, read_features(spark, cohort_dir, "train"), trees=1
    )
    assert not written_paths and sum(fitted.importances().values()) == pytest.approx(1)
