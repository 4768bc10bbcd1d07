"""Tests that random forest splits are optimal and independent of how subtrees are distributed."""

import numpy as np
import pandas as pd
import pytest

from panelrisk.learning import fitting, forest
from panelrisk.learning.ensembles import ROOT, SplitRule
from panelrisk.learning.learners import FOREST
from panelrisk.session import GROUP_ROWS, MODEL_NODES
from panelrisk.sources.tables import read_features
from tests.support import configured


def test_nodes_are_independent_of_subtree_and_batch_size(
    spark, cohort_dir, monkeypatch
):
    def fit_nodes() -> list:
        features_df = read_features(spark, cohort_dir)
        fitted = fitting.fit_all_rows(
            FOREST, features_df, trees=4, depth=9, leaf_rows=1
        )
        return fitted.to_stored(spark).nodes

    baseline_nodes = fit_nodes()
    monkeypatch.setattr(forest, "_WAVE_ROWS", 3600)
    with configured(spark, {GROUP_ROWS: 20}):
        assert fit_nodes() == baseline_nodes and len(baseline_nodes) > 300


def test_large_forest_is_stored_directly_in_node_table(spark, cohort_dir):
    features_df = read_features(spark, cohort_dir)
    with configured(spark, {MODEL_NODES: 400}):
        model = fitting.fit_all_rows(
            FOREST, features_df, trees=6, depth=20, leaf_rows=1
        ).model
    assert (
        list(model.fields) == ["node_table"] and model.fields["node_table"].n_trees == 6
    )


def test_every_node_uses_best_split_among_sampled_features():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 6, (400, 5), np.uint8)
    sample_counts = rng.integers(1, 4, 400)
    labels = (bins[:, 0] + rng.normal(0, 2, 400) > 4).astype(np.uint8)
    rule = SplitRule(
        (0.7, 2.0), 5, 3, least_rows=4, least_weight=0, least_gain=0, seed=1
    )
    levels = forest._grow_levels(
        forest._Frontier(rule, 6, 5, {}, []), ROOT, bins, labels, sample_counts
    )
    weights = sample_counts * np.take(rule.class_weights, labels)
    node_masks = {ROOT: np.ones(400, bool)}

    def impurity(mask: np.ndarray) -> float:
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * positive_rate * (1 - positive_rate)

    for node in pd.concat(map(pd.DataFrame, levels)).itertuples():
        mask, gains = node_masks.pop(node.node_id), {}
        assert node.cover == sample_counts[mask].sum()
        assert node.share == pytest.approx(
            np.average(labels[mask], weights=weights[mask])
        )
        for feature in rule.drawn_features(np.array([node.node_id]))[0]:
            for split_bin in range(5 if node.node_id < 2**5 else 0):
                child_masks = mask & (bins[:, feature] <= split_bin), mask & (
                    bins[:, feature] > split_bin
                )
                if (
                    min(sample_counts[child_mask].sum() for child_mask in child_masks)
                    >= 4
                ):
                    gains[feature, split_bin] = impurity(mask) - sum(
                        map(impurity, child_masks)
                    )
                    if node.gain and (feature, split_bin) == (
                        node.feature,
                        node.last_bin,
                    ):
                        assert node.gain == pytest.approx(gains[feature, split_bin])
                        node_masks |= dict(
                            enumerate(child_masks, start=2 * node.node_id)
                        )
        assert node.gain == pytest.approx(max(gains.values(), default=0), abs=1e-9)
    assert not node_masks
