"""Test export, scoring and node cover counts for forests that exceed the node limit."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelrisk.learning import fitting
from panelrisk.learning.learners import FOREST
from panelrisk.operators import traversal
from panelrisk.queries import scoring as queries
from panelrisk.queries import training
from panelrisk.schema import ROW_KEY
from panelrisk.session import MODEL_NODES
from panelrisk.sources.tables import read_features
from panelrisk.sources.trees import read_node_table
from tests.support import assert_same_rows, auroc, configured


def test_exported_nodes_reproduce_covers_and_saved_predictions(
    spark, cohort, cohort_dir, tmp_path
):
    with configured(spark, {MODEL_NODES: 500}):
        nodes = training.export_tree_model(
            spark, cohort_dir, str(tmp_path), trees=10
        ).collect()
    nodes_by_id = {node.node_id: node for node in nodes}
    leaf_sums = np.zeros(len(cohort))
    visited = []

    def traverse(node_id: int, root_id: int, row_mask: np.ndarray) -> None:
        node = nodes_by_id[node_id]
        visited.append(node_id)
        assert (node.root_id, node.cover) == (
            root_id,
            (cohort.split[row_mask] == "train").sum(),
        )
        if node.is_leaf:
            assert node[3:7] == ("", 0, node_id, node_id)
            leaf_sums[row_mask] += node.leaf_value
            return
        assert node.leaf_value == 0
        left_mask = cohort[node.feature_name].to_numpy() <= node.split_value
        traverse(node.left_id, root_id, row_mask & left_mask)
        traverse(node.right_id, root_id, row_mask & ~left_mask)

    for root in {node.root_id for node in nodes}:
        traverse(root, root, np.ones(len(cohort), bool))
    assert sorted(visited) == sorted(node.node_id for node in nodes)
    scores = pd.read_parquet(tmp_path / "scores.parquet")
    scores = scores.merge(cohort.assign(wanted=leaf_sums / 10), on=ROW_KEY)
    assert len(scores) == 360 and auroc(scores.sepsis_label, scores.wanted) > 0.8
    np.testing.assert_allclose(
        scores.sepsis_probability, scores.wanted, rtol=0, atol=1e-12
    )


def test_covers_are_unchanged_when_computed_in_chunks(spark, cohort_dir, monkeypatch):
    df = read_features(spark, cohort_dir)
    with configured(
        spark, {MODEL_NODES: 300, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    ):
        forest = fitting.fit_all_rows(
            FOREST, df, trees=4, depth=20, leaf_rows=1
        ).to_stored(spark)
        expected = traversal.with_covers(forest, df)
        monkeypatch.setattr(traversal, "_COVERS_AT_ONCE", 1)
        monkeypatch.setattr(traversal, "_ROWS_AT_ONCE", 100)
        chunked = traversal.with_covers(forest, df)
    assert_same_rows(
        *(read_node_table(spark, model.node_table) for model in (chunked, expected))
    )
