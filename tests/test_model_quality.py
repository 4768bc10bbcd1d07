"""Test model quality with default settings on the sample cohort, and independence of core count."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelrisk.queries import training
from panelrisk.session import run_in_parallel
from tests.support import auroc, data_dir

FIT_SCRIPT = """
import sys
from panelrisk.queries.training import boosted_model
from panelrisk.session import build_session
cores, tables, output = sys.argv[1:]
spark = build_session({"spark.master": f"local[{cores}]", "spark.driver.memory": "2g"})
boosted_model(spark, tables, trees=3).write.parquet(output)
"""

MODELS = (
    training.logistic_model,
    training.forest_model,
    training.boosted_model,
    training.boosted_deep_model,
)


@pytest.fixture(scope="module")
def scores(spark) -> dict:
    """Fit the models concurrently and return the results keyed by query."""
    queries = (*MODELS, training.cross_hospital_validation)
    results = run_in_parallel(
        spark, lambda query: query(spark, data_dir("sf0.1")).toPandas(), queries
    )
    return dict(zip(queries, results))


@pytest.mark.parametrize("query", MODELS)
def test_model_generalises_to_held_out_patients(scores, query):
    scored = scores[query]
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert test.patient_id[test.y_true == 1].nunique() >= 20
    assert train.y_prob[train.y_true == 1].mean() > 0.5
    assert (
        auroc(train.y_true, train.y_prob) > 0.8
        and auroc(test.y_true, test.y_prob) > 0.7
    )


def test_final_model_generalises_across_hospitals(scores):
    report = scores[training.cross_hospital_validation]
    row_metrics, patient_metrics = (
        report[report.case_level == level] for level in ("row", "patient")
    )
    assert (
        len(row_metrics) == len(patient_metrics) == 4
        and patient_metrics.n_positives.min() >= 20
    )
    assert row_metrics.auroc.min() > 0.7


def test_fit_is_independent_of_core_count(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    sort_keys = ["patient_id", "time_step"]
    command = [sys.executable, "-c", FIT_SCRIPT, "2", input_dir, f"{tmp_path}/scores"]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    two_core_scores = pd.read_parquet(tmp_path / "scores").sort_values(sort_keys)
    all_core_scores = (
        training.boosted_model(spark, input_dir, trees=3)
        .toPandas()
        .sort_values(sort_keys)
    )
    assert (all_core_scores.split == "train").sum() > 60_000
    np.testing.assert_allclose(
        two_core_scores.y_prob, all_core_scores.y_prob, atol=1e-9
    )
