"""Test that completed fits are reused and that cached fits do not collide."""

import json
import shutil
import threading
import time
from dataclasses import replace

import pytest

from panelrisk.learning import fitting
from panelrisk.learning.learners import BOOSTED_DEEP, BOOSTED_DEEP_ABLATED
from panelrisk.queries import training
from panelrisk.settings import TrainSettings
from tests.support import assert_same_rows, read_csv_report

SMALL_SEARCH = TrainSettings(
    candidates=2, folds=2, forest_scale=0.05, boosting_scale=0.01
)


@pytest.fixture
def fits(monkeypatch):
    """Record the learner name of each fit. The ``fits.before`` hook runs first and may block or raise."""

    class FitCalls(list):
        def before(self, learner) -> None:
            pass

    calls, original_fit = FitCalls(), fitting.fit

    def spy_fit(learner, params, design, seed, fold):
        calls.before(learner)
        calls.append(learner.name)
        return original_fit(learner, params, design, seed, fold)

    monkeypatch.setattr(fitting, "fit", spy_fit)
    return calls


def test_model_is_recommitted_when_predictions_are_missing(spark, cohort_dir, tmp_path):
    settings = replace(SMALL_SEARCH, models=("baseline",))
    expected_df = training.train_models(
        spark, cohort_dir, f"{tmp_path}/whole", settings
    )
    ignore_predictions = shutil.ignore_patterns("model_name=baseline")
    shutil.copytree(tmp_path / "whole", tmp_path / "rest", ignore=ignore_predictions)
    assert_same_rows(
        training.train_models(spark, cohort_dir, f"{tmp_path}/rest", settings),
        expected_df,
    )
    pattern = "rest/predictions.parquet/*/*/part-*"
    part_files = sorted(tmp_path.glob(pattern))
    training.train_models(spark, cohort_dir, f"{tmp_path}/rest", settings)
    assert part_files and part_files == sorted(tmp_path.glob(pattern))


def test_ablation_tunes_each_variant_and_training_reuses_fits(
    spark, cohort_dir, tmp_path, fits
):
    settings = replace(
        SMALL_SEARCH, fit_store=f"{tmp_path}/fits", models=(BOOSTED_DEEP.name,)
    )
    ablation_df = training.feature_ablation(
        spark, cohort_dir, f"{tmp_path}/ablation", settings
    )
    assert sorted(fits) == [BOOSTED_DEEP.name] * 7 + [BOOSTED_DEEP_ABLATED.name] * 7
    assert len(read_csv_report(tmp_path / "ablation", "search")) == 4
    predictions_df = training.train_models(
        spark, cohort_dir, f"{tmp_path}/training", settings
    )
    assert len(fits) == 14
    assert (
        predictions_df.first().threshold
        == ablation_df.filter("variant = 'full'").first().threshold
    )
