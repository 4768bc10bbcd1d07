"""Test that models learn a synthetic signal without leakage from held-out patients."""

import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from panelrisk.learning import fitting
from panelrisk.learning.learners import BOOSTED, FOREST, LEARNERS
from panelrisk.operators.frames import aggregate, with_columns
from panelrisk.queries import training
from panelrisk.settings import ALL_MODELS, TrainSettings
from panelrisk.sources.tables import read_features, write_table
from tests.support import assert_same_rows, auroc, data_dir, read_csv_report

FEATURES = ["hr", "lactate", "hosp_adm_time", "gender", "ph", "iculos"]
SMALL_SEARCH = TrainSettings(
    candidates=2, folds=2, forest_scale=0.1, boosting_scale=0.01
)


@pytest.mark.parametrize(
    "query",
    [
        training.logistic_model,
        partial(training.forest_model, trees=5),
        partial(training.boosted_deep_model, trees=3),
    ],
    ids=["logistic", "forest", "boosted_deep"],
)
def test_model_query_scores_every_row_once(spark, cohort, cohort_dir, query):
    scored = query(spark, cohort_dir).toPandas().merge(cohort, validate="one_to_one")
    assert len(scored) == len(cohort) and (scored.y_true == scored.sepsis_label).all()
    held_out = scored[scored.split == "test"]
    assert auroc(held_out.y_true, held_out.y_prob) > 0.85


def test_cross_validation_covers_training_rows_and_beats_chance(spark, cohort_dir):
    scores = training.out_of_fold_scores(spark, cohort_dir, trees=3).toPandas()
    assert scores.groupby("fold").size().to_dict() == dict.fromkeys(range(5), 288)
    assert auroc(scores.y_true, scores.y_prob) > 0.85
    report = training.grouped_cv_score(spark, cohort_dir).toPandas()
    assert report.n_positives.sum() == scores.y_true.sum()
    assert report.fold_score.min() > 2 * scores.y_true.mean()


def test_fit_ignores_row_order_and_test_labels(spark, cohort_dir, tmp_path):
    features_df = read_features(spark, cohort_dir)
    flip_expr = "IF(split = 'test', 1 - sepsis_label, sepsis_label)"
    flipped_df = with_columns(features_df, {"sepsis_label": flip_expr})
    write_table(flipped_df.repartition(5, "hr"), str(tmp_path), "feature_rows")
    first, second = (
        training.boosted_model(spark, path, trees=3)
        for path in (cohort_dir, str(tmp_path))
    )
    assert_same_rows(first.drop("y_true"), second.drop("y_true"))


def test_logistic_coefficients_reach_newton_method_optimum(spark):
    input_dir, inverse_reg = data_dir("sf0.01"), 0.01
    train = read_features(spark, input_dir, "train").toPandas()
    labels = train.sepsis_label.to_numpy()
    features = train.iloc[:, 4:-1].astype(float)
    iqr = (features.quantile(0.75) - features.quantile(0.25)).replace(0, 1)
    binary = features.loc[:, features.isin([0, 1]).all()]
    scaled = ((features - features.median()) / iqr).assign(**binary)
    matrix = scaled.assign(intercept=1.0).to_numpy()
    weights = inverse_reg * len(labels) / (2 * np.bincount(labels)[labels])
    l2_mask = np.r_[np.ones(features.shape[1]), 0]

    def objective(beta):
        losses = np.logaddexp(0, (1 - 2 * labels) * (matrix @ beta))
        return (l2_mask * beta**2).sum() / 2 + weights @ losses

    optimum = np.zeros(matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-matrix @ optimum))
        hessian = (matrix.T * weights * p * (1 - p)) @ matrix + np.diag(l2_mask)
        optimum -= np.linalg.solve(
            hessian, matrix.T @ (weights * (p - labels)) + l2_mask * optimum
        )

    result = (
        training.logistic_coefficients(spark, input_dir)
        .toPandas()
        .set_index("feature_name")
    )
    coefficients = result.coefficient[[*features, "intercept"]].to_numpy()
    assert objective(coefficients) < 1.0002 * objective(optimum)
    ranked = result.dropna().sort_values("size_rank")
    assert list(ranked.size_rank) == list(range(1, 58))
    assert ranked.coefficient.abs().is_monotonic_decreasing


def test_candidates_are_distinct_and_sampled_from_grid():
    for learner in LEARNERS.values():
        candidates = learner.draw_candidates(TrainSettings(), seed=42)
        assert candidates == learner.draw_candidates(TrainSettings(), seed=42)
        assert len({tuple(params.values()) for params in candidates}) == 10
        grid = {"bins": [32], "leaf_rows": [5, 20, 100], "min_gain": [0, 0.001, 0.01]}
        grid |= learner.grid
        assert all(
            value in grid[name]
            for params in candidates
            for name, value in params.items()
        )


def test_deep_forest_uses_reported_hyperparameters(spark, cohort_dir):
    train_df = read_features(spark, cohort_dir, "train")
    fitted = fitting.fit_all_rows(FOREST, train_df, trees=10, depth=20, leaf_rows=4)
    model = fitted.model
    reported = fitted.to_stored(spark).metadata["settings"]
    assert reported == {
        "trees": 10,
        "depth": 20,
        "leaf_rows": 4,
        "min_gain": 0,
        "bins": 32,
    }
    assert (model.getMaxDepth(), model.getMinInstancesPerNode()) == (20, 4)
    assert (model.getMinWeightFractionPerNode(), model.getMinInfoGain()) == (0, 0)


def test_boosted_estimator_uses_regularisation_and_bin_settings(spark):
    settings = TrainSettings(
        boosting_leaf_rows=[7], boosting_min_gains=[0.25], tree_bins=64
    )
    estimator = BOOSTED.estimator(
        BOOSTED.draw_candidates(settings, seed=1)[0], 1.0, seed=1
    )
    assert estimator.getMinInstancesPerNode() == 7
    assert (estimator.getMinInfoGain(), estimator.getMaxBins()) == (0.25, 64)


def test_leaked_label_has_highest_feature_importance(spark, cohort_dir, tmp_path):
    leaky_df = with_columns(
        read_features(spark, cohort_dir), {"gender": "sepsis_label"}
    )
    write_table(leaky_df, str(tmp_path), "feature_rows")
    ranking = training.feature_importance(spark, str(tmp_path), trees=3).toPandas()
    assert ranking.feature_name[
        0
    ] == "gender" and ranking.importance.sum() == pytest.approx(1)
    assert ranking.set_index("feature_name").importance["ph"] == 0


def test_attribution_ranks_informative_features_first(spark, cohort_dir):
    ranking = training.fitted_model_attribution(spark, cohort_dir, trees=5).toPandas()
    assert list(ranking.sort_values("attribution_rank").feature_name[:2]) == [
        "hr",
        "lactate",
    ]


def test_reloaded_bundle_matches_fitted_model_scores(spark, cohort_dir):
    result = training.model_bundle_reload(spark, cohort_dir).toPandas()
    assert (
        len(result) == 360
        and set(result.threshold) == {0.5}
        and set(result.n_features) == {6}
    )
    np.testing.assert_allclose(
        result.y_prob_reloaded, result.y_prob_fitted, rtol=0, atol=1e-12
    )


def test_baseline_predicts_positives_at_training_prevalence(spark):
    predictions = training.baseline_model(spark, data_dir("sf0.1")).toPandas()
    rate = predictions.train_rate[0]
    n_rows = len(predictions)
    assert (
        set(predictions.y_prob) == {0, 1}
        and (predictions.y_pred == predictions.y_prob).all()
    )
    assert abs(predictions.y_prob.sum() - n_rows * rate) < 5 * np.sqrt(
        n_rows * rate * (1 - rate)
    )


@pytest.fixture(scope="module")
def trained(spark, cohort_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    return (
        output_dir,
        training.train_models(
            spark, cohort_dir, str(output_dir), SMALL_SEARCH
        ).toPandas(),
    )


def test_models_predict_every_row_at_best_f1_threshold(cohort, trained):
    _, predictions = trained
    row_counts = predictions.groupby("model_name").size()
    assert row_counts.to_dict() == dict.fromkeys(ALL_MODELS, len(cohort))
    assert (predictions.y_pred == (predictions.y_prob >= predictions.threshold)).all()
    for name in LEARNERS:
        scored = predictions[predictions.model_name == name]
        oof = scored[scored.split == "oof"]
        test = scored[scored.split == "test"]
        thresholds = np.arange(5, 96) / 100
        alerts = oof.y_prob.to_numpy() >= thresholds[:, None]
        f1 = 2 * (alerts @ oof.y_true) / (alerts.sum(axis=1) + oof.y_true.sum())
        assert set(test.threshold) == {thresholds[np.argmax(np.floor(f1 * 1e4 + 0.5))]}
        assert auroc(test.y_true, test.y_prob) > 0.8


def test_ablation_compares_both_variants_with_shared_search(
    spark, cohort_dir, tmp_path
):
    settings = replace(SMALL_SEARCH, ablation_reuses_settings=True)
    result = training.feature_ablation(
        spark, cohort_dir, str(tmp_path), settings
    ).toPandas()
    case_counts = (
        result.set_index(["variant", "case_level"]).n_cases.unstack().to_dict("index")
    )
    assert case_counts == dict.fromkeys(
        ["ablated", "full"], {"patient": 30, "row": 360}
    )
    assert (result.tp + result.fp + result.fn + result.tn == result.n_cases).all()
    assert len(read_csv_report(tmp_path, "search")) == 2
