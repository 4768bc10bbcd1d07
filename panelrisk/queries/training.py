"""Queries that train, validate and tune models on the preprocessed cohort."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.alerts import DEFAULT_THRESHOLD
from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.functions.sql import literal, look_up
from panelrisk.learning import design, fitting, transfer, validation
from panelrisk.learning.discriminant import LinearDiscriminant
from panelrisk.learning.fitting import fit_all_rows
from panelrisk.learning.learners import (
    BOOSTED,
    BOOSTED_DEEP,
    BOOSTED_DEEP_ABLATED,
    FOREST,
    LOGISTIC,
    Learner,
)
from panelrisk.operators import attribution, metrics, scoring, traversal
from panelrisk.operators.frames import keep, create_local_dataframe, ensure_parallelism
from panelrisk.plans import serve, stages, train
from panelrisk.schema import LABEL, ROW_KEY
from panelrisk.session import scratch_folder
from panelrisk.settings import InputSettings, Settings, TrainSettings
from panelrisk.sources.models import load_bundle, save_bundle
from panelrisk.sources.tables import read_features, write_report
from panelrisk.sources.trees import read_node_table

_SPLITS = ("train", "test")

DISCRIMINANT = Learner.supplied(
    "discriminant", LinearDiscriminant, {"shrinkage": (0.01, 0.1, 0.5, 0.9)}
)


def _fit_and_score(
    spark: SparkSession, data_dir: str, learner: Learner, **choices: float
) -> DataFrame:
    features_df = read_features(spark, data_dir)
    fitted = fit_all_rows(learner, features_df.filter("split = 'train'"), **choices)
    return keep(fitted.predict(features_df), *ROW_KEY, "split", "y_true", "y_prob")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance the rare positive class against the negative class."""
    return design.class_weights(read_features(spark, data_dir, "train"))


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random baseline that uses the training positive rate."""
    features_df = read_features(spark, data_dir)
    positive_rate = literal(
        fitting.positive_rate(features_df.filter("split = 'train'"))
    )
    threshold = literal(DEFAULT_THRESHOLD)
    return fitting.predict_random_baseline(
        features_df.filter("split = 'test'"), positive_rate
    ).selectExpr(
        *ROW_KEY,
        "y_true",
        f"{positive_rate} AS train_rate",
        "y_prob",
        f"{threshold} AS threshold",
        f"int(y_prob >= {threshold}) AS y_pred",
    )


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on scaled training features and score all rows."""
    return _fit_and_score(spark, data_dir, LOGISTIC)


def forest_model(spark: SparkSession, data_dir: str, trees: int = 50) -> DataFrame:
    """Fit a class-balanced random forest and score all rows."""
    return _fit_and_score(spark, data_dir, FOREST, trees=trees)


def boosted_model(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Fit shallow boosted trees with the positive class upweighted and score all rows."""
    return _fit_and_score(spark, data_dir, BOOSTED, trees=trees)


def boosted_deep_model(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Fit deeper, class-balanced boosted trees and score all rows."""
    return _fit_and_score(spark, data_dir, BOOSTED_DEEP, trees=trees)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, inverse_strength: float = 0.01
) -> DataFrame:
    """Fit a regularized logistic regression to convergence and rank coefficients by magnitude."""
    train_df = read_features(spark, data_dir, "train")
    fitted = fit_all_rows(
        LOGISTIC, train_df, inverse_strength=inverse_strength, tolerance=1e-6
    )
    sorted_coefs = sorted(
        fitted.coefficients().items(), key=lambda item: (-abs(item[1]), item[0])
    )
    ranked_coefs = [
        (name, value, rank) for rank, (name, value) in enumerate(sorted_coefs, start=1)
    ]
    return create_local_dataframe(
        spark,
        [*ranked_coefs, ("intercept", fitted.model.intercept, None)],
        "feature_name string, coefficient double, size_rank int",
    )


def model_bundle_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a fitted model and score the test set with both the original and the reloaded copy."""
    features_df = read_features(spark, data_dir)
    output_dir = output or scratch_folder(spark, "bundle")
    test_df = features_df.filter("split = 'test'")
    fitted = fit_all_rows(LOGISTIC, features_df.filter("split = 'train'"))
    save_bundle(spark, fitted.to_stored(spark), output_dir)
    reloaded = load_bundle(spark, output_dir)
    return fitted.predict(
        scoring.score(test_df, reloaded), carry=scoring.RESULT_COLUMNS
    ).selectExpr(
        *ROW_KEY,
        "y_true",
        "y_prob AS y_prob_fitted",
        "sepsis_probability AS y_prob_reloaded",
        "threshold",
        f"{len(reloaded.inputs)} AS n_features",
        "alert",
    )


def export_tree_model(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = 200
) -> DataFrame:
    """Export the largest forest in the search grid as a node table and return that table.

    The bundle is saved to the ``model`` subdirectory, then reloaded from that directory alone
    and used to score the test set.
    """
    features_df = read_features(spark, data_dir)
    output_dir = output or scratch_folder(spark, "export")
    train_df, test_df = (
        ensure_parallelism(features_df, ROW_KEY).filter(features_df.split == s)
        for s in _SPLITS
    )
    fitted = fit_all_rows(FOREST, train_df, trees=trees, depth=20, leaf_rows=1)
    forest = traversal.with_covers(fitted.to_stored(spark, as_table=True), train_df)
    save_bundle(spark, forest, f"{output_dir}/model")
    reloaded = load_bundle(spark, f"{output_dir}/model")
    serve.score_features(test_df, reloaded, output_dir)
    return read_node_table(spark, reloaded.node_table).drop("missing_left")


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Compute out-of-fold boosted tree predictions on the training set, with folds by patient."""
    train_df = read_features(spark, data_dir, "train")
    predictions = validation.out_of_fold_predictions(BOOSTED, train_df, trees=trees)
    return keep(predictions, *ROW_KEY, "fold", "y_true", "y_prob")


def grouped_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic model's average precision over five patient-grouped folds."""
    train_df = read_features(spark, data_dir, "train")
    return validation.fold_report(
        validation.out_of_fold_predictions(LOGISTIC, train_df)
    )


def logistic_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate ten logistic penalty and regularization strength pairs on the same five folds."""
    train_df = read_features(spark, data_dir, "train")
    output_dir = output or scratch_folder(spark, "search")
    trials = validation.search(train_df, [LOGISTIC], settings, seed, output_dir)
    results = validation.search_table(spark, trials).selectExpr(
        "candidate_no",
        "get_json_object(settings, '$.penalty') AS penalty",
        "double(get_json_object(settings, '$.inverse_strength')) AS inverse_strength",
        "fold_scores",
        "mean_score",
        "is_best",
    )
    write_report(results, output_dir, "search")
    return results


def tree_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the random forest and both boosted models with random search on the same folds."""
    train_df = read_features(spark, data_dir, "train")
    output_dir = output or scratch_folder(spark, "search")
    trials = validation.search(
        train_df, [FOREST, BOOSTED, BOOSTED_DEEP], settings, seed, output_dir
    )
    results = validation.search_table(spark, trials)
    write_report(results, output_dir, "search", ["model_name"])
    return results


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune and test the deep boosted model with and without admission time to measure its impact."""
    variants = {BOOSTED_DEEP.name: "full", BOOSTED_DEEP_ABLATED.name: "ablated"}
    output_dir = output or scratch_folder(spark, "ablation")
    ablation_settings = replace(settings, models=tuple(variants))
    train.train_all(read_features(spark, data_dir), output_dir, ablation_settings, seed)
    return train.read_test_metrics(spark, output_dir).selectExpr(
        f"{look_up('model_name', variants)} AS variant",
        "case_level",
        "threshold",
        "n_cases",
        "n_positives",
        *metrics.CONFUSION_COLUMNS,
        *("precision", "recall", "f1", "auroc", "auprc"),
    )


def cross_hospital_validation(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Train the final model on each hospital separately and evaluate it on every hospital.

    The final model is the deep boosted model without admission time. A hospital whose training
    data lacks one of the classes is skipped for training but still used for evaluation.
    """
    splits = (read_features(spark, data_dir, split) for split in _SPLITS)
    predictions = transfer.transfer_predictions(
        BOOSTED_DEEP_ABLATED, *splits, trees=trees
    )
    return transfer.transfer_report(predictions)


def feature_importance(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Fit boosted trees and return the top 20 features by split gain."""
    fitted = fit_all_rows(BOOSTED, read_features(spark, data_dir, "train"), trees=trees)
    return attribution.importance_ranking(spark, fitted.importances())


def fitted_model_attribution(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Fit boosted trees and return the top 20 features by attribution magnitude on the test set."""
    features_df = read_features(spark, data_dir)
    fitted = fit_all_rows(BOOSTED, features_df.filter("split = 'train'"), trees=trees)
    test_df = ensure_parallelism(features_df.filter("split = 'test'"), ROW_KEY)
    return attribution.attribution_summary(test_df, fitted.to_stored(spark))


def train_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune, fit and save all six models, and return their out-of-fold and test predictions."""
    output_dir = output or scratch_folder(spark, "training")
    predictions = train.train_all(
        read_features(spark, data_dir), output_dir, settings, seed
    )
    return keep(
        predictions,
        "model_name",
        *ROW_KEY,
        "split",
        "y_true",
        "y_prob",
        "threshold",
        "y_pred",
    )


def train_custom_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the training job with a linear discriminant as an example of a custom classifier.

    ``plans.train.train_all`` supports any ``Learner.supplied`` classifier in the same way.
    """
    features_df = read_features(spark, data_dir)
    output_dir = output or scratch_folder(spark, "training")
    discriminant_settings = replace(settings, models=(DISCRIMINANT.name,))
    predictions = train.train_all(
        features_df, output_dir, discriminant_settings, seed, supplied=[DISCRIMINANT]
    )
    best_params = train.load_trained(spark, output_dir, DISCRIMINANT.name).metadata[
        "settings"
    ]
    shrinkage_expr = f"{literal(best_params['shrinkage'])} AS shrinkage"
    return predictions.selectExpr(
        *ROW_KEY,
        "split",
        "fold",
        shrinkage_expr,
        "y_true",
        "y_prob",
        "threshold",
        "y_pred",
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainSettings = TrainSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the pipeline from patient files to a published model, then score all rows with it.

    Only training is configurable here. Use ``plans.stages.run_stages`` to configure all stages.
    """
    output = output or scratch_folder(spark, "run")
    run_settings = Settings(
        output, InputSettings(tables=data_dir), seed, train=settings
    )
    stages.run_stages(spark, run_settings)
    stage_dirs = stages.Folders.under(output)
    features_df = read_features(spark, stage_dirs.features)
    serving_model = load_bundle(spark, stage_dirs.serving)
    output_columns = (
        LABEL,
        "split",
        "model_name",
        "sepsis_probability",
        "threshold",
        "alert",
    )
    return keep(scoring.score(features_df, serving_model), *ROW_KEY, *output_columns)
