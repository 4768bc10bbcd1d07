"""Model evaluation and comparison based on logged predictions.

Predictions with a null label or score are excluded from all metrics.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.functions.sql import literal
from panelrisk.operators import intervals, metrics, selection, thresholds
from panelrisk.operators.frames import keep
from panelrisk.plans.evaluate import evaluate_and_publish
from panelrisk.queries.reporting import write_and_return_report
from panelrisk.schema import ROW_KEY
from panelrisk.session import scratch_folder
from panelrisk.settings import EvaluateSettings
from panelrisk.sources import predictions
from panelrisk.sources.models import SERVING_MODEL, load_model, read_thresholds
from panelrisk.sources.tables import read_features, read_table

_RUN = ["model_name", "split"]


def _read_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return metrics.filter_valid_predictions(
        read_table(spark, data_dir, "model_scores"), split
    )


def row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level (patient-hour) metrics for each model and split at threshold 0.5."""
    metrics_df = metrics.case_metrics(_read_scores(spark, data_dir), _RUN)
    return metrics_df.drop("threshold").withColumnRenamed("n_cases", "n_rows")


def patient_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient-level metrics for each model and split at threshold 0.5."""
    metrics_df = metrics.case_metrics(
        metrics.patient_cases(_read_scores(spark, data_dir), _RUN), _RUN
    )
    return metrics_df.drop("threshold").withColumnRenamed("n_cases", "n_patients")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUROC and AUPRC to within 0.005 using a score histogram."""
    return metrics.approximate_aucs(_read_scores(spark, data_dir), _RUN)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test ROC curve, with one point per distinct score."""
    return metrics.roc_points(
        metrics.score_curve(_read_scores(spark, data_dir, "test"))
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision-recall curve, with one point per distinct score."""
    return metrics.precision_recall_points(
        metrics.score_curve(_read_scores(spark, data_dir, "test"))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's out-of-fold metrics at thresholds from 0.05 to 0.95."""
    sweep_df = thresholds.threshold_sweep(_read_scores(spark, data_dir, "oof"))
    return write_and_return_report(sweep_df, "threshold_sweep", output, ["model_name"])


def best_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None, metric: str = "f1"
) -> DataFrame:
    """Select each model's threshold on out-of-fold scores and evaluate it on the test split."""
    thresholds_df = thresholds.choose_thresholds(_read_scores(spark, data_dir), metric)
    return write_and_return_report(thresholds_df, "thresholds", output)


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix at row and patient level."""
    test_scores_df = _read_scores(spark, data_dir, "test")
    return metrics.confusion_cells(test_scores_df, read_thresholds(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Return the best model per metric and level to show sensitivity to the selection criterion.

    Selecting on the ``oof`` split avoids selection bias in the best model's test metrics.
    """
    scores_df = _read_scores(spark, data_dir, split)
    return selection.winners(
        metrics.metrics_by_level(scores_df, read_thresholds(spark, data_dir))
    )


def model_confidence_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assess whether the best model significantly outperforms the others on the test patients.

    Returns 95% confidence intervals for each model's AUROC and AUPRC, and for its difference from
    the best model.
    """
    return intervals.confidence_intervals(
        _read_scores(spark, data_dir, "test"), resamples, seed=seed
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: EvaluateSettings = EvaluateSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank models on their test predictions, then explain and publish the best model."""
    output_dir = output or scratch_folder(spark, "evaluation")
    test_scores_df = _read_scores(spark, data_dir, "test")
    return evaluate_and_publish(
        by_level=metrics.metrics_by_level(
            test_scores_df, read_thresholds(spark, data_dir)
        ),
        predictions=test_scores_df,
        test_features=read_features(spark, data_dir, "test"),
        load_model=partial(load_model, spark, data_dir),
        folder=output_dir,
        serving_folder=f"{output_dir}/serving",
        settings=settings,
        seed=seed,
    )


def prediction_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all predictions, overwrite those of the serving model, and read back the test split."""
    output_dir = output or scratch_folder(spark, "store")
    scores_df = read_table(spark, data_dir, "model_scores")
    model_thresholds = read_thresholds(spark, data_dir)
    serving_scores_df = scores_df.filter(f"model_name = {literal(SERVING_MODEL)}")
    predictions.write_predictions(scores_df, model_thresholds, output_dir)
    predictions.write_predictions(serving_scores_df, model_thresholds, output_dir)
    test_scores_df = predictions.require_test_predictions(
        predictions.read_predictions(spark, output_dir)
    )
    return keep(
        test_scores_df,
        *_RUN,
        *ROW_KEY,
        "iculos",
        "hospital",
        "y_true",
        "y_prob",
        "y_pred",
    )
