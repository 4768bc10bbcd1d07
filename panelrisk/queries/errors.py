"""Error analysis and detection delay for test predictions, using per-model thresholds."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import delays, errors
from panelrisk.operators.frames import checkpoint
from panelrisk.operators.metrics import filter_valid_predictions
from panelrisk.queries.reporting import write_and_return_report
from panelrisk.session import scratch_folder
from panelrisk.sources.models import read_thresholds
from panelrisk.sources.tables import read_table, write_reports


def _read_test_scores_and_thresholds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    scores_df = filter_valid_predictions(
        read_table(spark, data_dir, "model_scores"), "test"
    )
    return scores_df, read_thresholds(spark, data_dir)


def _read_evaluated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "evaluated_hours")


def score_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned scores and unscored patient-hours for each model."""
    scores_df = read_table(spark, data_dir, "model_scores")
    return errors.score_alignment(scores_df, _read_evaluated_hours(spark, data_dir))


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test prediction as TP, FN, FP or TN."""
    return errors.tag_errors(*_read_test_scores_and_thresholds(spark, data_dir))


def error_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores by error group to show whether errors fall near the threshold."""
    return errors.score_summary(error_groups(spark, data_dir))


def error_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin density histogram of scores for each model and error group."""
    return errors.score_density(error_groups(spark, data_dir))


def error_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clinical feature values for each model and error group."""
    return errors.feature_profile(
        error_groups(spark, data_dir), _read_evaluated_hours(spark, data_dir)
    )


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten errors by score per model and type (FN, FP), with clinical values."""
    return errors.top_errors(
        error_groups(spark, data_dir), _read_evaluated_hours(spark, data_dir)
    )


def detection_delay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute first alert times relative to sepsis onset for each model and test patient."""
    delays_df = checkpoint(
        delays.detection_delays(*_read_test_scores_and_thresholds(spark, data_dir))
    )
    reports = {
        "delays": lambda: delays_df,
        "detected": lambda: delays_df.filter("detected_after_onset"),
        "never_detected": lambda: delays_df.filter(
            "is_sepsis_patient = 1 AND NOT detected_after_onset"
        ),
    }
    write_reports(spark, reports, output or scratch_folder(spark, "delays"))
    return delays_df


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays and count detected, missed and early-detected septic patients per model."""
    return delays.delay_summary(
        delays.detection_delays(*_read_test_scores_and_thresholds(spark, data_dir))
    )


def late_and_missed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank septic patients for clinical review.

    Detected patients are ranked by longest delay, missed patients by highest post-onset score.
    """
    ranked_df = delays.rank_for_review(
        delays.detection_delays(*_read_test_scores_and_thresholds(spark, data_dir))
    )
    return write_and_return_report(ranked_df, "late_and_missed", output, ["outcome"])
