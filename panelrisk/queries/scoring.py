"""Scoring and feature attribution queries for stored models.

``model_location`` points to a model bundle, such as a run's serving directory, or to a registry.
By default, the serving model is loaded from the registry in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from panelrisk import schema
from panelrisk.model import LINEAR, TREE_MEAN, TREE_SUM
from panelrisk.operators import attribution, scoring, serving
from panelrisk.operators.frames import ensure_parallelism
from panelrisk.plans import serve
from panelrisk.session import scratch_folder
from panelrisk.settings import ATTRIBUTION_ROWS
from panelrisk.sources.models import load_model, load_registry
from panelrisk.sources.tables import read_features, read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests", schema.SCORE_REQUESTS)


def _read_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_features(spark, data_dir, "test"), schema.ROW_KEY)


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
) -> DataFrame:
    """Compute a probability, alert flag and risk level for each patient-hour feature row."""
    model = load_model(spark, model_location or data_dir)
    features_df = read_table(spark, data_dir, "feature_rows")
    return serve.score_features(
        features_df, model, output or scratch_folder(spark, "scores")
    )


def score_raw_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
) -> DataFrame:
    """Score a historical raw panel using only the data available as of each hour."""
    model = load_model(spark, model_location or data_dir)
    panel = read_table(spark, data_dir, "icu_hours")
    predictions = serve.score_panel(
        panel, model, output or scratch_folder(spark, "scores")
    )
    return predictions.drop("model_name")


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with each stored model that has input features, for comparison."""
    models = load_registry(spark, data_dir, kinds=(LINEAR, TREE_MEAN, TREE_SUM))
    return scoring.score_with_models(read_features(spark, data_dir, "test"), models)


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_location: str | None = None,
) -> DataFrame:
    """Validate each logged JSON request and return its scored records or rejection status."""
    model = load_model(spark, model_location or data_dir)
    output_dir = output or scratch_folder(spark, "answers")
    responses = serve.answer_request_log(
        _read_requests(spark, data_dir), model, output_dir
    )
    return responses.drop("received_at", "reason")


def request_totals(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Count the records and alerts for each accepted request."""
    model = load_model(spark, model_location or data_dir)
    return serving.request_totals(
        serving.score_unique_requests(_read_requests(spark, data_dir), model)
    )


def request_responses(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Build the JSON response body for each accepted request."""
    model = load_model(spark, model_location or data_dir)
    responses = serving.build_responses(
        serving.score_unique_requests(_read_requests(spark, data_dir), model)
    )
    to_json_args = "struct(predictions, total_records, total_alerts), map('ignoreNullFields', 'false')"
    return responses.selectExpr("request_id", f"to_json({to_json_args}) AS response")


def feature_attribution(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Compute exact per-feature Shapley values for each test prediction."""
    model = load_model(spark, model_location or data_dir)
    return attribution.contributions(_read_test_features(spark, data_dir), model)


def attribution_summary(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Return the top 20 features by attribution magnitude over the full test set."""
    model = load_model(spark, model_location or data_dir)
    return attribution.attribution_summary(_read_test_features(spark, data_dir), model)


def sampled_attribution_summary(
    spark: SparkSession,
    data_dir: str,
    model_location: str | None = None,
    rows: int = ATTRIBUTION_ROWS,
) -> DataFrame:
    """Estimate ``attribution_summary`` from a deterministic sample of the test set."""
    model = load_model(spark, model_location or data_dir)
    return attribution.sampled_summary(
        read_features(spark, data_dir, "test"), model, rows
    )
