"""Error analysis: model scores and clinical values by confusion matrix group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrisk.clinical import CASE_VARIABLES
from panelrisk.functions.alerts import model_threshold_expr
from panelrisk.operators.distributions import histogram
from panelrisk.operators.frames import aggregate, checkpoint, fill_grid, keep
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.quantiles import (
    MEAN,
    MEDIAN,
    QUARTILES,
    distribution,
    value_counts,
)
from panelrisk.schema import ROW_KEY

ERROR_GROUPS = ("TP", "FN", "FP", "TN")

_GROUP_KEYS = ["model_name", "error_group"]


def _join_hours(
    predictions: DataFrame, patient_hours: DataFrame, how: str
) -> DataFrame:
    """Join predictions to patient-hours with a sort-merge join.

    Both sides grow with the data but compress so well that Spark might otherwise broadcast one.
    """
    return predictions.join(patient_hours.hint("merge"), list(ROW_KEY), how)


def score_alignment(predictions: DataFrame, patient_hours: DataFrame) -> DataFrame:
    """Check whether each model's scores match the patient-hours one-to-one on the row key."""
    joined = _join_hours(
        predictions, patient_hours.selectExpr(*ROW_KEY, "true AS found"), "left"
    )
    counts = aggregate(
        joined,
        ["model_name"],
        "count(y_prob) AS n_scores",
        "count_if(found AND y_prob IS NOT NULL) AS n_matched",
    )
    mismatch_counts = counts.selectExpr(
        "*",
        "n_scores - n_matched AS n_orphans",
        f"{patient_hours.count()} - n_matched AS n_unscored",
    )
    return mismatch_counts.selectExpr(
        "*", "n_orphans = 0 AND n_unscored = 0 AS aligned"
    )


def tag_errors(predictions: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Tag each prediction as TP, FP, FN or TN using its model's threshold."""
    threshold = model_threshold_expr(thresholds)
    return predictions.selectExpr(
        "model_name",
        *ROW_KEY,
        "y_true",
        "y_prob",
        f"{threshold} AS threshold",
        f"""IF(y_prob >= {threshold}, IF(y_true = 1, 'TP', 'FP'), IF(y_true = 1, 'FN', 'TN'))
            AS error_group""",
    )


def score_summary(tagged: DataFrame) -> DataFrame:
    """Compute score mean and quartiles per group, showing how close errors are to the threshold."""
    counts = value_counts(tagged, ["y_prob"], _GROUP_KEYS).drop("variable_name")
    stats = aggregate(
        distribution(counts, _GROUP_KEYS),
        _GROUP_KEYS,
        "sum(n) AS n_rows",
        f"{MEAN} AS mean",
        *QUARTILES,
    )
    return fill_grid(
        stats, ["model_name"], {"error_group": ERROR_GROUPS}, zeros=["n_rows"]
    )


def score_density(tagged: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a score histogram over each group's own range, normalized to unit area."""
    scores = tagged.selectExpr(*_GROUP_KEYS, "y_prob AS value", "1L AS n")
    return histogram(scores, _GROUP_KEYS, bins).withColumnRenamed("n", "n_rows")


def feature_profile(
    tagged: DataFrame,
    patient_hours: DataFrame,
    features: Sequence[str] = CASE_VARIABLES,
) -> DataFrame:
    """Compute feature medians and means per group, for predictions with a matching patient-hour."""
    keys = [*_GROUP_KEYS, "variable_name"]
    joined = _join_hours(tagged, keep(patient_hours, *ROW_KEY, *features), "inner")
    stats = aggregate(
        distribution(value_counts(joined, features, _GROUP_KEYS), keys),
        keys,
        "sum(n) AS n_rows",
        f"{MEDIAN} AS median",
        f"{MEAN} AS mean",
    )
    grid = {"error_group": ERROR_GROUPS, "variable_name": features}
    filled = fill_grid(stats, ["model_name"], grid, zeros=["n_rows"])
    return filled.withColumnRenamed("variable_name", "feature_name")


def top_errors(
    tagged: DataFrame,
    patient_hours: DataFrame,
    top_n: int = 10,
    features: Sequence[str] = CASE_VARIABLES,
) -> DataFrame:
    """Return each model's highest-scoring false negatives and false positives with their features.

    Spark applies the rank filter within each task first, so only ``top_n`` rows per task and group
    are shuffled.
    """
    window_spec = "PARTITION BY model_name, error_group ORDER BY y_prob DESC, patient_id, time_step"
    ranked = tagged.filter("error_group IN ('FN', 'FP')").selectExpr(
        *_GROUP_KEYS,
        f"row_number() OVER ({window_spec}) AS error_rank",
        *ROW_KEY,
        "y_prob",
    )
    top_rows = checkpoint(ranked.filter(f"error_rank <= {top_n}"))
    top_keys = keep(top_rows, *ROW_KEY).distinct()
    feature_values = join_lookup(
        keep(patient_hours, *ROW_KEY, *features), top_keys, ROW_KEY, spread_by=ROW_KEY
    )
    return keep(
        top_rows.join(feature_values, list(ROW_KEY), "left"),
        *top_rows.columns,
        *features,
    )
