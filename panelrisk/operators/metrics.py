"""Exact classification and ranking metrics, computed for all models in one job.

A *case* is a patient-hour or a whole patient, with a ``y_true`` and a ``y_prob``. Cases are
aggregated to counts per distinct score, and the cumulative counts form the *curve* from which all
metrics are derived. MLlib's evaluator is not used because it bins scores and interpolates
precision linearly, which does not give average precision.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrisk.functions.alerts import DEFAULT_THRESHOLD, model_threshold_expr
from panelrisk.functions.sql import literal, ratio
from panelrisk.operators.frames import aggregate, checkpoint, keep, union_all
from panelrisk.operators.joins import join_lookup
from panelrisk.operators.ordering import with_running_sums

LEVELS = ("row", "patient")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Metrics derived from a confusion matrix. Each is 0 when its denominator is 0.
THRESHOLD_METRICS = {
    "accuracy": ratio("tp + tn", "tp + fp + fn + tn"),
    "precision": ratio("tp", "tp + fp"),
    "recall": ratio("tp", "tp + fn"),
    "specificity": ratio("tn", "tn + fp"),
    "f1": ratio("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*THRESHOLD_METRICS, "auroc", "auprc")

CLASS_COUNTS = (
    "count_if(y_true = 1) AS positives",
    "count_if(y_true <> 1) AS negatives",
)

# Aggregate expressions over a curve. Tied scores count half toward AUROC.
_PRECISION = "(positives_through / (positives_through + negatives_through))"
_CLASS_PAIRS = "double(sum(positives)) * sum(negatives)"
AVERAGE_PRECISION = ratio(f"sum(positives * {_PRECISION})", "sum(positives)")
AUROC = (
    f"try_divide(sum(negatives * (positives_through - positives / 2)), {_CLASS_PAIRS})"
)
AUPRC = f"IF({_CLASS_PAIRS} > 0, {AVERAGE_PRECISION}, NULL)"
AUC_AGGREGATES = (f"{AUROC} AS auroc", f"{AUPRC} AS auprc")


def filter_valid_predictions(
    predictions: DataFrame, split: str | None = None
) -> DataFrame:
    """Return predictions that have both a label and a score, optionally filtered to one split."""
    valid = predictions.filter(
        "y_true IS NOT NULL AND y_prob IS NOT NULL AND NOT isnan(y_prob)"
    )
    return valid.filter(f"split = {literal(split)}") if split else valid


def patient_cases(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one case per patient, taking the maximum label and score independently."""
    max_exprs = ("max(y_true) AS y_true", "max(y_prob) AS y_prob")
    return aggregate(predictions, [*keys, "patient_id"], *max_exprs)


def cases_by_level(
    predictions: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Union each group's row-level and patient-level cases, labeled by ``case_level``."""
    level_frames = {"row": predictions, "patient": patient_cases(predictions, keys)}
    return union_all(
        frame.selectExpr(*keys, f"'{level}' AS case_level", "y_true", "y_prob")
        for level, frame in level_frames.items()
    )


def score_counts(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return aggregate(cases, [*keys, "y_prob"], *CLASS_COUNTS)


def curve_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative counts in descending score order."""
    points = counts.selectExpr("*", "1L AS points")
    return with_running_sums(
        points, keys, ["y_prob DESC"], ["positives", "negatives", "points"]
    )


def score_curve(cases: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Build the curve of cumulative class counts for each group of cases."""
    return curve_from_counts(score_counts(cases, keys), keys)


def confusion_sums(is_alert: str) -> list[str]:
    """Build SQL aggregates that sum ``positives`` and ``negatives`` into a confusion matrix."""
    return [
        f"sum(IF({is_alert}, positives, 0)) AS tp",
        f"sum(IF({is_alert}, negatives, 0)) AS fp",
        f"sum(IF({is_alert}, 0, positives)) AS fn",
        f"sum(IF({is_alert}, 0, negatives)) AS tn",
    ]


def with_threshold_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add the metrics derived from ``tp``, ``fp``, ``fn`` and ``tn``."""
    return confusion_counts.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in THRESHOLD_METRICS.items())
    )


def case_metrics(
    cases: DataFrame, keys: Sequence[str], thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``threshold``, ``n_cases``, ``n_positives``, confusion counts and metrics per group.

    ``thresholds`` is keyed by ``model_name``. AUROC and AUPRC are null unless both classes occur.
    """
    threshold = (
        model_threshold_expr(thresholds) if thresholds else literal(DEFAULT_THRESHOLD)
    )
    totals = aggregate(
        score_curve(cases, keys),
        keys,
        f"{threshold} AS threshold",
        "sum(positives + negatives) AS n_cases",
        "sum(positives) AS n_positives",
        *confusion_sums(f"y_prob >= {threshold}"),
        *AUC_AGGREGATES,
    )
    metrics = with_threshold_metrics(totals)
    return keep(
        metrics,
        *keys,
        "threshold",
        "n_cases",
        "n_positives",
        *CONFUSION_COLUMNS,
        *METRICS,
    )


def metrics_by_level(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`case_metrics` for each model at row level and patient level."""
    return case_metrics(
        cases_by_level(predictions), ["model_name", "case_level"], thresholds
    )


def confusion_cells(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the confusion matrix per model and level, as counts and normalized by true class."""
    keys = ["model_name", "case_level"]
    cases = cases_by_level(predictions).selectExpr(
        "*", "int(y_true = 1) AS positives", "int(y_true <> 1) AS negatives"
    )
    totals = aggregate(
        cases, keys, *confusion_sums(f"y_prob >= {model_threshold_expr(thresholds)}")
    )
    stack_args = (
        "0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp"
    )
    unpivoted = totals.selectExpr(
        *keys, f"stack(4, {stack_args}) AS (y_true, y_pred, n_cases, in_class)"
    )
    class_share = ratio("n_cases", "in_class")
    return unpivoted.selectExpr("* EXCEPT (in_class)", f"{class_share} AS class_share")


def _curve_points(
    curve: DataFrame, coordinates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Build curve points. ``coordinates`` maps columns to SQL for (first point, other points)."""
    point_numbers = "IF(points_through = 1, array(0L, 1L), array(points_through))"
    return curve.selectExpr("*", f"explode({point_numbers}) AS point_no").selectExpr(
        "model_name",
        "point_no",
        "IF(point_no = 0, NULL, y_prob) AS threshold",
        *(
            f"IF(point_no = 0, {start_expr}, {point_expr}) AS {name}"
            for name, (start_expr, point_expr) in coordinates.items()
        ),
    )


def roc_points(curve: DataFrame) -> DataFrame:
    """Return every point on each model's ROC curve, starting from (0, 0)."""
    return _curve_points(
        curve,
        {
            "fpr": ("0D", "try_divide(negatives_through, negatives_total)"),
            "tpr": ("0D", "try_divide(positives_through, positives_total)"),
        },
    )


def precision_recall_points(curve: DataFrame) -> DataFrame:
    """Return each model's full precision-recall curve, starting from (0, 1), with prevalence."""
    prevalence = "positives_total / (positives_total + negatives_total)"
    return _curve_points(
        curve,
        {
            "recall": ("0D", ratio("positives_through", "positives_total")),
            "precision": ("1D", _PRECISION),
            "prevalence": (prevalence, prevalence),
        },
    )


def approximate_aucs(
    predictions: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.005,
    resolution: int = 256,
) -> DataFrame:
    """Approximate AUROC and AUPRC within ``tolerance``, using at most 64 x ``resolution`` bins.

    Bins have equal width in log-odds, which separates scores near 0 and 1. Binning loses only the
    order of cases within a bin, and the counts bound the resulting error. Groups whose error bound
    exceeds the tolerance are recomputed exactly.
    """
    log_odds = "ln(greatest(y_prob, 1e-13)) - ln(greatest(1 - y_prob, 1e-13))"
    bins = aggregate(
        predictions.selectExpr("*", f"floor(({log_odds}) * {resolution}) AS bin"),
        [*keys, "bin"],
        *CLASS_COUNTS,
        "min(y_prob) < max(y_prob) AS mixed",
    )
    curve = with_running_sums(bins, keys, ["bin DESC"], ["positives", "negatives"])
    # Bound the precision at a positive case in a bin with multiple distinct scores.
    first_tp = "(positives_through - positives + 1)"
    min_precision = (
        f"IF(mixed, {first_tp} / ({first_tp} + negatives_through), {_PRECISION})"
    )
    best_case_rank = "positives_through + negatives_through - negatives"
    max_precision = (
        f"IF(mixed, {ratio('positives_through', best_case_rank)}, {_PRECISION})"
    )
    min_auprc, max_auprc = (
        f"IF({_CLASS_PAIRS} > 0, sum(positives * {precision}) / sum(positives), NULL)"
        for precision in (min_precision, max_precision)
    )
    unordered_pair_share = (
        f"try_divide(sum(IF(mixed, double(positives) * negatives, 0D)), {_CLASS_PAIRS})"
    )
    count_exprs = (
        "sum(positives + negatives) AS n_rows",
        "sum(positives) AS n_positives",
    )
    estimates = aggregate(
        curve,
        keys,
        *count_exprs,
        f"{AUROC} AS auroc",
        f"({min_auprc} + {max_auprc}) / 2 AS auprc",
        f"greatest({unordered_pair_share}, {max_auprc} - {min_auprc}, 0D) / 2 > {tolerance} AS loose",
    )
    estimates = checkpoint(estimates)
    result = estimates.filter("NOT loose").drop("loose")
    imprecise_groups = estimates.filter("loose")
    if not imprecise_groups.isEmpty():
        cases = join_lookup(
            predictions, keep(imprecise_groups, *keys), keys, spread_by=["y_prob"]
        )
        result = result.unionByName(
            aggregate(score_curve(cases, keys), keys, *count_exprs, *AUC_AGGREGATES)
        )
    return result.withColumnsRenamed({"auroc": "approx_auroc", "auprc": "approx_auprc"})
