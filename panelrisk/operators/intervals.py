"""Confidence intervals for ranking metrics, using a patient-level cluster bootstrap.

A patient's hourly rows are strongly correlated, so resampling rows would give intervals that are
much too narrow. All models use the same resamples (a paired bootstrap), so the difference between
two models is estimated far more precisely than their individual intervals suggest.

AUCs are exact for every resample, and cases are not replicated per resample. Each model's scores
are split into *segments* of bounded size (the ``stretch`` column). The first pass computes each
segment's class counts in all resamples. The second computes its partial AUCs, offset by the counts
of higher-scoring segments. A heavily tied score gets its own segment, which is counted across
multiple tasks and needs no second pass because it is a single point on the curve.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.functions.sql import literal, rank_by, ratio
from panelrisk.operators import metrics
from panelrisk.operators.frames import aggregate, checkpoint, keep, stored, union_all
from panelrisk.operators.joins import join_lookup, salted_join
from panelrisk.operators.ordering import with_running_sums
from panelrisk.operators.resampling import Resamples
from panelrisk.session import max_group_rows, shuffle_partitions

_CURVE_KEYS = ["model_name", "case_level"]
_SEGMENT_KEYS = [*_CURVE_KEYS, "stretch"]
_METRIC_KEYS = [*_CURVE_KEYS, "metric"]
_CLASS_COLUMNS = ("positives", "negatives")
_RESAMPLE_KEY_SCHEMA = (
    "model_name string, case_level string, stretch bigint, resample bigint"
)
_UNPIVOT_METRICS = "stack(2, 'auroc', auroc, 'auprc', auprc) AS (metric, {})"

# Each case is processed once per resample, so segments are smaller than other groups.
_CASES_PER_SEGMENT = 4096


def confidence_intervals(
    predictions: DataFrame,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact ``estimate`` and percentile interval per model, ``case_level`` and metric.

    ``is_best`` flags the model with the highest row-level AUPRC at four decimals, with ties broken
    by name. ``gap`` is the best model's estimate minus this model's, and has its own interval.
    Resamples in which a metric is undefined are skipped; if none remain, its bounds are null.
    """
    if not 0 < level < 1:
        raise ValueError(f"The confidence level must lie between 0 and 1, not {level}")
    cases = _cases(predictions)
    curve = checkpoint(
        metrics.curve_from_counts(
            _sum_class_counts(cases, [*_CURVE_KEYS, "y_prob"]), _CURVE_KEYS
        )
    )
    estimates = aggregate(curve, _CURVE_KEYS, *metrics.AUC_AGGREGATES)
    rank_expr = rank_by("IF(case_level = 'row', auprc, NULL)", 4, "model_name")
    best_model = (
        estimates.selectExpr("model_name", f"{rank_expr} AS place")
        .filter("place = 1")
        .first()
    )
    is_best = f"model_name = {literal(best_model and best_model.model_name)}"

    def unpivot_with_gaps(
        aucs: DataFrame, value_column: str, *extra_keys: str
    ) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(['case_level', 'metric', *extra_keys])}"
        gap_expr = f"max(IF({is_best}, {value_column}, NULL)) OVER ({window_spec}) - {value_column} AS gap"
        return aucs.selectExpr(
            *_CURVE_KEYS, *extra_keys, _UNPIVOT_METRICS.format(value_column)
        ).selectExpr("*", gap_expr)

    bootstrap = Resamples.of(predictions, "patient_id", resamples, seed)
    quantiles = {"low": (1 - level) / 2, "high": (1 + level) / 2}
    bounds = aggregate(
        unpivot_with_gaps(bootstrap_aucs(cases, curve, bootstrap), "ci", "resample"),
        _METRIC_KEYS,
        *(
            f"percentile({column}, {literal(quantile)}) AS {column}_{bound}"
            for column in ("ci", "gap")
            for bound, quantile in quantiles.items()
        ),
    )
    output_columns = ("estimate", "ci_low", "ci_high", "gap", "gap_low", "gap_high")
    intervals = unpivot_with_gaps(estimates, "estimate").join(bounds, _METRIC_KEYS)
    return intervals.selectExpr(*_METRIC_KEYS, f"{is_best} AS is_best", *output_columns)


def bootstrap_aucs(
    cases: DataFrame, curve: DataFrame, bootstrap: Resamples
) -> DataFrame:
    """Compute AUROC and AUPRC per model, level and ``resample``; null unless both classes occur."""
    segmented_cases = stored(_assign_segments(cases, curve, bootstrap), "stretches")
    class_counts = _sum_class_counts(
        _resample_class_counts(segmented_cases, bootstrap), [*_SEGMENT_KEYS, "resample"]
    )
    class_counts = checkpoint(
        with_running_sums(
            class_counts, [*_CURVE_KEYS, "resample"], ["stretch"], _CLASS_COLUMNS
        )
    )
    precision = ratio("positives_through", "positives_through + negatives_through")
    tied_partial_aucs = class_counts.filter("stretch % 2 = 1").selectExpr(
        "*",
        "negatives * (positives_through - positives / 2) AS wins",
        f"positives * {precision} AS precisions",
    )
    partial_aucs = _compute_partial_aucs(
        *(frame.filter("stretch % 2 = 0") for frame in (segmented_cases, class_counts)),
        bootstrap,
    )
    pair_count = "nullif(double(sum(positives)) * sum(negatives), 0D)"
    return aggregate(
        partial_aucs.union(keep(tied_partial_aucs, *partial_aucs.columns)),
        [*_CURVE_KEYS, "resample"],
        f"sum(wins) / {pair_count} AS auroc",
        f"sum(precisions) * sum(negatives) / {pair_count} AS auprc",
    )


def _sum_class_counts(frame: DataFrame, keys: list[str]) -> DataFrame:
    return aggregate(
        frame, keys, *(f"sum({name}) AS {name}" for name in _CLASS_COLUMNS)
    )


def _cases(predictions: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per model, level, patient and score."""
    level_frames = {
        "row": predictions,
        "patient": metrics.patient_cases(predictions, ["model_name"]),
    }
    all_cases = union_all(
        frame.selectExpr(
            "model_name", f"'{level}' AS case_level", "patient_id", "y_true", "y_prob"
        )
        for level, frame in level_frames.items()
    )
    return stored(
        metrics.score_counts(all_cases, [*_CURVE_KEYS, "patient_id"]), "cases"
    )


def _assign_segments(
    cases: DataFrame, curve: DataFrame, bootstrap: Resamples
) -> DataFrame:
    """Add the patient's bootstrap draws and a segment ID (``stretch``), in descending score order.

    A segment for one heavily tied score has an odd ID, and its cases are salted by ``part``.
    """
    segment_size = min(max_group_rows(cases.sparkSession), _CASES_PER_SEGMENT)
    tie_count = "(positives + negatives)"
    preceding_count = f"(positives_through + negatives_through - {tie_count})"
    segments = curve.selectExpr(
        *_CURVE_KEYS,
        "y_prob",
        f"{preceding_count} div {segment_size} * 2 + int({tie_count} > {segment_size}) AS stretch",
        f"({tie_count} - 1) div {segment_size} + 1 AS n_parts",
    )
    segmented_cases = join_lookup(
        cases, segments, [*_CURVE_KEYS, "y_prob"], ["patient_id"]
    )
    part_expr = "pmod(draw_seed, n_parts) AS part"
    return salted_join(
        segmented_cases, bootstrap.units, ["patient_id"], ["y_prob"]
    ).selectExpr(
        *_SEGMENT_KEYS, part_expr, "y_prob", *_CLASS_COLUMNS, "draw_seed", "extra_draws"
    )


def _repartition_and_group(frame: DataFrame, keys: list[str]):
    """Group with a fixed partition count, so AQE cannot coalesce small but CPU-heavy partitions."""
    return frame.repartition(shuffle_partitions(frame.sparkSession), *keys).groupBy(
        *keys
    )


def _resample_class_counts(
    segmented_cases: DataFrame, bootstrap: Resamples
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per segment, ``part`` and resample."""
    n_resamples = bootstrap.count
    times_drawn = bootstrap.times_drawn

    def count_classes(key: tuple[pa.Scalar, ...], cases: pa.Table) -> pa.Table:
        (batch,) = cases.combine_chunks().to_batches()
        class_counts = np.stack([batch[name] for name in _CLASS_COLUMNS])
        totals = np.hstack(
            [class_counts @ weights for _, weights in times_drawn(batch)]
        )
        key_columns = {
            name: pa.repeat(value, n_resamples)
            for name, value in zip(_SEGMENT_KEYS, key)
        }
        return pa.table(
            key_columns
            | {"resample": np.arange(n_resamples)}
            | dict(zip(_CLASS_COLUMNS, totals))
        )

    schema = f"{_RESAMPLE_KEY_SCHEMA}, positives bigint, negatives bigint"
    return _repartition_and_group(
        segmented_cases, [*_SEGMENT_KEYS, "part"]
    ).applyInArrow(count_classes, schema)


def _compute_partial_aucs(
    segmented_cases: DataFrame, class_counts: DataFrame, bootstrap: Resamples
) -> DataFrame:
    """Compute AUC numerators per segment and resample. ``wins`` counts concordant pairs for the
    segment's negatives (ties count half), and ``precisions`` sums the precision at its positives.
    """
    times_drawn = bootstrap.times_drawn

    def compute_segment_sums(cases: pa.Table, totals: pa.Table) -> pa.Table:
        (batch,) = (
            cases.sort_by([("y_prob", "descending")]).combine_chunks().to_batches()
        )
        totals = totals.sort_by("resample")
        score_starts = np.flatnonzero(
            np.diff(batch["y_prob"].to_numpy(), prepend=np.inf)
        )

        def accumulate_counts(
            name: str, resamples: slice, weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            score_counts = np.add.reduceat(
                batch[name].to_numpy()[:, None] * weights, score_starts
            )
            offsets = totals[f"{name}_through"].to_numpy() - totals[name].to_numpy()
            return score_counts, offsets[resamples] + score_counts.cumsum(axis=0)

        concordant_pairs, precision_sums = np.zeros((2, len(totals)))
        for resamples, weights in times_drawn(batch):
            (positives, tp), (negatives, fp) = (
                accumulate_counts(c, resamples, weights) for c in _CLASS_COLUMNS
            )
            concordant_pairs[resamples] = (negatives * (tp - positives / 2)).sum(axis=0)
            precision_sums[resamples] = (positives * (tp / np.maximum(tp + fp, 1))).sum(
                axis=0
            )
        result = totals.select([*_SEGMENT_KEYS, "resample", *_CLASS_COLUMNS])
        return result.append_column("wins", [concordant_pairs]).append_column(
            "precisions", [precision_sums]
        )

    value_schema = "positives bigint, negatives bigint, wins double, precisions double"
    cogrouped = _repartition_and_group(segmented_cases, _SEGMENT_KEYS).cogroup(
        _repartition_and_group(class_counts, _SEGMENT_KEYS)
    )
    return cogrouped.applyInArrow(
        compute_segment_sums, f"{_RESAMPLE_KEY_SCHEMA}, {value_schema}"
    )
