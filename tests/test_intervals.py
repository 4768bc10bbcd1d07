"""Tests that resamples are multinomial and confidence intervals match a naive patient bootstrap."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.operators.frames import create_local_dataframe
from panelrisk.operators.intervals import confidence_intervals
from panelrisk.operators.resampling import Resamples
from panelrisk.queries import evaluation
from tests.support import (
    assert_same_rows,
    auroc,
    average_precision,
    data_dir,
    small_limits,
)

SCORE_SCHEMA = "model_name string, patient_id string, y_true int, y_prob double"


def times_drawn(resamples: Resamples, key: str) -> pd.DataFrame:
    """Return bootstrap sample counts, with one row per unit and one column per resample."""
    (units,) = resamples.units.toArrow().sort_by(key).combine_chunks().to_batches()
    return pd.DataFrame(
        np.hstack([counts for _, counts in resamples.times_drawn(units)]), units[key]
    )


@pytest.mark.parametrize("size", [1, 3, 2000])
def test_resamples_draw_units_uniformly_with_replacement(spark, size):
    counts = times_drawn(
        Resamples.of(spark.range(size), "id", 1000, seed=1), "id"
    ).to_numpy()
    assert counts.shape == (size, 1000) and set(counts.sum(axis=0)) == {size}
    assert np.abs(counts.mean(axis=1) - 1).max() < 5 / np.sqrt(1000)
    tolerance = 5 / np.sqrt(counts.size)
    assert (counts == 0).mean() == pytest.approx(
        (1 - 1 / size) ** size, abs=tolerance / 2
    )
    assert counts.var() == pytest.approx(1 - 1 / size, abs=2 * tolerance)


def test_resamples_depend_on_seed_but_not_row_order(spark):
    same_seed_inputs = (spark.range(90), 1), (
        spark.range(270).selectExpr("id % 90 id").repartition(7),
        1,
    )
    baseline, same_seed, different_seed = (
        times_drawn(Resamples.of(df, "id", 20, seed), "id")
        for df, seed in (*same_seed_inputs, (spark.range(90), 2))
    )
    assert baseline.equals(same_seed) and not baseline.equals(different_seed)


def reference_auc_metrics(scores: pd.DataFrame) -> pd.Series:
    aucs = {}
    for name, rows in scores.groupby("model_name"):
        patients = rows.groupby(["patient_id", "copy"]).max(numeric_only=True)
        for level, cases in {"row": rows, "patient": patients}.items():
            has_both_classes = cases.y_true.nunique() == 2
            for metric, metric_fn in {
                "auroc": auroc,
                "auprc": average_precision,
            }.items():
                aucs[name, level, metric] = (
                    metric_fn(cases.y_true, cases.y_prob) if has_both_classes else None
                )
    return pd.Series(aucs, dtype=float).rename_axis(
        ["model_name", "case_level", "metric"]
    )


def test_intervals_match_naive_patient_bootstrap(spark):
    rng = np.random.default_rng(17)
    patient_ids = np.r_[np.zeros(120, int), rng.integers(1, 60, 240)]
    labels = (patient_ids % 6 == 0) & (rng.random(360) < 0.4)
    hours = pd.DataFrame(
        {"patient_id": patient_ids.astype(str), "y_true": labels.astype(int)}
    )
    noisy_scores = (labels * 0.4 + rng.random(360)) / 1.4
    models = {
        "fine": hours.assign(y_prob=noisy_scores),
        "tied": hours.assign(
            y_prob=np.where(noisy_scores < 0.6, 0.5, noisy_scores.round(1))
        )[patient_ids != 7],
        "chance": hours.assign(y_prob=rng.integers(0, 2, 360) * 1.0),
        "two patients": hours.assign(y_prob=rng.random(360))[
            np.isin(patient_ids, [0, 1])
        ],
        "one class": hours.assign(y_prob=noisy_scores)[~labels],
    }
    scores_pdf = (
        pd.concat(models, names=["model_name"]).reset_index(0).reset_index(drop=True)
    )
    scores_df = create_local_dataframe(
        spark, scores_pdf.itertuples(index=False), SCORE_SCHEMA
    )
    with small_limits(spark, group_rows=25):
        actual_df = confidence_intervals(scores_df, resamples=40, level=0.9)

    def build_resample(counts: pd.Series) -> pd.DataFrame:
        rows = scores_pdf.loc[
            scores_pdf.index.repeat(scores_pdf.patient_id.map(counts))
        ]
        return rows.assign(copy=rows.groupby(level=0).cumcount())

    def compute_gaps_to_best(aucs):
        return (
            -aucs.sub(aucs.loc["fine"]).reorder_levels(aucs.index.names).loc[aucs.index]
        )

    sample_counts = times_drawn(
        Resamples.of(scores_df, "patient_id", 40, seed=42), "patient_id"
    )
    estimates = reference_auc_metrics(scores_pdf.assign(copy=0)).sort_index()
    bootstrap_aucs = sample_counts.apply(
        lambda counts: reference_auc_metrics(build_resample(counts))
    ).loc[estimates.index]
    expected = {
        "is_best": estimates.index.get_level_values(0) == "fine",
        "estimate": estimates,
    }
    for name, values in {
        "ci": bootstrap_aucs,
        "gap": compute_gaps_to_best(bootstrap_aucs),
    }.items():
        expected |= {"gap": compute_gaps_to_best(estimates)} if name == "gap" else {}
        expected |= {
            f"{name}_low": values.T.quantile(0.05),
            f"{name}_high": values.T.quantile(0.95),
        }
    assert_same_rows(
        actual_df, pa.Table.from_pandas(pd.DataFrame(expected).reset_index())
    )


def test_estimates_and_best_model_match_evaluation(spark):
    input_dir = data_dir("sf0.01")
    comparison_pdf = (
        evaluation.evaluate_models(spark, input_dir).toPandas().set_index("model_name")
    )
    intervals = evaluation.model_confidence_intervals(spark, input_dir).collect()
    assert len(intervals) == 4 * len(comparison_pdf)
    for row in intervals:
        model_metrics = comparison_pdf.loc[row.model_name]
        assert row.estimate == pytest.approx(
            model_metrics[f"{row.case_level}_{row.metric}"]
        )
        assert (
            row.is_best == model_metrics.is_best == (row.gap_low == row.gap_high == 0)
        )
        assert (
            row.ci_low < row.estimate < row.ci_high
            and row.gap_low <= row.gap <= row.gap_high
        )


def test_empty_predictions_return_no_intervals(spark):
    assert (
        confidence_intervals(create_local_dataframe(spark, [], SCORE_SCHEMA)).collect()
        == []
    )
