"""Tests for metrics, evaluation of stored predictions, and publishing the best model."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelrisk.operators import delays, metrics
from panelrisk.operators.frames import create_local_dataframe
from panelrisk.queries import errors, evaluation, evaluation_sql
from panelrisk.settings import EvaluateSettings
from panelrisk.sources.models import load_model
from tests import odd_tables
from tests.support import (
    auroc,
    average_precision,
    copy_tables,
    data_dir,
    read_csv_report,
    collect_sorted_rows,
    run_sql,
    write_rows,
)

SCORE_SCHEMA = (
    "model_name string, split string, patient_id string, time_step bigint, "
    "y_true int, y_prob double"
)


def make_scores(spark, labels, scores, model="m", split="oof"):
    cases = enumerate(zip(labels, scores, strict=True), start=1)
    rows = [
        (model, split, "p", step, int(label), float(score))
        for step, (label, score) in cases
    ]
    return create_local_dataframe(spark, rows, SCORE_SCHEMA)


def test_aucs_are_null_for_single_class(spark):
    actual = metrics.case_metrics(
        make_scores(spark, [0, 0], [0.1, 0.2]), ["model_name"]
    ).first()
    assert [actual[name] for name in metrics.METRICS] == [1, 0, 0, 1, 0, None, None]


def test_early_alert_is_not_a_detection(spark):
    septic_df = make_scores(spark, [0, 0, 1, 1, 1], [0, 1, 0, 0, 1], model="septic")
    non_septic_df = make_scores(spark, [0, 0], [1, 1], model="other")
    assert collect_sorted_rows(
        delays.detection_delays(septic_df.union(non_septic_df), {})
    ) == [
        ("other", "p", 0, None, None, None, False, None, False, None, 0),
        ("septic", "p", 1, 3, 5, 2, True, 2, True, 1.0, 3),
    ]


@pytest.mark.parametrize(
    "distort",
    [
        lambda score: score,
        lambda score: np.round(score, 1),
        lambda score: 0.5 + score * 1e-7,
        lambda score: score**60,
    ],
    ids=["smooth", "tied", "within one bin", "crowded near zero"],
)
def test_approximate_aucs_are_within_tolerance(spark, distort):
    rng = np.random.default_rng(10)
    labels = (rng.random(3000) < 0.1).astype(int)
    scores = distort(rng.beta(2 + 2 * labels, 3))
    actual = metrics.approximate_aucs(
        make_scores(spark, labels, scores), ["model_name"]
    ).first()
    assert (actual.n_rows, actual.n_positives) == (3000, labels.sum())
    assert actual.approx_auroc == pytest.approx(auroc(labels, scores), abs=0.005)
    assert actual.approx_auprc == pytest.approx(
        average_precision(labels, scores), abs=0.005
    )


def test_approximate_aucs_match_exact_sql_on_edge_cases(spark, odd_dir):
    exact_pdf = run_sql(odd_dir, evaluation_sql.ROW_METRICS).to_pandas()
    merged_pdf = (
        evaluation.approx_ranking_metrics(spark, odd_dir).toPandas().merge(exact_pdf)
    )
    assert len(merged_pdf) == len(exact_pdf)
    for metric in ("auroc", "auprc"):
        np.testing.assert_allclose(
            merged_pdf[f"approx_{metric}"], merged_pdf[metric], atol=0.005
        )


def tables_with_models(output_dir, model_name_map: dict[str, str]) -> str:
    """Write sample tables with scores filtered and renamed by ``model_name_map``."""
    output_dir.mkdir()
    copy_tables(output_dir, "feature_rows", *odd_tables.FIXED_TABLES)
    score_rows = pq.read_table(f"{data_dir('sf0.01')}/model_scores.parquet").to_pylist()
    renamed_rows = [
        row | {"model_name": model_name_map.get(row["model_name"])}
        for row in score_rows
    ]
    write_rows(
        output_dir, "model_scores", [row for row in renamed_rows if row["model_name"]]
    )
    return str(output_dir)


def test_best_model_is_explained_and_replaces_published_model(spark, tmp_path):
    output_dir = tmp_path / "out"
    for best_name in ("logistic", "forest"):
        input_dir = tables_with_models(
            tmp_path / best_name, {"baseline": "baseline", best_name: best_name}
        )
        comparison_df = evaluation.evaluate_models(spark, input_dir, str(output_dir))
        published = load_model(spark, str(output_dir / "serving"))
        assert (
            published.name
            == comparison_df.where("is_best").first().model_name
            == best_name
        )

    assert published.threshold == 0.58
    assert published.nodes == load_model(spark, input_dir, best_name).nodes
    assert published.metadata["selected_by"] == {"metric": "auprc", "level": "row"}
    best_summary = json.loads((output_dir / "best_model.json").read_text())
    assert best_summary["row_auprc"] == round(
        comparison_df.where("is_best").first().row_auprc, 4
    )
    assert list(read_csv_report(output_dir, "comparison").model_name) == [
        "forest",
        "baseline",
    ]
    for curve in ("roc_points", "precision_recall_points"):
        assert set(read_csv_report(output_dir, curve).model_name) == {
            "forest",
            "baseline",
        }
    explanations = ("logistic_importance", "forest_importance", "forest_attribution")
    expected_counts = {"confusion": 8} | dict.fromkeys(explanations, 20)
    assert {
        name: len(read_csv_report(output_dir, name)) for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("keep", "settings", "complaint"),
    [
        (
            {"forest": "forest"},
            EvaluateSettings(metric="luck"),
            "Unknown selection metric",
        ),
        ({"legacy": "legacy"}, EvaluateSettings(), "no test prediction"),
        ({"forest": "stranger"}, EvaluateSettings(), "stranger has no card"),
    ],
)
def test_failed_evaluation_publishes_nothing(
    spark, tmp_path, keep, settings, complaint
):
    input_dir = tables_with_models(tmp_path / "tables", keep)
    with pytest.raises(ValueError, match=complaint):
        evaluation.evaluate_models(spark, input_dir, str(tmp_path / "out"), settings)
    assert not (tmp_path / "out").exists()


def test_delay_reports_split_septic_patients_into_detected_and_missed(
    spark, odd_dir, tmp_path
):
    delays_pdf = errors.detection_delay(spark, odd_dir, str(tmp_path)).toPandas()
    assert len(read_csv_report(tmp_path, "delays")) == len(delays_pdf)
    detected, missed = (
        read_csv_report(tmp_path, name) for name in ("detected", "never_detected")
    )
    assert len(detected) == delays_pdf.detected_after_onset.sum()
    assert len(detected) + len(missed) == delays_pdf.is_sepsis_patient.sum()
