"""Test cross-hospital validation: train on one hospital and evaluate on every hospital."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.learning import transfer
from panelrisk.learning.learners import BOOSTED_DEEP_ABLATED
from panelrisk.queries.training import cross_hospital_validation
from tests.support import assert_same_rows, auroc, average_precision

KEY = ["train_hospital", "test_hospital", "case_level"]


def ward(
    hospital: str, split: str, hr_shift: float, septic_every: int | None = 3
) -> pd.DataFrame:
    """Generate 40 synthetic patients whose heart rate shifts by ``hr_shift`` in positive hours."""
    rng = np.random.default_rng(list(f"{hospital}{split}".encode()))
    patient, step = np.divmod(np.arange(400), 10)
    is_septic = patient % septic_every == 0 if septic_every else False
    label = (is_septic & (step >= 6)).astype(np.int32)
    return pd.DataFrame(
        {
            "patient_id": [f"{hospital}_{split}{index}" for index in patient],
            "hospital": hospital,
            "time_step": step + 1,
            "split": split,
            "hr": np.round(rng.normal(80 + hr_shift * label, 10)),
            "lactate": np.round(rng.lognormal(0.3, 0.5, 400), 1),
            "hosp_adm_time": -1.0 - label,
            "sepsis_label": label,
        }
    )


@pytest.fixture(scope="module")
def cohort() -> pd.DataFrame:
    """Return a cohort where sepsis raises heart rate at hospital A and lowers it at B.

    St. Ann's has no sepsis cases, and D has no test rows.
    """
    shifts = {"A": 30, "B": -30}
    wards = [
        ward(name, split, shift)
        for name, shift in shifts.items()
        for split in ("train", "test")
    ]
    wards += [ward("St. Ann's", split, 0, None) for split in ("train", "test")]
    return pd.concat([*wards, ward("D", "train", 30)], ignore_index=True)


def predict(spark, cohort: pd.DataFrame):
    df = spark.createDataFrame(pa.Table.from_pandas(cohort, preserve_index=False))
    train, test = (df.where(f"split = '{split}'") for split in ("train", "test"))
    return transfer.transfer_predictions(BOOSTED_DEEP_ABLATED, train, test, trees=3)


@pytest.fixture(scope="module")
def predictions(spark, cohort):
    return predict(spark, cohort)


def test_auroc_drops_at_hospital_with_reversed_signal(spark, cohort, tmp_path):
    cohort.to_parquet(tmp_path / "feature_rows.parquet")
    report = (
        cross_hospital_validation(spark, str(tmp_path), trees=3)
        .toPandas()
        .set_index(KEY)
    )
    assert sorted(report.index) == [
        (train_hospital, test_hospital, level)
        for train_hospital in ("A", "B", "D")
        for test_hospital in ("A", "B", "St. Ann's")
        for level in ("patient", "row")
    ]
    aurocs = report.auroc.xs("row", level="case_level")
    assert min(aurocs["A", "A"], aurocs["B", "B"], aurocs["D", "A"]) > 0.85
    # Admission time leaks the label at every hospital, so low AUROC also confirms it is excluded.
    assert max(aurocs["A", "B"], aurocs["B", "A"]) < 0.6


def test_transfer_report_matches_brute_force_metrics(predictions):
    report = transfer.transfer_report(predictions).toPandas().set_index(KEY)
    for pair, pdf in predictions.toPandas().groupby(KEY[:2]):
        patients = pdf.groupby("patient_id")[["y_true", "y_prob"]].max()
        for level, cases in {"row": pdf, "patient": patients}.items():
            labels = cases.y_true
            scores = cases.y_prob
            metrics = [np.nan, np.nan]
            if labels.nunique() == 2:
                metrics = [auroc(labels, scores), average_precision(labels, scores)]
            expected = pytest.approx([len(cases), labels.sum(), *metrics], nan_ok=True)
            assert report.loc[(*pair, level)].tolist() == expected


def test_fit_is_independent_of_test_rows_and_other_hospitals(
    spark, cohort, predictions
):
    actual = predict(spark, cohort[cohort.hospital == "A"])
    assert_same_rows(
        actual, predictions.where("train_hospital = 'A' AND test_hospital = 'A'")
    )


@pytest.mark.parametrize("hospital", ["St. Ann's", "D", "nowhere"])
def test_report_is_empty_without_usable_train_or_test_data(
    spark, cohort, tmp_path, hospital
):
    df = spark.createDataFrame(pa.Table.from_pandas(cohort))
    df.where(df.hospital == hospital).write.parquet(f"{tmp_path}/feature_rows.parquet")
    report = cross_hospital_validation(spark, str(tmp_path), trees=1)
    assert report.collect() == []
    assert [dtype for _, dtype in report.dtypes] == 3 * ["string"] + 2 * [
        "bigint"
    ] + 2 * ["double"]
