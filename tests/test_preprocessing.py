"""Test that cleaning, imputation and scaling are fitted on training rows only, with no lookahead."""

import json

import pyarrow as pa
import pytest

from panelrisk import clinical
from panelrisk.operators.frames import create_local_dataframe
from panelrisk.operators.scaling import Scaler
from panelrisk.queries import preparation, preparation_sql
from panelrisk.sources.tables import read_panel
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    small_limits,
)

HOURLY_SCHEMA = "patient_id string, time_step bigint, hr double"


def make_hourly_df(spark, **hr_by_patient):
    rows = [
        (patient_id, step, hr)
        for patient_id in hr_by_patient
        for step, hr in enumerate(hr_by_patient[patient_id], 1)
    ]
    return create_local_dataframe(spark, rows, HOURLY_SCHEMA)


def transform_values(spark, transform, column, values):
    df = create_local_dataframe(spark, enumerate(values), f"place int, {column} double")
    return [value for _, value in collect_sorted_rows(transform(df))]


@pytest.fixture(scope="module")
def preprocessed(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    with small_limits(spark, group_rows=50):
        return (
            output_dir,
            preparation.preprocess_dataset(spark, odd_dir, str(output_dir)).toArrow(),
        )


def test_preprocessing_matches_pandas_for_same_split(odd_dir, preprocessed):
    _, actual = preprocessed
    pdf = (
        run_sql(odd_dir, preparation_sql.CLEAN_MEASUREMENTS)
        .to_pandas()
        .sort_values("time_step")
    )
    splits = actual.to_pandas()[["patient_id", "split"]].drop_duplicates()
    pdf = pdf.merge(splits, validate="many_to_one")
    is_train = pdf.split == "train"
    imputed_cols = preparation_sql.IMPUTED_VARIABLES
    flagged_cols = sorted(
        name for name in imputed_cols if pdf.loc[is_train, name].isna().mean() > 0.7
    )
    pdf["missing_flags"] = (
        pdf[flagged_cols].isna().apply(lambda mask: ",".join(mask.index[mask]), axis=1)
    )
    forward_filled = pdf.groupby("patient_id")[imputed_cols].ffill()
    pdf[imputed_cols] = forward_filled.fillna(forward_filled[is_train].median())
    for name in clinical.TREND_VITALS:
        by_patient = pdf.groupby("patient_id")[name]
        pdf[f"{name}_rolling_mean_6h"] = (
            by_patient.rolling(6, min_periods=1).mean().droplevel(0)
        )
        pdf[f"{name}_diff_1h"] = by_patient.diff().fillna(0)
    assert_same_rows(
        actual, pa.Table.from_pandas(pdf[actual.column_names], preserve_index=False)
    )


@pytest.mark.parametrize(
    ("raw", "scaled"),
    [
        ([1, 2, 4, 10], [-8 / 15, -4 / 15, 4 / 15, 28 / 15]),
        ([5] * 7 + [9], [0] * 7 + [4]),
        ([1, 1, 1, 0], [1, 1, 1, 0]),
    ],
    ids=["interpolated", "zero range", "binary"],
)
def test_robust_scaling(spark, raw, scaled):
    def scale(df):
        return Scaler.fit(df, ["x"]).apply(df, ["x"])

    assert transform_values(spark, scale, "x", raw) == pytest.approx(scaled)
