"""Test that splits, folds and samples are exactly sized, unbiased and independent of partitioning."""

import math

import pytest
from panelrisk.queries import preparation
from tests.support import assert_same_rows, data_dir, run_sql


def make_panel(spark, n_patients: int, n_septic: int):
    """Build a panel with ``n % 7 + 1`` rows for patient ``n``; the first ``n_septic`` turn positive."""
    time_step_expr = "explode(sequence(1L, id % 7 + 1)) AS time_step"
    hourly_df = spark.range(n_patients).selectExpr("id", time_step_expr)
    return hourly_df.selectExpr(
        "format_string('p%04d', id) AS patient_id",
        "time_step",
        f"int(id < {n_septic} AND time_step = id % 7 + 1) AS sepsis_label",
    )


def test_negative_downsample_keeps_all_training_rows_of_sampled_patients(spark):
    input_dir = data_dir("sf0.01")
    sampled = preparation.negative_downsample(spark, input_dir).toArrow()
    expected_sql = """
        SELECT patient_id, time_step, sepsis_label,
               max(sepsis_label) OVER (PARTITION BY patient_id) AS septic
        FROM feature_rows WHERE split = 'train'
        QUALIFY septic = 1 OR patient_id IN (SELECT patient_id FROM kept)"""
    assert_same_rows(sampled, run_sql(input_dir, expected_sql, kept=sampled))


def test_row_samples_are_representative_of_panel(spark):
    input_dir = data_dir("sf0.01")
    sampled = preparation.row_sample(spark, input_dir).toArrow()
    columns = ", ".join(sampled.column_names[1:])
    unmatched_sql = (
        f"SELECT {columns} FROM drawn EXCEPT SELECT {columns} FROM icu_hours"
    )
    assert run_sql(input_dir, unmatched_sql, drawn=sampled).num_rows == 0
    samples = dict(list(sampled.to_pandas().groupby("sample_size")))
    full, small = samples[200_000], samples[2_000]
    assert (
        len(full) == run_sql(input_dir, "FROM icu_hours").num_rows
        and len(small) == 2000
    )
    for column, value in (("hospital", "A"), ("patient_id", full.patient_id.mode()[0])):
        proportion = (full[column] == value).mean()
        standard_error = math.sqrt(proportion * (1 - proportion) / 2000)
        assert abs((small[column] == value).mean() - proportion) < 5 * standard_error


def test_split_and_folds_assign_each_patient_once(spark, odd_dir):
    patients_sql = """
        SELECT patient_id, max(sepsis_label) AS septic, count(*) AS n_rows
        FROM icu_hours GROUP BY patient_id"""
    split_df = preparation.patient_split(spark, odd_dir)
    assert_same_rows(split_df.drop("split"), run_sql(odd_dir, patients_sql))
    train_patients_sql = """
        SELECT patient_id, count(*) AS n_rows
        FROM feature_rows WHERE split = 'train' GROUP BY patient_id"""
    folds_df = preparation.group_folds(spark, odd_dir)
    assert_same_rows(folds_df.drop("fold"), run_sql(odd_dir, train_patients_sql))
