"""Shared test helpers."""

import os
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelrisk.session import BROADCAST_BYTES, GROUP_ROWS, run_in_parallel


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table_schema(name: str) -> pa.Schema:
    """Return the schema of a sample table, with every column nullable."""
    schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
    return pa.schema([field.with_nullable(True) for field in schema])


def write_rows(output_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the named sample table's schema. Omitted columns are null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), table_schema(name)),
        output_dir / f"{name}.parquet",
    )


def copy_tables(output_dir: Path, *names: str, scale: str = "sf0.001") -> None:
    """Copy the named sample tables into ``output_dir``."""
    for name in names:
        table = pq.read_table(f"{data_dir(scale)}/{name}.parquet")
        pq.write_table(table, output_dir / f"{name}.parquet")


def run_sql(
    input_dir: str | Path, statement: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run DuckDB SQL with every table in ``input_dir`` and ``extra_tables`` exposed as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"Nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            raise AssertionError(f"{field.name}: {mismatches[:5]}")


def collect_sorted_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``order_by`` (the first column by default)."""
    sort_cols = order_by or df.columns[:1]
    return [
        tuple(row)
        for row in sorted(df.collect(), key=lambda row: [row[c] for c in sort_cols])
    ]


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the rows of ``df``, sorted ascending, approximately equal ``expected``."""
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set session options. They are unset on exit; prior values are not restored."""
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)


def small_limits(spark: SparkSession, group_rows: int = 4) -> AbstractContextManager:
    """Lower the size thresholds so that even small groups are split and nothing is broadcast."""
    limits = {
        GROUP_ROWS: group_rows,
        BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return configured(spark, limits)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval backs off exponentially so every job can finish. Fails if no stage was retried.
    """
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    attempt_ids = set()

    def drop_shuffle_outputs() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            stages = map(
                status_tracker.getStageInfo, status_tracker.getActiveStageIds()
            )
            attempt_ids.update(stage.currentAttemptId for stage in stages if stage)
            map_output_tracker.removeOutputsOnExecutor("driver")
            interval_seconds *= 1.05

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert max(attempt_ids, default=0) > 0, "No stage was run again"


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, queries: Sequence[Callable], input_dir: str
) -> None:
    """Assert that each query returns its baseline rows with large-data plans and shuffle loss."""

    def run_queries() -> list[pa.Table]:
        return run_in_parallel(
            spark, lambda query: query(spark, input_dir).toArrow(), queries
        )

    baseline_results = run_queries()
    with small_limits(spark, group_rows=50), losing_shuffles(spark):
        recovered_results = run_queries()
    for actual, expected in zip(recovered_results, baseline_results):
        assert_same_rows(actual, expected)


def write_hospital_folders(root: Path, files: Sequence[Mapping]) -> dict[str, str]:
    """Write ``patient_files`` rows to disk as files and return ``{hospital: directory}``."""
    for file in files:
        (root / file["hospital"]).mkdir(parents=True, exist_ok=True)
        (root / file["hospital"] / file["file_name"]).write_bytes(
            file["file_text"].encode()
        )
    return {file["hospital"]: str(root / file["hospital"]) for file in files}


def read_csv_report(report_dir: str | Path, name: str) -> pd.DataFrame:
    """Read and concatenate all part files of a CSV report."""
    part_files = sorted(Path(report_dir, f"{name}.csv").rglob("part-*.csv"))
    return pd.concat([pd.read_csv(path) for path in part_files], ignore_index=True)


def auroc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUROC by brute force over all positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[labels == 0]
    mean_signs = [
        np.sign(score - negative_scores).mean() for score in scores[labels == 1]
    ]
    return float((np.mean(mean_signs) + 1) / 2)


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute mean precision at each positive's score by brute force, or 0 with no positives."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0
