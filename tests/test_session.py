"""Test the shared checkpoint directory, parallel jobs and file I/O helpers."""

from types import SimpleNamespace

import pytest

from panelrisk.operators.frames import create_local_dataframe
from panelrisk.session import (
    CHECKPOINT_DIR,
    run_in_parallel,
    scratch_folder,
    shared_folder,
)
from panelrisk.sources import storage, tables
from tests.support import assert_same_rows


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_cluster_checkpoint_dir():
    session = session_stub("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    first, second = (scratch_folder(session, "report") for _ in range(2))
    assert first.startswith("hdfs:///shared/report-") and first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(session_stub(master, {}))


def test_local_session_sets_and_reuses_checkpoint_dir():
    session = session_stub("local[2]", {})
    first = shared_folder(session)
    assert first == shared_folder(session) == session.sparkContext.getCheckpointDir()


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0, 2])


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/state.json"
    storage.write_json(spark, path, {"old": list(range(100))})
    storage.write_json(spark, path, {"new": "再測定"})
    assert storage.read_json(spark, path) == {"new": "再測定"}
    assert [file.name for file in tmp_path.glob("new folder/state*")] == ["state.json"]


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs.parquet")
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), str(tmp_path), "theirs")
    assert tables.read_table(spark, str(tmp_path), "theirs").count() == 3
    tables.write_table(spark.range(3), str(tmp_path), "ours")
    assert tables.write_table(spark.range(1), str(tmp_path), "ours").count() == 1


def test_report_round_trip_preserves_rows(spark, tmp_path):
    schema = "name string, n bigint, share double"
    report_df = create_local_dataframe(
        spark, [('a "b", c', 2**60, 0.1 + 0.2), (None, None, None)], schema
    )
    tables.write_report(report_df, str(tmp_path), "report")
    assert_same_rows(
        tables.read_report(spark, str(tmp_path), "report", schema), report_df
    )


def test_read_panel_rejects_missing_required_columns(spark, odd_dir, tmp_path):
    incomplete_df = tables.read_panel(spark, odd_dir).drop("sepsis_label", "hospital")
    tables.write_table(incomplete_df, str(tmp_path), "icu_hours")
    with pytest.raises(ValueError, match="hospital, sepsis_label"):
        tables.read_panel(spark, str(tmp_path))
