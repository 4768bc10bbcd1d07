"""Test that streaming results are independent of batch boundaries, restarts and crashes."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrisk.operators.frames import create_local_dataframe
from panelrisk.queries import streams, streams_sql
from panelrisk.schema import MONITOR_FEED, SCORE_REQUESTS
from panelrisk.session import BUCKET_ROWS, STEP_ROWS
from panelrisk.sources.models import load_model
from panelrisk.streaming import repeats, sinks, ward
from panelrisk.streaming.latest_rows import LatestRows
from panelrisk.streaming.requests import score_requests
from panelrisk.streaming.runtime import read_stream
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    configured,
    copy_tables,
    collect_sorted_rows,
    run_sql,
    table_schema,
)


@pytest.fixture(autouse=True)
def two_partitions(spark):
    """Use two shuffle partitions to speed up the many small jobs triggered by restarts."""
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    spark.conf.set(key, "2")
    yield
    spark.conf.set(key, original_value)


def append_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with a later modification time than existing files."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"part-{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, table_schema(table)), file)
    mtime = file.stat().st_mtime + file_index
    os.utime(file, (mtime, mtime))


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Return a runner that restarts a query per input batch and checks the result against SQL.

    The first run sees an empty landing directory. The second batch crashes once, immediately
    after writing to ``crash_after_table``.
    """
    copy_tables(tmp_path, *odd_tables.FIXED_TABLES)
    write_batch = sinks.write_batch
    output = str(tmp_path / "out")

    def run(
        query, table: str, batches: list[list[dict]], crash_after_table: str
    ) -> str:
        def write_then_crash(df, path, *args):
            write_batch(df, path, *args)
            if crash_after_table in path.removeprefix(output):
                raise RuntimeError("made-up crash")

        (tmp_path / f"{table}.parquet").mkdir()
        initial_result = query(spark, str(tmp_path), output)
        assert initial_result.collect() == []
        for batch_index, batch in enumerate(batches):
            append_input_file(tmp_path, table, batch)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(sinks, "write_batch", write_then_crash)
                    query(spark, str(tmp_path), output)
            result = query(spark, str(tmp_path), output)
        assert result.dtypes == initial_result.dtypes
        assert_same_rows(
            result, run_sql(tmp_path, getattr(streams_sql, query.__name__.upper()))
        )
        return output

    return run


def test_files_are_ingested_exactly_once(spark, run_in_pieces):
    files = odd_tables.patient_files()
    batches = [files[:1], files[1:4], files[4:]]
    query = streams.stream_ingest_files
    output = run_in_pieces(query, "patient_files", batches, "icu_hours")
    assert sinks.read_appended(spark, output, "quarantine").count() == 15


def make_request_batches() -> list[list[dict]]:
    requests = odd_tables.score_requests()
    return [requests[:4], requests[5:22], [requests[4], *requests[22:]]]


def test_requests_are_scored_or_rejected_exactly_once(spark, run_in_pieces):
    query = streams.stream_score_requests
    batches = make_request_batches()
    output = run_in_pieces(query, "score_requests", batches, "predictions")
    rejected = sinks.read_appended(spark, output, "rejected")
    assert [row[0] for row in collect_sorted_rows(rejected)] == [0, *range(9, 27)]


def test_late_requests_are_counted_in_their_event_time_hour(run_in_pieces):
    query = streams.stream_alert_totals
    batches = make_request_batches()
    run_in_pieces(query, "score_requests", batches, "hourly_totals")


def make_feed_batches() -> list[list[dict]]:
    """Split the monitor feed into batches, with duplicates from the first batch in the last."""
    feed = odd_tables.monitor_feed()
    return [feed[:31], feed[31:36], feed[36:100], [*feed[100:], *feed[:9]]]


def test_feature_history_persists_across_restarts(spark, tmp_path, run_in_pieces):
    query = streams.stream_features
    batches = make_feed_batches()
    output = run_in_pieces(query, "monitor_feed", batches, "history")
    null_key_sql = """
        SELECT DISTINCT message_id FROM monitor_feed WHERE patient_id ISNULL OR time_step ISNULL"""
    skipped = sinks.read_appended(spark, output, "set_aside")
    assert_same_rows(skipped.select("message_id"), run_sql(tmp_path, null_key_sql))


def test_messages_are_scored_or_skipped_exactly_once(spark, tmp_path, run_in_pieces):
    query = streams.stream_raw_scores
    batches = [[], *make_feed_batches()[::2]]
    output = run_in_pieces(query, "monitor_feed", batches, "scores")
    scored, skipped = (
        sinks.read_appended(spark, output, name) for name in ("scores", "set_aside")
    )
    processed = scored.select("message_id").union(skipped.select("message_id"))
    assert_same_rows(
        processed, run_sql(tmp_path, "SELECT DISTINCT message_id FROM monitor_feed")
    )


def test_panel_upsert_is_independent_of_arrival_order(run_in_pieces):
    feed = odd_tables.monitor_feed()
    random.Random(14).shuffle(feed)
    query = streams.stream_panel_upsert
    batches = [feed[start::5] for start in range(5)]
    run_in_pieces(query, "monitor_feed", batches, "panel")


def test_unordered_backlog_is_processed_in_steps_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    copy_tables(tmp_path, "model_inputs")
    feed = odd_tables.monitor_feed()
    random.Random(15).shuffle(feed)
    for start in range(4):
        append_input_file(tmp_path, "monitor_feed", feed[start::4])
    original_append, steps = ward.append_batch, []

    def crash_once(df, output_dir, table, step):
        original_append(df, output_dir, table, step)
        if table == "features":
            steps.append(step)
            if steps == [0, 1]:
                raise RuntimeError("made-up crash")

    monkeypatch.setattr(ward, "append_batch", crash_once)
    with configured(spark, {STEP_ROWS: len(feed) // 3 + 1}):
        with pytest.raises(StreamingQueryException):
            streams.stream_features(spark, str(tmp_path), f"{tmp_path}/out")
        actual = streams.stream_features(spark, str(tmp_path), f"{tmp_path}/out")
    assert steps == [0, 1, 1, 2]
    assert_same_rows(actual, run_sql(tmp_path, streams_sql.STREAM_FEATURES))
    assert sinks.read_appended(spark, f"{tmp_path}/out", "out_of_order").collect() == []


def test_out_of_order_message_is_reported(spark, tmp_path):
    copy_tables(tmp_path, *odd_tables.FIXED_TABLES)

    def make_message(msg_id: int, step: int) -> dict:
        received = odd_tables.START + timedelta(hours=msg_id)
        return {
            "message_id": msg_id,
            "received_at": received,
            "patient_id": "p",
            "time_step": step,
        }

    for batch in (
        [make_message(2, step=2)],
        [make_message(1, step=1), make_message(3, step=2)],
    ):
        append_input_file(tmp_path, "monitor_feed", batch)
        streams.stream_raw_scores(spark, str(tmp_path), f"{tmp_path}/out")
    skipped, reported = (
        sinks.read_appended(spark, f"{tmp_path}/out", name).select(
            "message_id", "reason"
        )
        for name in ("set_aside", "out_of_order")
    )
    assert collect_sorted_rows(skipped) == [(1, "out_of_order"), (3, "late")]
    assert collect_sorted_rows(reported) == [(1, "out_of_order")]


def test_seen_request_ids_use_table_instead_of_state_store(spark, odd_dir, tmp_path):
    requests = read_stream(spark, f"{odd_dir}/score_requests.parquet", SCORE_REQUESTS)
    query = score_requests(requests, load_model(spark, odd_dir), str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    distinct_ids = {(request["request_id"],) for request in odd_tables.score_requests()}
    assert collect_sorted_rows(
        repeats.seen_ids(str(tmp_path), "request_id").read(spark)
    ) == sorted(distinct_ids)


def test_removes_late_duplicates_without_python_workers(spark, tmp_path, monkeypatch):
    emitted_ids = {}
    plans = []
    original_checkpoint = repeats.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    def record_batch(df, batch_id):
        emitted_ids[batch_id] = sorted(row.id for row in checkpoint_spy(df).collect())

    monkeypatch.setattr(repeats, "checkpoint", checkpoint_spy)
    handler = repeats.make_dedup_handler(str(tmp_path), "id", record_batch)
    rng = random.Random(16)
    new_ids = [sorted(rng.sample(range(-(10**15), 10**15), 200)) for _ in range(6)]
    with configured(spark, {BUCKET_ROWS: 100}):
        for batch_id in (0, 1, 2, 3, 3, 4, 5):
            ids = (
                new_ids[batch_id] * 2
                + new_ids[0][:3] * 500
                + new_ids[max(batch_id - 1, 0)][:50]
            )
            handler(create_local_dataframe(spark, zip(ids), "id bigint"), batch_id)
    assert list(emitted_ids.values()) == new_ids
    assert len(list(tmp_path.glob("seen_ids/generation-*"))) > 1
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_small_batches_are_appended_and_periodically_compacted(spark, tmp_path):
    table, expected = (
        LatestRows(str(tmp_path), "key int, version int", ["key"], "version"),
        {},
    )
    for batch_id in range(8):
        size = 2000 if batch_id == 0 else 700
        rows = [(key, (key + batch_id * 5) % 8) for key in range(size)]
        for _ in range(2):
            table.merge(
                create_local_dataframe(spark, rows, "key int, version int"), batch_id
            )
        expected |= {key: max(version, expected.get(key, 0)) for key, version in rows}
        assert collect_sorted_rows(table.read(spark)) == sorted(expected.items())
    assert 1 < len(list(tmp_path.glob("generation-*"))) <= 3
