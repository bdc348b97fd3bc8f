"""Tests that streaming output matches batch output regardless of micro-batch boundaries, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from sonolake.operators.rolling import with_rolling_features
from sonolake.plans import streams
from sonolake.plans.common_sql import CLEAN_EXAMS, CLEAN_READINGS
from sonolake.plans.streams_sql import DAILY_TOTALS
from sonolake.plans.telemetry_sql import ROLLING_FEATURES
from sonolake.schemas import INPUT_SCHEMAS
from sonolake.sources.formats import write_csv
from sonolake.sources.tables import Table
from sonolake.streaming.daily_totals import DailyTotals
from sonolake.streaming.features import FeatureTable
from sonolake.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    frame,
    reading_row,
    run_sql,
    collect_tuples,
    write_tables,
)


def batch_deliveries(feed_name):
    """Group a feed's six deliveries into three batches of two."""
    rows = make_edge_case_tables()[feed_name]
    first_day = min(row[1] for row in rows)
    return [
        [row for row in rows if (row[1] - first_day).days // 2 == batch_no]
        for batch_no in range(3)
    ]


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Replay a feed in batches. In the second batch, fail the stream just after a table commit and restart it."""
    original_commit = Table._commit

    def commit_then_fail(table, *args):
        monkeypatch.undo()
        original_commit(table, *args)
        raise InterruptedError("stopped")

    def replay_feed(feed_name, start_query):
        for batch_no, rows in enumerate(batch_deliveries(feed_name)):
            write_tables(tmp_path / f"inbox/{batch_no}", **{feed_name: rows})
            if batch_no == 1:
                monkeypatch.setattr(Table, "_commit", commit_then_fail)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query(
                        f"{tmp_path}/inbox", f"{tmp_path}/out"
                    ).awaitTermination()
            start_query(f"{tmp_path}/inbox", f"{tmp_path}/out").awaitTermination()
        start_query(f"{tmp_path}/inbox", f"{tmp_path}/out").awaitTermination()
        return f"{tmp_path}/out"

    return replay_feed


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/out")


def test_each_reading_is_ingested_exactly_once(spark, odd_dir, replay, warehouse):
    replay(
        "device_telemetry",
        lambda inbox, output: streams.stream_ingest(spark, inbox, output),
    )
    stored_df = warehouse.telemetry.read().dropna(subset="loaded_at")
    assert_same_rows(
        stored_df.select(*INPUT_SCHEMAS["device_telemetry"].names),
        run_sql(odd_dir, CLEAN_READINGS),
    )
    assert collect_tuples(stored_df, "telemetry_id") == [
        (n + 1,) for n in range(stored_df.count())
    ]


def test_each_exam_is_ingested_once_despite_late_duplicates(
    spark, odd_dir, replay, warehouse
):
    replay(
        "ultrasound_exams",
        lambda inbox, output: streams.stream_exam_ingest(spark, inbox, output),
    )
    assert_same_rows(
        warehouse.exams.read().select(*INPUT_SCHEMAS["ultrasound_exams"].names),
        run_sql(odd_dir, CLEAN_EXAMS),
    )


def test_stream_ingests_csv_files(spark, tmp_path, warehouse):
    rows = [reading_row(1, 0, ' "quoted", '), reading_row(2, 1, cpu=None)]
    write_csv(frame(spark, rows, "device_telemetry"), f"{tmp_path}/inbox/day")
    streams.stream_ingest(
        spark, f"{tmp_path}/inbox", warehouse.root, file_format="csv"
    ).awaitTermination()
    assert (
        collect_tuples(
            warehouse.telemetry.read(), *INPUT_SCHEMAS["device_telemetry"].names
        )
        == rows
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    inbox = write_tables(
        tmp_path / "inbox", device_telemetry=[reading_row(1, 0, errors=2)]
    )
    query = streams.stream_device_errors(
        spark, inbox, f"{tmp_path}/totals", every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "next", device_telemetry=[reading_row(2, 1, errors=3)])
        (tmp_path / "next").rename(tmp_path / "inbox/next")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        DailyTotals(spark, f"{tmp_path}/totals").read(), "n_readings", "total_errors"
    ) == [(2, 5)]


def test_daily_totals_count_late_readings_once(spark, odd_dir, replay):
    path = replay(
        "device_telemetry",
        lambda inbox, output: streams.stream_device_errors(spark, inbox, output),
    )
    assert_same_rows(DailyTotals(spark, path).read(), run_sql(odd_dir, DAILY_TOTALS))
    assert streams.compact_stream_output(spark, path, "stream_device_errors").isEmpty()
    assert_same_rows(DailyTotals(spark, path).read(), run_sql(odd_dir, DAILY_TOTALS))
    assert DailyTotals(spark, path).table.read().count() == len(
        run_sql(odd_dir, DAILY_TOTALS)
    )


def test_streaming_features_match_batch_features(spark, odd_dir, replay, at_scale):
    path = replay(
        "device_telemetry",
        lambda inbox, output: streams.stream_features(spark, inbox, output),
    )
    features = FeatureTable(spark, path)
    expected = run_sql(odd_dir, ROLLING_FEATURES)
    assert_same_rows(features.read(), expected)
    features.compact()
    assert features.table.read().filter("is_correction").isEmpty()
    assert_same_rows(features.read(), expected)


def test_late_reading_corrects_next_five_rows_regardless_of_time_gap(spark, tmp_path):
    sparse_rows = [reading_row(n, 240 * n, cpu=float(n), errors=n) for n in range(16)]
    features = FeatureTable(spark, f"{tmp_path}/features")
    features.add(
        frame(spark, sparse_rows[:7] + sparse_rows[8:], "device_telemetry"), batch_id=0
    )
    features.add(frame(spark, [sparse_rows[7]], "device_telemetry"), batch_id=1)
    assert collect_tuples(
        features.table.read().filter("is_correction"), "arrival_no"
    ) == [(n,) for n in range(8, 13)]
    assert_same_rows(
        features.read(),
        run_sql(write_tables(tmp_path, device_telemetry=sparse_rows), ROLLING_FEATURES),
    )
