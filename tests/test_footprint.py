"""Tests that jobs over the full telemetry table avoid unnecessary writes and shuffles."""

import csv
import gzip
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sonolake.operators.rolling import (
    ROLLING_FEATURES,
    build_device_series,
    with_rolling_features,
    prune_to_window_context,
)
from sonolake.plans import stored, streams
from sonolake.streaming import daily_totals
from sonolake.streaming.daily_totals import DailyTotals
from sonolake.streaming.features import FeatureTable
from sonolake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    reading_row,
    settings,
    collect_tuples,
)

ROW_COUNT = 3000
LATER_DATE = date(2026, 4, 2)


def make_telemetry_df(spark, arrival_numbers, delivery_date=date(2026, 3, 2)):
    rows = [
        reading_row(
            n,
            n % ROW_COUNT // 30,
            f"DEV-{n % 30}",
            cpu=float(n % 97),
            delivered=delivery_date,
        )
        for n in arrival_numbers
    ]
    return frame(spark, rows, "device_telemetry")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse", rounded=False)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.fixture
def dealt(spark, monkeypatch):
    """Capture the input row count of every ``repartitionByRange`` call."""
    df_class = type(spark.range(0))
    row_counts = []
    original_repartition = df_class.repartitionByRange

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionByRange", record_row_count)
    return row_counts


def rows_per_file(table):
    return [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]


def test_arrival_numbers_compress_below_one_bit_per_row_when_staged_and_loaded(
    spark, tmp_path, warehouse
):
    warehouse.load_telemetry(
        warehouse.stage(
            "device_telemetry", make_telemetry_df(spark, range(ROW_COUNT)).coalesce(1)
        )
    )
    row_groups = [
        pq.read_metadata(file).row_group(0).to_dict()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    column_chunks = [
        column
        for group in row_groups
        for column in group["columns"]
        if column["path_in_schema"] == "arrival_no"
    ]
    assert sum(column["num_values"] for column in column_chunks) == 2 * ROW_COUNT
    assert (
        sum(column["total_compressed_size"] for column in column_chunks)
        < 2 * ROW_COUNT / 8
    )


def test_merge_shuffles_existing_and_new_rows_once(spark, warehouse, written):
    warehouse.merge_telemetry(make_telemetry_df(spark, range(3)))
    warehouse.merge_telemetry(
        make_telemetry_df(
            spark, [2 * ROW_COUNT + 2, ROW_COUNT + 2, ROW_COUNT + 3, 3], LATER_DATE
        )
    )
    assert written[-1].count("Exchange") == 1
    assert collect_tuples(warehouse.telemetry.read(), "arrival_no", "revision") == [
        (0, 0),
        (1, 0),
        (3, 0),
        (ROW_COUNT + 2, 1),
    ]


def test_merge_deduplicates_hot_key_before_shuffle(spark, warehouse, written, at_scale):
    warehouse.merge_telemetry(make_telemetry_df(spark, [0]))
    warehouse.merge_telemetry(
        make_telemetry_df(
            spark, [1, *range(ROW_COUNT, 500 * ROW_COUNT, ROW_COUNT)], LATER_DATE
        )
    )
    assert "Partial" in written[-1].rpartition("Exchange")[2]
    assert collect_tuples(
        warehouse.telemetry.read(), "arrival_no", "telemetry_id", "revision"
    ) == [(1, 2, 0), (ROW_COUNT, 1, 1)]


def test_initial_merge_shuffles_once_without_presorting(spark, warehouse, written):
    warehouse.merge_telemetry(make_telemetry_df(spark, []))
    warehouse.merge_telemetry(make_telemetry_df(spark, [ROW_COUNT, 0, 1]))
    assert (
        written[-1].count("Exchange") == 1
        and "Sort" not in written[-1].partition("Exchange")[2]
    )
    assert collect_tuples(warehouse.telemetry.read(), "arrival_no", "load_no") == [
        (0, 1),
        (1, 1),
    ]


def test_pruning_keeps_only_days_in_target_window(spark):
    df = frame(
        spark,
        [reading_row(n, n + 500 * (n > 297)) for n in range(600)],
        "device_telemetry",
    )
    series = build_device_series(df)
    is_target = col("arrival_no") == 300
    pruned_df = prune_to_window_context(df, series, is_target)
    assert pruned_df.count() <= 48
    assert_same_rows(
        *(
            with_rolling_features(input_df, series).filter(is_target)
            for input_df in (pruned_df, df)
        )
    )


def test_reports_before_and_after_merge_shuffle_readings_once_each(
    spark, odd_dir, written
):
    stored.warehouse_reports(spark, odd_dir)
    assert [plan.count("Exchange") for plan in written if "telemetry_id" in plan] == [
        1,
        1,
    ]


def test_uncorrected_features_are_read_without_shuffle(spark, tmp_path, at_scale):
    table = FeatureTable(spark, str(tmp_path))
    table.add(make_telemetry_df(spark, range(1, 600)), 0)
    table.add(make_telemetry_df(spark, [0]), 1)
    features_df = table.read()
    assert re.search("BroadcastHashJoin .* LeftAnti", physical_plan(features_df))
    assert_same_rows(
        features_df,
        with_rolling_features(make_telemetry_df(spark, range(600))).select(
            features_df.columns
        ),
    )


def test_daily_totals_are_read_with_one_file_per_partition(
    spark, tmp_path, monkeypatch, at_scale
):
    totals = DailyTotals(spark, str(tmp_path))
    partition_counts = []
    original_summed = daily_totals._summed
    for batch_id in range(3):
        totals.add(make_telemetry_df(spark, range(30)), batch_id)
    monkeypatch.setattr(
        daily_totals,
        "_summed",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_summed(df),
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert collect_tuples(totals.read(), "n_readings") == [(3,)] * 30
    assert partition_counts == [3]


def test_merge_shuffles_only_existing_rows_it_may_update(
    spark, warehouse, dealt, at_scale
):
    warehouse.merge_telemetry(make_telemetry_df(spark, range(ROW_COUNT - 1)))
    corrected = [0, 1500, ROW_COUNT - 2]
    warehouse.merge_telemetry(
        make_telemetry_df(
            spark, [ROW_COUNT - 1, *[ROW_COUNT + n for n in corrected]], LATER_DATE
        )
    )
    assert dealt[-1] < ROW_COUNT / 10
    expected = [
        (n + 1, n + ROW_COUNT, 1) if n in corrected else (n + 1, n, 0)
        for n in range(ROW_COUNT)
    ]
    assert (
        collect_tuples(
            warehouse.telemetry.read(), "telemetry_id", "arrival_no", "revision"
        )
        == expected
    )
    assert max(rows_per_file(warehouse.telemetry)) < 400


def test_merge_matches_earliest_stored_reading_in_dst_gap(spark, warehouse, at_scale):
    for n, delivery_date in enumerate([date(2026, 3, 9), LATER_DATE]):
        warehouse.merge_telemetry(
            frame(
                spark,
                [reading_row(n, 158.5, delivered=delivery_date)],
                "device_telemetry",
            )
        )
    assert collect_tuples(warehouse.telemetry.read(), "arrival_no", "revision") == [
        (1, 1)
    ]


def test_merge_removes_duplicates_from_earlier_load(spark, warehouse, at_scale):
    warehouse.merge_telemetry(make_telemetry_df(spark, [0]))
    warehouse.load_telemetry(make_telemetry_df(spark, [1, ROW_COUNT + 1]))
    warehouse.merge_telemetry(make_telemetry_df(spark, [2], LATER_DATE))
    assert collect_tuples(warehouse.telemetry.read(), "arrival_no") == [
        (0,),
        (1,),
        (2,),
    ]


def test_daily_totals_are_aggregated_and_written_with_one_shuffle(
    spark, tmp_path, written
):
    totals = DailyTotals(spark, str(tmp_path))
    totals.add(make_telemetry_df(spark, range(ROW_COUNT)), 0)
    assert written[-1].count("Exchange") == 1
    assert totals.read().agg(F.count("*"), F.sum("n_readings")).first() == (
        150,
        ROW_COUNT,
    )


def test_stream_ingest_splits_large_weekly_partition_across_tasks(
    spark, tmp_path, warehouse, at_scale
):
    make_telemetry_df(spark, range(ROW_COUNT)).coalesce(1).write.parquet(
        f"{tmp_path}/inbox"
    )
    streams.stream_ingest(spark, f"{tmp_path}/inbox", warehouse.root).awaitTermination()
    assert collect_tuples(
        warehouse.telemetry.read(), "telemetry_id", "arrival_no"
    ) == list(enumerate(range(ROW_COUNT), 1))
    assert max(rows_per_file(warehouse.telemetry)) < 400
