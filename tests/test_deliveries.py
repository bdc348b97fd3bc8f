"""Tests for exactly-once CSV ingestion, regardless of file names, modification times or other files in the directory."""

import csv
import os
from datetime import timedelta

import pytest

from sonolake.plans import streams
from sonolake.schemas import FEED_SCHEMAS
from sonolake.sources.deliveries import record_no
from sonolake.warehouse import Warehouse
from tests.support import (
    DAY,
    exam_row,
    patient_row,
    reading_row,
    settings,
    collect_tuples,
)

MORNING = 1_772_445_600
NEXT_MORNING = 1_772_532_000


def write_file(path, feed, rows, mtime=MORNING):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows(
            [FEED_SCHEMAS[feed].names, *[row[2:] for row in rows]]
        )
    os.utime(path, (mtime, mtime))


def write_readings(path, device_id, mtime=MORNING):
    write_file(
        path,
        "device_telemetry",
        [reading_row(0, hour, device_id) for hour in range(3)],
        mtime,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


def test_crash_before_file_is_marked_loaded_creates_no_duplicates(tmp_path, warehouse):
    write_readings(tmp_path / f"inbox/device_telemetry/{DAY}/b.csv", "B")
    warehouse.load(
        "device_telemetry",
        warehouse.extract(f"{tmp_path}/inbox", "device_telemetry").rows,
    )
    write_readings(tmp_path / f"inbox/device_telemetry/{DAY}/a.csv", "A")
    warehouse.load_new(f"{tmp_path}/inbox", "device_telemetry")
    assert collect_tuples(
        warehouse.telemetry.read(), "telemetry_id", "device_id"
    ) == list(enumerate("BBBAAA", 1))


def test_large_file_is_split_across_tasks_by_default(spark, tmp_path, warehouse):
    write_file(
        tmp_path / "inbox/patients.csv",
        "patients",
        [patient_row(0, n) for n in range(1, 601)],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        patients_df = warehouse.extract(f"{tmp_path}/inbox", "patients").rows
    assert (
        spark.read.parquet(f"{warehouse.root}/stg_patients")
        .select("block_start")
        .distinct()
        .count()
        > 4
    )
    assert collect_tuples(
        patients_df.withColumn("place", record_no()), "place", "patient_id"
    ) == [(n, n) for n in range(1, 601)]


def test_parses_newline_inside_quoted_field(tmp_path, warehouse):
    write_file(
        tmp_path / "inbox/patients.csv",
        "patients",
        [patient_row(0, 1, risk="low,\nor not"), patient_row(0, 2)],
    )
    patients_df = warehouse.extract(f"{tmp_path}/inbox", "patients").rows
    assert collect_tuples(patients_df, "patient_id", "risk_category") == [
        (1, "low,\nor not"),
        (2, "low"),
    ]


def test_streaming_csv_telemetry_preserves_precision(spark, tmp_path, warehouse):
    write_file(
        tmp_path / f"inbox/{DAY}.csv",
        "device_telemetry",
        [reading_row(0, 0, cpu=0.12345)] * 2,
    )
    streams.stream_ingest(
        spark, f"{tmp_path}/inbox", warehouse.root, file_format="csv"
    ).awaitTermination()
    assert (
        collect_tuples(warehouse.telemetry.read(), "batch_date", "cpu_utilization")
        == [(DAY, 0.12345)] * 2
    )


def test_streams_deliveries_in_date_order_regardless_of_mtime_or_batching(
    spark, tmp_path, warehouse
):
    def write_delivery(day_offset, mtime):
        rows = [
            exam_row(0, None),
            exam_row(0, 1, quality=0.12345 + day_offset / 10),
            exam_row(0, 10 + day_offset),
        ]
        path = tmp_path / f"inbox/{DAY + timedelta(day_offset)}/ultrasound_exams.csv"
        write_file(path, "ultrasound_exams", rows, mtime)

    def run_stream():
        streams.stream_csv_deliveries(
            spark, f"{tmp_path}/inbox", warehouse.root, files_per_batch=1
        ).awaitTermination()

    write_delivery(0, NEXT_MORNING)
    write_delivery(1, MORNING)
    run_stream()
    write_delivery(1, NEXT_MORNING)
    write_delivery(2, MORNING)
    run_stream()
    stored_df = warehouse.exams.read().withColumn("record_no", record_no())
    expected = [(1, 2, 0.12345), (10, 3, 0.8), (11, 3, 0.8), (12, 3, 0.8)]
    assert (
        collect_tuples(stored_df, "exam_id", "record_no", "image_quality_score")
        == expected
    )


def test_large_delivery_shuffles_only_late_arriving_readings(
    spark, tmp_path, warehouse, monkeypatch, at_scale
):
    rows = [reading_row(n, n / 100 - (0 if n % 100 else 480)) for n in range(1, 1001)]
    write_file(tmp_path / f"inbox/{DAY}/device_telemetry.csv", "device_telemetry", rows)
    dataframe_cls = type(spark.range(0))
    shuffled_row_counts = []
    original_hint = dataframe_cls.hint

    def spy_on_hint(df, name, *columns):
        if "telemetry_id" in df.columns:
            shuffled_row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(dataframe_cls, "hint", spy_on_hint)
    original_conf = spark.conf.getAll
    streams.stream_csv_deliveries(
        spark, f"{tmp_path}/inbox", warehouse.root
    ).awaitTermination()
    stored_df = warehouse.telemetry.read().withColumn("record_no", record_no())
    assert collect_tuples(stored_df, "record_no", "reading_ts") == [
        (row[0], row[3]) for row in rows
    ]
    assert collect_tuples(stored_df, "telemetry_id") == collect_tuples(
        stored_df, "record_no"
    )
    assert shuffled_row_counts == [10] and len(stored_df.inputFiles()) == 5
    assert spark.conf.getAll == original_conf
