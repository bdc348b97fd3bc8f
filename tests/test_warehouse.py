"""Tests for the output and idempotency of warehouse loads and merges."""

from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from sonolake.plans import loading, quality, reporting
from sonolake.plans.loading_sql import LOADED_READINGS, READINGS_BY_LOAD
from sonolake.schemas import FEED_SCHEMAS, INPUT_SCHEMAS
from sonolake.sources.formats import read_csv
from sonolake.sources.inputs import read_input
from sonolake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    exam_row,
    frame,
    index_by,
    patient_row,
    physical_plan,
    reading_row,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)

LATER, LATEST = date(2026, 4, 2), date(2026, 4, 3)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


def test_loaded_telemetry_is_rounded_and_has_contiguous_ids(spark, odd_dir):
    loaded_df = loading.load_telemetry(spark, odd_dir)
    assert_same_rows(loaded_df.drop("telemetry_id"), run_sql(odd_dir, LOADED_READINGS))
    assert collect_tuples(loaded_df, "telemetry_id") == [
        (n + 1,) for n in range(loaded_df.count())
    ]


def test_append_continues_id_sequence_and_is_idempotent(spark, odd_dir, tmp_path):
    stored_df = loading.append_telemetry(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored_df.drop("telemetry_id"), run_sql(odd_dir, READINGS_BY_LOAD))
    assert [n for _, n in collect_tuples(stored_df, "load_no", "telemetry_id")] == list(
        range(1, stored_df.count() + 1)
    )
    assert_same_rows(loading.append_telemetry(spark, odd_dir, str(tmp_path)), stored_df)
    load_timestamps = collect_tuples(
        Warehouse(spark, str(tmp_path)).telemetry.read(), "loaded_at", "load_no"
    )
    assert list(dict(load_timestamps).values()) == [1, 2]


def test_overlapping_loads_are_deduplicated(spark, warehouse):
    for arrivals in ([1, 3], [1, 2, 3, 4]):
        warehouse.load_patients(
            frame(spark, [patient_row(n, n % 3, age=n) for n in arrivals], "patients")
        )
        warehouse.load_exams(
            frame(
                spark,
                [exam_row(n, n % 3, quality=0.125 * n) for n in arrivals],
                "ultrasound_exams",
            )
        )
        warehouse.load_telemetry(
            frame(spark, [reading_row(n, 0) for n in arrivals], "device_telemetry")
        )
    assert collect_tuples(warehouse.patients.read().dropna(), "patient_id", "age") == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]
    assert collect_tuples(
        warehouse.exams.read().dropna(), "exam_id", "image_quality_score"
    ) == [
        (0, Decimal("0.38")),
        (1, Decimal("0.13")),
        (2, Decimal("0.25")),
    ]
    assert collect_tuples(
        warehouse.telemetry.read().dropna(), "telemetry_id", "load_no"
    ) == [(1, 1), (2, 1), (3, 2), (4, 2)]


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="patients"):
        loading.load_patients(spark, str(tmp_path))


def test_merge_moves_exam_to_new_month_without_rewriting_other_partitions(
    spark, warehouse
):
    def merge(*rows):
        warehouse.merge_exams(frame(spark, rows, "ultrasound_exams"))

    merge(
        exam_row(1, 1, time=datetime(2026, 1, 5)),
        exam_row(2, 2, time=datetime(2026, 2, 5)),
    )
    february_files = warehouse.exams.read({"2026-02-01"}).inputFiles()
    merge(exam_row(3, 1, time=datetime(2026, 3, 5), outcome=None, delivered=LATER))
    assert collect_tuples(
        warehouse.exams.read(), "exam_id", "outcome_label", "revision"
    ) == [(1, None, 1), (2, "normal", 0)]
    assert warehouse.exams.partitions() == {"2026-02-01", "2026-03-01"}
    assert warehouse.exams.read({"2026-02-01"}).inputFiles() == february_files


def test_merge_ignores_duplicate_and_stale_deliveries(spark, warehouse):
    def merge(arrival_no, delivered):
        warehouse.merge_patients(
            frame(
                spark,
                [patient_row(arrival_no, 1, arrival_no, delivered=delivered)],
                "patients",
            )
        )
        warehouse.merge_telemetry(
            frame(
                spark,
                [reading_row(arrival_no, 0, delivered=delivered)],
                "device_telemetry",
            )
        )
        return records(warehouse.patients.read()) + records(warehouse.telemetry.read())

    first_patient, first_reading = merge(1, LATER)
    corrected_rows = merge(2, LATEST)
    assert [row["arrival_no"] for row in corrected_rows] == [2, 2]
    assert corrected_rows[0]["created_at"] == first_patient["created_at"]
    assert corrected_rows[1]["telemetry_id"] == first_reading["telemetry_id"]
    assert merge(2, LATEST) == corrected_rows
    assert merge(1, LATER) == corrected_rows


def test_merge_reports_row_counts_by_action(spark, tmp_path):
    def merge(batch_name, **feeds):
        counts_df = loading.merge_deliveries(
            spark, write_tables(tmp_path / batch_name, **feeds), f"{tmp_path}/warehouse"
        )
        return collect_tuples(counts_df, "feed", "merge_action", "row_count")

    merge(
        "first",
        patients=[patient_row(1, 1)],
        ultrasound_exams=[exam_row(1, 1)],
        device_telemetry=[],
    )
    corrections = [
        patient_row(2, 1, delivered=LATER),
        patient_row(3, 2, delivered=LATER),
    ]
    assert merge(
        "second",
        patients=corrections,
        ultrasound_exams=[exam_row(1, 1)],
        device_telemetry=[reading_row(1, 0)],
    ) == [
        ("device_telemetry", "inserted", 1),
        ("patients", "inserted", 1),
        ("patients", "updated", 1),
        ("ultrasound_exams", "kept", 1),
    ]


def test_every_clean_exam_is_stored_or_quarantined(spark, odd_dir, warehouse):
    validation_df = loading.constrained_exam_load(spark, odd_dir, warehouse.root)
    stored_df = warehouse.exams.read()
    quarantined_df = spark.read.parquet(
        f"{warehouse.root}/quarantine/fact_ultrasound_exams"
    )
    assert collect_tuples(stored_df, "exam_id") == collect_tuples(
        validation_df.filter("is_stored"), "exam_id"
    )
    assert collect_tuples(quarantined_df, "exam_id", "violations") == collect_tuples(
        validation_df.filter("NOT is_stored"), "exam_id", "violations"
    )
    joined_df = stored_df.join(warehouse.patients.read(), "patient_id").join(
        warehouse.devices.read(), "device_id"
    )
    assert joined_df.count() == stored_df.count() > 0


def test_rejected_and_loaded_counts_sum_to_input_count(spark, odd_dir, warehouse):
    loading.rejected_rows(spark, odd_dir, warehouse.root)
    for feed_name, load in zip(
        FEED_SCHEMAS,
        [loading.load_patients, loading.load_exams, loading.load_telemetry],
    ):
        rejected_df = spark.read.parquet(f"{warehouse.root}/quarantine/{feed_name}")
        assert rejected_df.columns == [
            *INPUT_SCHEMAS[feed_name].names,
            "reason",
            "kept_arrival_no",
        ]
        assert (
            rejected_df.count() + load(spark, odd_dir).count()
            == read_input(spark, odd_dir, feed_name).count()
        )


def test_clustered_facts_support_partition_pruning_and_are_sorted_by_device(
    spark, odd_dir, tmp_path
):
    loading.clustered_write(spark, odd_dir, str(tmp_path))
    table_dir = tmp_path / "clustered/fact_device_telemetry"
    filtered_df = spark.read.parquet(str(table_dir)).filter(
        "event_date = '2026-03-29' AND device_id = 'DEV-000001'"
    )
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan(filtered_df)
    assert "EqualTo(device_id,DEV-000001)" in physical_plan(filtered_df)
    for file in table_dir.glob("*/*.parquet"):
        sort_keys = [
            (row["device_id"], row["reading_ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert [
            f"event_date={day}" for day, _ in groupby(ts.date() for _, ts in sort_keys)
        ] == [file.parent.name]


def test_all_reporting_objects_are_queryable_after_rebuild(
    spark, odd_dir, sample_dir, tmp_path
):
    reporting.reporting_refresh(spark, sample_dir, str(tmp_path), "rebuilt")
    for row in records(
        reporting.reporting_refresh(spark, odd_dir, str(tmp_path), "rebuilt")
    ):
        assert spark.table(row["object_name"]).count() == row["row_count"]
        assert (
            spark.newSession().table(f"rebuilt.{row['object_name']}").count()
            == row["row_count"]
        )


def test_quality_checks_write_results_and_full_failing_rows(spark, tmp_path):
    feeds = {
        "patients": [patient_row(1, 1)],
        "ultrasound_exams": [exam_row(1, 1, 9)],
        "device_telemetry": [reading_row(1, 0)],
    }
    quality.quality_checks(
        spark, write_tables(tmp_path / "in", **feeds), f"{tmp_path}/out"
    )
    assert collect_tuples(
        read_csv(spark, f"{tmp_path}/out/verdicts"),
        "check_name",
        "offending_rows",
        "passed",
    ) == [
        ("null_exams", 0, True),
        ("null_patients", 0, True),
        ("null_telemetry", 0, True),
        ("orphan_exams", 1, False),
    ]
    orphans_df = spark.read.parquet(f"{tmp_path}/out/orphan_exams")
    assert (
        collect_tuples(orphans_df, *INPUT_SCHEMAS["ultrasound_exams"].names)
        == feeds["ultrasound_exams"]
    )


def test_overview_counts_raw_rows_and_includes_empty_tables(spark, tmp_path):
    readings = [
        reading_row(1, 0, "a"),
        reading_row(2, 24, "A"),
        reading_row(3, 48, None),
    ]
    tables = {
        "patients": [patient_row(1, 1)],
        "ultrasound_exams": [],
        "device_telemetry": readings,
        "legacy_telemetry": [],
    }
    overview_df = quality.table_overview(spark, write_tables(tmp_path, **tables))
    assert collect_tuples(overview_df, *overview_df.columns[:-1]) == [
        ("device_telemetry", 3, 8, 2, date(2026, 3, 1), date(2026, 3, 3)),
        ("legacy_telemetry", 0, 6, 0, None, None),
        ("patients", 1, 6, None, None, None),
        ("ultrasound_exams", 0, 9, 0, None, None),
    ]
    assert index_by(records(overview_df), "table_name")["patients"][
        "schema_text"
    ].endswith("risk_category string")
