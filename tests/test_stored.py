"""Tests for uploads, reporting, training and compaction on a populated warehouse."""

from datetime import date
from decimal import Decimal

import pytest

from sonolake.models.followup import load_classifier
from sonolake.plans import reporting, stored
from sonolake.plans.common_sql import CLEAN_EXAMS, CLEAN_PATIENTS, LABELLED_EXAMS
from sonolake.plans.loading_sql import MERGED_EXAMS, MERGED_PATIENTS
from sonolake.schemas import EXAM_SCHEMA
from sonolake.sources import tables
from sonolake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    exam_row,
    frame,
    patient_row,
    reading_row,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    populated = Warehouse(spark, f"{tmp_path}/warehouse", rounded=False)
    populated.declare()
    populated.merge("patients", frame(spark, [patient_row(1, 1)], "patients"))
    exams = [exam_row(n, n, delivered=date(2026, 5, 1)) for n in (1, 2)]
    populated.merge("ultrasound_exams", frame(spark, exams, "ultrasound_exams"))
    return populated


def test_uploaded_correction_updates_follow_up_rate_idempotently(
    spark, tmp_path, warehouse
):
    def get_follow_up_rate():
        stored.refresh_from_warehouse(spark, warehouse.root)
        return spark.table("vw_follow_up_rate_by_risk").first()["follow_up_rate_pct"]

    format_line = "2,1,DEV-1,cardiac,2026-01-05 08:00:00,0.12345,{}".format
    files = {
        "2026-01-07": format_line("follow_up_required"),
        "2026-01-06": format_line("normal"),
    }
    lines = [
        (f"site/{folder}/ultrasound_exams.csv", line_no, text)
        for folder, record in files.items()
        for line_no, text in enumerate([",".join(EXAM_SCHEMA.names), record], 1)
    ]
    uploads_dir = write_tables(tmp_path / "uploads", landing_lines=lines)
    assert get_follow_up_rate() == 0
    report_df = stored.load_uploads(spark, uploads_dir, warehouse.root)
    assert collect_tuples(report_df, "load_status", "image_quality_score") == [
        ("superseded", None),
        ("updated", 0.12345),
    ]
    assert get_follow_up_rate() == Decimal("50.00")

    first_load_rows = records(warehouse.exams.read())
    stored.load_uploads(spark, uploads_dir, warehouse.root)
    assert_same_rows(warehouse.exams.read(), first_load_rows)


@pytest.mark.parametrize(
    "job",
    [stored.refresh_from_warehouse, stored.train_from_warehouse, stored.compact_tables],
)
def test_missing_table_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path))


def test_training_uses_corrected_rows_and_saves_best_model(spark, sample_dir, tmp_path):
    scored_df = stored.warehouse_training(spark, sample_dir, str(tmp_path))
    merged_sql = LABELLED_EXAMS.replace(CLEAN_EXAMS, MERGED_EXAMS).replace(
        CLEAN_PATIENTS, MERGED_PATIENTS
    )
    assert_same_rows(
        scored_df.select(*scored_df.columns[:11]), run_sql(sample_dir, merged_sql)
    )
    rows = records(scored_df)
    assert sum(row["split_name"] == "test" for row in rows) == -(-len(rows) // 5)
    assert {row["model_used"] for row in rows} == {
        load_classifier(spark, f"{tmp_path}/models").name
    }
    assert all(
        row["predicted_followup"] == (row["follow_up_probability"] > 0.5)
        for row in rows
    )


def test_compaction_preserves_rows_and_deletes_only_current_run_files(
    spark, warehouse, monkeypatch
):
    def load_reading(arrival_no):
        warehouse.load_telemetry(
            frame(spark, [reading_row(arrival_no, arrival_no)], "device_telemetry")
        )

    load_reading(1)
    # Reset write tracking so the first load appears to belong to a previous run.
    monkeypatch.setattr(tables, "_own_writes", {})
    load_reading(2)
    load_reading(3)
    rows_before = records(warehouse.telemetry.read())
    report_df = stored.compact_tables(spark, warehouse.root, "fact_device_telemetry")
    assert collect_tuples(
        report_df, "files_before", "files_after", "unused_folders"
    ) == [(3, 1, 1)]
    load_reading(2)
    assert_same_rows(warehouse.telemetry.read(), rows_before)


def test_file_count_depends_on_data_not_task_count(spark, warehouse):
    exams_df = frame(
        spark, [exam_row(n, n) for n in range(10, 200)], "ultrasound_exams"
    ).repartition(16)
    warehouse.load_clean_exams(exams_df)
    assert len(warehouse.exams.read().inputFiles()) == 2


def test_shared_catalog_is_unchanged_without_output_path(spark, odd_dir):
    features_df = reporting.patient_features(spark, odd_dir, database="untouched")
    assert spark.table("patient_features").count() == features_df.count()
    assert not spark.catalog.databaseExists("untouched")
