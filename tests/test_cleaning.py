"""Tests for validation and rounding rules, using inputs small enough to verify by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, upper

from sonolake.operators import cleaning, flags
from sonolake.operators.quality import (
    DataQualityError,
    require_same_rows,
    require_unique,
)
from sonolake.plans import reporting
from tests.support import (
    exam_row,
    frame,
    patient_row,
    reading_row,
    collect_tuples,
    write_tables,
)


def test_age_bounds_are_inclusive(spark):
    patients_df = frame(
        spark,
        [patient_row(n, n, age) for n, age in enumerate([-1, 0, 120, 121, None])],
        "patients",
    )
    assert collect_tuples(cleaning.clean_patients(patients_df), "age") == [(0,), (120,)]


def test_invalid_rows_are_rejected_before_deduplication(spark):
    patients_df = frame(
        spark,
        [
            patient_row(3, 1, age=50),
            patient_row(1, 1, age=130),
            patient_row(2, 1, age=40),
        ],
        "patients",
    )
    assert collect_tuples(cleaning.clean_patients(patients_df), "age") == [(40,)]
    rejected_df = cleaning.get_rejected_rows(patients_df, cleaning.PATIENT_RULES)
    assert collect_tuples(rejected_df, "arrival_no", "reason", "kept_arrival_no") == [
        (1, "out_of_range", None),
        (3, "duplicate_key", 2),
    ]


def test_quality_score_must_be_between_zero_and_one(spark):
    rows = [
        exam_row(n, n, quality=quality)
        for n, quality in enumerate([None, math.nan, 0.0, 1.0, 1.01])
    ]
    assert collect_tuples(
        cleaning.clean_exams(frame(spark, rows, "ultrasound_exams")), "exam_id"
    ) == [(2,), (3,)]


def test_clamps_readings_and_preserves_missing_values_and_duplicates(spark):
    rows = [
        reading_row(n, 0, cpu=cpu, errors=-n)
        for n, cpu in enumerate([-5.0, 150.0, None, math.nan])
    ]
    cleaned_df = cleaning.clean_readings(frame(spark, rows, "device_telemetry"))
    assert collect_tuples(
        cleaned_df, "arrival_no", "cpu_utilization", "error_count"
    ) == [
        (0, 0.0, 0),
        (1, 100.0, 0),
        (2, None, 0),
        (3, None, 0),
    ]


def test_follow_up_rates_round_half_up(spark, tmp_path):
    exams = [
        exam_row(n, n, outcome="follow_up_required" if n == 0 else None)
        for n in range(32)
    ]
    data_dir = write_tables(
        tmp_path, patients=[patient_row(1, 1)], ultrasound_exams=exams
    )
    assert collect_tuples(
        reporting.follow_up_rate_by_risk(spark, data_dir), "follow_up_rate_pct"
    ) == [(Decimal("3.13"),)]


def test_anomaly_rates_round_half_to_even_and_determine_tier(spark):
    counts = {"a": (1, 32), "b": (3, 32), "c": (1, 20), "d": (3, 30), "e": (761, 4320)}
    rows = [
        (device_id, int(n < flagged), 0)
        for device_id, (flagged, total) in counts.items()
        for n in range(total)
    ]
    tiers_df = flags.assign_device_tiers(
        frame(spark, rows, "device_id string, anomaly_flag int, error_count int")
    )
    assert collect_tuples(
        tiers_df, "device_id", "anomaly_rate_pct", "tier", "few_readings"
    ) == [
        ("a", 3.12, "no_action", False),
        ("b", 9.38, "monitor", False),
        ("c", 5.0, "monitor", True),
        ("d", 10.0, "monitor", False),
        ("e", 17.62, "escalate", False),
    ]


def test_duplicate_key_raises(spark):
    with pytest.raises(DataQualityError, match="id 4 occurs 2 times"):
        require_unique(frame(spark, [(3,), (4,), (4,)], "id int"), "id")


def test_round_trip_check_detects_missing_rows_and_changed_or_shifted_values(spark):
    df = frame(spark, [("a", None), ("b", "c"), ("b", "c")], "x string, y string")
    require_same_rows(df, df.orderBy(desc("x")), "table")
    shifted_df = frame(
        spark, [(None, "a"), ("b", "c"), ("b", "c")], "x string, y string"
    )
    for corrupted_df in (df.distinct(), df.withColumn("x", upper("x")), shifted_df):
        with pytest.raises(DataQualityError):
            require_same_rows(df, corrupted_df, "table")
