"""Jobs that check and profile the raw inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from sonolake.functions.clock import format_timestamp_micros
from sonolake.operators import profiling
from sonolake.operators.quality import (
    CONSTRAINTS,
    count_constraint_violations,
    run_feed_checks,
    find_duplicate_keys,
)
from sonolake.operators.reshaping import union_with_label
from sonolake.schemas import FEED_SCHEMAS, TIMESTAMP_NTZ
from sonolake.sources.formats import write_csv
from sonolake.sources.inputs import read_input
from sonolake.workspace import run_concurrently, create_scratch_dir, store

FEED_KEYS = {
    "patients": ["patient_id"],
    "ultrasound_exams": ["exam_id"],
    "device_telemetry": ["device_id", "reading_ts"],
}
EVENT_TIME_COLUMNS = {
    "patients": None,
    "ultrasound_exams": "exam_timestamp",
    "device_telemetry": "reading_ts",
    "legacy_telemetry": "telemetry_ts",
}


def quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find incomplete rows in the raw feeds and exams without a matching patient.

    Writes each check's failing rows with all their columns to ``output``, and a pass/fail summary under ``verdicts``.
    """
    root = output or create_scratch_dir(spark, "checks")
    checks = run_feed_checks(
        *[read_input(spark, data_dir, name) for name in FEED_SCHEMAS]
    )
    stored_dfs = run_concurrently(
        spark, *[partial(store, df, f"{root}/{name}") for name, df in checks.items()]
    )
    failures = {
        name: df.select("arrival_no", "bad_columns")
        for name, df in zip(checks, stored_dfs)
    }
    summary_aggs = [
        count("*").alias("offending_rows"),
        (count("*") == 0).alias("passed"),
    ]
    summary_df = union_with_label(
        {name: df.agg(*summary_aggs) for name, df in failures.items()}, "check_name"
    )
    write_csv(summary_df.coalesce(1), f"{root}/verdicts")
    return union_with_label(failures, "check_name")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the raw feeds, distinguishing exact duplicates from conflicting versions."""

    def find_feed_duplicates(name: str) -> DataFrame:
        keys = FEED_KEYS[name]
        formatted_keys = [
            (
                format_timestamp_micros(col(key))
                if FEED_SCHEMAS[name][key].dataType == TIMESTAMP_NTZ
                else col(key)
            )
            for key in keys
        ]
        duplicates_df = find_duplicate_keys(read_input(spark, data_dir, name), keys)
        return duplicates_df.select(
            concat_ws("|", *formatted_keys).alias("key_value"),
            *duplicates_df.drop(*keys).columns,
        )

    return union_with_label(
        {name: find_feed_duplicates(name) for name in FEED_KEYS}, "table_name"
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each declared warehouse constraint."""
    tables = {name: read_input(spark, data_dir, name) for name in CONSTRAINTS}
    counts = {
        name: count_constraint_violations(df, CONSTRAINTS[name], tables)
        for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the raw inputs."""
    counts = {
        name: profiling.count_missing_values(read_input(spark, data_dir, name))
        for name in EVENT_TIME_COLUMNS
    }
    return union_with_label(counts, "table_name")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw input's size, columns, distinct devices and date range."""
    summaries = {
        name: profiling.summarise_table(read_input(spark, data_dir, name), time_column)
        for name, time_column in EVENT_TIME_COLUMNS.items()
    }
    return union_with_label(summaries, "table_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and device counts in the exam feed per day, per month and overall."""
    columns = {"approx_patients": "patient_id", "approx_devices": "device_id"}
    return profiling.estimate_distinct_by_period(
        read_input(spark, data_dir, "ultrasound_exams"), "exam_timestamp", columns
    )
