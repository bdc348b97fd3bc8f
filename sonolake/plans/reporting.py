"""SQL layer jobs that build feature tables and reporting views, which are session-scoped unless ``output`` is set."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import reports
from sonolake.operators.exams import left_join_patients_to_exams
from sonolake.operators.quality import run_feed_checks
from sonolake.plans import common
from sonolake.schemas import (
    BIGINT,
    EXAM_SCHEMA,
    FEED_SCHEMAS,
    PATIENT_SCHEMA,
    READING_SCHEMA,
    STRING,
    schema,
)
from sonolake.sources.catalog import DEFAULT_DATABASE, open_catalog, create_temp_view
from sonolake.sources.inputs import read_input
from sonolake.workspace import run_concurrently, create_small_df

logger = logging.getLogger(__name__)


def patient_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild the table of exam count, mean image quality and follow-up count per patient."""
    history_df = reports.summarise_exam_history(
        common.patients(spark, data_dir), common.exams(spark, data_dir)
    )
    return open_catalog(spark, output, database).create_table(
        "patient_features", history_df
    )


def patients_with_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to exams, keeping patients with no exams."""
    return left_join_patients_to_exams(
        read_input(spark, data_dir, "patients"),
        read_input(spark, data_dir, "ultrasound_exams"),
    )


def device_uptime_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild the table of utilization, total errors and maximum uptime per legacy device."""
    stats_df = reports.compute_lifetime_statistics(
        read_input(spark, data_dir, "legacy_telemetry")
    )
    return open_catalog(spark, output, database).create_table(
        "device_uptime_stats", stats_df
    )


def _create_report_view(
    spark: SparkSession, name: str, **tables: DataFrame
) -> DataFrame:
    return create_temp_view(spark.sql(reports.VIEWS[name], **tables), name)


def exam_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temporary view of exam counts per calendar day."""
    return _create_report_view(
        spark, "vw_exam_volume_by_day", exams=common.exams(spark, data_dir)
    )


def follow_up_rate_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temporary view of the exam follow-up rate per risk category."""
    tables = {
        "patients": common.patients(spark, data_dir),
        "exams": common.exams(spark, data_dir),
    }
    return _create_report_view(spark, "vw_follow_up_rate_by_risk", **tables)


def device_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temporary view of total errors and mean CPU and memory utilization per device."""
    return _create_report_view(
        spark, "vw_device_error_summary", readings=common.readings(spark, data_dir)
    )


def reporting_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild the catalog's base tables, then rebuild its feature tables, checks and views and return their row counts.

    Each quality check is stored as a table of failing rows. A failed check logs a warning and does not stop the run.
    """
    catalog = open_catalog(spark, output, database)
    base_dfs = {
        "patients": common.patients(spark, data_dir).select(*PATIENT_SCHEMA.names),
        "exams": common.exams(spark, data_dir).select(*EXAM_SCHEMA.names),
        "readings": common.readings(spark, data_dir).select(*READING_SCHEMA.names),
        "legacy_readings": read_input(spark, data_dir, "legacy_telemetry"),
    }
    patients_df, exams_df, _, legacy_df = run_concurrently(
        spark,
        *[
            partial(catalog.create_table, f"base_{name}", df)
            for name, df in base_dfs.items()
        ],
    )

    def build_table(kind: str, name: str, df: DataFrame) -> tuple[str, str, int]:
        return name, kind, catalog.create_table(name, df).count()

    def build_view(name: str, query: str) -> tuple[str, str, int]:
        table_names = {alias: catalog.full_name(f"base_{alias}") for alias in base_dfs}
        return (
            name,
            "view",
            catalog.create_view(name, query.format(**table_names)).count(),
        )

    checks = run_feed_checks(
        *[read_input(spark, data_dir, name) for name in FEED_SCHEMAS]
    )
    row_counts = run_concurrently(
        spark,
        partial(
            build_table,
            "table",
            "patient_features",
            reports.summarise_exam_history(patients_df, exams_df),
        ),
        partial(
            build_table,
            "table",
            "device_uptime_stats",
            reports.compute_lifetime_statistics(legacy_df),
        ),
        *[
            partial(build_table, "check", name, violations_df)
            for name, violations_df in checks.items()
        ],
        *[partial(build_view, name, query) for name, query in reports.VIEWS.items()],
    )
    for name, kind, count in row_counts:
        if kind == "check" and count:
            logger.warning("Check %s failed on %d rows", name, count)
    return create_small_df(
        spark,
        row_counts,
        schema(object_name=STRING, object_kind=STRING, row_count=BIGINT),
    )
