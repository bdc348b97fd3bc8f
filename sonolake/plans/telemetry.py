"""Device telemetry jobs that do not depend on anomaly scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import rolling
from sonolake.operators.exam_impact import (
    correlate_quality_with_errors,
    with_prior_errors,
)
from sonolake.operators.percentiles import (
    estimate_percentiles_by_key,
    compute_column_percentiles,
)
from sonolake.plans import common
from sonolake.workspace import materialize

LOAD_METRICS = ["cpu_utilization", "memory_utilization"]
THRESHOLD_QUANTILES = (0.02, 0.05, 0.1, 0.5, 0.9, 0.95, 0.98)
NORMAL_RANGE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling mean, standard deviation, deviation from the mean and error sum over a six-reading window per device."""
    return rolling.with_rolling_features(
        common.readings(spark, data_dir).select(*common.READING_COLUMNS)
    )


def six_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device rolling features over a six-hour range window, suitable for irregular reporting intervals."""
    return rolling.compute_time_window_features(
        common.readings(spark, data_dir), span_hours=6
    )


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's hourly readings, so that missing data is not mistaken for a fault."""
    return rolling.find_reporting_gaps(common.readings(spark, data_dir))


def rising_errors(
    spark: SparkSession, data_dir: str, priority_rises: int = 3
) -> DataFrame:
    """Flag devices with consecutive increases in their rolling error sum as a priority for physical inspection."""
    return rolling.compute_error_trends(
        common.readings(spark, data_dir), priority_rises
    )


def exact_percentiles(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = THRESHOLD_QUANTILES
) -> DataFrame:
    """Compute exact fleet-wide percentiles of utilization and error counts, for use as outlier thresholds."""
    metrics_df = common.readings(spark, data_dir).select(*LOAD_METRICS, "error_count")
    return compute_column_percentiles(metrics_df, fractions).withColumnRenamed(
        "column_name", "metric"
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's normal CPU and memory range over its full history, using mergeable quantile sketches."""
    percentiles_df = estimate_percentiles_by_key(
        common.readings(spark, data_dir),
        "device_id",
        LOAD_METRICS,
        NORMAL_RANGE_QUANTILES,
    )
    return percentiles_df.withColumnRenamed("column_name", "metric")


def _exams_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    exams_df = common.exams(spark, data_dir).select(
        "exam_id", "device_id", "exam_timestamp", "image_quality_score"
    )
    return with_prior_errors(
        materialize(exams_df), common.readings(spark, data_dir), lookback_hours=72
    )


def errors_before_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam's image quality with its device's reading and error counts for the preceding 72 hours."""
    column_mapping = {"prior_readings": "readings_72h", "prior_errors": "errors_72h"}
    return _exams_with_errors(spark, data_dir).withColumnsRenamed(column_mapping)


def exam_quality_by_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-device correlation between image quality and errors in the 72 hours before each exam."""
    correlation_df = correlate_quality_with_errors(_exams_with_errors(spark, data_dir))
    return correlation_df.withColumnRenamed("avg_prior_errors", "avg_errors_72h")
