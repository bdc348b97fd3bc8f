"""Feature tables and reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from sonolake.functions.numeric import nan_to_null
from sonolake.operators.exams import FOLLOW_UP_LABEL, needs_follow_up

# Views use Spark SQL so that DataFrames and the catalog share one definition. Placeholders refer to cleaned tables.
EXAM_VOLUME_VIEW = """
    SELECT exam_date, count(*) AS exam_count
    FROM (SELECT CAST(exam_timestamp AS DATE) AS exam_date FROM {exams})
    GROUP BY exam_date
    ORDER BY exam_date
"""

# Pre-aggregate to one row per patient so that patients with many exams do not skew the join.
FOLLOW_UP_RATE_VIEW = f"""
    WITH per_patient AS (
        SELECT patient_id, count(*) AS exams, count_if(outcome_label = '{FOLLOW_UP_LABEL}') AS follow_ups
        FROM {{exams}}
        GROUP BY patient_id
    )
    SELECT risk_category,
           sum(exams) AS total_exams,
           sum(follow_ups) AS follow_up_exams,
           CAST(CAST(sum(follow_ups) AS DECIMAL(19, 0)) * 100 / sum(exams) AS DECIMAL(5, 2)) AS follow_up_rate_pct
    FROM per_patient JOIN {{patients}} USING (patient_id)
    GROUP BY risk_category
"""

DEVICE_ERRORS_VIEW = """
    SELECT device_id,
           sum(error_count) AS total_errors,
           avg(cpu_utilization) AS avg_cpu_usage,
           avg(memory_utilization) AS avg_memory_usage
    FROM {readings}
    GROUP BY device_id
"""

VIEWS = {
    "vw_exam_volume_by_day": EXAM_VOLUME_VIEW,
    "vw_follow_up_rate_by_risk": FOLLOW_UP_RATE_VIEW,
    "vw_device_error_summary": DEVICE_ERRORS_VIEW,
}


def summarise_exam_history(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Return each patient's exam count, mean image quality and follow-up count (0, null and 0 if they have no exams)."""
    exam_stats_df = exams.groupBy("patient_id").agg(
        count("*").alias("total_exams"),
        avg("image_quality_score").alias("avg_image_quality"),
        count_if(needs_follow_up()).alias("follow_up_count"),
    )
    history_df = patients.select("patient_id", "age", "sex", "risk_category").join(
        exam_stats_df, "patient_id", "left"
    )
    return history_df.fillna(0, ["total_exams", "follow_up_count"])


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a report (a key column followed by numeric measures) into ``group_key``, ``measure`` and ``value``."""
    key, *measures = report.columns
    measure_exprs = [col(name).cast("double") for name in measures]
    wide_df = report.select(col(key).cast("string").alias("group_key"), *measure_exprs)
    return wide_df.unpivot("group_key", measures, "measure", "value")


def compute_lifetime_statistics(legacy_telemetry: DataFrame) -> DataFrame:
    """Aggregate utilization, errors and maximum uptime per device from raw telemetry in the legacy schema."""
    return legacy_telemetry.groupBy("device_id").agg(
        count("*").alias("telemetry_points"),
        avg(nan_to_null(col("cpu_usage"))).alias("avg_cpu_usage"),
        avg(nan_to_null(col("memory_usage"))).alias("avg_memory_usage"),
        F.sum("errors_count").alias("total_errors"),
        F.max("uptime_seconds").alias("max_uptime_seconds"),
    )


def build_device_dimension(
    registry: DataFrame, exams: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per device in the registry or either fact table, flagging the sources it appears in."""
    devices_df = (
        registry.withColumn("is_registered", lit(True))
        .unionByName(
            exams.select("device_id", lit(True).alias("has_exams")).distinct(), True
        )
        .unionByName(
            readings.select("device_id", lit(True).alias("has_telemetry")).distinct(),
            True,
        )
    )
    aggregates = [
        F.max(name).alias(name) for name in devices_df.columns if name != "device_id"
    ]
    return devices_df.groupBy("device_id").agg(*aggregates).fillna(False)
