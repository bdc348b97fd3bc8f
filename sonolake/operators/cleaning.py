"""Validation and cleaning of the patient, exam and telemetry feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from sonolake.functions.numeric import clamp_min, clamp
from sonolake.functions.rules import all_of, all_not_null
from sonolake.operators.skew import lookup_join

AGE_RANGE = (0, 120)
QUALITY_RANGE = (0, 1)
PERCENT_RANGE = (0, 100)

# Maps legacy telemetry column names to warehouse column names.
LEGACY_COLUMN_MAPPING = {
    "telemetry_ts": "reading_ts",
    "cpu_usage": "cpu_utilization",
    "memory_usage": "memory_utilization",
    "errors_count": "error_count",
}


@dataclass(frozen=True)
class FeedRules:
    """Validation rules for a feed: required columns, value ranges and an optional deduplication key."""

    required: tuple[str, ...]
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    key: str | None = None

    @property
    def is_complete(self) -> Column:
        """True if all required columns are non-null."""
        return all_not_null(*self.required)

    @property
    def is_valid(self) -> Column:
        """True if the row is complete and within the inclusive ranges (null and NaN are out of range). Never null."""
        range_checks = [
            col(name).between(*bounds) for name, bounds in self.ranges.items()
        ]
        return all_of([self.is_complete, all_not_null(*self.ranges), *range_checks])


PATIENT_RULES = FeedRules(
    ("patient_id", "age", "sex", "risk_category"), {"age": AGE_RANGE}, "patient_id"
)
EXAM_RULES = FeedRules(
    ("exam_id", "patient_id", "device_id", "exam_timestamp"),
    {"image_quality_score": QUALITY_RANGE},
    "exam_id",
)
READING_RULES = FeedRules(("device_id", "reading_ts"))
FEED_RULES = {
    "patients": PATIENT_RULES,
    "ultrasound_exams": EXAM_RULES,
    "device_telemetry": READING_RULES,
}


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = ("arrival_no",),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``, which must have no ties.

    Spark also applies the rank limit before the shuffle, so each task shuffles one row per key even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def clean_patients(feed_df: DataFrame) -> DataFrame:
    """Return the first valid row for each patient. Invalid rows are dropped before deduplication."""
    return keep_first(feed_df.filter(PATIENT_RULES.is_valid), [PATIENT_RULES.key])


def clean_exams(feed_df: DataFrame) -> DataFrame:
    """Return the first valid row for each exam. Invalid rows are dropped before deduplication."""
    return keep_first(feed_df.filter(EXAM_RULES.is_valid), [EXAM_RULES.key])


def clean_readings(feed_df: DataFrame) -> DataFrame:
    """Drop readings missing a device or timestamp and clamp metrics to their valid ranges. Duplicates are kept."""
    return feed_df.filter(READING_RULES.is_valid).withColumns(
        {
            "cpu_utilization": clamp(col("cpu_utilization"), *PERCENT_RANGE),
            "memory_utilization": clamp(col("memory_utilization"), *PERCENT_RANGE),
            "error_count": clamp_min(col("error_count"), 0),
        }
    )


def get_valid_rows(feed_df: DataFrame, feed_name: str) -> DataFrame:
    """Return the cleaned, valid rows of the feed ``feed_name`` without deduplicating them."""
    rules = FEED_RULES[feed_name]
    return (
        clean_readings(feed_df)
        if rules is READING_RULES
        else feed_df.filter(rules.is_valid)
    )


def unify_readings(current_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Union and clean readings from the current and legacy telemetry schemas.

    The uptime flag and the uptime duration are not equivalent, so they remain separate columns.
    """
    aligned_current_df = current_df.select(
        lit("current").alias("schema_family"), "*"
    ).drop("arrival_no", "batch_date")
    aligned_legacy_df = legacy_df.withColumnsRenamed(LEGACY_COLUMN_MAPPING).withColumns(
        {"schema_family": lit("legacy"), "device_id": col("device_id").cast("string")}
    )
    return clean_readings(
        aligned_current_df.unionByName(aligned_legacy_df, allowMissingColumns=True)
    )


def get_rejected_rows(feed_df: DataFrame, rules: FeedRules) -> DataFrame:
    """Return the rejected rows with all their columns, a ``reason`` and, for duplicates, the ``kept_arrival_no``."""
    reason = when(rules.is_complete, "out_of_range").otherwise("missing_value")
    invalid_df = feed_df.filter(~rules.is_valid).withColumns(
        {"reason": reason, "kept_arrival_no": lit(None).cast("bigint")}
    )
    if rules.key is None:
        return invalid_df
    valid_df = feed_df.filter(rules.is_valid)
    key_stats_df = valid_df.groupBy(rules.key).agg(
        F.min("arrival_no").alias("kept_arrival_no"), count("*").alias("claims")
    )
    duplicate_keys_df = key_stats_df.filter(col("claims") > 1).drop("claims")
    matched_df = lookup_join(
        valid_df, duplicate_keys_df, rules.key, deal_by=["arrival_no"]
    )
    duplicates_df = matched_df.filter(col("arrival_no") > col("kept_arrival_no"))
    return invalid_df.unionByName(
        duplicates_df.withColumn("reason", lit("duplicate_key"))
    )
