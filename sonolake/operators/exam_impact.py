"""Estimate the impact of device errors and anomalies on the exams performed on each device."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from sonolake.functions.clock import hours
from sonolake.functions.numeric import round_half_up
from sonolake.operators.flags import (
    summarise_devices,
    is_flagged,
    escalation_tier,
    with_episode_no,
    anomaly_rate_order,
)
from sonolake.operators.intervals import Interval, with_interval_totals
from sonolake.operators.numbering import with_row_number
from sonolake.workspace import materialize

LOOKBACK_HOURS = 72


def _sum_over_lookback(
    exams_df: DataFrame,
    readings_df: DataFrame,
    lookback_hours: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    interval = Interval(
        col("exam_timestamp") - hours(lookback_hours), col("exam_timestamp")
    )
    return with_interval_totals(
        exams_df,
        "exam_id",
        interval,
        readings_df,
        "arrival_no",
        "reading_ts",
        sum_exprs,
    )


def with_prior_errors(
    exams_df: DataFrame, readings_df: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Add the device's ``prior_readings`` and ``prior_errors`` over the lookback window before each exam."""
    sum_exprs = {"prior_readings": lit(1), "prior_errors": col("error_count")}
    return _sum_over_lookback(exams_df, readings_df, lookback_hours, sum_exprs)


def correlate_quality_with_errors(exams_df: DataFrame) -> DataFrame:
    """Correlate ``prior_errors`` with image quality for each device, excluding exams without telemetry."""
    errors = col("prior_errors")
    quality = col("image_quality_score")
    both_vary = (F.min(errors) < F.max(errors)) & (F.min(quality) < F.max(quality))
    pearson = try_divide(
        covar_pop(errors, quality), stddev_pop(errors) * stddev_pop(quality)
    )
    return (
        exams_df.filter(col("prior_readings") > 0)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_exams"),
            avg(errors).alias("avg_prior_errors"),
            avg(quality).alias("avg_image_quality"),
            when(both_vary, round_half_up(pearson, 6)).alias("correlation"),
        )
    )


def _count_exposed_exams(
    flagged_df: DataFrame, exams_df: DataFrame, lookback_hours: int
) -> DataFrame:
    """Count each device's exams, in total and with a flagged reading in their lookback window."""
    exam_times_df = exams_df.select("exam_id", "device_id", "exam_timestamp")
    counts_df = _sum_over_lookback(
        exam_times_df,
        flagged_df.filter(is_flagged()),
        lookback_hours,
        {"prior_flags": lit(1)},
    )
    return counts_df.groupBy("device_id").agg(
        count("*").alias("n_exams"),
        count_if(col("prior_flags") > 0).alias("exams_at_risk"),
    )


def rank_devices_for_inspection(
    flagged_df: DataFrame, exams_df: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Rank devices for inspection by anomaly rate, with counts of sustained spikes and at-risk exams."""
    anomalies_df = materialize(flagged_df.filter(is_flagged()))
    spikes_df = (
        with_episode_no(anomalies_df)
        .groupBy("device_id", "episode_no")
        .count()
        .filter(col("count") > 1)
    )
    summary_df = (
        summarise_devices(flagged_df)
        .join(
            spikes_df.groupBy("device_id").agg(count("*").alias("sustained_spikes")),
            "device_id",
            "left",
        )
        .join(
            _count_exposed_exams(anomalies_df, exams_df, lookback_hours),
            "device_id",
            "left",
        )
        .fillna(0, ["sustained_spikes", "n_exams", "exams_at_risk"])
        .withColumn("tier", escalation_tier())
    )
    columns = [
        "total_readings",
        "n_exams",
        "anomaly_rate_pct",
        "tier",
        "sustained_spikes",
        "exams_at_risk",
    ]
    ranked_df = with_row_number(
        summary_df.select("device_id", *columns),
        anomaly_rate_order(),
        "inspection_rank",
    )
    return ranked_df.orderBy("inspection_rank")
