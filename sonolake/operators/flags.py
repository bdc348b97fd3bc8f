"""Flag anomalous readings and build reports for technicians. Works with any score where lower is more anomalous."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from sonolake.functions.clock import day_of
from sonolake.functions.numeric import percent_half_even, ratio
from sonolake.functions.records import record
from sonolake.operators.intervals import Interval, with_interval_totals
from sonolake.operators.numbering import with_row_number
from sonolake.operators.percentiles import compute_percentiles
from sonolake.operators.rolling import build_device_series
from sonolake.operators.skew import lookup_join
from sonolake.schemas import BIGINT, DOUBLE, STRING, schema
from sonolake.workspace import materialize

CONTAMINATION = 0.05
CONTAMINATIONS = (0.02, 0.05, 0.1)
DEVICE_SUMMARY_SCHEMA = schema(
    device_id=STRING,
    total_readings=BIGINT,
    anomaly_count=BIGINT,
    anomaly_rate_pct=DOUBLE,
)

# Thresholds from the troubleshooting procedure: the anomaly rates (in percent) for escalating or monitoring a device,
# the minimum readings for a reliable rate, and the error count at which a single reading is a spike.
ESCALATE_THRESHOLD_PCT = 10
MONITOR_THRESHOLD_PCT = 5
MIN_READINGS = 24
SPIKE_ERROR_THRESHOLD = 3

_SKETCH_ACCURACY = 4000
_MAX_INT = 2**31 - 1
_TIERS_BY_URGENCY = ["no_action", "monitor", "escalate"]


def is_flagged() -> Column:
    """Return true for an anomalous reading."""
    return col("anomaly_flag") == 1


def anomaly_rate_order() -> list[Column]:
    """Return the sort order for a device summary: anomaly rate descending, then device ID."""
    return [desc("anomaly_rate_pct"), asc("device_id")]


def escalation_tier() -> Column:
    """Map ``anomaly_rate_pct`` to its escalation tier in the troubleshooting procedure."""
    rate = col("anomaly_rate_pct")
    return (
        when(rate > ESCALATE_THRESHOLD_PCT, "escalate")
        .when(rate >= MONITOR_THRESHOLD_PCT, "monitor")
        .otherwise("no_action")
    )


def flag_anomalies(
    scored_df: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add the exact percentile of ``anomaly_score`` as ``threshold``, and flag the scores strictly below it."""
    materialized_df = materialize(scored_df)
    threshold = lit(
        compute_percentiles(materialized_df, "anomaly_score", [contamination])[0]
    ).cast("double")
    flag = (col("anomaly_score") < threshold).cast("int")
    return materialized_df.withColumns({"threshold": threshold, "anomaly_flag": flag})


def estimate_thresholds(
    scored_df: DataFrame, contaminations: Sequence[float] = CONTAMINATIONS
) -> DataFrame:
    """Return an approximate threshold (within 0.1% rank error) per contamination, and the exact row count below it."""
    scores_df = materialize(scored_df.select("anomaly_score"))
    (estimates,) = scores_df.agg(
        percentile_approx("anomaly_score", list(contaminations), _SKETCH_ACCURACY)
    ).first()
    structs = [
        record(
            contamination=contamination,
            total_readings=count("*"),
            threshold=lit(threshold).cast("double"),
            anomaly_count=count_if(col("anomaly_score") < lit(threshold)),
        )
        for contamination, threshold in zip(
            contaminations, estimates or [None] * len(contaminations)
        )
    ]
    return scores_df.agg(array(*structs).alias("lines")).select(inline("lines"))


def summarise_devices(flagged_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``total_readings``, ``anomaly_count``, ``anomaly_rate_pct`` and any ``extra_aggs`` for each device."""
    total_readings = count("*")
    anomaly_count = count_if(is_flagged())
    return flagged_df.groupBy("device_id").agg(
        total_readings.alias("total_readings"),
        anomaly_count.alias("anomaly_count"),
        percent_half_even(anomaly_count, total_readings).alias("anomaly_rate_pct"),
        *extra_aggs,
    )


def assign_device_tiers(flagged_df: DataFrame) -> DataFrame:
    """Return the device summary with its ``tier`` and two warning flags that do not affect the tier."""
    spike_count = count_if(is_flagged() & (col("error_count") >= SPIKE_ERROR_THRESHOLD))
    tier_exprs = {
        "tier": escalation_tier(),
        "few_readings": col("total_readings") < MIN_READINGS,
        "error_spike": col("spikes") > 0,
    }
    return (
        summarise_devices(flagged_df, spike_count.alias("spikes"))
        .withColumns(tier_exprs)
        .drop("spikes")
    )


def detect_tier_changes(flagged_df: DataFrame) -> DataFrame:
    """Return cumulative metrics and the tier per device and batch, setting ``is_alert`` when the tier rises."""
    batch_counts_df = flagged_df.groupBy("device_id", "batch_date").agg(
        count("*").alias("total_readings"),
        count_if(is_flagged()).alias("anomaly_count"),
    )
    window = Window.partitionBy("device_id").orderBy("batch_date")
    cumulative_df = batch_counts_df.withColumns(
        {name: F.sum(name).over(window) for name in ("total_readings", "anomaly_count")}
    )
    rates_df = cumulative_df.withColumn(
        "anomaly_rate_pct",
        percent_half_even(col("anomaly_count"), col("total_readings")),
    )
    tiers_df = rates_df.withColumn("tier", escalation_tier()).withColumn(
        "previous_tier", lag("tier", 1, "no_action").over(window)
    )
    urgency, prev_urgency = (
        array_position(lit(_TIERS_BY_URGENCY), col(name))
        for name in ("tier", "previous_tier")
    )
    return tiers_df.withColumn("is_alert", urgency > prev_urgency)


def fleet_kpi_aggregates() -> list[Column]:
    """Return aggregates over a device summary: device count, overall anomaly rate, and the worst device and its rate."""
    return [
        count("*").alias("n_devices"),
        (F.sum("anomaly_count") * 100 / F.sum("total_readings")).alias(
            "overall_rate_pct"
        ),
        min_by("device_id", struct(-col("anomaly_rate_pct"), "device_id")).alias(
            "worst_device_id"
        ),
        F.max("anomaly_rate_pct").alias("worst_rate_pct"),
    ]


def fleet_figures(flagged_df: DataFrame) -> DataFrame:
    """Return one row of fleet-wide metrics. The overall rate is a ratio of sums, not a mean of per-device rates."""
    summary_df = summarise_devices(
        flagged_df,
        F.sum("anomaly_score").alias("score_sum"),
        F.min("anomaly_score").alias("lowest"),
    )
    total_readings = F.sum("total_readings")
    anomaly_count = F.sum("anomaly_count")
    n_devices, overall_rate, *worst_device_aggs = fleet_kpi_aggregates()
    return summary_df.agg(
        n_devices,
        coalesce(total_readings, lit(0)).alias("total_readings"),
        coalesce(anomaly_count, lit(0)).alias("anomaly_count"),
        overall_rate,
        (F.sum("score_sum") / total_readings).alias("mean_score"),
        F.min("lowest").alias("min_score"),
        *worst_device_aggs,
    )


def worst_device(flagged_df: DataFrame) -> str | None:
    """Return the ID of the device with the highest anomaly rate, regardless of its reading count."""
    worst_row = summarise_devices(flagged_df).orderBy(*anomaly_rate_order()).first()
    return worst_row["device_id"] if worst_row else None


def get_utilization_series(flagged_df: DataFrame, device_id: str | None) -> DataFrame:
    """Return one device's CPU and memory values in long format, labelled ``Normal`` or ``Anomaly`` for plotting."""
    readings_df = flagged_df.filter(col("device_id") == lit(device_id))
    labelled_df = readings_df.withColumn(
        "series", when(is_flagged(), "Anomaly").otherwise("Normal")
    )
    unpivoted_df = labelled_df.unpivot(
        ["arrival_no", "device_id", "reading_ts", "series"],
        ["cpu_utilization", "memory_utilization"],
        "metric",
        "metric_value",
    )
    return unpivoted_df.select(
        "arrival_no", "metric", "device_id", "reading_ts", "metric_value", "series"
    )


def get_device_view(
    flagged_df: DataFrame,
    device_id: str,
    start_date: date | None = None,
    end_date: date | None = None,
    only_anomalies: bool = False,
) -> DataFrame:
    """Return one device's readings, newest first by ``view_position``. The inclusive date filter needs both dates."""
    view_df = flagged_df.filter(col("device_id") == device_id)
    if start_date and end_date:
        view_df = view_df.filter(day_of("reading_ts").between(start_date, end_date))
    if only_anomalies:
        view_df = view_df.filter(is_flagged())
    return with_row_number(
        view_df, [desc("reading_ts"), desc("arrival_no")], "view_position"
    ).orderBy("view_position")


def compute_review_metrics(flagged_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Count the readings and anomalies that ``get_device_view`` would return for each review."""
    return _count_review_readings(flagged_df, reviews_df).drop("readings_in_range")


def get_review_details(flagged_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Extend ``compute_review_metrics`` with the date range's total reading count and the view's latest reading."""
    sort_key = struct("reading_ts", "arrival_no")
    join_keys = ["device_id", "day"]
    daily_df = flagged_df.groupBy(
        "device_id", unix_date(day_of("reading_ts")).alias("day")
    ).agg(
        F.max(sort_key).alias("newest"),
        F.max(when(is_flagged(), sort_key)).alias("newest_flagged"),
    )
    last_day = coalesce(
        when(col("start_date").isNotNull(), unix_date("end_date")), lit(_MAX_INT)
    )
    end_days_df = reviews_df.select(
        "review_id", "only_anomalies", "device_id", last_day.alias("day")
    )
    # A device's row count here depends on the number of days, not on the number of readings or reviews.
    timeline_df = (
        end_days_df.select(*join_keys, lit(True).alias("is_end"))
        .distinct()
        .unionByName(daily_df, allowMissingColumns=True)
    )
    window = Window.partitionBy("device_id").orderBy("day")
    latest_df = timeline_df.withColumns(
        {name: F.max(name).over(window) for name in ("newest", "newest_flagged")}
    )
    joined_df = lookup_join(
        end_days_df,
        materialize(latest_df.filter("is_end")),
        join_keys,
        deal_by=["review_id"],
    )
    latest_arrival_no = when(col("only_anomalies"), col("newest_flagged")).otherwise(
        col("newest")
    )["arrival_no"]
    details_df = _count_review_readings(flagged_df, reviews_df).join(
        joined_df.select("review_id", latest_arrival_no.alias("newest")), "review_id"
    )
    return details_df.withColumn(
        "newest_arrival_no", expr("IF(readings_in_view > 0, newest, NULL)")
    ).drop("newest")


def _count_review_readings(flagged_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    daily_df = flagged_df.groupBy(
        "device_id", unix_date(day_of("reading_ts")).alias("day")
    ).agg(count("*").alias("readings"), count_if(is_flagged()).alias("anomalies"))
    start_day = unix_date("start_date")
    end_day_exclusive = unix_date("end_date") + 1
    has_date_range = start_day.isNotNull() & end_day_exclusive.isNotNull()
    interval = Interval(
        when(has_date_range, start_day).otherwise(-_MAX_INT),
        when(has_date_range, greatest(start_day, end_day_exclusive)).otherwise(
            _MAX_INT
        ),
    )
    sum_exprs = {"readings": col("readings"), "anomalies_in_view": col("anomalies")}
    counts_df = with_interval_totals(
        reviews_df, "review_id", interval, daily_df, "day", "day", sum_exprs
    )
    readings_in_view = when(col("only_anomalies"), col("anomalies_in_view")).otherwise(
        col("readings")
    )
    return counts_df.select(
        "review_id",
        "device_id",
        col("readings").alias("readings_in_range"),
        readings_in_view.alias("readings_in_view"),
        "anomalies_in_view",
        ratio(col("anomalies_in_view") * 100, readings_in_view).alias(
            "rate_in_view_pct"
        ),
    )


def with_episode_no(flagged_df: DataFrame) -> DataFrame:
    """Return the flagged readings with ``episode_no``, which numbers each device's runs of consecutive anomalies.

    An episode ends at an unflagged reading, not at a gap in time. Adjacency is checked with ``previous_arrival_no``,
    so unflagged readings are never shuffled.
    """
    anomalies_df = flagged_df.filter(is_flagged())
    series = build_device_series(anomalies_df, size=2)
    is_consecutive = lag("arrival_no").over(series.window) == col("previous_arrival_no")
    marked_df = series.looking_back(
        anomalies_df, {"starts_episode": when(is_consecutive, 0).otherwise(1)}
    )
    if series.is_sliced:
        marked_df = materialize(marked_df)
    return series.running_totals(marked_df, {"episode_no": col("starts_episode")})


def summarise_episodes(flagged_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive flagged readings, with its time range, spike kind and peak values."""
    numbered_df = with_episode_no(flagged_df)
    return numbered_df.groupBy("device_id", "episode_no").agg(
        F.min("reading_ts").alias("start_ts"),
        F.max("reading_ts").alias("end_ts"),
        count("*").alias("n_readings"),
        when(count("*") == 1, "isolated").otherwise("sustained").alias("spike_kind"),
        F.max("cpu_utilization").alias("peak_cpu"),
        F.max("memory_utilization").alias("peak_memory"),
        F.sum("error_count").alias("total_errors"),
    )
