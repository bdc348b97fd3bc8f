"""Device health reports for technicians, based on the deviation score.

The score is a formula rather than a model, so these reports can be verified by hand. The underlying operators also
accept flags from the trained detector.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import flags
from sonolake.operators.rolling import with_deviation_score
from sonolake.plans import common
from sonolake.plans.common import READING_IDENTITY
from sonolake.sources.inputs import read_input

# The id that all devices report until they are provisioned.
FACTORY_DEFAULT_DEVICE = "DEV-000000"

_MEASURES = ["cpu_utilization", "memory_utilization", "error_count"]


def _load_flagged_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    scored_df = with_deviation_score(common.readings(spark, data_dir))
    return flags.flag_anomalies(scored_df.select(*columns, "anomaly_score"))


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose deviation score is strictly below the exact fleet-wide 5th percentile."""
    return _load_flagged_readings(spark, data_dir, *READING_IDENTITY)


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold for each contamination rate, with the exact count of readings it would flag."""
    return flags.estimate_thresholds(
        with_deviation_score(common.readings(spark, data_dir))
    )


def escalation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise anomalies per device and assign a tier: escalate, monitor or no action."""
    return flags.assign_device_tiers(
        _load_flagged_readings(spark, data_dir, "device_id", "error_count")
    )


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet KPIs: device count, overall anomaly rate, score statistics and the worst device."""
    return flags.fleet_figures(_load_flagged_readings(spark, data_dir, "device_id"))


def device_drilldown(
    spark: SparkSession,
    data_dir: str,
    device_id: str = FACTORY_DEFAULT_DEVICE,
    start: date | None = date(2026, 3, 1),
    end: date | None = date(2026, 3, 31),
    only_anomalies: bool = False,
) -> DataFrame:
    """List one device's scored readings in a date range, newest first. Filters do not affect scores or flags."""
    flagged_df = _load_flagged_readings(spark, data_dir, *READING_IDENTITY, *_MEASURES)
    view_df = flags.get_device_view(flagged_df, device_id, start, end, only_anomalies)
    return view_df.select(
        "arrival_no",
        "view_position",
        "reading_ts",
        *_MEASURES,
        "anomaly_score",
        "anomaly_flag",
    )


def drilldown_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and anomalies in view for each device and date range that technicians reviewed."""
    reviews_df = read_input(spark, data_dir, "device_reviews")
    return flags.compute_review_metrics(
        _load_flagged_readings(spark, data_dir, "device_id", "reading_ts"), reviews_df
    )


def worst_device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normal and anomalous CPU and memory series of the device with the highest anomaly rate."""
    flagged_df = _load_flagged_readings(
        spark, data_dir, *READING_IDENTITY, "cpu_utilization", "memory_utilization"
    )
    return flags.get_utilization_series(flagged_df, flags.worst_device(flagged_df))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged readings into episodes to distinguish sustained spikes from isolated ones."""
    return flags.summarise_episodes(
        _load_flagged_readings(
            spark, data_dir, *READING_IDENTITY, *_MEASURES, "previous_arrival_no"
        )
    )
