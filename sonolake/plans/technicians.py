"""Technician reports on the trained anomaly detector's results. ``report_dir`` is the ``output`` of a prior detection run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sonolake.operators import flags
from sonolake.plans.anomalies import detect_anomalies
from sonolake.sources.detections import StoredDetection
from sonolake.sources.inputs import read_input
from sonolake.workspace import create_scratch_dir, scratch_scope


def get_fleet_metrics(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the device count, the overall anomaly rate and the device with the highest anomaly rate."""
    return StoredDetection(spark, report_dir).fleet_figures()


def get_scored_readings(
    spark: SparkSession,
    report_dir: str,
    device_id: str | None = None,
    start: date | None = None,
    end: date | None = None,
    only_anomalies: bool = False,
) -> DataFrame:
    """Return a device's readings with anomaly score and flag, newest first. Defaults to the worst device's full history."""
    detection = StoredDetection(spark, report_dir)
    device_id = detection.worst_device() if device_id is None else device_id
    return flags.get_device_view(
        detection.lookup(device_id, start, end),
        device_id,
        only_anomalies=only_anomalies,
    )


def get_worst_device_series(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the normal and anomalous CPU and memory time series of the device with the highest anomaly rate."""
    detection = StoredDetection(spark, report_dir)
    return flags.get_utilization_series(detection.readings, detection.worst_device())


def technician_reports(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return device view and fleet metrics for each review. Runs anomaly detection first if ``report_dir`` is not set."""
    if report_dir is None:
        report_dir = create_scratch_dir(spark, "reports")
        with scratch_scope():
            detect_anomalies(spark, data_dir, report_dir)
    detection = StoredDetection(spark, report_dir)
    fleet_df = detection.fleet_figures()
    fleet_columns = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(fleet_df.schema, fleet_df.first())
    }
    return flags.get_review_details(
        detection.readings, read_input(spark, data_dir, "device_reviews")
    ).withColumns(fleet_columns)
