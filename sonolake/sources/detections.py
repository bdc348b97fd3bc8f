"""Technician lookups over the ML anomaly detector's stored output. No features, scores or flags are computed here."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sonolake.operators import flags
from sonolake.operators.rolling import ROLLING_FEATURES
from sonolake.schemas import BIGINT, DATE, DOUBLE, INT, READING_SCHEMA, schema
from sonolake.sources import files
from sonolake.sources.clustered import write_clustered
from sonolake.sources.formats import read_csv

_ANOMALY_RESULT_SCHEMA = schema(anomaly_score=DOUBLE, anomaly_flag=INT)
_READING_SCHEMA = schema(schema(arrival_no=BIGINT), READING_SCHEMA)
_EXPORT_SCHEMA = schema(
    _READING_SCHEMA,
    schema(**dict.fromkeys(ROLLING_FEATURES, DOUBLE)),
    _ANOMALY_RESULT_SCHEMA,
)


class StoredDetection:
    """The scored readings and device summary that a detection run wrote to ``report_dir``. Both must exist."""

    def __init__(self, spark: SparkSession, report_dir: str):
        self.spark = spark
        self.export = files.require_path(
            spark, f"{report_dir}/scored_readings", "detector output"
        )
        self.summary = read_csv(
            spark, f"{report_dir}/anomaly_summary", flags.DEVICE_SUMMARY_SCHEMA
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The scored readings, partitioned by date and sorted by device.

        The first lookup writes this copy to a hidden directory in the export, so the next detection run replaces both.
        """
        path = f"{self.export}/_lookup/readings"
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            df = read_csv(self.spark, self.export, _EXPORT_SCHEMA).drop(
                *ROLLING_FEATURES
            )
            write_clustered(df, path, "device_id", "reading_ts", "arrival_no")
        return self.spark.read.schema(
            schema(_READING_SCHEMA, _ANOMALY_RESULT_SCHEMA, event_date=DATE)
        ).parquet(path)

    def fleet_figures(self) -> DataFrame:
        """Return one row of fleet KPIs: device count, overall anomaly rate, and the worst device with its rate."""
        return self.summary.agg(*flags.fleet_kpi_aggregates())

    def worst_device(self) -> str | None:
        """Return the ID of the device with the highest anomaly rate."""
        return self.fleet_figures().first()["worst_device_id"]

    def lookup(
        self, device_id: str | None, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return one device's readings, filtered to the inclusive date range if both bounds are given.

        Partition pruning and predicate pushdown skip other dates and devices.
        """
        df = self.readings.filter(col("device_id") == lit(device_id))
        return (
            df.filter(col("event_date").between(start, end)) if start and end else df
        ).drop("event_date")
