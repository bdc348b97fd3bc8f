"""Incremental aggregation of errors and utilization per device and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from sonolake.functions.clock import day_of, month_of
from sonolake.operators.cleaning import clean_readings
from sonolake.operators.skew import is_small
from sonolake.schemas import BIGINT, DATE, DOUBLE, STRING, schema
from sonolake.sources.tables import Table
from sonolake.streaming.runner import is_committed, start_stream

_KEY_SCHEMA = schema(device_id=STRING, reading_date=DATE)
_TOTALS_SCHEMA = schema(
    n_readings=BIGINT,
    total_errors=BIGINT,
    cpu_sum=DOUBLE,
    cpu_n=BIGINT,
    memory_sum=DOUBLE,
    memory_n=BIGINT,
)


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_KEY_SCHEMA.names).agg(
        *[F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names]
    )


class DailyTotals:
    """Daily totals at ``path``. Each batch appends partial aggregates without reading stored rows, even for late data."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, schema(_KEY_SCHEMA, _TOTALS_SCHEMA), month_of("reading_date")
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that aggregates the telemetry feed."""
        return start_stream(self.table.path, stream_df, self.add, every)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial aggregates, unless the batch is already committed."""
        if is_committed(self.table, batch_id):
            return
        metrics = clean_readings(batch_df).select(
            "device_id",
            day_of("reading_ts").alias("reading_date"),
            lit(1).alias("n_readings"),
            col("error_count").alias("total_errors"),
            col("cpu_utilization").alias("cpu_sum"),
            col("cpu_utilization").isNotNull().cast("int").alias("cpu_n"),
            col("memory_utilization").alias("memory_sum"),
            col("memory_utilization").isNotNull().cast("int").alias("memory_n"),
        )
        # The aggregates are already evenly distributed; rebalancing would send a whole month to a single task.
        self.table.append(_summed(metrics), rebalance=False, batch_id=batch_id)

    def compact(self) -> None:
        """Merge the stored partial aggregates to speed up reads. Run only while the stream is stopped."""
        self.table.compact(_summed)

    def read(self) -> DataFrame:
        """Return the current totals and averages.

        A task holds every aggregate it reads in memory, so each task reads at most one large file.
        """
        partial_aggregates = self.table.read()
        if not is_small(partial_aggregates):
            large_files_df, small_files_df = self.table.read_by_size()
            partial_aggregates = large_files_df.union(small_files_df)
        return _summed(partial_aggregates).select(
            *_KEY_SCHEMA.names,
            "n_readings",
            "total_errors",
            try_divide("cpu_sum", "cpu_n").alias("avg_cpu_usage"),
            try_divide("memory_sum", "memory_n").alias("avg_memory_usage"),
        )
