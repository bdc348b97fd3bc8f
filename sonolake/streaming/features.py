"""Incrementally maintained rolling features, with corrections for late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_and, col, count, desc, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from sonolake.functions.clock import day_of, week_of
from sonolake.operators.cleaning import clean_readings, keep_first
from sonolake.operators.rolling import (
    UTILIZATION_FEATURES,
    WINDOW_READINGS,
    build_device_series,
    with_rolling_features,
)
from sonolake.operators.sieve import split_by_bloom_filter
from sonolake.operators.skew import lookup_join
from sonolake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    READING_SCHEMA,
    STRING,
    schema,
)
from sonolake.sources.tables import Table
from sonolake.streaming.runner import is_committed, start_stream
from sonolake.workspace import run_concurrently, materialize

_READING_SCHEMA = schema(schema(arrival_no=BIGINT), READING_SCHEMA)
_FEATURE_SCHEMA = schema(
    _READING_SCHEMA,
    **dict.fromkeys(UTILIZATION_FEATURES, DOUBLE),
    error_roll_sum=BIGINT,
)
_STORED_SCHEMA = schema(_FEATURE_SCHEMA, is_correction=BOOLEAN, batch_id=BIGINT)
_DAILY_COUNTS_SCHEMA = schema(
    device_id=STRING, day=DATE, readings=BIGINT, batch_id=BIGINT
)
_CORRECTIONS = "corrections"
_DEVICE_DAY_KEY = ["device_id", "day"]


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", day_of("reading_ts"))


class FeatureTable:
    """The rolling feature table at ``path``.

    A new reading depends on the previous five readings and affects the next five, regardless of the time between them.
    A small index of reading counts per device and day (``calendar``) locates them, so a batch recomputes only those
    days instead of the full history.

    Late readings affect a few rows in many weekly partitions. To avoid rewriting those partitions, a batch appends the
    corrected rows to a separate partition, which is merged on read and applied permanently by ``compact``.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition = when(col("is_correction"), _CORRECTIONS).otherwise(
            week_of("reading_ts").cast("string")
        )
        self.table = Table(spark, path, _STORED_SCHEMA, partition)
        self.calendar = Table(
            spark, f"{path}/calendar", _DAILY_COUNTS_SCHEMA, order=["device_id"]
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates features from the telemetry feed."""
        return start_stream(self.table.path, stream_df, self.add, every)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, unless it is already committed."""
        new_readings = (
            clean_readings(batch_df)
            .select(*_READING_SCHEMA.names)
            .withColumn("is_correction", lit(False))
        )
        run_concurrently(
            self.table.spark,
            lambda: self._add_days(new_readings, batch_id),
            lambda: self._add_rows(new_readings, batch_id),
        )

    def read(self) -> DataFrame:
        """Return all readings with their latest features."""
        return self._corrected(self.table.partitions() - {_CORRECTIONS}).select(
            *_FEATURE_SCHEMA.names
        )

    def compact(self) -> None:
        """Merge corrections into their weekly partitions to speed up reads. Run only while the stream is stopped."""
        cleared_flag = {"is_correction": lit(False)}
        weeks = self.table.partitions_of(
            self.table.read({_CORRECTIONS}).withColumns(cleared_flag)
        )
        self.table.replace(
            self._corrected(weeks).withColumns(cleared_flag), weeks | {_CORRECTIONS}
        )
        self.table.compact()
        self.calendar.compact()

    def _corrected(self, weeks: set[str]) -> DataFrame:
        """Read ``weeks`` with corrections applied. Corrections are rare, so a Bloom filter lets most rows skip the join."""
        corrections = self.table.read({_CORRECTIONS})
        latest_corrections = keep_first(corrections, ["arrival_no"], [desc("batch_id")])
        candidates, unmatched_df = split_by_bloom_filter(
            self.table.read(weeks), col("arrival_no"), corrections.select("arrival_no")
        )
        return unmatched_df.unionByName(
            candidates.join(latest_corrections, "arrival_no", "anti")
        ).unionByName(latest_corrections)

    def _add_days(self, new_readings: DataFrame, batch_id: int) -> None:
        if not is_committed(self.calendar, batch_id):
            daily_counts = (
                _with_day(new_readings)
                .groupBy(*_DEVICE_DAY_KEY)
                .agg(count("*").alias("readings"))
            )
            self.calendar.append(
                daily_counts.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
            )

    def _add_rows(self, new_readings: DataFrame, batch_id: int) -> None:
        if not is_committed(self.table, batch_id):
            changed_df = (
                with_rolling_features(new_readings)
                if self.table.is_empty()
                else self._changed_rows(new_readings, batch_id)
            )
            self.table.append(
                changed_df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
            )

    def _changed_rows(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Compute features for every new or stored reading whose window contains a new reading."""
        affected_days = materialize(self._days_within_reach(new_readings, batch_id))
        weeks = self.table.partitions_of(
            affected_days.withColumns(
                {"reading_ts": col("day"), "is_correction": lit(False)}
            )
        )
        stored_readings = (
            self.table.read(weeks)
            .select(*_READING_SCHEMA.names)
            .withColumn("is_correction", lit(True))
        )
        nearby_readings = lookup_join(
            _with_day(stored_readings),
            affected_days,
            _DEVICE_DAY_KEY,
            "semi",
            deal_by=["arrival_no"],
        ).drop("day")
        # Compute slice boundaries from the full weekly partitions so the join is evaluated only once.
        series = build_device_series(new_readings.unionByName(stored_readings))
        extra_columns = {"is_unchanged": bool_and("is_correction").over(series.frame)}
        return with_rolling_features(
            new_readings.unionByName(nearby_readings), series, extra_columns
        ).filter(~col("is_unchanged"))

    def _days_within_reach(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored device-days that receive new readings or are within one rolling window of such a day."""
        stored_counts = (
            self.calendar.read().filter(col("batch_id") < batch_id).drop("batch_id")
        )
        stored_counts = stored_counts.join(
            materialize(new_readings.select("device_id").distinct()),
            "device_id",
            "semi",
        )
        incoming_days = _with_day(new_readings).select(
            *_DEVICE_DAY_KEY, lit(0).alias("readings"), lit(True).alias("is_touched")
        )
        days = incoming_days.unionByName(
            stored_counts, allowMissingColumns=True
        ).groupBy(*_DEVICE_DAY_KEY)
        days = days.agg(
            F.sum("readings").alias("readings"), F.max("is_touched").alias("is_touched")
        )
        for distance_column, order in {
            "since_touched": asc("day"),
            "until_touched": desc("day"),
        }.items():
            cumulative_window = (
                Window.partitionBy("device_id")
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            count_at_incoming_day = F.max(when(col("is_touched"), col("passed"))).over(
                cumulative_window
            )
            days = days.withColumn("passed", F.sum("readings").over(cumulative_window))
            days = days.withColumn(
                distance_column, col("passed") - col("readings") - count_at_incoming_day
            )
        is_within_window = least("since_touched", "until_touched") < WINDOW_READINGS - 1
        return days.filter(is_within_window & (col("readings") > 0)).select(
            *_DEVICE_DAY_KEY
        )
