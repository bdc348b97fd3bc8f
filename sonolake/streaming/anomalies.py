"""Streaming anomaly detection using a pretrained isolation forest and its saved threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from sonolake.functions.clock import week_of
from sonolake.models.isolation_forest import IsolationForestModel
from sonolake.operators.cleaning import clean_readings
from sonolake.operators.rolling import (
    WINDOW_READINGS,
    build_device_series,
    with_rolling_features,
)
from sonolake.operators.skew import lookup_join
from sonolake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from sonolake.sources.tables import Table
from sonolake.streaming.runner import is_committed, start_stream
from sonolake.workspace import materialize

_ANOMALY_LOG_SCHEMA = schema(
    arrival_no=BIGINT,
    device_id=STRING,
    reading_ts=TIMESTAMP_NTZ,
    is_late=BOOLEAN,
    error_roll_sum=BIGINT,
    anomaly_score=DOUBLE,
    anomaly_flag=INT,
)
_ORDER_COLUMNS = ("reading_ts", "batch_date", "arrival_no")


class AnomalyLog:
    """An append-only table of anomaly scores at ``path``.

    A reading is late if an earlier delivery contained a later timestamp for the same device. Late readings are stored
    unscored and excluded from rolling windows, so written rows never change and the only state needed is the last five
    readings per device. Each batch appends to that state and uses only the state of the devices in the batch.
    Deliveries must arrive in order and atomically, for example by moving a directory into place.
    """

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        self.model = IsolationForestModel.load(spark, model_path)
        self.table, self.recent = _open_tables(spark, path)

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that flags anomalies in the telemetry feed."""
        return start_stream(self.table.path, stream_df, self.add, every)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of complete deliveries. State is committed last, so a retry sees the same state."""
        if is_committed(self.recent, batch_id):
            return
        readings = clean_readings(batch_df)
        devices = materialize(readings.select("device_id").distinct())
        state_df = materialize(
            _get_latest_readings(self.recent.read().join(devices, "device_id", "semi"))
        )
        incoming_df = materialize(_with_late_flag(readings, state_df))
        # State rows have a null is_late, which is used to exclude them from the output.
        window_input_df = incoming_df.filter(~col("is_late")).unionByName(
            state_df, allowMissingColumns=True
        )
        if not is_committed(self.table, batch_id):
            features = with_rolling_features(
                window_input_df,
                build_device_series(window_input_df, order=_ORDER_COLUMNS),
            )
            scored_df = self.model.transform(features.dropna(subset="is_late"))
            self.table.append(
                scored_df.unionByName(
                    incoming_df.filter("is_late"), allowMissingColumns=True
                ),
                batch_id=batch_id,
            )
        self.recent.append(
            _get_latest_readings(window_input_df).dropna(subset="is_late"),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        """Return all processed readings."""
        return self.table.read()


def compact_anomaly_log(spark: SparkSession, path: str) -> None:
    """Compact small files and prune state that no window needs. Run only while the stream is stopped."""
    log_table, state_table = _open_tables(spark, path)
    log_table.compact()
    state_table.compact(_get_latest_readings)


def _open_tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
    state_table = Table(
        spark, f"{path}/recent", INPUT_SCHEMAS["device_telemetry"], order=["device_id"]
    )
    return Table(spark, path, _ANOMALY_LOG_SCHEMA, week_of("reading_ts")), state_table


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest ``WINDOW_READINGS - 1`` readings per device.

    Spark applies the rank limit before the shuffle, so even a hot key shuffles only a few rows per task.
    """
    recency_rank = row_number().over(
        Window.partitionBy("device_id").orderBy(*map(desc, _ORDER_COLUMNS))
    )
    return (
        readings.withColumn("age", recency_rank)
        .filter(col("age") < WINDOW_READINGS)
        .drop("age")
    )


def _with_late_flag(readings: DataFrame, state_df: DataFrame) -> DataFrame:
    delivery_keys = ["device_id", "batch_date"]
    prior_readings = state_df.withColumn("batch_date", lit(None).cast("date"))
    max_timestamps = (
        readings.unionByName(prior_readings)
        .groupBy(*delivery_keys)
        .agg(F.max("reading_ts").alias("newest"))
    )
    preceding_window = (
        Window.partitionBy("device_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = materialize(
        max_timestamps.select(
            *delivery_keys, F.max("newest").over(preceding_window).alias("horizon")
        )
    )
    joined_df = lookup_join(
        readings, high_water_marks, delivery_keys, "left", deal_by=["arrival_no"]
    )
    return joined_df.select(
        *readings.columns,
        (col("reading_ts") < col("horizon")).eqNullSafe(True).alias("is_late"),
    )
