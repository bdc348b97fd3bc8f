"""Structured Streaming jobs that monitor a directory for new files.

Each job reads Parquet or CSV files from ``inbox``, up to ``files_per_batch`` per micro-batch. Files must contain all
columns of the input table, except that the warehouse ingestion jobs also accept plain CSV with only the feed columns.
``every`` sets the trigger interval, such as ``"5 minutes"``; without it, the job processes the available files and stops.
A restarted job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sonolake.schemas import FEED_SCHEMAS, STRING, schema
from sonolake.sources.deliveries import feed_pattern
from sonolake.sources.files import escape_glob, require_path
from sonolake.sources.tables import Table
from sonolake.streaming import ingest
from sonolake.streaming.anomalies import AnomalyLog, compact_anomaly_log
from sonolake.streaming.daily_totals import DailyTotals
from sonolake.streaming.features import FeatureTable
from sonolake.streaming.runner import read_file_stream
from sonolake.streaming.scoring import PredictionLog, open_prediction_table
from sonolake.warehouse import Warehouse
from sonolake.workspace import create_small_df

FILES_PER_BATCH = 1000


def stream_csv_deliveries(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream the three feeds' plain daily CSV files into the warehouse, loading each once and without rounding."""
    warehouse = Warehouse(spark, warehouse_dir, rounded=False)
    patterns = {feed: feed_pattern(inbox, feed) for feed in FEED_SCHEMAS}
    return ingest.ingest_csv_files(warehouse, inbox, patterns, every, files_per_batch)


def stream_ingest(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Clean incoming telemetry and append each reading to the fact table exactly once, without rounding."""
    warehouse = Warehouse(spark, warehouse_dir, rounded=False)
    if file_format == "csv":
        patterns = {"device_telemetry": escape_glob(inbox)}
        return ingest.ingest_csv_files(
            warehouse, inbox, patterns, every, files_per_batch
        )
    stream_df = read_file_stream(
        spark, inbox, "device_telemetry", file_format, files_per_batch
    )
    return ingest.ingest_telemetry(stream_df, warehouse, every)


def stream_exam_ingest(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Validate and deduplicate incoming exams, and write them to the warehouse without rounding."""
    warehouse = Warehouse(spark, warehouse_dir, rounded=False)
    if file_format == "csv":
        patterns = {"ultrasound_exams": escape_glob(inbox)}
        return ingest.ingest_csv_files(
            warehouse, inbox, patterns, every, files_per_batch
        )
    stream_df = read_file_stream(
        spark, inbox, "ultrasound_exams", file_format, files_per_batch
    )
    return ingest.ingest_exams(stream_df, warehouse, every)


def stream_features(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the rolling feature table, correcting it for late-arriving readings."""
    stream_df = read_file_stream(
        spark, inbox, "device_telemetry", file_format, files_per_batch
    )
    return FeatureTable(spark, output).follow(stream_df, every)


def stream_device_errors(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the daily error and utilization aggregates per device."""
    stream_df = read_file_stream(
        spark, inbox, "device_telemetry", file_format, files_per_batch
    )
    return DailyTotals(spark, output).follow(stream_df, every)


def stream_anomaly_flags(
    spark: SparkSession,
    inbox: str,
    output: str,
    model_path: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Flag anomalies in incoming readings with a saved detector, and mark readings that arrive too late to score.

    Lateness is determined across complete deliveries, so set ``files_per_batch`` only if each delivery is a single file.
    """
    anomaly_log = AnomalyLog(spark, output, model_path)
    return anomaly_log.follow(
        read_file_stream(
            spark, inbox, "device_telemetry", file_format, files_per_batch
        ),
        every,
    )


def stream_scoring(
    spark: SparkSession,
    inbox: str,
    output: str,
    model_path: str,
    every: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Validate incoming prediction requests and score them with a single saved model."""
    prediction_log = PredictionLog(spark, output, model_path)
    return prediction_log.follow(
        read_file_stream(
            spark, inbox, "prediction_requests", file_format, files_per_batch
        ),
        every,
    )


def compact_stream_output(spark: SparkSession, output: str, stream: str) -> DataFrame:
    """Compact the small files written to ``output`` by the job named ``stream``, which must be stopped first.

    Returns the obsolete folders from earlier runs, which can then be deleted.
    """
    compactions = {
        "stream_features": lambda: FeatureTable(spark, output).compact(),
        "stream_device_errors": lambda: DailyTotals(spark, output).compact(),
        "stream_anomaly_flags": lambda: compact_anomaly_log(spark, output),
        "stream_scoring": lambda: open_prediction_table(spark, output).compact(),
    }
    if stream not in compactions:
        raise ValueError(f"The stream must be one of {', '.join(compactions)}")
    table = Table(spark, require_path(spark, output, "stream output"), schema())
    compactions[stream]()
    return create_small_df(
        spark, zip(table.unused_folders()), schema(unused_folder=STRING)
    )
