"""Streaming ingestion into the fact tables. Loads skip existing rows, so replaying a batch is idempotent."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sonolake.sources import files
from sonolake.sources.deliveries import FileLog, delivery_columns, list_files
from sonolake.streaming.runner import start_stream
from sonolake.warehouse import Warehouse
from sonolake.workspace import run_concurrently

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_telemetry(
    stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean incoming readings and append each to the fact table exactly once, no matter how late it arrives."""
    return start_stream(
        warehouse.telemetry.path,
        stream_df,
        lambda batch_df, _: warehouse.load_telemetry(batch_df),
        every,
    )


def ingest_exams(
    stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Insert the first valid row for each exam and drop duplicates, no matter how late they arrive."""
    return start_stream(
        warehouse.exams.path,
        stream_df,
        lambda batch_df, _: warehouse.load_exams(batch_df),
        every,
    )


def ingest_csv_files(
    warehouse: Warehouse,
    landing_dir: str,
    patterns: Mapping[str, str],
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load the CSV files matching each feed's glob in ``patterns`` exactly once.

    The stream only discovers file names. Files are read with the feed's declared schema, so a large file can be split
    across tasks. Spark discovers files by modification time, so each batch loads all pending files up to its latest
    delivery date. This keeps deliveries in order regardless of batch boundaries.
    """
    spark = warehouse.spark

    def load_feed(feed: str, max_batch_date: date) -> None:
        table = warehouse.table_of(feed)
        stage = partial(warehouse.stage_for_loading, feed)
        table.declare()
        if files.glob_exists(spark, patterns[feed]):
            listing = list_files(spark, landing_dir, patterns[feed]).filter(
                col("batch_date") <= max_batch_date
            )
            extract = FileLog(table).extract(listing, feed, stage)
            warehouse.load(feed, extract.rows)
            extract.finish()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        (max_batch_date,) = batch_df.agg(F.max("batch_date")).first()
        run_concurrently(
            spark, *[partial(load_feed, feed, max_batch_date) for feed in patterns]
        )

    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_batch or 2**31 - 1,
    }
    file_stream = spark.readStream.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    output_dir = (
        warehouse.table_of(*patterns).path if len(patterns) == 1 else warehouse.root
    )
    return start_stream(
        output_dir,
        file_stream.select(*delivery_columns(spark, landing_dir)),
        load_batch,
        every,
    )
