"""Shared helpers for Structured Streaming jobs.

Late readings and duplicates can arrive with unbounded delay, so no watermark could safely evict anything from a state
store. These streams keep their state in tables instead, where reads are pruned by week and key, and skewed devices
are split across tasks as in the rest of the pipeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sonolake.schemas import INPUT_SCHEMAS
from sonolake.sources.formats import csv_read_options
from sonolake.sources.tables import Table
from sonolake.workspace import scratch_scope


def read_file_stream(
    spark: SparkSession,
    folder: str,
    input_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files recursively from ``folder``, oldest first, using the schema for ``input_name``."""
    options = (
        csv_read_options() if file_format == "csv" else {"recursiveFileLookup": True}
    )
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(
        folder, file_format, INPUT_SCHEMAS[input_name], **options
    )


def is_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is committed to the table. Spark replays a batch if it stopped before checkpointing it."""
    return table.counter("batch_id", -1) >= batch_id


def start_stream(
    folder: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all available data and
    stops. The checkpoint is stored inside the output ``folder``, so the two are always reset together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/stream"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
