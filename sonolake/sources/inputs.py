"""Read input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from sonolake.operators.series import Series
from sonolake.schemas import FEED_SCHEMAS, INPUT_SCHEMAS, STRING, schema
from sonolake.sources import files
from sonolake.sources.deliveries import feed_pattern, read_csv_feed
from sonolake.sources.formats import csv_header, parse_csv
from sonolake.workspace import materialize


def is_csv_feed(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input is a feed delivered as CSV files rather than as a Parquet table."""
    has_parquet = files.exists(spark, f"{data_dir}/{name}.parquet")
    return (
        name in FEED_SCHEMAS
        and not has_parquet
        and files.glob_exists(spark, feed_pattern(data_dir, name))
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, raising ``FileNotFoundError`` if the input is missing.

    Feeds fall back to CSV files with headers in ``<name>.csv``, ``<date>/<name>.csv`` or under ``<name>/``.
    The ``landing_lines`` input falls back to the raw uploaded files under ``landing_lines/``.
    """
    table_path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, table_path):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path)
    if is_csv_feed(spark, data_dir, name):
        return read_csv_feed(spark, data_dir, name)
    if name == "landing_lines":
        return read_lines(spark, f"{data_dir}/{name}")
    raise FileNotFoundError(f"No {name} input at {table_path}")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path``, 1-based ``line_no`` and ``line_text`` for every line of the files under ``root``."""
    text_df = spark.read.text(
        files.require_path(spark, root, "upload folder"), recursiveFileLookup=True
    )
    order_cols = [
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    ]
    lines_df = materialize(
        text_df.select(
            "_metadata.file_path", col("value").alias("line_text"), *order_cols
        )
    )
    numbered_df = Series.of(lines_df, "file_path", ["block", "line"]).numbered(
        lines_df, "line_no"
    )
    return materialize(numbered_df.select("file_path", "line_no", "line_text"))


def read_records(spark: SparkSession, path: str, schema_hints: StructType) -> DataFrame:
    """Read a table with columns in any order: Parquet if ``path`` ends in ``.parquet``, otherwise CSV with a header.

    CSV columns listed in ``schema_hints`` use its types. The rest are read as strings, so they pass through unchanged.
    CSV is parsed once and materialized, so the result is cheap to scan in either format.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(files.require_path(spark, path, "table"))
    types = {
        c: schema_hints[c].dataType if c in schema_hints.names else STRING
        for c in csv_header(spark, path)
    }
    return parse_csv(spark, [path], schema(**types), materialize)
