"""A partitioned, sorted layout for fact tables that uses data skipping in place of database sort keys and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from sonolake.functions.clock import day_of
from sonolake.workspace import DENSE_PARQUET

# A page is the smallest unit a lookup can read, and each entity has few rows per day. Parquet's default is 20,000.
_ROWS_PER_PAGE = 2048


def write_clustered(
    df: DataFrame, path: str, entity_column: str, time_column: str, tie_breaker: str
) -> DataFrame:
    """Write ``df`` partitioned by ``event_date`` and sorted by entity and time, and return the written table.

    Date filters then prune partitions, and entity filters skip files, row groups and pages using their statistics.
    Range partitioning on the full sort key avoids task skew from a high-volume day or entity.
    """
    dated_df = df.withColumn("event_date", day_of(time_column))
    sort_keys = ["event_date", entity_column, time_column, tie_breaker]
    writer = (
        dated_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .write.options(**DENSE_PARQUET)
    )
    writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
        path, "overwrite", partitionBy="event_date"
    )
    return df.sparkSession.read.schema(dated_df.schema).parquet(path)


def summarize_partitions(
    clustered_df: DataFrame, entity_column: str, time_column: str
) -> DataFrame:
    """Return the row count, distinct entity count and first and last timestamps of each date partition."""
    return clustered_df.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct(entity_column).alias("n_entities"),
        F.min(time_column).alias("first_ts"),
        F.max(time_column).alias("last_ts"),
    )
