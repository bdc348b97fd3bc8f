"""Skew-resistant grouped operations: deduplication, aggregation, prefix sums and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from sonolake.functions.names import unique_column_name
from sonolake.workspace import materialize, create_scratch_dir, scratch_scope, store

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHUNK_BITS = 14


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def keeping_only_result(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stores the ``with`` block's result. Other scratch tables and shuffle files are removed."""
    result_dir = create_scratch_dir(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            yield lambda df: store(df, f"{result_dir}/rows")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Each task deduplicates locally before the shuffle."""
    rank_col = unique_column_name("_place", df)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-group sum, min or max columns, specified like ``first=(F.min, F.col("id"))``.

    Rows are salted by ``salt_by``, so a group's final task receives only one partial aggregate per salt. ``key`` must
    be non-null.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    final_aggs = {
        name: agg_fn(col(name)).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partials.withColumns(final_aggs), [key, "_salt"]).drop("_salt")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group. ``keys`` must be non-null.

    ``chunk`` must split a group into contiguous ranges consistent with ``order_by``. Each chunk is summed
    independently, then offset by the total of the preceding chunks.
    """
    preceding = (Window.unboundedPreceding, -1)
    chunked = df.withColumn("_chunk", chunk)
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_carry"))
    chunk_offset = F.sum("_carry").over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*preceding)
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(*keys, "_chunk").orderBy(*order_by).rowsBetween(*preceding)
    )
    joined = chunked.join(
        chunk_totals.withColumn("_carry", chunk_offset), [*keys, "_chunk"]
    )
    return joined.withColumn(
        name, zeroifnull("_carry") + coalesce(local_sum, lit(0))
    ).drop("_chunk", "_carry")


def with_shuffled_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Apply ``with_prefix_sum`` ordered by a seeded hash of ``id_cols``, independent of input partitioning."""
    row_hash = xxhash64(lit(seed), *id_cols)
    return with_prefix_sum(
        df,
        name,
        value,
        keys,
        shiftright(row_hash, 64 - _CHUNK_BITS),
        [row_hash, *id_cols],
    )


def stratified_sample(df: DataFrame, label: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``doc_id`` values and their ``label``, with an equal quota per non-null label.

    An id sampled under several labels keeps the greatest. Sampling is hash-based and deterministic. Only these two
    columns are read, and the result is materialized and small enough to broadcast.
    """
    labelled = (
        df.filter(col("doc_id").isNotNull() & col(label).isNotNull())
        .select("doc_id", label)
        .distinct()
    )
    counts = materialize(labelled.groupBy(label).agg(count("*").alias("_rows")))
    num_classes = counts.count()
    if num_classes > limit:
        raise ValueError(
            f"A sample of {limit} rows cannot hold {num_classes} values of {label}"
        )
    quota = limit // max(num_classes, 1)
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    candidates = labelled.join(broadcast(counts), label).filter(
        uniform_hash * col("_rows") < 2 * quota + 64
    )
    rank = row_number().over(Window.partitionBy(label).orderBy(uniform_hash, "doc_id"))
    sampled = candidates.withColumn("_place", rank).filter(col("_place") <= quota)
    return materialize(sampled.groupBy("doc_id").agg(F.max(label).alias(label)))


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one text to each id in ``sample``, dropping unmatched ids.

    ``sample`` must be small: it is broadcast to avoid shuffling the unsampled texts.
    """
    return deduplicate_by_doc_id(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest text hash for each ``doc_id``."""
    return deduplicate_by_key(docs, ["doc_id"], [xxhash64("text")])
