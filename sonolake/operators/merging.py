"""Deduplicate incoming batches and upsert them into stored rows.

Among the versions of a key, the one with the latest ``batch_date`` takes precedence. Within a batch, the first to
arrive takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    desc,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from sonolake.functions.rules import any_of
from sonolake.operators.cleaning import keep_first
from sonolake.operators.sieve import BloomSplit, split_by_bloom_filter
from sonolake.operators.skew import find_hot_keys, is_small, estimate_task_count


def keep_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first arrival from each key's latest batch."""
    return keep_first(df, keys, [desc("batch_date"), asc("arrival_no")])


def _deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the latest version of keys frequent enough to cause skew, leaving other rows unchanged."""
    key_hash = xxhash64(*keys)
    if hot_hashes := list(find_hot_keys(df.withColumn("_key", key_hash), "_key")):
        return df.filter(~key_hash.isin(hot_hashes)).unionByName(
            keep_latest(df.filter(key_hash.isin(hot_hashes)), keys)
        )
    return df


def _repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` into partitions small enough to sort in memory."""
    if is_small(df):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(
        estimate_task_count(df.sparkSession, df.count()), *keys
    )


def keep_latest_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``keep_latest``, but the result is range-partitioned by ``keys``. The input should be cheap to scan."""
    return keep_latest(
        _repartition_by_key_range(_deduplicate_hot_keys(df, keys), keys), keys
    )


def split_merge_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split ``stored_df``, without shuffling it, by whether each row's key may also appear in ``incoming_df``.

    Keys increase over time, so most incoming keys fall outside the stored range and are left out of the Bloom filter.
    """
    leading_field = stored_df.schema[keys[0]]
    key_hash = xxhash64(*keys)
    # Collect the bounds as strings to avoid time zone conversion of wall-clock timestamps.
    bounds = stored_df.agg(
        F.min(leading_field.name).cast("string"),
        F.max(leading_field.name).cast("string"),
    ).first()
    in_range = col(leading_field.name).between(
        *[lit(bound).cast(leading_field.dataType) for bound in bounds]
    )
    return split_by_bloom_filter(
        stored_df, key_hash, incoming_df.filter(in_range).select(key_hash.alias("code"))
    )


def _precedence(version: Column) -> Column:
    return struct(
        version["batch_date"].alias("delivery"),
        bitwise_not(version["arrival_no"]).alias("earliness"),
    )


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    preserved_cols: Sequence[str] = (),
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``stored_df`` by ``keys``. Both must have the same columns.

    An updated row keeps its ``preserved_cols`` and increments its ``revision``. A version that does not take precedence
    over the stored one is ignored, so the merge is idempotent and accepts out-of-order batches. If ``compare_cols`` is
    given, a row is instead updated whenever the incoming version differs in any of those columns.

    Both inputs should be cheap to scan. They are shuffled once, and the result is range-partitioned by ``keys``.
    """
    old, new = col("_old"), col("_new")
    updated_row = new.withField("revision", old["revision"] + 1)
    for name in preserved_cols:
        updated_row = updated_row.withField(name, old[name])
    has_changed = any_of(~new[name].eqNullSafe(old[name]) for name in compare_cols)
    should_update = new.isNotNull() & (
        has_changed if compare_cols else _precedence(new) > _precedence(old)
    )
    merged_row = when(old.isNull(), new).when(should_update, updated_row).otherwise(old)

    payload = struct(*[name for name in stored_df.columns if name not in keys])
    old_df = stored_df.withColumn("_is_new", lit(False))
    new_df = incoming_df.withColumn("_is_new", lit(True))
    versions_df = _repartition_by_key_range(
        old_df.unionByName(_deduplicate_hot_keys(new_df, keys)), keys
    )
    window = Window.partitionBy(*keys).orderBy(
        "_is_new", desc("batch_date"), "arrival_no"
    )
    ranked_df = versions_df.select(
        *keys, "_is_new", "batch_date", "arrival_no", payload.alias("_own")
    ).withColumns(
        {"_rank": row_number().over(window), "_next": lead("_own").over(window)}
    )
    is_new = col("_is_new")
    current_row = col("_own")
    pairs_df = ranked_df.filter(col("_rank") == 1).withColumns(
        {
            "_old": when(~is_new, current_row),
            "_new": when(is_new, current_row).otherwise(col("_next")),
        }
    )
    return pairs_df.select(*keys, merged_row.alias("_row")).select(*keys, "_row.*")


def with_merge_action(stored_df: DataFrame, load_no: int) -> DataFrame:
    """Add ``merge_action``: whether the merge identified by ``load_no`` kept, inserted or updated each stored row."""
    action = (
        when(col("load_no") != load_no, "kept")
        .when(col("revision") == 0, "inserted")
        .otherwise("updated")
    )
    return stored_df.withColumn("merge_action", action)
