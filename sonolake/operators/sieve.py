"""Bloom filter pre-filtering to avoid shuffling non-matching rows of a large table.

A join that fetches a few texts by id would shuffle every text. A blocked Bloom filter (Putze, Sanders and Singler,
2007) built from the lookup ids splits the rows map-side instead. This is only an optimisation: there are no false
negatives, and the subsequent exact join drops the few false positives.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from sonolake.functions.names import unique_column_name

_NUM_HASHES = 4
_BITS_PER_HASH = 6
# Keys per 64-bit word that give false positive rates of about 0.5% and 50%, respectively.
_ROOMY, _SATURATED = 4, 32


class BloomSplit(NamedTuple):
    """A disjoint split of all input rows, where ``likely`` contains every true match."""

    likely: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, max_words: int = 1 << 21
) -> BloomSplit:
    """Split ``df`` by whether its integer ``key`` may be in ``keys_df``, a materialized single-column table.

    Null keys are matched like any other value. At most ``max_words`` words are broadcast, by default enough for 67
    million keys. If the filter would be saturated, nothing is broadcast and all rows are returned in ``likely``.
    """
    key_count = keys_df.count()
    if key_count > _SATURATED * max_words:
        return BloomSplit(df, df.limit(0))
    num_words = min(key_count // _ROOMY + 1, max_words)
    index_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    word_index, mask = _place(keys_df[0], num_words)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    word_index, mask = _place(key, num_words)
    might_contain = (word_index == col(index_col)) & (
        mask.bitwiseAND(bitwise_not(bits_col)) == 0
    )
    return BloomSplit(
        df.join(bloom_df, might_contain, "semi"),
        df.join(bloom_df, might_contain, "anti"),
    )


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for ``key``."""
    key_hash = xxhash64(key.cast("long"))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, i * _BITS_PER_HASH).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return shiftrightunsigned(key_hash, _NUM_HASHES * _BITS_PER_HASH) % num_words, mask
