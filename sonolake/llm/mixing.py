"""Weighted mixing of data sources using only built-in Spark functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed word count.
2. Each output slot samples a source, giving every shard multinomial source counts. Sampling is conditioned on the
   totals, so each source meets its target word count exactly rather than only in expectation.
3. A source's n-th slot is assigned the n-th block of a pseudorandom permutation. Each epoch has its own permutation,
   so blocks are sampled without replacement within an epoch.
4. Slots and blocks are joined by index.

Only sizes and offsets are shuffled until the texts are requested. Null or blank texts have no words and are never
sampled. A null source is treated as a separate source, and a null id as a regular id. Rows are deduplicated by id,
source and text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sonolake.functions.names import unique_column_name
from sonolake.llm.groups import (
    deduplicate_by_key,
    shuffle_partitions,
    with_shuffled_prefix_sum,
    with_prefix_sum,
)
from sonolake.operators.numbering import with_row_number
from sonolake.operators.skew import lookup_join
from sonolake.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"
_SWAP_ROUNDS = 32
_SHARDS_PER_CHUNK = 256


def cycled_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_no") % len(weights)).cast("int"),
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any count.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), count) - position, count)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _floor_div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _ceil_div(value: Column, divisor: int) -> Column:
    return _floor_div(value + (divisor - 1), divisor)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content"))


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mixture.

    ``sources`` holds each source's ``weight``, ``source_size`` and ``target``. ``shard_counts`` holds the number of
    ``slots`` per ``shard`` and ``source_no``. ``segments`` has one row per span of a document's words in a slot.
    """

    sources: DataFrame
    documents: DataFrame
    shard_counts: DataFrame
    segments: DataFrame

    def taken_words(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words ``taken`` across all epochs."""
        word_counts = self.segments.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        columns = [
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        ]
        return self.documents.join(word_counts, "document", "left").select(*columns)

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mixture, with one row per block: ``shard``, ``slot``, ``source`` and ``words``."""
        span = struct("shard", "slot", "offset", "first_word", "words")
        spans = self.segments.groupBy("document").agg(collect_list(span).alias("runs"))
        texts = docs.select(_document_key().alias("document"), "source", "text")
        joined = deduplicate_by_key(texts, ["document"], ["document"]).join(
            spans, "document"
        )
        tokenized = joined.select(
            "source",
            "runs",
            regexp_extract_all("text", lit(_WORD), 0).alias("all_words"),
        )
        segments = tokenized.select("source", "all_words", inline("runs"))
        segment = struct(
            "offset",
            F.slice("all_words", col("first_word") + 1, "words").alias("words"),
        )
        words = flatten(sort_array(collect_list(segment))["words"])
        return segments.groupBy("shard", "slot", "source").agg(words.alias("words"))

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, with its text trimmed to the sampled spans."""
        key = unique_column_name("_document", docs)
        spans_col = unique_column_name("_take", docs)
        spans = sort_array(collect_list(struct("first_word", "words")))
        sampled = self.segments.groupBy(col("document").alias(key), "epoch", "size")
        sampled = sampled.agg(
            when(F.sum("words") < col("size"), spans).alias(spans_col)
        ).select(key, spans_col)

        def extract_spans(words: Column) -> Column:
            slices = transform(
                spans_col,
                lambda span: F.slice(words, span["first_word"] + 1, span["words"]),
            )
            return array_join(flatten(slices), "")

        # The single-element array makes Spark tokenize the text once instead of once per span.
        text = transform(
            array(regexp_extract_all("text", lit(_WORD_AND_SPACE), 0)), extract_spans
        )[0]
        df = deduplicate_by_key(
            docs.withColumn(key, _document_key()), [key], [key]
        ).join(sampled, key)
        return df.withColumn(
            "text", when(col(spans_col).isNull(), col("text")).otherwise(text)
        ).drop(key, spans_col)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mixture of ``share`` times the total words in ``docs``, allocated to each ``source`` by ``weight``.

    Each source is capped at ``max_epochs`` times its size. Any shortfall is redistributed to the others by weight.
    """
    size = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    sizes = materialize(
        docs.select(
            _document_key().alias("document"), "source", size.alias("size")
        ).distinct()
    )
    sources = _with_quotas(_with_targets(sizes, weight, share, max_epochs), block_words)
    join_key = coalesce(concat(lit("="), "source"), lit("")).alias("_source")
    joined = lookup_join(
        sizes.select("*", join_key),
        sources.select("*", join_key).drop("source"),
        "_source",
    )
    with_offsets = with_shuffled_prefix_sum(
        joined, "start", col("size"), ["source_no"], ["document"], seed
    )
    documents = materialize(with_offsets.drop("_source"))
    total_slots = sources.agg(F.sum("quota")).first()[0] or 1
    counts = materialize(
        _count_shard_slots(
            documents, total_slots, max_epochs, block_words, shard_blocks, seed
        )
    )
    slots = _fill_slots(counts, sources, block_words, seed)
    return Mix(
        sources, documents, counts, _build_segments(documents, slots, block_words)
    )


def _with_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the shortfall of the capped ones.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_number(
        totals, [asc_nulls_last("source")], "source_no", start=0
    ).withColumn("weight", weight)
    cap = (col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_scale is None
            or next_scale <= scale
            or math.isclose(next_scale, scale, rel_tol=1e-14)
        ):
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = next_scale


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded target (``goal``), block count, slot ``quota`` and slot offset (``first_ticket``)."""
    target_words = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    num_blocks = _ceil_div(size, block_words)
    quota = _floor_div(target_words, size) * num_blocks + _ceil_div(
        target_words % size, block_words
    )
    sources = sources.withColumns(
        {"goal": target_words, "blocks": num_blocks, "quota": quota}
    )
    return materialize(
        with_shuffled_prefix_sum(
            sources, "first_ticket", col("quota"), [], ["source_no"]
        )
    )


def _count_shard_slots(
    documents: DataFrame,
    total_slots: int,
    max_epochs: int,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each source's quota to pseudorandom output slots, and count the slots per shard and source.

    Each draw is generated from the document in which a block starts, so no single task enumerates a large source.
    """
    first = _ceil_div(col("start"), block_words)
    end = _ceil_div(col("start") + col("size"), block_words)
    blocks = documents.filter(first < end).withColumn(
        "block", explode(sequence(first, end - 1))
    )
    replicated = blocks.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    draw = col("epoch") * col("blocks") + col("block")
    slot = permute_index(col("first_ticket") + draw, lit(total_slots), lit(seed))
    draws = replicated.filter(draw < col("quota")).select(
        _floor_div(slot, shard_blocks).alias("shard"), "source_no"
    )
    return draws.groupBy("shard", "source_no").agg(F.count("*").alias("slots"))


def _fill_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot, with its epoch, block index and the number of words to read from that block.

    A source's partial block comes last in each epoch, so every draw's word offset is known and the final draw can be
    truncated to meet the target.
    """
    chunk = _floor_div(col("shard"), _SHARDS_PER_CHUNK)
    by_shard = Window.partitionBy("shard")
    counts = with_prefix_sum(
        counts, "first_draw", col("slots"), ["source_no"], chunk, ["shard"]
    ).withColumns(
        {
            "first_slot": F.sum("slots").over(by_shard.orderBy("source_no"))
            - col("slots"),
            "shard_slots": F.sum("slots").over(by_shard),
        }
    )
    # The counts are small but explode into many slots, so repartition explicitly to prevent partition coalescing.
    num_partitions = shuffle_partitions(counts.sparkSession)
    draws = lookup_join(counts, sources, "source_no").repartition(
        num_partitions, "shard", "source_no"
    )
    draws = draws.withColumn("nth", explode(sequence(lit(0), col("slots") - 1)))
    draw = col("first_draw") + col("nth")
    size = col("source_size")
    epoch = _floor_div(draw, col("blocks"))
    index = draw % col("blocks")
    full_blocks = _floor_div(size, block_words)
    permuted = permute_index(
        index, full_blocks, xxhash64(lit(seed), "source_no", epoch)
    )
    slot = permute_index(
        col("first_slot") + col("nth"), col("shard_slots"), xxhash64(lit(seed), "shard")
    )
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        when(index < full_blocks, permuted).otherwise(index).alias("block"),
        least(lit(block_words), col("goal") - epoch * size - index * block_words).alias(
            "wanted"
        ),
    )


def _build_segments(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_words
    block = explode(
        sequence(_floor_div(start, block_words), _floor_div(end - 1, block_words))
    )
    doc_blocks = documents.filter(start < end).select(
        "document", "source_no", "start", "size", block.alias("block")
    )
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + col("wanted"))
    # Force a sort-merge join: Spark estimates the slots' size from the small counts table and would broadcast them.
    segments = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).filter(
        span_start < span_end
    )
    return segments.select(
        "shard",
        "slot",
        (span_start - block_start).cast("int").alias("offset"),
        "document",
        "size",
        "epoch",
        (span_start - start).cast("int").alias("first_word"),
        (span_end - span_start).cast("int").alias("words"),
    )
