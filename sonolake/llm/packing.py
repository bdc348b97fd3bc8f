"""Pack document pieces into as few training sequences as possible, without splitting them further.

Spark computes a histogram of piece lengths, ``packing_plan`` turns it into numbered slots for each length, and Spark
assigns the n-th piece of each length to the n-th slot. The packing is global, but no task needs the full dataset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from sonolake.llm.groups import with_shuffled_prefix_sum
from sonolake.llm.packing_plan import Pattern, plan_sequences
from sonolake.schemas import BIGINT, schema
from sonolake.workspace import materialize, create_small_df

_PLACEMENT_SCHEMA = schema(
    **dict.fromkeys(
        ["length", "first_rank", "end_rank", "times", "first_sequence", "offset"],
        BIGINT,
    )
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = 64,
    small_fraction: float = 1 / 16,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, with no gaps between pieces.

    Lengths above ``small_fraction`` of the capacity are rounded up within ``num_groups`` groups of equal cardinality
    and packed using optimal configurations. Smaller pieces are then placed by best fit.

    All other columns are preserved, and existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows
    each get their own slot. The result is deterministic regardless of input partitioning. Raises ``ValueError`` if any
    ``length`` is null or outside the range 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(col("length").cast("long"), struct("*").alias("piece"))
    )
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = create_small_df(
        rows.sparkSession,
        _iter_placements(
            plan_sequences(histogram, capacity, num_groups, small_fraction)
        ),
        _PLACEMENT_SCHEMA,
    )
    rows = rows.withColumn("identity", xxhash64(to_json("piece")))
    ranked = with_shuffled_prefix_sum(rows, "rank", lit(1), ["length"], ["identity"])
    # Safe to broadcast: a plan has only a few patterns per length, so the capacity bounds its size.
    assigned = ranked.join(broadcast(placements), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) DIV times").alias("sequence_id"),
        expr("offset + (rank - first_rank) % times * length").alias("offset"),
    )


def _iter_placements(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Assign sequence ids and yield the range of ranks that each pattern takes for each piece length."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, quantity in pattern.items:
            yield length, next_rank[length], next_rank[
                length
            ] + quantity * pattern.count, quantity, sequence_id, offset
            next_rank[length] += quantity * pattern.count
            offset += quantity * length
        sequence_id += pattern.count


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed ``token_pieces`` per sequence, listing their ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
