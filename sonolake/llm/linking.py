"""Connected components of matching records within candidate groups, without enumerating all pairs.

Each member is first compared with a central member, its ``hub``, and is labelled with the hub's id if they match. This
resolves a large group of near-duplicates in linear time. Members with the same label are already connected, so only
those with different labels are compared next, in bounded-size buckets (cells) that each emit a spanning forest.

Members with a group's dominant (largest) label are called hosts, and the rest guests. Guests are deduplicated across
all groups that a label dominates, so near-duplicates that share many groups are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sonolake.llm.arrays import group_sorted_batches
from sonolake.llm.components import connected_components
from sonolake.llm.groups import shuffle_partitions
from sonolake.operators.skew import lookup_join
from sonolake.workspace import materialize

# A matcher takes payloads and returns a function that filters candidate row indices to those matching a given row.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Minimum size counted per member, so a block's byte limit also bounds its row count.
_MEMBER_BYTES = 4096
_BATCH_LINKS = 65_536


def matching_components(
    nodes: DataFrame, groups: DataFrame, matcher: Matcher, block_rows: int
) -> DataFrame:
    """Return the ``connected_components`` of all matching pairs that share a group.

    ``nodes`` must be a materialized table of ``id``, ``payload`` and ``hub`` (the id of a node in one of its groups).
    ``groups`` has one (``group``, ``id``) row per membership.
    """
    labels = materialize(_hub_labels(nodes, matcher))
    guests = _select_guest_members(groups.join(labels, "id"))
    block_bytes = block_rows * _MEMBER_BYTES
    cells = _guest_pair_cells(guests, block_bytes).union(
        _guest_host_cells(guests, labels, block_bytes)
    )
    cells = cells.join(nodes.select("id", "payload"), "id")
    cells = cells.repartition(
        shuffle_partitions(nodes.sparkSession), "cell"
    ).sortWithinPartitions("cell", "is_host")
    edges = cells.mapInArrow(partial(_link_cells, matcher=matcher), "a long, b long")
    return connected_components(edges.union(labels.select("id", "label")))


def _hub_labels(nodes: DataFrame, matcher: Matcher) -> DataFrame:
    @arrow_udf("boolean")
    def matches_hub(payloads: pa.Array, hub_payloads: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), hub_payloads.to_pylist(), strict=True)
        hub_index = np.array([1])
        return pa.array(
            [
                node == hub or len(matcher([node, hub])(0, hub_index)) > 0
                for node, hub in pairs
            ],
            pa.bool_(),
        )

    hubs = nodes.select(col("id").alias("hub"), col("payload").alias("hub_payload"))
    pairs = lookup_join(
        nodes.select("id", "hub", "payload"), hubs, "hub", deal_by=["id"]
    )
    label = when(matches_hub("payload", "hub_payload"), col("hub")).otherwise(col("id"))
    return pairs.select(
        "id",
        label.alias("label"),
        greatest(length("payload"), lit(_MEMBER_BYTES)).alias("size"),
    )


def _select_guest_members(members: DataFrame) -> DataFrame:
    """Return memberships outside their group's dominant ``host`` label, with the other labels' count and total size."""
    members = materialize(members)
    label_sizes = members.groupBy("group", "label").agg(F.sum("size").alias("size"))
    group_stats = label_sizes.groupBy("group").agg(
        F.max(struct("size", "label"))["label"].alias("host"),
        (count("*") - 1).alias("guest_labels"),
        (F.sum("size") - F.max("size")).alias("guest_size"),
    )
    multi_label = lookup_join(
        members,
        materialize(group_stats.filter("guest_labels > 0")),
        "group",
        deal_by=["id"],
    )
    return materialize(multi_label.filter("label != host"))


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks)


def _guest_pair_cells(guests: DataFrame, block_bytes: int) -> DataFrame:
    """Assign a cell to each pair of guest blocks in a group. A group with a single block gets one cell."""
    num_blocks = ceil(col("guest_size") / block_bytes)
    replicated = guests.filter("guest_labels > 1").withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    )
    replicated = replicated.filter(
        (_block_id(num_blocks) != col("partner")) | (num_blocks == 1)
    )
    cell = xxhash64(
        "group",
        least(_block_id(num_blocks), "partner"),
        greatest(_block_id(num_blocks), "partner"),
    )
    return replicated.select(
        cell.alias("cell"), "id", "label", lit(False).alias("is_host")
    )


def _guest_host_cells(
    guests: DataFrame, labels: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign a cell to each (host block, guest block) pair of every host label."""
    is_host = col("label") == col("host")
    partner = col("partner")
    members = (
        guests.select(*labels.columns, "host")
        .distinct()
        .union(labels.withColumn("host", col("label")))
    )
    block_counts = [
        ceil(F.sum(when(side, col("size"))) / block_bytes)
        for side in (is_host, ~is_host)
    ]
    layout = materialize(
        members.groupBy("host")
        .agg(*block_counts)
        .toDF("host", "hosts", "guests")
        .dropna()
    )
    num_own, num_other = (
        when(side, col("hosts")).otherwise(col("guests"))
        for side in (is_host, ~is_host)
    )
    df = lookup_join(
        members, layout, "host", like=labels.selectExpr("label AS host"), deal_by=["id"]
    )
    df = df.withColumn("partner", explode(sequence(lit(0), num_other - 1)))
    pair = when(is_host, array(_block_id(num_own), partner)).otherwise(
        array(partner, _block_id(num_own))
    )
    return df.select(
        xxhash64(lit("hosted"), "host", pair).alias("cell"),
        "id",
        "label",
        is_host.alias("is_host"),
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for cell in group_sorted_batches(batches, "cell")
        for edge in _spanning_links(cell, matcher)
    )
    for edge_batch in batched(edges, _BATCH_LINKS):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), ["a", "b"])


def _spanning_links(
    cell: pa.RecordBatch, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest for one cell, skipping pairs that are already connected.

    Each guest is compared with the hosts, which must be sorted last, or with subsequent guests if there are no hosts.
    """
    labels = cell["label"].to_numpy().copy()
    find_matches = matcher(cell["payload"].to_pylist())
    num_guests = cell["is_host"].false_count
    for row in range(num_guests):
        start = num_guests if num_guests < cell.num_rows else row + 1
        matched = find_matches(
            row, start + np.flatnonzero(labels[start:] != labels[row])
        )
        if len(matched):
            matched_labels = np.unique(labels[matched])
            yield from ((labels[row], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row]
