"""Hamming distance similarity join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a vector of 16-bit symbols, split into chunks. If two signatures differ in at most ``radius`` symbols,
then by the pigeonhole principle some chunk has at most ``radius // chunks`` mismatches. Each chunk is therefore indexed
under one key per combination of that many masked positions, which guarantees that such a pair shares a join key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, row_number, struct

from sonolake.llm.arrays import (
    GOLDEN_RATIO_64,
    as_matrix,
    mix64,
    row_blocks,
    run_start_mask,
)
from sonolake.llm.groups import keeping_only_result, with_group_aggregates
from sonolake.llm.linking import matching_components
from sonolake.workspace import materialize

SYMBOL = np.uint16

_KEY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class HammingIndex:
    """Signature layout and the maximum Hamming distance for a match."""

    chunks: int = 40
    chunk_symbols: int = 4
    radius: int = 64

    def __post_init__(self):
        if not 0 <= self.radius < self.symbols:
            raise ValueError(
                f"The radius must be below the {self.symbols} symbols of a signature"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def chunk_errors(self) -> int:
        """The number of mismatches per chunk that the keys tolerate."""
        return self.radius // self.chunks

    @property
    def keys_in_common(self) -> int:
        """A lower bound on the keys shared by two signatures within the radius. Each mismatch lowers it by one."""
        return (self.chunk_errors + 1) * self.chunks - self.radius

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash every chunk of each signature, once per combination of ``chunk_errors`` masked positions."""
        terms = mix64(
            signatures
            + np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        terms = terms.reshape(len(signatures), self.chunks, self.chunk_symbols)
        subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        return np.hstack(
            [sum(terms[:, :, position] for position in subset) for subset in subsets]
        ).view(np.int64)

    def matcher(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters candidate row indices to those within the radius of a given row."""
        rows = np.frombuffer(b"".join(signatures), SYMBOL).reshape(-1, self.symbols)
        return lambda row, indices: indices[
            (rows[indices] != rows[row]).sum(axis=1, dtype=np.uint16) <= self.radius
        ]


def hamming_clusters(
    signatures: DataFrame, index: HammingIndex, block_rows: int = 1024
) -> DataFrame:
    """Cluster signatures so that every pair within the radius belongs to the same cluster.

    ``signatures`` must be a materialized table of unique ``id`` and ``signature``. Returns each id that has a match,
    with its ``cluster`` and ``hub`` (the cluster's most central id).
    """
    with keeping_only_result(signatures.sparkSession) as store_result:
        shared = materialize(_shared_postings(signatures, index))
        postings = materialize(
            _drop_most_frequent_keys(shared, index.keys_in_common - 1)
        )
        centre = (F.max, struct("mass", "id"))
        buckets = with_group_aggregates(
            postings, "key", "id", centre=centre, size=(F.sum, lit(1))
        ).filter("size > 1")
        hubs = buckets.groupBy("id", "mass").agg(F.max("centre")["id"].alias("hub"))
        nodes = materialize(
            hubs.join(signatures.select("id", col("signature").alias("payload")), "id")
        )
        groups = postings.select(col("key").alias("group"), "id")
        components = matching_components(nodes, groups, index.matcher, block_rows).toDF(
            "id", "cluster"
        )
        members = components.union(components.select("cluster", "cluster")).distinct()
        members = materialize(members.join(nodes.select("id", "mass"), "id"))
        with_centres = with_group_aggregates(members, "cluster", "id", centre=centre)
        return store_result(
            with_centres.select("id", "cluster", col("centre.id").alias("hub"))
        )


def _shared_postings(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the ``key`` and ``id`` of postings whose key occurs more than once.

    A key duplicated within a batch is already known to be shared, so only its first occurrence must be co-located with
    other batches' postings. The rest are salted by their ``copy`` number to avoid skew from hot keys.
    """
    postings = signatures.mapInArrow(
        partial(_postings, index=index), "key long, id long, copy int"
    )
    salted = postings.withColumn("route", greatest("copy", lit(1)))
    counted = salted.withColumn(
        "arrivals", count("*").over(Window.partitionBy("key", "route"))
    )
    return counted.filter("copy > 0 OR arrivals > 1").select("key", "id")


def _postings(
    batches: Iterator[pa.RecordBatch], index: HammingIndex
) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, _KEY_BATCH_SIZE):
        keys = index.keys(as_matrix(block["signature"], SYMBOL, index.symbols))
        order = np.argsort(keys, axis=None)
        ids = block["id"].to_numpy()[order // keys.shape[1]]
        keys = keys.ravel()[order]
        is_first = run_start_mask(keys)
        position = np.arange(len(keys), dtype=np.int32)
        occurrence = position - np.maximum.accumulate(position * is_first) + 1
        occurrence[is_first & np.append(is_first[1:], True)] = 0
        yield pa.record_batch({"key": keys, "id": ids, "copy": occurrence})


def _drop_most_frequent_keys(postings: DataFrame, num_keys: int) -> DataFrame:
    """Drop each id's ``num_keys`` most frequent keys (prefix filtering) and add ``mass``, its centrality score.

    A pair sharing more than ``num_keys`` keys retains its rarest shared key, because the other shared keys rank ahead
    of it for both ids. Signatures that overlap only in boilerplate share few keys and are filtered out here.
    """
    counted = with_group_aggregates(postings, "key", "id", size=(F.sum, lit(1)))
    by_id = Window.partitionBy("id")
    frequency_rank = row_number().over(by_id.orderBy(desc("size"), "key"))
    ranked = counted.select(
        "key",
        "id",
        F.sum("size").over(by_id).alias("mass"),
        frequency_rank.alias("fullness"),
    )
    return ranked.filter(col("fullness") > num_keys).drop("fullness")
