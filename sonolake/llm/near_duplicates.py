"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are deduplicated first. The Hamming join clusters the rest so that any two
signatures within its radius share a cluster, and candidate pairs in each cluster are verified on the full sets. With
the default 160 symbols and radius 64, the false negative rate is 1 in 100,000 at a similarity of exactly 0.75, and
about 1 in a billion at 0.8. Documents are never matched on signatures alone. Shingles are compared by 64-bit hashes.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width produces a
single shingle. A null or blank text has no shingles and never matches. Rows with the same id are deduplicated, keeping
the text with the smallest hash. Rows with a null id are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sonolake.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    distinct,
    mix64,
    offsets,
    text_blocks,
    select_texts,
    to_utf8_bytes,
)
from sonolake.llm.groups import (
    deduplicate_by_key,
    keeping_only_result,
    deduplicate_by_doc_id,
    with_group_aggregates,
)
from sonolake.llm.hamming_join import SYMBOL, HammingIndex, hamming_clusters
from sonolake.llm.linking import matching_components
from sonolake.operators.sieve import split_by_bloom_filter
from sonolake.operators.skew import lookup_join
from sonolake.workspace import materialize

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)
_BLOCK_BYTES = 1 << 19


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ``width``-word shingles in a UTF-8 text."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
        )
    return distinct(shingles)


def minhash(shingle_sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Compute MinHash signatures: the low 16 bits of each set's minimum per permutation, or zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = (mix64(np.concatenate(shingle_sets)) >> np.uint64(32)).astype(np.uint32)
    starts = offsets(sizes[sizes > 0])[:-1]
    multipliers = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).astype(np.uint32) | np.uint32(1)
    signatures = np.zeros((len(shingle_sets), num_permutations), SYMBOL)
    if len(hashes):
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype(SYMBOL)
    return signatures


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    index: HammingIndex | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (true for the document with that id).

    Two documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``. The default
    ``index`` is derived from that threshold. ``block_rows`` controls task size and does not affect the result.
    """
    index = index or index_for_threshold(min_percent)
    with keeping_only_result(docs.sparkSession) as keep_result:
        sketches = _compute_sketches(docs, shingle_words, index)
        signatures = sketches.filter("signature IS NOT NULL").select("id", "signature")
        candidates = hamming_clusters(signatures, index, block_rows)
        nodes = materialize(_with_shingle_sets(candidates, docs, shingle_words, index))
        matcher = partial(_jaccard_matcher, index=index, min_percent=min_percent)
        components = matching_components(
            nodes, nodes.selectExpr("cluster AS group", "id"), matcher, block_rows
        )
        doc_components = lookup_join(
            sketches.drop("signature"), components, "id", "left"
        )
        doc_components = doc_components.select(
            "doc_id", "n_shingles", coalesce("component", "id").alias("component_id")
        )
        return keep_result(
            doc_components.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, **settings: int | HammingIndex) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` component, plus all rows with a null id."""
    retained_ids = (
        near_duplicate_classes(docs, **settings).filter("kept").select("doc_id")
    )
    return deduplicate_by_doc_id(docs.join(retained_ids, "doc_id", "semi")).unionByName(
        docs.filter(col("doc_id").isNull())
    )


def index_for_threshold(min_percent: int, z_score: float = 4.4) -> HammingIndex:
    """Return an index whose radius is ``z_score`` standard deviations above the mean distance at the threshold."""
    num_symbols = HammingIndex().symbols
    p_mismatch = 1 - min_percent / 100
    return HammingIndex(
        radius=int(
            num_symbols * p_mismatch
            + z_score * (num_symbols * p_mismatch * (1 - p_mismatch)) ** 0.5
        )
    )


def _compute_sketches(docs: DataFrame, width: int, index: HammingIndex) -> DataFrame:
    """Compute each document's shingle count and canonical ``id``, the smallest id with the same shingle set.

    Only canonical documents keep their ``signature``.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            shingle_sets = [
                shingle_set(text, width) for text in to_utf8_bytes(block["text"])
            ]
            sizes = [len(shingles) for shingles in shingle_sets]
            digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
            columns = [
                block["doc_id"],
                block["text_hash"],
                sizes,
                digests,
                as_binary(minhash(shingle_sets, index.symbols)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "n_shingles", "digest", "signature"]
            )

    with keeping_only_result(docs.sparkSession) as keep_result:
        texts = (
            select_texts(docs)
            .filter("doc_id IS NOT NULL")
            .withColumn("text_hash", xxhash64("text"))
        )
        sketches = materialize(
            deduplicate_by_key(
                texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA),
                ["doc_id"],
                ["text_hash"],
            )
        )
        sketches = with_group_aggregates(
            sketches, "digest", "doc_id", first=(F.min, col("doc_id"))
        )
        has_words = col("n_shingles") > 0
        canonical_id = when(has_words, col("first")).otherwise(col("doc_id"))
        signature = when(has_words & (canonical_id == col("doc_id")), col("signature"))
        return keep_result(
            sketches.select(
                "doc_id",
                "n_shingles",
                canonical_id.alias("id"),
                signature.alias("signature"),
            )
        )


def _with_shingle_sets(
    candidates: DataFrame, docs: DataFrame, width: int, index: HammingIndex
) -> DataFrame:
    """Add a ``payload`` column holding each candidate's signature followed by its full shingle set.

    A Bloom filter prunes ``docs`` before the join to avoid shuffling non-candidate texts.
    """

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            shingle_sets = [
                shingle_set(text, width) for text in to_utf8_bytes(block["text"])
            ]
            payloads = [
                sig.tobytes() + shingles.tobytes()
                for sig, shingles in zip(
                    minhash(shingle_sets, index.symbols), shingle_sets
                )
            ]
            yield block.drop_columns("text").append_column(
                "payload", pa.array(payloads, pa.binary())
            )

    filtered_docs = split_by_bloom_filter(
        docs.select("doc_id", "text"), col("doc_id"), candidates.select("id")
    ).likely
    texts = deduplicate_by_doc_id(
        filtered_docs.join(candidates, col("doc_id") == col("id"))
    ).select("id", "cluster", "hub", "text")
    return texts.mapInArrow(
        build_payloads, "id long, cluster long, hub long, payload binary"
    )


def _jaccard_matcher(
    payloads: list[bytes], index: HammingIndex, min_percent: int
) -> Callable:
    """Build a matcher that compares payloads by exact Jaccard similarity.

    Shingles unique to one payload count toward its set size but are skipped when computing intersections.
    """
    signature_bytes = index.symbols * SYMBOL().itemsize
    filter_by_radius = index.matcher(
        [payload[:signature_bytes] for payload in payloads]
    )
    shingle_sets = [
        np.frombuffer(payload, np.uint64, offset=signature_bytes)
        for payload in payloads
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_ids = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, offsets(sizes)[1:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared_ids])
    shingle_mask = np.zeros(len(doc_freqs), bool)

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlaps >= min_percent * (sizes[row] + sizes[candidates] - overlaps)
        ]

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_radius(
            row,
            filter_by_jaccard(
                row, candidates, np.minimum(shared_sizes[row], shared_sizes[candidates])
            ),
        )
        shingle_mask[shared_ids[row]] = True
        overlaps = np.array(
            [
                np.count_nonzero(shingle_mask[shared_ids[candidate]])
                for candidate in candidates
            ],
            np.int64,
        )
        shingle_mask[shared_ids[row]] = False
        return filter_by_jaccard(row, candidates, overlaps)

    return find_matches
