"""Document fingerprinting based on locally consistent parsing.

Each text is parsed bottom-up. At every level, symbols are run-length encoded; deterministic coin tossing (Cole and
Vishkin, 1986) colours each symbol from its four left neighbours; phrases start at the local maxima of the colours; and
each phrase is hashed to form a symbol of the next level. Every decision depends on only a few nearby symbols, so equal
substrings produce equal phrases regardless of position, except near their boundaries.

A fingerprint is the hex-encoded root hash of the text followed by a one-permutation MinHash of its phrase hashes.
Equal texts have equal fingerprints, and null is treated as the empty string. Rows are processed independently, so
null ids and duplicate rows are preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sonolake.llm.arrays import (
    GOLDEN_RATIO_64,
    as_matrix,
    code_points,
    mix64,
    offsets,
    to_strings,
    text_blocks,
    select_texts,
)

_BIN_BITS = 7
_BINS = 1 << _BIN_BITS
_ROOT_CELLS = 4
_EMPTY_CELL = b"0000"
# Four rounds reduce 64-bit symbols to six colours, which limits a phrase to twelve symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, 17, dtype=np.uint64) * GOLDEN_RATIO_64
) | np.uint64(1)


class ParseLevel(NamedTuple):
    """The phrases at one parse tree level for a batch of texts.

    ``names`` holds the phrase hashes, ``owners`` the text indices, and ``starts`` the code point offsets into the
    concatenated texts.
    """

    names: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _colour_symbols(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Repeatedly relabel each symbol by the lowest bit in which it differs from its left neighbour."""
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(symbols)
        np.bitwise_xor(symbols[1:], symbols[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        bit_index = np.bitwise_count(lowest_bit - 1)
        symbols = bit_index + bit_index + ((symbols & lowest_bit) != 0)
    return symbols


def _phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase.

    No phrase starts at a text's second or last symbol, so each level at least halves the text's length.
    """
    colours = _colour_symbols(symbols, text_starts)
    is_start = np.zeros(len(symbols) + 1, bool)
    is_start[1 : len(symbols) - 1] = (colours[1:-1] > colours[:-2]) & (
        colours[1:-1] > colours[2:]
    )
    is_start[text_starts + 1] = is_start[text_starts - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def parse(texts: list[str]) -> Iterator[ParseLevel]:
    """Yield the levels of the texts' parse trees bottom-up. A text is omitted from levels above its root."""
    points, sizes = code_points(texts)
    symbols = points.astype(np.uint64) + GOLDEN_RATIO_64
    bounds = offsets(sizes)
    active = np.flatnonzero(sizes)
    text_starts = bounds[active]
    starts = np.arange(len(points))
    while len(active):
        is_run_start = np.append(True, symbols[1:] != symbols[:-1])
        is_run_start[text_starts] = True
        runs = np.flatnonzero(is_run_start)
        symbols = (
            symbols[runs]
            + np.diff(runs, append=len(symbols)).view(np.uint64)
            * _POSITION_MULTIPLIERS[-1]
        )
        text_starts = np.searchsorted(runs, text_starts)

        splits = _phrase_starts(symbols, text_starts)
        positions = np.arange(len(symbols)) - np.repeat(
            splits, np.diff(splits, append=len(symbols))
        )
        symbols = mix64(
            np.add.reduceat(
                symbols * _POSITION_MULTIPLIERS.take(positions, mode="wrap"), splits
            )
        )
        text_starts = np.searchsorted(splits, text_starts)
        starts = starts[runs[splits]]

        counts = np.diff(text_starts, append=len(symbols))
        ends = np.append(starts[1:], 0)
        ends[text_starts + counts - 1] = bounds[active + 1]
        yield ParseLevel(symbols, np.repeat(active, counts), starts, ends - starts)
        if (counts == 1).any():
            is_active = np.repeat(counts > 1, counts)
            symbols = symbols[is_active]
            starts = starts[is_active]
            active = active[counts > 1]
            text_starts = offsets(counts[counts > 1])[:-1]


def compute_fingerprints(texts: list[str], min_chars: int) -> list[str]:
    """Compute each text's fingerprint from its root hash and its phrases of at least ``min_chars`` code points."""
    sizes = np.array([len(text) for text in texts])
    sentinel = np.iinfo(np.uint64).max
    roots = np.zeros(len(texts), ">u8")
    minima = np.full(len(texts) * _BINS, sentinel)
    for level in parse(texts):
        is_root = level.lengths == sizes[level.owners]
        roots[level.owners[is_root]] = level.names[is_root]
        eligible = np.flatnonzero(is_root | (level.lengths >= min_chars))
        hashes = level.names[eligible]
        bins = (hashes >> np.uint64(64 - _BIN_BITS)).view(np.int64)
        np.minimum.at(minima, level.owners[eligible] * _BINS + bins, hashes)
    cells = (
        np.where(minima == sentinel, 0, np.maximum(minima.astype(np.uint16), 1))
        .astype(">u2")
        .reshape(-1, _BINS)
    )
    return [
        f"{root:016x}{row.tobytes().hex()}"
        for root, row in zip(roots.tolist(), cells, strict=True)
    ]


def fingerprints(*texts: Column | str, min_chars: int = 8) -> Column:
    """Return an array with the fingerprint of each text column. Duplicate texts within a batch are parsed once.

    Phrases shorter than ``min_chars`` are ignored because they are too common to distinguish texts.
    """

    @arrow_udf("array<string>")
    def fingerprint_columns(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            [column.cast(pa.large_string()).fill_null("") for column in columns]
        )
        encoded = encoded.dictionary_encode()
        blocks = (
            to_strings(block["text"])
            for block in text_blocks([pa.record_batch({"text": encoded.dictionary})])
        )
        digests = pa.array(
            [
                value
                for block in blocks
                for value in compute_fingerprints(block, min_chars)
            ],
            pa.string(),
        )
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * len(columns), digests.take(indices.ravel())
        )

    return fingerprint_columns(*texts)


def fingerprint(text: Column | str, min_chars: int = 8) -> Column:
    """Return the fingerprint of a single text column."""
    return fingerprints(text, min_chars=min_chars)[0]


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets: 1 for equal texts, null if either is null."""

    @arrow_udf("double")
    def estimate_jaccard(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        width = _ROOT_CELLS + _BINS
        empty = np.frombuffer(_EMPTY_CELL, np.uint32)
        left, right = (
            as_matrix(
                side.cast(pa.binary()).fill_null(_EMPTY_CELL * width), np.uint32, width
            )[:, _ROOT_CELLS:]
            for side in (left_array, right_array)
        )
        filled_bins = np.maximum(((left != empty) | (right != empty)).sum(axis=1), 1)
        is_null = np.asarray(pc.or_(left_array.is_null(), right_array.is_null()), bool)
        return pa.array(1 - (left != right).sum(axis=1) / filled_bins, mask=is_null)

    return estimate_jaccard(left_col, right_col)


def extract_phrases(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_chars`` code points.

    The columns are ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the phrase hash). Equal hashes indicate
    equal text, so joining on ``name`` finds passages shared between documents.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = to_strings(block["text"])
            bounds = offsets([len(text) for text in texts])
            for height, level in enumerate(parse(texts), start=1):
                hashes, text_indices, starts, lengths = (
                    column[level.lengths >= min_chars] for column in level
                )
                ids = block["doc_id"].take(text_indices)
                heights = np.full(len(hashes), height, np.int32)
                columns = [
                    ids,
                    heights,
                    starts - bounds[text_indices],
                    lengths,
                    hashes.view(np.int64),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "level", "start", "length", "name"]
                )

    return select_texts(docs).mapInArrow(
        parse_batches, "doc_id long, level int, start long, length long, name long"
    )
