"""Texts as Arrow and NumPy arrays, for the work that operators do inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sonolake.operators.skew import estimate_size_bytes

# The multipliers of the SplitMix64 generator and its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

SPACE = np.uint32(ord(" "))

_CACHE_BLOCK_SIZE = 1 << 17
_BLOCK_ROWS = 256
_MIN_BYTES_PER_CORE = 3 << 20


def select_texts(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``others``. A table too small to be split by its scan is dealt to all cores."""
    rows = docs.select(col("doc_id").cast("long"), col("text").cast("string"), *others)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(docs) < cores * _MIN_BYTES_PER_CORE
        else rows
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CACHE_BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of up to 256 rows and ``max_bytes`` of ``text``. A longer text is a block of its own."""
    for batch in batches:
        bounds = offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(bounds, bounds[start] + max_bytes, side="right")
                - 1
                - start
            )
            rows = int(np.clip(fitting, 1, _BLOCK_ROWS))
            yield batch.slice(start, rows)
            start += rows


def row_blocks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of up to so many rows."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer column ``key`` into one batch per value."""
    pending, current = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys)).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if pending and keys[start] != current:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Each text as a string: empty for a null, and with the replacement character for bytes that are not UTF-8."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and how many belong to each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.fromiter(map(len, texts), np.int64, len(texts))


def normalized_code_points(
    texts: list[str], margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """``code_points`` in lower case, with spaces for ASCII punctuation and ``margin`` spaces around each text.

    One more margin follows the last text, so that n-grams see the same around every text of a block.
    """
    padding = " " * margin
    points, sizes = code_points(
        [*(f"{padding}{text.lower()}{padding}" for text in texts), padding]
    )
    is_word = (points >= 0x80) | (points - ord("a") < 26) | (points - ord("0") < 10)
    return np.where(is_word, points, SPACE), sizes[:-1]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. On hashes this is several times as fast as ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, the 32-bit hash of the n-gram that starts at each place where one fits.

    The high bits are the well-mixed ones.
    """
    hashes = np.full(len(points), _MIX_1 >> np.uint64(32), np.uint32)
    for extra in range(longest):
        tail = points[extra:]
        head = hashes[: len(tail)]
        hashes = ((head ^ (head >> np.uint32(15))) + tail) * np.uint32(
            GOLDEN_RATIO_64 >> np.uint64(32)
        )
        yield hashes


def as_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    """Binary values of ``width`` numbers each, as the rows of a matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), width)


def as_binary(rows: Iterable[np.ndarray]) -> pa.Array:
    """Each array as one binary value."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
