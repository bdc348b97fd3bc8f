"""Split Markdown documents into overlapping chunks."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from sonolake.functions.batches import slice_batches
from sonolake.operators.skew import repartition_if_small

CHUNK_SIZE = 800
CHUNK_OVERLAP = 100
# Split boundaries in priority order: before a section, subsection, paragraph, line or word.
SEPARATORS = ("\n## ", "\n### ", "\n\n", "\n", " ")

_DOCUMENT_BATCH_SIZE = 128


def split_text(
    text: str, size: int, overlap: int, separators: Sequence[str]
) -> list[str]:
    """Recursively split a text into an ordered list of chunks.

    The text is split on the highest-priority separator it contains and the segments are merged up to ``size``. Each
    chunk repeats up to ``overlap`` characters of whole segments from the previous one. An oversized segment is split
    on the next separator, or kept whole if none remains.
    """
    remaining_separators = list(
        dropwhile(lambda separator: separator not in text, separators)
    )
    if not remaining_separators:
        return list(filter(None, [text if len(text) >= size else text.strip()]))
    boundaries = sorted(
        {
            0,
            len(text),
            *(
                match.start()
                for match in re.finditer(re.escape(remaining_separators[0]), text)
            ),
        }
    )
    chunks, chunk_start = [], 0
    for start, end in pairwise(boundaries):
        if end - start >= size:
            chunks += [
                text[chunk_start:start].strip(),
                *split_text(text[start:end], size, overlap, remaining_separators[1:]),
            ]
            chunk_start = end
        elif end - chunk_start > size:
            chunks.append(text[chunk_start:start].strip())
            chunk_start = boundaries[
                bisect_left(boundaries, max(start - overlap, end - size))
            ]
    return list(filter(None, [*chunks, text[chunk_start:].strip()]))


def chunked(
    documents_df: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """Split each document's full ``body`` into rows of ``source_path``, zero-based ``chunk_no`` and ``chunk_text``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _DOCUMENT_BATCH_SIZE):
            chunks = [
                split_text(body.as_py() or "", size, overlap, separators)
                for body in batch["body"]
            ]
            yield batch.drop_columns("body").append_column(
                "chunks", pa.array(chunks, pa.list_(pa.string()))
            )

    bodies_df = repartition_if_small(documents_df.select("source_path", "body"))
    chunks_df = bodies_df.mapInArrow(
        chunk_batches, "source_path string, chunks array<string>"
    )
    return chunks_df.select(
        "source_path", posexplode("chunks").alias("chunk_no", "chunk_text")
    )
