"""Helpers for processing Arrow batches in smaller slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batches(batches: Iterable[Batch], max_rows: int) -> Iterator[Batch]:
    """Yield zero-copy slices of at most ``max_rows`` rows, for operations that use far more memory than their input."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
