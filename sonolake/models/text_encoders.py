"""Encoders that convert text to embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    pandas_udf,
    size,
    transform,
    when,
    xxhash64,
)

from sonolake.functions.batches import slice_batches
from sonolake.functions.words import extract_keywords
from sonolake.schemas import VECTOR

_ENCODE_BATCH_SIZE = 1024


class TextEncoder(Protocol):
    """Maps a text to an embedding of ``dimensions`` floats that depends only on that text.

    Embeddings are comparable only if their encoders have the same ``name``.
    """

    name: str
    dimensions: int

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of the non-null text in ``column``."""


@dataclass(frozen=True)
class HashingEncoder:
    """Feature-hashes a text's keywords into a unit vector. Needs no model, and matching is lexical, not semantic.

    A word's hash determines a dimension and a sign (Weinberger et al., 2009). With the sign, which MLlib's
    ``HashingTF`` lacks, hash collisions cancel out on average instead of inflating the similarity of long texts.
    """

    dimensions: int = 512
    name: str = "hashed-words"

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of the non-null text in ``column``."""
        dimensions = self.dimensions

        def build_vectors(term_hashes: pa.Array) -> pa.Array:
            hashes = term_hashes.flatten().to_numpy()
            row_indices = term_hashes.value_parent_indices().to_numpy()
            vectors = np.zeros((len(term_hashes), dimensions), np.float32)
            np.add.at(
                vectors,
                (row_indices, hashes % dimensions),
                np.where(hashes < 0, -1, 1).astype(np.float32),
            )
            # Fall back to unsigned values when all of a text's terms cancel out.
            is_zero_vector = ~vectors.any(axis=1)[row_indices]
            vectors[
                row_indices[is_zero_vector], hashes[is_zero_vector] % dimensions
            ] = 1
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(len(term_hashes) + 1) * dimensions, vectors.ravel()
            )

        @arrow_udf(VECTOR)
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(build_vectors, slice_batches(batches, _ENCODE_BATCH_SIZE))

        # Hash the whole text if it has no keywords: a zero vector would be every question's nearest neighbour.
        terms = when(size("_words") > 0, col("_words")).otherwise(array(column))
        embedding = embed(transform(terms, lambda term: xxhash64(term)))
        return (
            df.withColumn("_words", extract_keywords(col(column)))
            .withColumn("embedding", embedding)
            .drop("_words")
        )


@dataclass(frozen=True)
class ModelEncoder:
    """Wraps a user-supplied model. ``load`` runs once per task and returns a function from texts to embeddings."""

    name: str
    dimensions: int
    load: Callable[[], Callable[[Sequence[str]], np.ndarray]]

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of the non-null text in ``column``."""
        load, dimensions = self.load, self.dimensions

        @pandas_udf(VECTOR)
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load()
            for texts in batches:
                yield pd.Series(
                    list(
                        np.asarray(model(texts.tolist()), np.float32).reshape(
                            len(texts), dimensions
                        )
                    )
                )

        return df.withColumn("embedding", embed(column))
