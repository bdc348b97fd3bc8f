"""Inverted-file (IVF) index for approximate nearest-neighbour search, grouping vectors by nearest k-means centroid."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode

from sonolake.models.storage import read_model_metadata, write_model_metadata
from sonolake.operators.neighbours import (
    TOP_K,
    find_nearest_in_cells,
    to_embedding_matrix,
)
from sonolake.workspace import materialize, scratch_scope, store

_BATCH_ROWS = 1024


def _ranking_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each vector's squared norm, which does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T


def _nearest_cell(centroids: np.ndarray) -> Column:
    @arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        vectors = to_embedding_matrix(pa.table({"embedding": embeddings}))
        batches = np.array_split(vectors, math.ceil(len(vectors) / _BATCH_ROWS))
        return pa.array(
            np.concatenate(
                [
                    _ranking_distances(batch, centroids).argmin(axis=1)
                    for batch in batches
                ]
            ),
            pa.int32(),
        )

    return assign_cell("embedding")


def _train_centres(
    items: DataFrame, dimensions: int, max_iter: int, seed: int
) -> np.ndarray:
    """Fit ``sqrt(n)`` k-means centroids on all ``n`` distinct embeddings."""
    with scratch_scope():
        # Deduplicate first: repeated vectors could initialize identical centroids that never separate.
        distinct_df = materialize(items.select("embedding").distinct())
        n_cells = math.isqrt(distinct_df.count())
        if n_cells < 2:
            return np.zeros((1, dimensions))
        kmeans = KMeans(k=n_cells, maxIter=max_iter, initMode="random", seed=seed)
        vectors = distinct_df.select(
            array_to_vector(col("embedding")).alias("features")
        )
        return np.array(kmeans.fit(vectors).clusterCenters())


@dataclass(frozen=True, eq=False)
class CellIndex:
    """A persisted IVF index. Centroid storage grows as ``sqrt(n)``: 50 MB for ten billion 64-dimensional vectors."""

    items: DataFrame
    key: str
    centres: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def build(
        items: DataFrame,
        key: str,
        dimensions: int,
        path: str,
        max_iter: int = 4,
        seed: int = 42,
    ) -> None:
        """Run up to ``max_iter`` k-means iterations, assign every item to a cell and write the index to ``path``."""
        items = items.select(key, "embedding")
        centroids = _train_centres(items, dimensions, max_iter, seed)
        # Rebalancing co-locates a cell's items but splits skewed cells that are too large for one task.
        assigned_df = items.withColumn("cell", _nearest_cell(centroids)).hint(
            "rebalance", "cell"
        )
        stored_df = store(assigned_df.sortWithinPartitions("cell"), f"{path}/items")
        counts = dict(stored_df.groupBy("cell").count().collect())
        metadata = {
            "key": key,
            "sizes": [counts.get(cell, 0) for cell in range(len(centroids))],
            "centres": centroids.tolist(),
        }
        write_model_metadata(items.sparkSession, path, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CellIndex:
        """Load the index at ``path``, or raise ``FileNotFoundError`` if it does not exist."""
        metadata = read_model_metadata(spark, path)
        items = spark.read.parquet(f"{path}/items")
        return cls(
            items,
            metadata["key"],
            np.array(metadata["centres"]),
            np.array(metadata["sizes"]),
        )

    def search(
        self, queries: DataFrame, k: int = TOP_K, probes: int | None = None
    ) -> DataFrame:
        """Return each query's ``k`` nearest items within its ``probes`` nearest cells, with exact distances.

        ``probes`` defaults to 2.5 times the square root of the number of cells.
        """
        centroids, cell_sizes, probes = (
            self.centres,
            self.sizes,
            probes or math.ceil(2.5 * math.sqrt(len(self.centres))),
        )

        @arrow_udf("array<int>")
        def select_probe_cells(embeddings: pa.Array) -> pa.Array:
            probe_cells = []
            for vector in to_embedding_matrix(pa.table({"embedding": embeddings})):
                cells = np.square(centroids - vector).sum(axis=1).argsort(kind="stable")
                min_probes_for_k = np.searchsorted(cell_sizes[cells].cumsum(), k) + 1
                probe_cells.append(
                    cells[: max(probes, min_probes_for_k)].astype(np.int32)
                )
            return pa.array(probe_cells, pa.list_(pa.int32()))

        probes_df = queries.withColumn("cell", explode(select_probe_cells("embedding")))
        return find_nearest_in_cells(
            probes_df, self.items, [self.key], centroids.shape[1], k
        )
