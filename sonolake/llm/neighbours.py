"""Approximate nearest neighbour search with balanced posting lists (based on Chen et al., 2021).

Each vector is stored in the posting list of its nearest centroid, and boundary vectors are replicated to several lists.
A query finds its nearest centroids in an in-memory graph and probes only the lists within a ratio of the distance to
the closest one. This pruning ratio is the smallest that reaches the target recall on the training sample, so queries
probe few lists on well-clustered data and many otherwise. Scores are exact Euclidean distances in double precision.

Input rows need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or if its
vector is null, is all zeros, differs from the most common dimension, or contains a null or non-finite value. Rows with
the same id are deduplicated, keeping the smallest vector. Ties go to the smaller id. An empty table returns no results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
    zeroifnull,
)

from sonolake.llm.arrays import offsets, row_blocks
from sonolake.llm.centroid_graph import (
    CentroidGraph,
    balanced_centroids,
    nearest_indices,
    squared_distances,
)
from sonolake.llm.groups import deduplicate_by_key, shuffle_partitions
from sonolake.sources import files
from sonolake.workspace import materialize, create_scratch_dir, scratch_scope

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_SAMPLE_PER_LIST = 8
_TUNING_QUERIES = 512
_TUNING_NEIGHBOURS = 10
_MIN_BEAM = 32
_ROUTING_BATCH_SIZE = 1024
_EPSILON = 1e-150


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(
        valid_df.select(col("vec_id").cast("long"), "embedding"),
        ["vec_id"],
        ["embedding"],
    )


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of stored ``postings`` and their centroid ``graph``, with a ``beam`` width and pruning ``ratio``."""

    postings: DataFrame
    graph: CentroidGraph | None
    beam: int = 0
    ratio: float = 1.0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        sample_rows: int = 131_072,
        replicas: int = 4,
        replica_ratio: float = 1.1,
        target_recall: float = 0.985,
    ) -> VectorIndex:
        """Build an index in a new directory, using sqrt(n) posting lists for n vectors.

        Centroids and the pruning ratio are fitted on at most ``sample_rows`` vectors, and the number of lists is capped
        at an eighth of the sample size. Each vector is assigned to up to ``replicas`` lists whose centroids are within
        ``replica_ratio`` times the distance to its nearest centroid.
        """
        spark = vectors.sparkSession
        path = path or create_scratch_dir(spark, "index")
        with scratch_scope():
            valid_df = materialize(_clean_vectors(vectors))
            dimension_counts = valid_df.groupBy(
                size("embedding").alias("length")
            ).count()
            dimension, num_vectors = dimension_counts.orderBy(
                desc("count"), "length"
            ).first() or (0, 0)
            valid_df, routing = valid_df.filter(size("embedding") == dimension), {
                "centroids": []
            }
            postings = valid_df.withColumns(
                {"list": lit(0).cast("long"), "is_home": lit(True)}
            )
            if num_vectors:
                sample = _sample_vectors(valid_df, num_vectors, sample_rows)
                num_lists = max(
                    min(math.isqrt(num_vectors), len(sample) // _MIN_SAMPLE_PER_LIST), 1
                )
                graph = CentroidGraph.over(balanced_centroids(sample, num_lists))
                beam, ratio = _tune_search_params(
                    graph, sample, replicas, replica_ratio, target_recall
                )
                routing = {
                    "centroids": graph.centroids.tolist(),
                    "beam": beam,
                    "ratio": ratio,
                }
                postings = _build_postings(valid_df, graph, replicas, replica_ratio)
            postings.sortWithinPartitions("list").write.parquet(f"{path}/postings")
        files.write_text(spark, f"{path}/routing.json", json.dumps(routing))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the index that ``build`` wrote to ``path``."""
        routing = json.loads(
            files.read_text(
                spark, files.require_path(spark, f"{path}/routing.json", "vector index")
            )
        )
        centroids = np.array(routing.pop("centroids"))
        graph = CentroidGraph.over(centroids) if len(centroids) else None
        return cls(spark.read.parquet(f"{path}/postings"), graph, **routing)

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        exact: bool = False,
        cell_rows: int = 2048,
    ) -> DataFrame:
        """Find the ``count`` nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. A query always probes enough posting lists to fill its
        result, or all of them if ``exact`` is set. To limit skew, each list and its queries are split into chunks of
        about ``cell_rows`` rows, so a large or frequently probed list is spread across many tasks.
        """
        spark = queries.sparkSession
        if self.graph is None:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        postings = self.postings.filter("is_home") if exact else self.postings
        count_exprs = [F.count("*").alias("rows"), count_if("is_home").alias("own")]
        list_sizes = materialize(postings.groupBy("list").agg(*count_exprs))
        queries = _clean_vectors(queries).filter(
            size("embedding") == self.graph.centroids.shape[1]
        )
        probes = materialize(
            self._with_lists(queries, list_sizes, count, exact)
        ).withColumn("list", explode("lists"))
        layout = probes.groupBy("list").count().join(list_sizes, "list")
        split_counts = {
            "shards": ceil(col("rows") / cell_rows),
            "blocks": ceil(col("count") / cell_rows),
        }
        # Safe to broadcast: there is one row per posting list, and the sample size bounds the number of lists.
        layout = broadcast(
            materialize(layout.withColumns(split_counts).select("list", *split_counts))
        )

        def group_by_cell(
            df: DataFrame, salt_col: str, explode_col: str
        ) -> GroupedData:
            salted = df.join(layout, "list").withColumn(
                salt_col, pmod(xxhash64("vec_id"), col(salt_col))
            )
            replicated = salted.withColumn(
                explode_col, explode(sequence(lit(0), col(explode_col) - 1))
            )
            cell_keys = ["list", "shards", "blocks"]
            num_partitions = shuffle_partitions(spark)
            return (
                replicated.select(*cell_keys, "vec_id", "embedding")
                .repartition(num_partitions, *cell_keys)
                .groupBy(cell_keys)
            )

        def search_cell(cell_queries: pa.Table, cell_postings: pa.Table) -> pa.Table:
            return _nearest_in_cell(cell_queries, cell_postings, count)

        cogrouped = group_by_cell(probes, "blocks", "shards").cogroup(
            group_by_cell(postings, "shards", "blocks")
        )
        hits = cogrouped.applyInArrow(
            search_cell, "query_id long, vec_id long, score double"
        )
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            hits.select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= count)
            .distinct()
        )

    def recall(self, queries: DataFrame, count: int = 10) -> float:
        """Return the fraction of true nearest neighbours that ``search`` finds, or 1 if there are none."""
        hits = self.search(queries, count).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        ground_truth = self.search(queries, count, exact=True).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _with_lists(
        self, queries: DataFrame, list_sizes: DataFrame, count: int, exact: bool
    ) -> DataFrame:
        primary_counts = np.zeros(len(self.graph.centroids), np.int64)
        for list_id, num_rows in list_sizes.select("list", "own").collect():
            primary_counts[list_id] = num_rows
        beam = max(
            self.beam,
            np.searchsorted(np.cumsum(np.sort(primary_counts)), count + 1) + 1,
        )
        ratio = self.ratio
        graph_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.graph.centroids, self.graph.links)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in row_blocks(batches, _ROUTING_BATCH_SIZE):
                list_ids, distances = CentroidGraph(*graph_broadcast.value).search(
                    _embedding_matrix(block), beam
                )
                is_required = (
                    np.cumsum(primary_counts[list_ids], axis=1)
                    - primary_counts[list_ids]
                    <= count
                )
                should_probe = is_required | (
                    distances <= ratio * np.maximum(distances[:, :1], _EPSILON)
                )
                probe_lists = pa.ListArray.from_arrays(
                    offsets(should_probe.sum(axis=1)), list_ids[should_probe]
                )
                yield block.append_column("lists", probe_lists)

        full_scan_queries = queries.withColumn(
            "lists", sequence(lit(0), lit(len(primary_counts) - 1)).cast("array<long>")
        )
        return (
            full_scan_queries
            if exact
            else queries.mapInArrow(route_queries, full_scan_queries.schema)
        )


def _sample_vectors(vectors: DataFrame, num_vectors: int, limit: int) -> np.ndarray:
    sample_key = shiftrightunsigned(xxhash64("vec_id"), 11) / 2.0**53
    return _embedding_matrix(
        vectors.filter(sample_key * num_vectors < 1.1 * limit + 64)
        .orderBy(sample_key, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _tune_search_params(
    graph: CentroidGraph,
    sample: np.ndarray,
    replicas: int,
    replica_ratio: float,
    target_recall: float,
) -> tuple[int, float]:
    """Estimate the beam width and pruning ratio needed to reach ``target_recall`` on the sample."""
    queries = sample[:_TUNING_QUERIES]
    neighbours = nearest_indices(queries, sample, _TUNING_NEIGHBOURS + 1)
    query_idx, neighbour_idx = np.nonzero(
        neighbours != np.arange(len(queries))[:, None]
    )
    if not len(query_idx):
        return _MIN_BEAM, 1.0
    distances = np.sqrt(squared_distances(queries, graph.centroids))
    pair_idx, list_ids, _ = graph.closure(
        sample[neighbours[query_idx, neighbour_idx]], replicas, replica_ratio
    )
    min_distances = np.full(len(query_idx), np.inf)
    min_ranks = np.full(len(query_idx), len(graph.centroids))
    np.minimum.at(min_distances, pair_idx, distances[query_idx[pair_idx], list_ids])
    np.minimum.at(
        min_ranks,
        pair_idx,
        distances.argsort(axis=1).argsort(axis=1)[query_idx[pair_idx], list_ids],
    )
    pruning_ratio = np.quantile(
        min_distances / np.maximum(distances.min(axis=1), _EPSILON)[query_idx],
        target_recall,
        method="higher",
    )
    return max(
        int(np.quantile(min_ranks, (3 + target_recall) / 4, method="higher")) + 1,
        _MIN_BEAM,
    ), max(float(pruning_ratio), 1.0)


def _build_postings(
    vectors: DataFrame, graph: CentroidGraph, replicas: int, replica_ratio: float
) -> DataFrame:
    graph_broadcast = vectors.sparkSession.sparkContext.broadcast(
        (graph.centroids, graph.links)
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, _ROUTING_BATCH_SIZE):
            row_idx, list_ids, replica_idx = CentroidGraph(
                *graph_broadcast.value
            ).closure(_embedding_matrix(block), replicas, replica_ratio)
            postings = block.take(row_idx).append_column("list", pa.array(list_ids))
            yield postings.append_column("is_home", pa.array(replica_idx == 0))

    return vectors.mapInArrow(
        assign_to_lists, f"{vectors.schema.toDDL()}, list long, is_home boolean"
    )


def _nearest_in_cell(queries: pa.Table, postings: pa.Table, count: int) -> pa.Table:
    """Select candidates with one matrix product, allowing for rounding error, then rerank them by exact distance."""
    hits = []
    if queries.num_rows and postings.num_rows:
        ids = postings["vec_id"].to_numpy()
        vectors = _embedding_matrix(postings)
        query_vectors = _embedding_matrix(queries)
        approx_sq_distances = squared_distances(query_vectors, vectors)
        kth = min(count, len(ids) - 1)
        tolerances = 1e-12 * (
            (query_vectors**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
        )
        candidate_masks = (
            approx_sq_distances
            <= (np.partition(approx_sq_distances, kth, axis=1)[:, kth] + tolerances)[
                :, None
            ]
        )
        for query_id, query_vector, is_candidate in zip(
            queries["vec_id"].to_pylist(), query_vectors, candidate_masks, strict=True
        ):
            row_idx = np.flatnonzero(is_candidate & (ids != query_id))
            scores = np.sqrt(((vectors[row_idx] - query_vector) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[row_idx], scores))[:count]
            hits += [
                (query_id, *hit)
                for hit in zip(
                    ids[row_idx[top_k]].tolist(), scores[top_k].tolist(), strict=True
                )
            ]
    result_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(hits, result_type))
