"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from sonolake.operators.skew import lookup_join
from sonolake.workspace import materialize


def connected_components(
    input_edges: DataFrame, task_links: int = 1_000_000
) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each non-root ``id`` to its ``component``, labelled by its smallest ID.

    Each iteration uses pointer jumping to redirect every edge to its target's smallest neighbour, then contracts
    partitions of about ``task_links`` edges into star graphs. The number of iterations is logarithmic in the length of
    the longest chain, and each iteration is materialized.
    """
    endpoints = [greatest("a", "b").alias("id"), least("a", "b").alias("component")]
    edges = materialize(input_edges.filter("a != b").select(*endpoints).distinct())
    while True:
        num_edges, has_converged = _check_convergence(edges)
        if has_converged:
            return edges
        parents = edges.groupBy("id").agg(F.min("component")).toDF("component", "above")
        shortcut_edges = lookup_join(edges, parents, "component", "left").select(
            "id", coalesce("above", "component")
        )
        # Contract edges map-side before the shuffle, so each task emits at most one edge per ID.
        repartitioned_edges = _contract_to_stars(shortcut_edges).repartition(
            math.ceil(num_edges / task_links), "id"
        )
        edges = materialize(_contract_to_stars(repartitioned_edges))


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether the edges form stars: one outgoing edge per source and none per target."""
    endpoints = edges.selectExpr(
        "stack(2, id, 1, 0, component, 0, 1) AS (node, outgoing, incoming)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.max("incoming").alias("incoming")
    )
    num_edges, max_degree = nodes.agg(
        F.sum("outgoing"), F.max(col("outgoing") + col("incoming"))
    ).first()
    return num_edges or 0, (max_degree or 0) <= 1


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    return edges.toDF("id", "component").mapInArrow(
        _local_stars, "id long, component long"
    )


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["id"].to_numpy(), batch["component"].to_numpy()])
        for batch in batches
    ]
    if not pairs:
        return
    ids, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    yield pa.record_batch(
        {"id": ids[is_non_root], "component": ids[roots[is_non_root]]}
    )
