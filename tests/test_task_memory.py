"""Tests that the peak memory of a Python task does not grow with its row count."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from sonolake.models import newton
from sonolake.models.decision_trees import NO_SPLIT, CodeCounter, Trees, SplitCandidates
from sonolake.operators.chunking import chunked
from tests.support import frame


def to_list_array(matrix):
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_logistic_solver_expands_rows_in_bounded_memory():
    n_rows, n_devices = 100_000, 20_000
    devices = to_list_array(np.arange(n_rows, dtype=np.int32)[:, None] % n_devices + 48)
    zeros = to_list_array(np.zeros((n_rows, 1)))
    columns = {
        "positions": devices,
        "numbers": zeros,
        "tabled": devices,
        "effects": zeros,
    }
    batch = pa.record_batch({"target": np.zeros(n_rows, np.int32), **columns})
    partials = newton._derivatives(
        iter([batch]), np.arange(48), np.zeros(50), {0: 1.0, 1: 1.0}
    )

    def sum_gradients():
        gradients, n_output_rows = np.zeros(n_devices), 0
        for partial in partials:
            device_idx = partial["position"].to_numpy() - 48
            np.add.at(
                gradients,
                device_idx[device_idx >= 0],
                newton._column_matrix(partial, "sums")[device_idx >= 0, 0],
            )
            n_output_rows += len(partial)
        return gradients, n_output_rows

    (gradients, n_output_rows), peak_mb = measure_peak_memory_mb(sum_gradients)
    assert (gradients == 2.5).all() and n_output_rows < 1.1 * n_devices
    assert peak_mb < 20


def test_forest_emits_partial_counts_in_bounded_memory():
    n_trees, codes = 500, np.arange(4000)
    leaf_fields = dict.fromkeys(
        ["left_node", "split_column", "split_low", "split_high"], NO_SPLIT
    )
    roots = Trees(
        pd.DataFrame({"tree_no": range(n_trees), "probability": 0.5, **leaf_fields})
    )
    open_nodes = {tree: [tree] for tree in range(n_trees)}
    candidates = SplitCandidates(codes, np.array([0]))
    counter = CodeCounter(
        roots, open_nodes, lambda _: candidates, np.ones(n_trees, np.uint64), len(codes)
    )
    unit_weight_hashes = np.full(len(codes), 2**63 - 1)
    batch = pa.record_batch(
        {
            "codes": to_list_array(codes[:, None]),
            "target": codes % 2,
            "hash": unit_weight_hashes,
        }
    )
    n_positives, peak_mb = measure_peak_memory_mb(
        lambda: sum(
            partial["ones"].to_numpy().sum() for partial in counter(iter([batch]))
        )
    )
    assert n_positives == n_trees * len(codes) // 2
    assert peak_mb < 30


def test_large_article_batch_is_chunked_in_bounded_memory(spark, monkeypatch):
    articles_df = frame(spark, [], "source_path string, body string")
    map_funcs = []
    original_map_in_arrow = type(articles_df).mapInArrow

    def capture_map_func(df, func, schema):
        map_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(articles_df), "mapInArrow", capture_map_func)
    chunked(articles_df)
    batch = pa.record_batch(
        {"source_path": ["a.md"] * 4000, "body": ["\n\n".join(["x" * 700] * 8)] * 4000}
    )
    n_chunks, peak_mb = measure_peak_memory_mb(
        lambda: sum(
            len(output["chunks"].flatten()) for output in map_funcs[0](iter([batch]))
        )
    )
    assert n_chunks == 4000 * 8
    assert peak_mb < 5
