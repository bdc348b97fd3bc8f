"""Test that the Hamming join has no false negatives and that near-duplicate classes match an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.llm.components import connected_components
from sonolake.llm.hamming_join import SYMBOL, HammingIndex, hamming_clusters
from sonolake.llm.near_duplicates import (
    index_for_threshold,
    minhash,
    near_duplicate_classes,
    shingle_set,
)
from sonolake.llm.queries import near_duplicates
from sonolake.llm.queries_sql import DUPLICATE_CLASSES
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, run_sql, collect_tuples


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(components[node]) for node in nodes}


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def edge_case_texts():
    base = random_text("base", 120)
    chain_words = random_text("chain", 400).split()
    boilerplate = random_text("stock", 60)
    boundary_text = random_text("x", 16)
    yield from (apply_random_edits(base, seed, seed % 7) for seed in range(90))
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(290, -1, -10)
    )
    yield from (f"{boilerplate} {random_text(seed, 5 + seed)}" for seed in range(40))
    # Jaccard similarities exactly at the threshold (9/12) and just below it.
    yield from (
        boundary_text,
        boundary_text.rsplit(" ", 3)[0].upper(),
        boundary_text.split(" ", 4)[-1],
    )
    yield from ("Two  Words", "two\twords", "two words more", "É", "é")


def test_near_duplicate_classes_match_brute_force(spark, at_scale):
    rows = [
        (i, text, "en", "web") for i, text in enumerate(edge_case_texts())
    ] + edge_case_documents()
    shingles = {
        doc_id: reference_shingles(text)
        for doc_id, text, *_ in rows
        if doc_id is not None
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    class_ids = reference_connected_components(shingles, edges)
    classes_df = near_duplicate_classes(
        with_conflicting_columns(spark, rows), block_rows=8
    )
    expected = [
        (doc_id, len(shingles[doc_id]), class_id, class_id == doc_id)
        for doc_id, class_id in sorted(class_ids.items())
    ]
    assert collect_tuples(classes_df, *classes_df.columns) == expected


def test_near_duplicates_match_reference_sql_on_sample_data(spark, training_dir):
    assert_same_rows(
        near_duplicates(spark, training_dir), run_sql(training_dir, DUPLICATE_CLASSES)
    )


def test_pairs_within_radius_share_a_cluster(spark):
    index = HammingIndex(chunks=4, chunk_symbols=4, radius=5)
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 3, (250, index.symbols)).astype(SYMBOL)
    close_pairs = np.argwhere(
        np.triu((signatures[:, None] != signatures).sum(axis=2) <= index.radius, 1)
    ).tolist()
    signatures_df = frame(
        spark,
        [(i, row.tobytes()) for i, row in enumerate(signatures)],
        "id long, signature binary",
    )
    expected = reference_connected_components(
        {node for pair in close_pairs for node in pair}, close_pairs
    )
    assert len(set(expected.values())) > 10
    assert (
        dict(collect_tuples(hamming_clusters(signatures_df, index), "id", "cluster"))
        == expected
    )


@settings(deadline=None)
@given(st.permutations(range(160)), st.integers(0, 159))
def test_signatures_within_radius_share_guaranteed_number_of_keys(positions, radius):
    index = HammingIndex(radius=radius)
    pair = np.zeros((2, 160), SYMBOL)
    pair[1, positions[:radius]] = 1
    assert len(np.intersect1d(*index.keys(pair))) >= index.keys_in_common >= 1


def test_signature_distances_at_threshold_are_binomial():
    texts = (random_text(seed, 104) for seed in range(600))
    shingles = [
        shingle_set(variant.encode(), 5)
        for text in texts
        for variant in (text, text.rsplit(" ", 25)[0])
    ]
    signatures = minhash(shingles, 160)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((40, 30**0.5), abs=0.8)
    assert distances.max() <= index_for_threshold(75).radius == HammingIndex().radius


def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (700, 700),
        (500, 100),
    ]
    components_df = connected_components(
        frame(spark, edges, "a long, b long"), task_links=100
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 300), 500], 100)
