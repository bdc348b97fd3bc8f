"""Test that source mixing meets its word-count targets using only built-in Spark functions."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from sonolake.llm.mixing import (
    cycled_weights,
    mix_sources,
    named_weights,
    permute_index,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    group_by,
    physical_plan,
    records,
    collect_tuples,
)

# Each word encodes its document id and position, so it can be traced through the mix.
ROWS = [
    (
        n,
        "\n".join(f"{n}:{position}" for position in range(n * 37 % 900)),
        "en",
        "aaabcZ"[n % 6],
    )
    for n in range(240)
] + edge_case_documents()
SETTINGS = {"share": 1.5, "block_words": 64, "shard_blocks": 128}


def split_words(text):
    return (text or "").encode().split()


def reference_targets(sizes, weights, budget_ratio):
    targets, remaining = {}, budget_ratio * sum(sizes.values())
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        allocations = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cycled_weights(3, 1, 2), **SETTINGS)


@pytest.fixture(scope="module")
def taken(mix):
    return records(mix.taken_words())


def test_sources_meet_capped_targets_and_no_document_exceeds_two_epochs(taken):
    expected_counts = {(doc_id, len(split_words(text))): 1 for doc_id, text, *_ in ROWS}
    assert Counter((row["doc_id"], row["size"]) for row in taken) == expected_counts
    rows_by_source = group_by(taken, "source")
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    for source, rows in rows_by_source.items():
        assert [(row["source_size"], row["target"]) for row in rows] == [
            (sizes[source], pytest.approx(targets[source]))
        ] * len(rows)
        assert sum(row["taken"] for row in rows) == pytest.approx(
            targets[source], abs=0.5
        )
        epochs = int(targets[source] // sizes[source])
        assert all(
            epochs * row["size"] <= row["taken"] <= min(epochs + 1, 2) * row["size"]
            for row in rows
        )


def test_blocks_fill_shards_and_contain_sampled_words(docs, mix, taken):
    blocks = records(mix.blocks(docs))
    assert sorted(128 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block["words"]) != 64 for block in blocks) <= 3 * len(
        group_by(taken, "source")
    )
    words_per_doc = Counter(
        word.partition(":")[0] for block in blocks for word in block["words"]
    )
    assert all(
        words_per_doc[str(row["doc_id"])] == row["taken"]
        for row in taken
        if row["doc_id"] in range(240)
    )

    fraction = sum(block["source"] == "a" for block in blocks) / len(blocks)
    full_shards = [
        shard for shard in group_by(blocks, "shard").values() if len(shard) == 128
    ]
    counts = [sum(block["source"] == "a" for block in shard) for shard in full_shards]
    assert len(set(counts)) > 3
    assert counts == pytest.approx(
        [128 * fraction] * len(full_shards),
        abs=4 * (128 * fraction * (1 - fraction)) ** 0.5,
    )


def test_sampled_documents_preserve_columns_and_use_no_python_udfs(docs, mix, taken):
    mixed_df = mix.taken_documents(docs)
    words_per_doc = Counter()
    for row in records(mixed_df):
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        words_per_doc[row["doc_id"]] += len(split_words(row["text"]))
    assert words_per_doc == {
        row["doc_id"]: row["taken"] for row in taken if row["taken"]
    }
    assert mixed_df.columns == docs.columns
    assert not re.findall(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan(mixed_df)
    )
    assert re.search(
        r"SortMergeJoin \[source_no#\w+, block#", physical_plan(mix.segments)
    )


def test_mix_is_independent_of_partitioning(docs, taken, at_scale):
    assert_same_rows(
        mix_sources(
            docs.repartition(5), cycled_weights(3, 1, 2), **SETTINGS
        ).taken_words(),
        taken,
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(with_conflicting_columns(spark, []), named_weights({"a": 1}))
        .taken_words()
        .isEmpty()
    )


def test_permute_index_yields_keyed_permutations_of_any_length(spark):
    indices_df = spark.range(1, 40).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("index")
    )
    perm_a, perm_b = (
        permute_index(col("index"), col("id"), lit(key)).alias(key)
        for key in ("one", "other")
    )
    permuted = collect_tuples(
        indices_df.select("id", "index", perm_a, perm_b), "id", "index", "one", "other"
    )
    assert sorted((length, position) for length, _, position, _ in permuted) == [
        row[:2] for row in permuted
    ]
    assert sum(len(set(row[1:])) == 3 for row in permuted) > 0.75 * len(permuted)
