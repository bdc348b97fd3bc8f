"""The Bloom filter split has no false negatives, few false positives, and does not shuffle the input."""

import pytest
from pyspark.sql.functions import col

from sonolake.operators.sieve import split_by_bloom_filter
from tests.support import frame, physical_plan, collect_tuples

IDS = [None, -(2**63), *range(20_000), 2**63 - 1]
SELECTED_IDS = [None, -(2**63), *range(0, 20_000, 20), 0, 2**63 - 1]


@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(1000, 1200), (40, 11_000), (1, len(IDS))]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, max_words, most_passed
):
    df = frame(
        spark, [(key, "a", "b") for key in IDS], "id long, _word string, _bits string"
    )
    split = split_by_bloom_filter(
        df,
        col("id"),
        frame(spark, [(key,) for key in SELECTED_IDS], "id long"),
        max_words,
    )
    candidate_ids = {key for (key,) in collect_tuples(split.likely, "id")}
    assert set(SELECTED_IDS) <= candidate_ids and len(candidate_ids) <= most_passed
    assert collect_tuples(
        split.likely.union(split.others), *df.columns
    ) == collect_tuples(df, *df.columns)


def test_matches_int_and_long_keys_without_shuffling_input(spark, at_scale):
    df = frame(
        spark, [(doc_id, "text") for doc_id in range(100)], "doc_id int, text string"
    )
    candidates_df = split_by_bloom_filter(df, col("doc_id"), spark.range(7, 8)).likely
    assert "SortMergeJoin" not in physical_plan(
        candidates_df
    ) and "BroadcastHashJoin" in physical_plan(candidates_df)
    assert collect_tuples(candidates_df, "doc_id") == [(7,)]


def test_empty_key_set_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10), col("id"), spark.range(0)
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)
