"""Stratified train/test splitting of labelled data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, get, lit, when

from sonolake.functions.numeric import seeded_hash
from sonolake.functions.rules import any_of
from sonolake.operators.percentiles import kth_smallest
from sonolake.workspace import run_concurrently

CLASSES = (0, 1)


def class_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each ``target`` class (0 and 1)."""
    return dict(
        zip(
            CLASSES,
            df.agg(*[count_if(col("target") == label) for label in CLASSES]).first(),
        )
    )


def compute_class_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: non-empty classes get equal total weight, summing to the row count."""
    nonzero_counts = {label: count for label, count in counts.items() if count}
    return {
        label: sum(counts.values()) / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def class_weight_column(weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, or null if its class is not in ``weights``."""
    return get(
        array(*[lit(weights.get(label)).cast("double") for label in CLASSES]),
        col("target"),
    )


def with_stratified_split(
    df: DataFrame, key: str, test_fraction: Fraction = Fraction(1, 5), seed: int = 42
) -> DataFrame:
    """Add an exactly stratified ``split_name`` and a ``class_weight`` that balances the training set.

    Within each class, the rows with the lowest hashes of the unique ``key`` form the test set. Finding the hash
    threshold takes a few narrow scans of ``df`` and no sort.
    """
    counts = class_counts(df)
    total = sum(counts.values())
    test_size = math.ceil(total * test_fraction)
    test_positives = math.floor(
        Fraction(test_size * counts[1], max(total, 1)) + Fraction(1, 2)
    )
    test_counts = {0: test_size - test_positives, 1: test_positives}
    split_hash = seeded_hash(seed, "test split", key)

    def build_test_predicate(label: int) -> Column:
        in_class = col("target") == label
        return in_class & (
            split_hash
            <= kth_smallest(
                df.filter(in_class), split_hash, test_counts[label], counts[label]
            )
        )

    tasks = [
        partial(build_test_predicate, label) for label in CLASSES if test_counts[label]
    ]
    is_test = any_of(run_concurrently(df.sparkSession, *tasks))
    weights = compute_class_weights(
        {label: counts[label] - test_counts[label] for label in CLASSES}
    )
    split_name = when(is_test, "test").otherwise("train")
    return df.withColumns(
        {"split_name": split_name, "class_weight": class_weight_column(weights)}
    )
