"""Tests for the isolation forest, with a recursive reference implementation."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from sonolake.models.device_outliers import DeviceRanking
from sonolake.operators.rolling import with_rolling_features
from sonolake.plans.telemetry_sql import ROLLING_FEATURES
from tests.support import frame, physical_plan, records, collect_tuples


def expected_path_length(n_rows):
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def reference_scores(matrix, n_trees):
    """Return scores relative to their 5th percentile, using a recursively built, independently seeded forest."""
    rng = Random(5)
    sample_size = min(256, len(matrix))
    path_lengths = np.zeros(len(matrix))

    def grow_tree(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[row_indices] += depth + expected_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        grow_tree(
            sample[sample[:, feature] <= split],
            row_indices[matrix[row_indices, feature] <= split],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, feature] > split],
            row_indices[matrix[row_indices, feature] > split],
            depth + 1,
        )

    for _ in range(n_trees):
        grow_tree(
            matrix[rng.sample(range(len(matrix)), sample_size)],
            np.arange(len(matrix)),
            0,
        )
    scores = -(2 ** (-path_lengths / n_trees / expected_path_length(sample_size)))
    return scores - np.quantile(scores, 0.05)


def test_device_with_infinite_feature_is_not_scored(spark):
    rows = [(n, float(n % 7)) for n in range(30)] + [(30, float("inf")), (31, 99.0)]
    ranking = DeviceRanking.of(
        frame(spark, rows, "device_id long, load double"), n_trees=20
    )
    (model,) = ranking.forest.calibrated(ranking.scored, [0.05])
    assert collect_tuples(ranking.unscored, "device_id") == [(30,)]
    assert collect_tuples(ranking.worst(model, 1), "outlier_rank", "device_id") == [
        (1, 31)
    ]
    assert "TakeOrderedAndProject" in physical_plan(ranking.worst(model, 1))
