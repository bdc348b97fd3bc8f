"""Tests that exact percentiles match NumPy and approximations stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sonolake.operators.flags import flag_anomalies
from sonolake.operators.percentiles import (
    kth_smallest,
    compute_percentiles,
    compute_percentiles_by_key,
)
from sonolake.operators.profiling import estimate_distinct_by_period
from sonolake.plans import device_health, quality, telemetry
from sonolake.plans.common_sql import CLEAN_READINGS
from sonolake.plans.device_health_sql import SCORED_READINGS
from sonolake.plans.quality_sql import DISTINCT_COUNTS_BY_PERIOD
from tests.support import (
    NOON,
    frame,
    group_by,
    index_by,
    records,
    run_sql,
    collect_tuples,
)

QUANTILES = [0.0, 0.05, 0.5, 0.98, 1.0]


def is_within_rank_error(sorted_values, value, quantile, rank_error):
    """Return whether ``value`` occurs in ``sorted_values`` at a relative rank within ``rank_error`` of ``quantile``."""
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - quantile * len(sorted_values)) <= rank_error * len(sorted_values) + 1
        for rank in ranks
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=50
    )
)
def test_percentiles_match_numpy(spark, values):
    df = frame(spark, [(value,) for value in [None, *values]], "value double")
    assert compute_percentiles(df, "value", QUANTILES) == pytest.approx(
        np.quantile(values, QUANTILES), abs=1e-6
    )


@pytest.mark.parametrize("fetch_limit", [5000, 200])
def test_percentiles_stay_exact_above_fetch_limit(spark, fetch_limit):
    values = np.random.default_rng(0).standard_cauchy(60_000)
    values[::3] = 0.125
    df = frame(spark, [(value,) for value in values], "value double")
    assert compute_percentiles(df, "value", QUANTILES, fetch_limit) == pytest.approx(
        np.quantile(values, QUANTILES), 1e-12
    )


def test_kth_smallest_preserves_64_bit_precision(spark):
    df = spark.range(2**62, 2**62 + 150_000)
    assert kth_smallest(df, "id", 30_001, 150_000) == 2**62 + 30_000


def test_percentiles_by_key_match_numpy(spark, at_scale):
    groups = {
        "many": [math.sin(n % 700) for n in range(1000)],
        "tied": [2.0] * 50,
        "one": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("none", None),
        ("one", None),
    ]
    actual_df = compute_percentiles_by_key(
        frame(spark, rows, "key string, value double"), "key", "value", QUANTILES
    )
    expected = {
        (key, quantile): np.quantile(values, quantile)
        for key, values in groups.items()
        for quantile in QUANTILES
    }
    expected |= {("none", quantile): None for quantile in QUANTILES}
    assert {
        (row["key"], row["fraction"]): row["percentile_value"]
        for row in records(actual_df)
    } == pytest.approx(expected)


def test_only_scores_strictly_below_threshold_are_flagged(spark):
    def collect_anomalies(scores):
        df = flag_anomalies(
            frame(spark, [(score,) for score in scores], "anomaly_score double")
        )
        return collect_tuples(
            df.filter("anomaly_flag = 1"), "anomaly_score", "threshold"
        )

    assert collect_anomalies([1.0, 2.0, 4.0, 8.0]) == [(1.0, pytest.approx(1.15))]
    assert collect_anomalies([3.0] * 40) == []


def test_approx_thresholds_are_within_rank_error(spark, training_dir):
    scores = sorted(
        row["anomaly_score"] for row in run_sql(training_dir, SCORED_READINGS)
    )
    estimates = records(device_health.approx_anomaly_threshold(spark, training_dir))
    assert [row["contamination"] for row in estimates] == [0.02, 0.05, 0.1]
    for row in estimates:
        assert row["total_readings"] == len(scores)
        assert is_within_rank_error(
            scores, row["threshold"], row["contamination"], 0.001
        )
        assert row["anomaly_count"] == bisect_left(scores, row["threshold"])


@pytest.mark.parametrize("tables", ["odd_dir", "training_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings_by_device = group_by(run_sql(data_dir, CLEAN_READINGS), "device_id")
    ranges = records(telemetry.approx_percentiles(spark, data_dir))
    assert len(ranges) == 2 * len(readings_by_device)
    for row in ranges:
        values = sorted(
            r[row["metric"]]
            for r in readings_by_device[row["device_id"]]
            if r[row["metric"]] is not None
        )
        assert row["n_values"] == len(values)
        for name, quantile in telemetry.NORMAL_RANGE_QUANTILES.items():
            assert (
                is_within_rank_error(values, row[name], quantile, 0.01)
                if values
                else row[name] is None
            )


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    estimates = records(quality.approx_distinct_counts(spark, odd_dir))
    assert index_by(estimates, "period_label") == index_by(
        run_sql(odd_dir, DISTINCT_COUNTS_BY_PERIOD), "period_label"
    )


def test_empty_feed_returns_grand_total_row_with_zero_counts(spark, empty_dir):
    assert [
        tuple(row) for row in quality.approx_distinct_counts(spark, empty_dir).collect()
    ] == [("all", 0, 0, 0)]


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    time = lit(NOON).cast("timestamp_ntz") + lit(timedelta(days=1)) * (col("id") % 3)
    visits_df = spark.range(300_000).withColumn("time", time)

    def collect_estimates(df):
        return dict(
            collect_tuples(
                estimate_distinct_by_period(df, "time", {"n": "id"}),
                "period_label",
                "n",
            )
        )

    baseline = collect_estimates(visits_df)
    assert baseline["all"] == pytest.approx(300_000, rel=0.05)
    assert baseline["2026-03-02"] == pytest.approx(100_000, rel=0.05)
    assert (
        collect_estimates(
            visits_df.union(visits_df.filter("id % 2 = 0")).repartition(5)
        )
        == baseline
    )
