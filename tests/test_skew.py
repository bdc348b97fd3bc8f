"""Tests that skew handling splits hot keys without changing results."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, when
from sonolake.operators.intervals import Interval, with_interval_totals
from sonolake.operators.numbering import with_row_number, with_sequential_id
from sonolake.operators.rolling import (
    build_device_series,
    with_rolling_features,
    prune_to_window_context,
)
from sonolake.operators.series import Series
from sonolake.operators.skew import SLICE_ROWS_SETTING, find_hot_keys, lookup_join
from sonolake.workspace import materialize
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    reading_row,
    settings,
    collect_tuples,
)

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed rows: a third share one key and time, a sixth have a null key, and the rest span many keys."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, "hot").when(
        col("id") % 6 != 1, (col("id") % 1000).cast("string")
    )
    time = when(is_hot, 0).otherwise(pmod(F.hash("id"), 500))
    return materialize(
        spark.range(ROW_COUNT).withColumns(
            {"key": key, "time": time, "value": F.hash("id", "id")}
        )
    )


@pytest.fixture(scope="module")
def fleet(spark):
    """Build telemetry for many low-volume devices and one hot device with bursts, tied timestamps and multi-hour gaps."""
    rng = Random(0)
    hours = [*(rng.random() * 4 for _ in range(3000)), *[2.0] * 40, *range(5, 3000, 3)]
    device_hours = [("hot", hour) for hour in hours] + [
        (f"DEV-{n % 400}", n // 400) for n in range(8000)
    ]
    rng.shuffle(device_hours)
    rows = [
        reading_row(n, hour, device, cpu=100 * rng.random())
        for n, (device, hour) in enumerate(device_hours)
    ]
    return materialize(frame(spark, rows, "device_telemetry"))


@pytest.fixture
def short_slices(spark):
    with settings(
        spark, {SLICE_ROWS_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def test_find_hot_keys_returns_only_frequent_keys(skewed, short_slices):
    assert find_hot_keys(skewed, "key") == pytest.approx(
        {"hot": ROW_COUNT / 3, None: ROW_COUNT / 6}, rel=0.3
    )


def test_slice_sizes_are_bounded(skewed, short_slices):
    series = Series.of(skewed, "key", ["time", "id"], lookback=5)
    sizes = [
        size
        for (size,) in collect_tuples(
            series.arrange(skewed).groupBy(*series.groups).count(), "count"
        )
    ]
    assert max(sizes) < 1000
    assert ROW_COUNT < sum(sizes) < 1.1 * ROW_COUNT


@pytest.mark.parametrize("lookback", [1, 5, 70])
def test_sliced_rolling_sums_match_unsliced_window(skewed, short_slices, lookback):
    def build_rolling_sum(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-lookback, 0))}

    series = Series.of(skewed, "key", ["time", "id"], lookback)
    assert series.is_sliced
    expected_df = skewed.withColumns(
        build_rolling_sum(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(
        series.looking_back(skewed, build_rolling_sum(series.window)), expected_df
    )


def test_sliced_running_totals_match_unsliced_window(skewed, short_slices):
    series = Series.of(skewed, "key", ["time", "id"])
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(
        series.running_totals(skewed, {"total": col("value")}), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, short_slices, how):
    lookup_df = frame(
        spark, [("hot", 1), ("2", 2), ("absent", 3), (None, 4)], "key string, label int"
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_sequential_ids_are_contiguous_without_shuffle(skewed):
    numbered_df, count = with_sequential_id(
        skewed.filter(~col("id").between(5000, 19_999)), "serial", start=11
    )
    assert count == ROW_COUNT // 2
    assert collect_tuples(numbered_df, "serial") == [
        (n,) for n in range(11, 11 + count)
    ]
    assert "Exchange" not in physical_plan(numbered_df)


def test_sequential_id_raises_when_partitioning_changes(spark, skewed):
    numbered_df, _ = with_sequential_id(skewed, "serial")
    with settings(spark, {"spark.sql.files.maxPartitionNum": "1"}), pytest.raises(
        PySparkException, match="moved"
    ):
        numbered_df.collect()


def test_row_numbers_follow_sort_order(skewed):
    assert collect_tuples(
        with_row_number(skewed, [desc("id")], "place"), "place", "id"
    ) == [
        (row_number, ROW_COUNT - row_number) for row_number in range(1, ROW_COUNT + 1)
    ]


@pytest.mark.parametrize("includes_start", [True, False])
def test_interval_totals_match_brute_force(spark, at_scale, includes_start):
    rng = Random(1)
    events = [
        (n, rng.choice("aab"), rng.randrange(40), rng.choice([None, 1, 5]))
        for n in range(400)
    ]
    intervals = [
        (n, rng.choice("aabc"), n % 45, n % 45 + rng.randrange(9)) for n in range(150)
    ]

    def sum_interval(device, start, end):
        time_range = range(start, end) if includes_start else range(start + 1, end + 1)
        return sum(
            amount or 0
            for _, event_device, time, amount in events
            if event_device == device and time in time_range
        )

    totals_df = with_interval_totals(
        frame(spark, intervals, "id int, device_id string, start int, end int"),
        "id",
        Interval(
            col("start"), col("end"), includes_start, includes_end=not includes_start
        ),
        frame(spark, events, "id int, device_id string, time int, amount int"),
        "id",
        "time",
        {"total": col("amount")},
    )
    assert collect_tuples(totals_df, "id", "total") == [
        (n, sum_interval(*interval)) for n, *interval in intervals
    ]


def test_null_value_counts_toward_rolling_window_size(spark):
    cpu_loads = [10.0, 20.0, None, 40.0, 50.0, 60.0, 70.0, 100.0]
    readings_df = frame(
        spark,
        [reading_row(n, n * n, cpu=cpu) for n, cpu in enumerate(cpu_loads)],
        "device_telemetry",
    )
    _, means, stddevs = zip(
        *collect_tuples(
            with_rolling_features(readings_df),
            "arrival_no",
            "cpu_roll_mean",
            "cpu_roll_std",
        )
    )
    assert means == (10, 15, 15, 23.333333, 30, 36, 48, 64)
    assert stddevs == (
        0,
        7.071068,
        7.071068,
        15.275252,
        18.257419,
        20.736441,
        19.235384,
        23.021729,
    )

    two_row_window_df = with_rolling_features(
        readings_df, build_device_series(readings_df, size=2)
    )
    assert [
        mean
        for _, mean in collect_tuples(two_row_window_df, "arrival_no", "cpu_roll_mean")
    ] == [10, 15, 20, 40, 45, 55, 65, 85]


def test_salted_join_avoids_column_name_collisions(spark, skewed, short_slices):
    facts_df = skewed.withColumn("_salt", col("id"))
    lookup_df = frame(
        spark, [("hot", "first"), ("2", "second")], "key string, __SALT string"
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key"), facts_df.join(lookup_df, "key")
    )


def test_pruning_drops_most_rows_and_preserves_target_windows(fleet, short_slices):
    series = build_device_series(fleet)
    is_target = col("arrival_no") % 150 == 0
    pruned_df = prune_to_window_context(fleet, series, is_target)
    assert series.is_sliced
    assert_same_rows(
        *(
            with_rolling_features(df, series).filter(is_target)
            for df in (pruned_df, fleet)
        )
    )
    for device_filter in (series.is_hot, ~series.is_hot):
        assert (
            pruned_df.filter(device_filter).count()
            < fleet.filter(device_filter).count() / 4
        )
