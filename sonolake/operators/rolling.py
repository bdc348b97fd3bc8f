"""Rolling window computations over each device's readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    rint,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from sonolake.functions.clock import HOUR_MICROS, epoch_micros, micros_between
from sonolake.functions.numeric import round_half_up
from sonolake.operators.intervals import Interval, with_interval_totals
from sonolake.operators.series import IS_OVERLAP, SLICE, Series
from sonolake.operators.skew import find_hot_keys, null_safe_isin, get_slice_rows
from sonolake.workspace import materialize

WINDOW_READINGS = 6
READING_ORDER = ("reading_ts", "arrival_no")
FEATURE_DECIMALS = 6
UTILIZATION_FEATURES = (
    "cpu_roll_mean",
    "cpu_roll_std",
    "mem_roll_mean",
    "mem_roll_std",
    "cpu_deviation",
    "mem_deviation",
)
ROLLING_FEATURES = (*UTILIZATION_FEATURES, "error_roll_sum")
# Weight of one error in the deviation score, in percentage points of utilization.
ERROR_WEIGHT = 10

_UTILIZATION_COLUMNS = {"cpu": "cpu_utilization", "mem": "memory_utilization"}
# Time windows are partitioned into periods of this many window spans, unless a period exceeds this many slices of rows.
_SPANS_PER_PERIOD = 16
_SLICES_PER_PERIOD = 16
_MINUTE_MICROS = HOUR_MICROS // 60
_DAY_MICROS = HOUR_MICROS * 24


def build_device_series(
    readings: DataFrame,
    size: int = WINDOW_READINGS,
    order: Sequence[str] = READING_ORDER,
) -> Series:
    """Build a per-device series for windows of ``size`` readings, ordered by timestamp and then arrival by default."""
    return Series.of(readings, "device_id", order, lookback=size - 1)


def lag_arrival_no(series: Series) -> dict[str, Column]:
    """Return the ``previous_arrival_no`` expression, which identifies consecutive readings even after filtering."""
    return {"previous_arrival_no": lag("arrival_no").over(series.window)}


def prune_to_window_context(
    readings: DataFrame, series: Series, is_target: Column
) -> DataFrame:
    """Prune cleaned readings while preserving the full window of every row matching ``is_target``.

    Only the days (minutes for hot devices) that overlap a target window are kept for each device, regardless of the
    gaps between them. The number of target readings must be bounded, because up to one row per position in their
    windows is broadcast.
    """
    timestamp = col("reading_ts")
    is_ntz = dict(readings.dtypes)["reading_ts"] == "timestamp_ntz"
    micros = (
        epoch_micros(timestamp) if is_ntz else unix_micros(timestamp.cast("timestamp"))
    )
    period = call_function(
        "div", micros, when(series.is_hot, _MINUTE_MICROS).otherwise(_DAY_MICROS)
    )
    bucketed_df = readings.withColumn("_period", period)
    join_keys = ["device_id", "_period"]
    periods_df = bucketed_df.groupBy(join_keys).agg(
        count("*").alias("size"), bool_or(is_target).alias("is_wanted")
    )
    latest_first = Window.partitionBy("device_id").orderBy(desc("_period"))
    periods_df = periods_df.withColumn(
        "later", F.sum("size").over(latest_first) - col("size")
    )
    lookback_limit = F.max(
        when(col("is_wanted"), col("later") + col("size") + series.lookback)
    ).over(latest_first)
    required_periods_df = (
        periods_df.withColumn("reach", lookback_limit)
        .filter("later < reach")
        .select(join_keys)
    )
    return bucketed_df.join(broadcast(required_periods_df), join_keys, "semi").select(
        readings.columns
    )


def _with_baselines(
    readings: DataFrame, series: Series, extra_exprs: Mapping[str, Column]
) -> DataFrame:
    window_exprs = {
        "error_roll_sum": F.sum("error_count").over(series.frame),
        **extra_exprs,
    }
    deviations = {}
    for metric, column in _UTILIZATION_COLUMNS.items():
        window_exprs[f"{metric}_roll_mean"] = avg(column).over(series.frame)
        window_exprs[f"{metric}_roll_std"] = stddev_samp(column).over(series.frame)
        deviations[f"{metric}_deviation"] = col(column) - col(f"{metric}_roll_mean")
    return series.looking_back(readings, window_exprs).withColumns(deviations)


def with_rolling_features(
    readings: DataFrame,
    series: Series | None = None,
    extra_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``ROLLING_FEATURES`` over each reading and the five preceding it, regardless of time gaps.

    Nulls count towards the window size but are ignored by the aggregates. Pass a series from ``build_device_series`` to
    change the window size or order, or to reuse its slices. ``extra_exprs`` adds named expressions over its window.
    """
    extra_exprs = extra_exprs or {}
    features_df = _with_baselines(
        readings, series or build_device_series(readings), extra_exprs
    )
    features_df = features_df.fillna(
        0.0, [f"{metric}_roll_std" for metric in _UTILIZATION_COLUMNS]
    )
    rounded_features = [
        round_half_up(col(name), FEATURE_DECIMALS).alias(name)
        for name in UTILIZATION_FEATURES
    ]
    return features_df.select(
        *readings.columns, *rounded_features, "error_roll_sum", *extra_exprs
    )


def with_deviation_score(readings: DataFrame, size: int = WINDOW_READINGS) -> DataFrame:
    """Add ``previous_arrival_no`` and a heuristic ``anomaly_score`` that requires no model.

    The score decreases as the deviation from the rolling baseline and the error count increase.
    """
    series = build_device_series(readings, size)
    features_df = _with_baselines(readings, series, lag_arrival_no(series))
    terms = [
        F.abs("cpu_deviation"),
        F.abs("mem_deviation"),
        col("error_roll_sum") * ERROR_WEIGHT,
    ]
    distance = sum(coalesce(term, lit(0.0)) for term in terms)
    score = round_half_up(-distance, FEATURE_DECIMALS).alias("anomaly_score")
    return features_df.select(*readings.columns, "previous_arrival_no", score)


def _additive_components() -> dict[str, Column]:
    """Return the expressions to sum over a time window.

    A window sum is the difference of two running sums, which loses precision as they grow. To avoid this, each
    utilization value is split into a quantized part that sums exactly and a remainder with negligible rounding error.
    """
    components = {
        "window_readings": lit(1),
        "errors": col("error_count"),
        "errors_n": col("error_count").isNotNull().cast("int"),
    }
    for metric, column in _UTILIZATION_COLUMNS.items():
        quantized = rint(col(column) * 1024) / 1024
        components[f"{metric}_coarse"] = quantized
        components[f"{metric}_rest"] = col(column) - quantized
        components[f"{metric}_n"] = col(column).isNotNull().cast("int")
    return components


def _period(micros: Column, span_micros: int) -> Column:
    return call_function("div", micros, lit(span_micros * _SPANS_PER_PERIOD))


def _find_hot_devices(readings: DataFrame, span_micros: int) -> set[str]:
    """Return the devices with too many readings in one period for a single task."""
    periods_df = readings.withColumn(
        "period",
        struct("device_id", _period(col("micros"), span_micros).alias("number")),
    )
    max_rows = _SLICES_PER_PERIOD * get_slice_rows(readings.sparkSession)
    return {
        period["device_id"]
        for period, size in find_hot_keys(periods_df, "period").items()
        if size > max_rows
    }


def _trailing_sums(
    readings: DataFrame, span_micros: int, components: Mapping[str, Column]
) -> DataFrame:
    """Sum ``components`` over the trailing window of ``span_micros`` that ends at each reading.

    Windows are partitioned by device and period. Readings in the last span of a period are replicated into the next.
    """
    own_period = _period(col("micros"), span_micros)
    last_period = _period(col("micros") + span_micros, span_micros)
    replicated_df = readings.withColumn(
        "period", explode(sequence(own_period, last_period))
    )
    replicated_df = replicated_df.withColumn(
        "sort_prefix", xxhash64("device_id", "period")
    )
    window = Window.partitionBy("sort_prefix", "device_id", "period").orderBy("micros")
    running_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -span_micros)
    window_sums = {
        name: F.sum(component).over(running_frame)
        - coalesce(F.sum(component).over(expired_frame), lit(0))
        for name, component in components.items()
    }
    sums_df = replicated_df.withColumns(window_sums).filter(col("period") == own_period)
    return sums_df.select("arrival_no", "device_id", "reading_ts", *components)


def _sliced_trailing_sums(
    readings: DataFrame, span_micros: int, components: Mapping[str, Column]
) -> DataFrame:
    """Compute the same sums as ``_trailing_sums`` for arbitrarily dense readings, at three times the cost."""
    window = Interval(
        col("micros") - span_micros,
        col("micros"),
        includes_start=False,
        includes_end=True,
    )
    window_ends_df = readings.select("arrival_no", "device_id", "reading_ts", "micros")
    return with_interval_totals(
        window_ends_df,
        "arrival_no",
        window,
        readings,
        "arrival_no",
        "micros",
        components,
    ).drop("micros")


def compute_time_window_features(readings: DataFrame, span_hours: int = 6) -> DataFrame:
    """Compute the device's reading count, mean utilization and error sum over the ``span_hours`` up to each reading.

    The cost per reading is independent of the number of readings in the window.
    """
    span_micros = span_hours * HOUR_MICROS
    components = _additive_components()
    metrics_df = readings.select(
        "arrival_no",
        "device_id",
        "reading_ts",
        "error_count",
        *_UTILIZATION_COLUMNS.values(),
    )
    metrics_df = metrics_df.withColumn("micros", epoch_micros(col("reading_ts")))
    hot_devices = _find_hot_devices(metrics_df, span_micros)
    sums_df = _trailing_sums(
        metrics_df.filter(~null_safe_isin("device_id", hot_devices)),
        span_micros,
        components,
    )
    if hot_devices:
        hot_df = materialize(
            metrics_df.filter(null_safe_isin("device_id", hot_devices))
        )
        sums_df = sums_df.unionByName(
            _sliced_trailing_sums(hot_df, span_micros, components)
        )
    means = [
        try_divide(
            col(f"{metric}_coarse") + col(f"{metric}_rest"), f"{metric}_n"
        ).alias(f"{metric}_roll_mean")
        for metric in _UTILIZATION_COLUMNS
    ]
    error_sum = when(col("errors_n") > 0, col("errors")).alias("error_roll_sum")
    return sums_df.select(
        "arrival_no", "device_id", "reading_ts", "window_readings", *means, error_sum
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a device's consecutive readings."""
    series = build_device_series(readings, size=2)
    lagged_df = series.looking_back(
        readings, {"gap_start": lag("reading_ts").over(series.window)}
    )
    gap_micros = micros_between(col("gap_start"), col("reading_ts"))
    missing_hours = call_function("div", gap_micros - 1, lit(HOUR_MICROS))
    gaps_df = lagged_df.select(
        "device_id",
        "gap_start",
        col("reading_ts").alias("gap_end"),
        missing_hours.alias("missing_hours"),
    )
    return gaps_df.filter(col("missing_hours") > 0)


def _count_increases_per_slice(
    readings: DataFrame, series: Series, size: int
) -> DataFrame:
    window = series.window
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    error_sum = col("error_sum")
    position = col("place")
    reset_position = when(~col("rises"), position)
    streaks_df = (
        series.arrange(readings)
        .withColumn(
            "error_sum",
            F.sum("error_count").over(window.rowsBetween(1 - size, Window.currentRow)),
        )
        .withColumn("rises", (error_sum > lag(error_sum).over(window)).eqNullSafe(True))
        .filter(~col(IS_OVERLAP))
        .withColumn("place", row_number().over(window).cast("bigint"))
        .withColumn(
            "streak",
            position - coalesce(F.max(reset_position).over(running_frame), lit(0)),
        )
    )
    return streaks_df.groupBy(*series.groups).agg(
        count("*").alias("readings"),
        count_if("rises").alias("rise_count"),
        F.max("streak").alias("streak"),
        F.max(error_sum).alias("peak"),
        coalesce(F.min(reset_position) - 1, count("*")).alias("leading_rises"),
        F.max(reset_position).alias("last_stall"),
    )


def _with_streaks_across_slices(slices_df: DataFrame) -> DataFrame:
    """Merge streaks across slices by extending each slice's leading increases back to the previous streak reset."""
    preceding_frame = (
        Window.partitionBy("device_id")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = slices_df.withColumn(
        "offset", coalesce(F.sum("readings").over(preceding_frame), lit(0))
    )
    last_reset = coalesce(
        F.max(col("offset") + col("last_stall")).over(preceding_frame), lit(0)
    )
    return offsets_df.withColumn(
        "streak", greatest("streak", col("offset") + col("leading_rises") - last_reset)
    )


def compute_error_trends(
    readings: DataFrame, min_priority_streak: int = 3, size: int = WINDOW_READINGS
) -> DataFrame:
    """Count the increases in each device's rolling error sum and find the longest streak of consecutive increases."""
    # Comparing a window with the previous one requires one extra reading of lookback.
    series = build_device_series(readings, size + 1)
    slices_df = _count_increases_per_slice(readings, series, size)
    if series.is_sliced:
        slices_df = _with_streaks_across_slices(slices_df)
    return slices_df.groupBy("device_id").agg(
        F.sum("readings").alias("total_readings"),
        F.sum("rise_count").alias("rise_count"),
        F.max("streak").alias("longest_rise"),
        F.max("peak").alias("peak_error_roll_sum"),
        (F.max("streak") >= min_priority_streak).alias("is_priority"),
    )
