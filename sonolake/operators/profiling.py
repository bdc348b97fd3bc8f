"""Data profiling for arbitrary tables. Each column's data type determines which statistics are computed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    nullif,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from sonolake.functions.clock import day_of, epoch_micros
from sonolake.functions.numeric import is_missing, nan_to_null
from sonolake.functions.records import record
from sonolake.operators.percentiles import compute_percentiles
from sonolake.operators.reshaping import unpivot_columns
from sonolake.schemas import STRING, TIMESTAMP_NTZ
from sonolake.workspace import run_concurrently

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sketches keep 2^14 hashes: exact up to that many distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def numeric_features(schema: StructType) -> list[str]:
    """Return the names of the numeric columns, excluding identifiers."""
    numeric_columns = [
        column.name for column in schema if isinstance(column.dataType, NumericType)
    ]
    return [
        name for name in numeric_columns if name != "id" and not name.endswith("_id")
    ]


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns."""
    return [column.name for column in schema if column.dataType == STRING]


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column in a single scan."""
    missing_counts = [
        record(column_name=field.name, missing_count=count_if(is_missing(field)))
        for field in df.schema
    ]
    counts_df = df.agg(
        count("*").alias("row_count"), array(*missing_counts).alias("columns")
    )
    return counts_df.select("row_count", inline("columns")).select(
        "column_name",
        "row_count",
        "missing_count",
        try_divide("missing_count", "row_count").alias("missing_share"),
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = unpivot_columns(df.select(*columns), STRING).withColumnRenamed(
        "value", "class_value"
    )
    return values_df.groupBy("column_name", "class_value").agg(
        count("class_value").alias("row_count")
    )


def compute_value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each non-null value's ``row_count`` and ``share`` of the non-null rows, per column."""
    counts_df = _value_counts(df, columns).filter(col("class_value").isNotNull())
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    # Safe to broadcast: there is only one total per profiled column.
    shares_df = counts_df.join(broadcast(totals_df), "column_name").withColumn(
        "share", col("row_count") / col("total")
    )
    return shares_df.drop("total")


def _describe_numeric(
    numeric_df: DataFrame, skip_stddev_columns: Sequence[str]
) -> DataFrame:
    def build_stats(name: str) -> Column:
        quartile_values = compute_percentiles(
            numeric_df, name, list(QUARTILES.values())
        )
        quartiles = {
            label: lit(value).cast("double")
            for label, value in zip(QUARTILES, quartile_values)
        }
        # Subtract the median to avoid precision loss on large, closely spaced values such as IDs.
        stddev = stddev_samp(col(name) - quartiles["p50"])
        return record(
            column_name=name,
            n_values=count(name),
            mean_value=avg(name),
            std_value=when(lit(name not in skip_stddev_columns), stddev),
            min_value=F.min(name),
            **quartiles,
            max_value=F.max(name),
        )

    column_stats = run_concurrently(
        numeric_df.sparkSession,
        *[partial(build_stats, name) for name in numeric_df.columns],
    )
    return numeric_df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def _describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    most_frequent_first = struct(-col("row_count"), "class_value")
    return (
        _value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("n_values"),
            count("class_value").alias("n_unique"),
            min_by("class_value", most_frequent_first).alias("top_value"),
            nullif(F.max("row_count"), lit(0)).alias("top_count"),
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute exact summary statistics per column. The input should be cheap to scan.

    Numeric columns report the mean, sample standard deviation, min, max and quartiles. Timestamp columns report the
    same in epoch seconds, without the standard deviation. String columns report the distinct count and the mode.
    """
    time_columns = [
        column.name for column in df.schema if column.dataType == TIMESTAMP_NTZ
    ]
    numeric_exprs = {
        column.name: col(column.name)
        for column in df.schema
        if isinstance(column.dataType, NumericType)
    }
    numeric_exprs |= {name: epoch_micros(col(name)) / 1e6 for name in time_columns}
    summaries = []
    if numeric_exprs:
        numeric_df = df.select(
            *[
                nan_to_null(expr.cast("double")).alias(name)
                for name, expr in numeric_exprs.items()
            ]
        )
        summaries.append(_describe_numeric(numeric_df, time_columns))
    if string_columns := text_columns(df.schema):
        summaries.append(_describe_text(df, string_columns))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )


def summarise_table(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Return one row with the table's size and schema, plus its distinct device count and date range if available."""
    has_device_id = "device_id" in df.columns
    day = (col(time_column) if time_column else lit(None)).cast("date")
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        (
            count_distinct("device_id") if has_device_id else lit(None).cast("bigint")
        ).alias("n_devices"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        lit(", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)).alias(
            "schema_text"
        ),
    )


def estimate_distinct_by_period(
    df: DataFrame, time_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Compute row counts and approximate distinct counts per day, per month and overall (``all``).

    ``columns`` maps output names to source columns. Sketches are built once per day and merged for longer periods. A
    merged theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    # Sketches ignore empty strings, so hash each value first.
    sketches = [
        theta_sketch_agg(
            when(col(source).isNotNull(), xxhash64(source)), _SKETCH_BITS
        ).alias(name)
        for name, source in columns.items()
    ]
    dated_df = df.filter(col(time_column).isNotNull())
    daily_df = dated_df.groupBy(day_of(time_column).alias("day")).agg(
        count("*").alias("rows"), *sketches
    )
    day = col("day").cast("string")
    periods_df = daily_df.withColumn(
        "period_label", explode(array(day, F.left(day, length(day) - 3)))
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in columns
    ]
    aggregates = [coalesce(F.sum("rows"), lit(0)).alias("row_count"), *estimates]
    overall_df = daily_df.agg(lit("all").alias("period_label"), *aggregates)
    return periods_df.groupBy("period_label").agg(*aggregates).union(overall_df)
