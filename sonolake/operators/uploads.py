"""Parsing of CSV files uploaded manually by sites, given as rows of ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    split,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sonolake.functions.csv_text import matches_type_format, split_fields, parse_field
from sonolake.functions.rules import all_of
from sonolake.operators.skew import lookup_join, repartition_if_small
from sonolake.schemas import BIGINT, DOUBLE

HEADER_LINE = 1
# Ordered from narrowest to widest.
INFERRED_TYPES = ["bigint", "double", "string"]


def is_record() -> Column:
    """Return a predicate that excludes header and empty lines."""
    return (col("line_no") != HEADER_LINE) & (col("line_text") != "")


def filter_lines_for_table(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the lines from files named ``<table>.csv``."""
    return lines_df.filter(substring_index("file_path", "/", -1) == f"{table}.csv")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields by position into the typed columns of ``schema``, and flag malformed lines with ``is_bad``.

    A line is malformed if it has invalid quoting, the wrong number of fields, or a field that cannot be parsed as its
    type. All parsed values of a malformed line are null.
    """
    fields = {column.name: get("_fields", index) for index, column in enumerate(schema)}
    split_df = repartition_if_small(lines_df).withColumn(
        "_fields", split_fields(col("line_text"))
    )
    typed_df = split_df.withColumns(
        {
            column.name: parse_field(fields[column.name], column.dataType)
            for column in schema
        }
    )
    type_checks = [
        (field == "") | col(name).isNotNull() for name, field in fields.items()
    ]
    is_well_formed = all_of(
        [col("_fields").isNotNull(), size("_fields") == len(schema), *type_checks]
    )
    values = [when(~col("is_bad"), col(name)).alias(name) for name in schema.names]
    return typed_df.withColumn("is_bad", ~is_well_formed).select(
        *lines_df.columns, "is_bad", *values
    )


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Report total, malformed and loadable record counts per file. Requires an ``is_record`` column."""
    is_bad = col("is_record") & col("is_bad")
    report_df = parsed_df.groupBy("file_path").agg(
        count_if("is_record").alias("records"),
        count_if(is_bad).alias("bad_records"),
        F.min(when(is_bad, col("line_no"))).alias("first_bad_line"),
    )
    return report_df.withColumn(
        "rows_loaded", when(col("bad_records") == 0, col("records")).otherwise(0)
    )


def get_records_from_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the records from files with no malformed records. Requires an ``is_record`` column."""
    records_df = parsed_df.filter("is_record")
    invalid_files_df = records_df.filter("is_bad").select("file_path").distinct()
    return lookup_join(
        records_df.filter(~col("is_bad")),
        invalid_files_df,
        "file_path",
        "anti",
        deal_by=["line_no"],
    )


def delivery_folder() -> Column:
    """Return the file's parent directory name (its delivery date), or an empty string if it has none."""
    return coalesce(try_element_at(split("file_path", "/"), lit(-2)), lit(""))


def with_delivery_metadata(records_df: DataFrame) -> DataFrame:
    """Add ``batch_date`` from the directory name, and a negative ``arrival_no`` that cannot collide with feed rows."""
    arrival_no = bitwise_not(shiftrightunsigned(xxhash64("file_path", "line_no"), 1))
    return records_df.withColumns(
        {"arrival_no": arrival_no, "batch_date": delivery_folder().try_cast("date")}
    )


def load_status() -> Column:
    """Return each record's load status.

    ``is_valid`` is null unless the record was staged, and ``was_stored`` is null unless deduplication retained it.
    """
    return (
        when(col("is_bad"), "bad_record")
        .when(col("is_valid").isNull(), "file_refused")
        .when(~col("is_valid"), "invalid")
        .when(col("was_stored").isNull(), "superseded")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )


def _narrowest_type_no(field: Column) -> Column:
    return (
        when(~matches_type_format(field, DOUBLE), INFERRED_TYPES.index("string"))
        .when(parse_field(field, BIGINT).isNull(), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("bigint"))
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and value counts for each column of each file.

    Lines are aggregated by field count first, and only the group matching the header's field count is kept. This
    avoids shuffling all lines of a file to one partition.
    """
    split_df = repartition_if_small(
        lines_df.filter(is_record() | (col("line_no") == HEADER_LINE))
    ).select(
        "file_path",
        is_record().alias("is_record"),
        split_fields(col("line_text")).alias("fields"),
    )
    cells_df = split_df.select(
        "file_path",
        "is_record",
        size("fields").alias("width"),
        posexplode_outer("fields"),
    )
    field = col("col")
    has_value = col("is_record") & (col("col") != "")
    group_keys = ["file_path", "width", "column_no"]
    # Grouping by name keeps the large aggregation's buffers numeric, which avoids a sort-based aggregate.
    named_df = cells_df.withColumns(
        {"column_no": col("pos") + 1, "name": when(~col("is_record"), field)}
    )
    partial_stats_df = named_df.groupBy(*group_keys, "name").agg(
        F.max(when(has_value, _narrowest_type_no(field))).alias("type_no"),
        count_if(has_value).alias("n_values"),
        count_if(col("is_record") & (field == "")).alias("n_missing"),
    )
    column_stats_df = partial_stats_df.groupBy(*group_keys).agg(
        F.max("name").alias("column_name"),
        get(lit(INFERRED_TYPES), F.max("type_no")).alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_missing").alias("n_missing"),
    )
    return column_stats_df.filter(col("column_name").isNotNull()).drop("width")
