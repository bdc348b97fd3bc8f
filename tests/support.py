"""Test helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sonolake.schemas import INPUT_SCHEMAS

DAY = date(2026, 3, 2)
NOON = datetime(2026, 3, 1, 12)


def patient_row(arrival_no, patient_id, age=50, sex="F", risk="low", delivered=DAY):
    """Build a row of the patient feed."""
    return arrival_no, delivered, patient_id, age, sex, risk


def exam_row(
    arrival_no,
    exam_id,
    patient_id=1,
    device_id="DEV-1",
    time=NOON,
    quality=0.8,
    outcome="normal",
    delivered=DAY,
):
    """Build a row of the exam feed."""
    return (
        arrival_no,
        delivered,
        exam_id,
        patient_id,
        device_id,
        "cardiac",
        time,
        quality,
        outcome,
    )


def reading_row(
    arrival_no,
    hour_offset,
    device_id="DEV-1",
    cpu=40.0,
    memory=50.0,
    errors=0,
    delivered=DAY,
):
    """Build a row of the telemetry feed, timestamped ``hour_offset`` hours after ``NOON``."""
    return (
        arrival_no,
        delivered,
        device_id,
        NOON + timedelta(hours=hour_offset),
        cpu,
        memory,
        errors,
        1,
    )


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is an input table name or a DDL string."""
    schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write lists of tuples as Parquet input tables and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]), f"{folder}/{name}.parquet"
        )
    return str(folder)


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def index_by(rows, key):
    """Index row dictionaries by a key column, which must be unique."""
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def group_by(rows, key):
    """Group row dictionaries into lists by a key column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def run_sql(data_dir, query):
    """Run a DuckDB query over the input tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in query:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        math.inf if math.isnan(value) else value
        for value in row.values()
        if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same columns and rows, ignoring row order. Either may be a DataFrame."""
    actual, expected = (
        rows if isinstance(rows, list) else records(rows) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily set Spark session configs. They are unset on exit, so previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
