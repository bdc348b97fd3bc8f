"""Data quality checks. Parquet does not enforce constraints, so warehouse constraints are also validated here."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    xxhash64,
)

from sonolake.functions.numeric import is_missing
from sonolake.functions.records import record
from sonolake.functions.rules import any_of, matching_rule_names, all_not_null
from sonolake.operators.skew import lookup_join


class DataQualityError(ValueError):
    """Raised when a data quality failure must stop the job."""


@dataclass(frozen=True)
class Constraints:
    """Warehouse constraints for a table. ``foreign_keys`` maps each column to the table it references."""

    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    numeric_type: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


# Constraints on the relational warehouse tables, keyed by source table name.
CONSTRAINTS = {
    "patients": Constraints(
        not_null=("patient_id", "age", "sex", "risk_category"),
        max_length={"sex": 1, "risk_category": 10},
        numeric_type={"age": "smallint"},
    ),
    "devices": Constraints(
        max_length={"device_id": 20, "device_name": 50, "device_location": 100}
    ),
    "ultrasound_exams": Constraints(
        not_null=(
            "exam_id",
            "patient_id",
            "device_id",
            "exam_type",
            "exam_timestamp",
            "outcome_label",
        ),
        max_length={"device_id": 20, "exam_type": 20, "outcome_label": 30},
        numeric_type={"image_quality_score": "decimal(4,2)"},
        foreign_keys={"patient_id": "patients", "device_id": "devices"},
    ),
    "device_telemetry": Constraints(
        not_null=("device_id", "reading_ts"),
        max_length={"device_id": 20},
        numeric_type={
            "cpu_utilization": "decimal(5,2)",
            "memory_utilization": "decimal(5,2)",
            "error_count": "smallint",
            "uptime_flag": "smallint",
        },
        foreign_keys={"device_id": "devices"},
    ),
}
# Values up to this magnitude fit every declared numeric type, so only larger ones are checked for overflow.
_MAX_SAFE_VALUE = 99


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null or NaN in any column, listing the affected columns in ``bad_columns``."""
    missing_checks = {column.name: is_missing(column) for column in df.schema}
    return df.filter(any_of(missing_checks.values())).withColumn(
        "bad_columns", matching_rule_names(missing_checks)
    )


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is null or has no match in ``parent_df``, listing the key column in ``bad_columns``."""
    orphans_df = lookup_join(df, parent_df.select(key).distinct(), key, "anti")
    return orphans_df.select(*df.columns, array(lit(key)).alias("bad_columns"))


def run_feed_checks(
    patients: DataFrame, exams: DataFrame, telemetry: DataFrame
) -> dict[str, DataFrame]:
    """Return the raw rows that fail each standard check. An empty DataFrame means the check passed."""
    return {
        "null_patients": find_incomplete_rows(patients),
        "null_exams": find_incomplete_rows(exams),
        "null_telemetry": find_incomplete_rows(telemetry),
        "orphan_exams": find_orphan_rows(exams, patients, "patient_id"),
    }


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with ``row_count``, ``n_versions`` (distinct contents) and ``first_arrival_no``."""
    content_columns = [
        name for name in df.columns if name not in ("arrival_no", "batch_date")
    ]
    versions = df.filter(all_not_null(*keys)).groupBy(*content_columns)
    versions = versions.agg(
        F.count("*").alias("copies"), F.min("arrival_no").alias("arrival_no")
    )
    key_counts_df = versions.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("n_versions"),
        F.min("arrival_no").alias("first_arrival_no"),
    )
    return key_counts_df.filter(col("row_count") > 1)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` if ``key`` contains duplicate values."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).orderBy(key).first()
    if duplicate:
        raise DataQualityError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def require_same_rows(
    expected: DataFrame, actual: DataFrame, dataset_name: str
) -> None:
    """Raise ``DataQualityError`` if the DataFrames' rows differ. Compares sums of row hashes to avoid a shuffle."""
    # xxhash64 skips nulls, so include each column's null indicator in the hash.
    row_hash = xxhash64(
        *expected.columns, *[col(name).isNull() for name in expected.columns]
    )
    hashes_df = expected.select(row_hash.alias("hash"), lit(1).alias("sign")).union(
        actual.select(row_hash, lit(-1))
    )
    if any(
        hashes_df.agg(
            F.sum("sign"), F.sum(col("hash").cast("decimal(20,0)") * col("sign"))
        ).first()
    ):
        raise DataQualityError(f"{dataset_name} does not read back as it was written")


def count_constraint_violations(
    df: DataFrame, constraints: Constraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count violations of each constraint, returning ``column_name``, ``rule`` and ``violations``."""

    def overflows(name: str, dtype: str) -> Column:
        is_large = ~col(name).between(-_MAX_SAFE_VALUE, _MAX_SAFE_VALUE)
        return (
            is_large & ~is_missing(df.schema[name]) & col(name).try_cast(dtype).isNull()
        )

    def build_result(name: str, rule: str, count: Column) -> Column:
        return record(column_name=name, rule=rule, violations=count)

    checks = [
        *[
            build_result(name, "not_null", count_if(col(name).isNull()))
            for name in constraints.not_null
        ],
        *[
            build_result(name, "max_length", count_if(length(name) > limit))
            for name, limit in constraints.max_length.items()
        ],
        *[
            build_result(name, "numeric_range", count_if(overflows(name, dtype)))
            for name, dtype in constraints.numeric_type.items()
        ],
    ]
    results = [df.agg(array(*checks).alias("lines"))]
    for key, parent in constraints.foreign_keys.items():
        unmatched_df = (
            df.filter(all_not_null(key))
            .groupBy(key)
            .count()
            .join(tables[parent].select(key).distinct(), key, "anti")
        )
        results.append(
            unmatched_df.agg(
                array(
                    build_result(key, "foreign_key", coalesce(F.sum("count"), lit(0)))
                )
            )
        )
    return reduce(DataFrame.union, results).select(inline("lines"))


def with_violations(
    df: DataFrame,
    constraints: Constraints,
    dimensions: Mapping[str, DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``violations``, listing the not-null, length and foreign key rules each row violates, in that order.

    Each table in ``dimensions`` must have one row per key. See ``lookup_join`` for ``like``.
    """
    violations = {f"{name}_null": col(name).isNull() for name in constraints.not_null}
    violations |= {
        f"{name}_length": length(name) > limit
        for name, limit in constraints.max_length.items()
    }
    joined_df = df
    for key, parent in constraints.foreign_keys.items():
        parent_keys_df = dimensions[parent].select(key, lit(True).alias(f"_has_{key}"))
        joined_df = lookup_join(
            joined_df, parent_keys_df, key, "left", like=df if like is None else like
        )
        violations[f"unknown_{key.removesuffix('_id')}"] = col(f"_has_{key}").isNull()
    return joined_df.select(
        *df.columns, matching_rule_names(violations).alias("violations")
    )
