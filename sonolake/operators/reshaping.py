"""Union and unpivot helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from sonolake.schemas import STRING, schema
from sonolake.workspace import create_small_df


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's key as ``label_column``. Missing columns become null."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def unpivot_columns(df: DataFrame, data_type: DataType) -> DataFrame:
    """Unpivot into ``column_name`` and ``value``, adding one null row per column so that empty columns still appear."""
    typed_df = df.select(*[col(name).cast(data_type) for name in df.columns])
    null_rows = [(name, None) for name in df.columns]
    placeholders_df = create_small_df(
        df.sparkSession, null_rows, schema(column_name=STRING, value=data_type)
    )
    return typed_df.unpivot([], df.columns, "column_name", "value").union(
        placeholders_df
    )
