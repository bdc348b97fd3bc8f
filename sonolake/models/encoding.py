"""One-hot encoding for categorical columns of any cardinality.

``device_id`` has one level per device in the fleet, so levels are kept in a lookup table that is joined to the input.
Each row is encoded sparsely, as the indices of its non-zero entries, rather than as a dense vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode,
)

from sonolake.operators.numbering import with_row_number
from sonolake.operators.skew import lookup_join
from sonolake.schemas import BIGINT, INT, STRING, schema
from sonolake.workspace import create_small_df

FEATURE_TABLE = schema(
    position=INT, feature=STRING, column_name=STRING, level=STRING, n_rows=BIGINT
)
BROADCAST_BYTES = 32 << 20

_BYTES_PER_LEVEL = 64


def _level_key(level: Column) -> Column:
    """Build a null-safe join key that treats null as its own level."""
    return coalesce(concat(lit("="), level.cast("string")), lit(""))


@dataclass(frozen=True)
class Encoding:
    """Vector layout: each categorical column's levels in code-point order (nulls last), then unscaled numeric columns.

    ``features`` has one row per vector position, with each level's training row count. ``level_counts`` and
    ``level_bytes`` give that table's size per categorical column.
    """

    features: DataFrame
    level_counts: dict[str, int]
    level_bytes: dict[str, int]
    numeric: list[str]

    @classmethod
    def fit(
        cls, rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
    ) -> Encoding:
        """Fit the encoding on the distinct levels in ``rows``."""
        values = array(*[col(name).cast("string") for name in categorical])
        distinct_levels = (
            rows.select(posexplode(values).alias("column_no", "level"))
            .groupBy("column_no", "level")
            .count()
        )
        column_name = get(lit(list(categorical)), col("column_no"))
        levels = with_row_number(
            distinct_levels, ["column_no", asc_nulls_last("level")], "position", start=0
        ).select(
            col("position").cast("int"),
            concat(column_name, lit("_"), coalesce("level", lit("null"))).alias(
                "feature"
            ),
            column_name.alias("column_name"),
            "level",
            col("count").alias("n_rows"),
        )
        estimated_bytes = F.sum(
            octet_length(_level_key(col("level"))) + _BYTES_PER_LEVEL
        )
        level_counts = dict.fromkeys(categorical, 0)
        level_bytes = dict.fromkeys(categorical, 0)
        for name, count, n_bytes in (
            levels.groupBy("column_name").agg(F.count("*"), estimated_bytes).collect()
        ):
            level_counts[name], level_bytes[name] = count, n_bytes
        numeric_rows = [
            (position, name, name, None, None)
            for position, name in enumerate(numeric, sum(level_counts.values()))
        ]
        return cls(
            levels.union(
                create_small_df(rows.sparkSession, numeric_rows, FEATURE_TABLE)
            ),
            level_counts,
            level_bytes,
            list(numeric),
        )

    @property
    def categorical(self) -> list[str]:
        """The categorical columns, in vector order."""
        return list(self.level_counts)

    @property
    def n_levels(self) -> int:
        """The number of one-hot features, which is also the position of the first numeric column."""
        return sum(self.level_counts.values())

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return self.n_levels + len(self.numeric)

    def positions(self, column: str) -> range:
        """Return the vector positions of a categorical column's levels."""
        start = sum(
            self.level_counts[name]
            for name in self.categorical[: self.categorical.index(column)]
        )
        return range(start, start + self.level_counts[column])

    def description(self) -> dict[str, Any]:
        """Return all constructor arguments except ``features`` as JSON-serializable metadata."""
        return {
            "level_counts": self.level_counts,
            "level_bytes": self.level_bytes,
            "numeric": self.numeric,
        }

    def look_up(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add array column ``name`` with the feature table's ``value`` for each of the row's levels; null if unseen."""
        if missing := [
            column
            for column in self.categorical + self.numeric
            if column not in rows.columns
        ]:
            raise ValueError(
                f"The records lack these feature columns: {', '.join(missing)}"
            )
        joined_df = rows
        for column in self.categorical:
            join_key = _level_key(col(column)).alias("_level")
            levels = self.features.filter(col("column_name") == column)
            levels = levels.select(
                _level_key(col("level")).alias("_level"),
                col(value).alias(f"_of_{column}"),
            )
            if self.level_bytes[column] <= BROADCAST_BYTES:
                joined_df = joined_df.select("*", join_key).join(
                    broadcast(levels), "_level", "left"
                )
            else:
                joined_df = lookup_join(
                    joined_df.select("*", join_key),
                    levels,
                    "_level",
                    "left",
                    like=rows.select(join_key),
                )
            joined_df = joined_df.drop("_level")
        lookup_columns = [f"_of_{column}" for column in self.categorical]
        return joined_df.withColumn(name, array(*lookup_columns)).drop(*lookup_columns)

    def with_hot_positions(self, rows: DataFrame) -> DataFrame:
        """Add ``hot_positions``: the indices of the non-zero one-hot features, in ascending order."""
        encoded_df = self.look_up(rows, "position", "hot_positions")
        return encoded_df.withColumn("hot_positions", array_compact("hot_positions"))
