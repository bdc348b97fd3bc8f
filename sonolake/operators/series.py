"""Skew-tolerant window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Series`` splits each hot key into contiguous
slices and evaluates the window per slice, so a device with a third of all readings is processed by many tasks. Two
adjustments keep the result identical to that of an unsliced window:

- for bounded lookback frames, each slice includes overlap rows copied from the end of the previous slice;
- for running totals, each slice is offset by the totals of the preceding slices.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lag,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from sonolake.functions.literals import EXACT_JSON_OPTIONS, array_literal
from sonolake.operators.skew import (
    SAMPLES_PER_SLICE,
    estimate_size_bytes,
    null_safe_isin,
    is_small,
    get_slice_rows,
)

SLICE = "_slice"
IS_OVERLAP = "_borrowed"
# Slice size scales with the table to cap the number of split points at roughly this value.
MAX_SLICES = 16_384

_SORT_PREFIX = "_sort_prefix"
# Minimum ratio of a slice's length to its overlap with the next slice.
_SLICE_TO_OVERLAP_RATIO = 10


@dataclass(frozen=True)
class Series:
    """A window partitioned by ``key`` and sorted ascending by ``order``, which must end in a tie-breaker.

    ``marks`` holds the sorted slice boundaries of the hot keys, in pairs: the start of a slice's overlap, then the
    start of the slice itself. Boundaries include every ``order`` column, so readings sharing a timestamp can be split.
    """

    key: str
    order: Sequence[str]
    lookback: int = 0
    marks: Sequence[dict[str, Any]] = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str], lookback: int = 0
    ) -> Series:
        """Compute slice boundaries for frames of ``lookback`` preceding rows. ``df`` should be cheap to scan."""
        if is_small(df):
            return cls(key, order, lookback)
        rows_per_slice = get_slice_rows(df.sparkSession)
        # Rows with a unique tie-breaker take at least one byte each, so smaller inputs can skip the count.
        if estimate_size_bytes(df) > rows_per_slice * MAX_SLICES:
            rows_per_slice = max(rows_per_slice, df.count() // MAX_SLICES)
        return cls(
            key,
            order,
            lookback,
            _sample_slice_boundaries(df, key, order, lookback, rows_per_slice),
        )

    @property
    def is_hot(self) -> Column:
        """A predicate that matches rows with a hot key."""
        return null_safe_isin(
            self.key, dict.fromkeys(boundary.get(self.key) for boundary in self.marks)
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any key is split into multiple slices."""
        return bool(self.marks)

    @property
    def groups(self) -> list[str]:
        """The partition columns that identify a slice in the output of ``arrange``."""
        return [_SORT_PREFIX, self.key, SLICE]

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec for the output of ``arrange``."""
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    @property
    def frame(self) -> WindowSpec:
        """``window``, bounded to the current row and the ``lookback`` preceding rows."""
        return self.window.rowsBetween(-self.lookback, Window.currentRow)

    def arrange(self, df: DataFrame, borrow: bool = True) -> DataFrame:
        """Repartition by key and slice. If ``borrow`` is set, add overlap rows flagged with ``IS_OVERLAP``."""
        sliced_df = self._sliced(df, borrow)
        partitioned_df = (
            sliced_df.repartition(self.key, SLICE)
            if self.is_sliced
            else sliced_df.repartition(self.key)
        )
        # Spark sorts on an 8-byte prefix where possible. Device ids share a prefix, so sort on a hash first.
        return partitioned_df.withColumn(_SORT_PREFIX, xxhash64(self.key, SLICE))

    def looking_back(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns``, which are expressions over ``window`` that use at most ``lookback`` preceding rows."""
        windowed_df = self.arrange(df).withColumns(dict(columns))
        return windowed_df.filter(~col(IS_OVERLAP)).drop(
            _SORT_PREFIX, SLICE, IS_OVERLAP
        )

    def running_totals(
        self, df: DataFrame, value_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add an inclusive cumulative sum per key for each of ``value_exprs``, which must be non-null."""
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_totals = {
            name: F.sum(expr).over(cumulative_window)
            for name, expr in value_exprs.items()
        }
        totals_df = self.arrange(df, borrow=False).withColumns(slice_totals)
        if self.is_sliced:
            # There is one row per slice, so MAX_SLICES bounds the broadcast size regardless of the input.
            offsets_df = broadcast(self._totals_before_slices(df, value_exprs))
            totals_df = totals_df.join(
                offsets_df, struct(self.key, SLICE) == col("_owner"), "left"
            )
            key_totals = {
                name: col(name) + coalesce(col("_carry")[name], lit(0))
                for name in value_exprs
            }
            totals_df = totals_df.withColumns(key_totals).drop("_owner", "_carry")
        return totals_df.drop(_SORT_PREFIX, SLICE, IS_OVERLAP)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running_totals(df, {output_col: lit(1)})

    def _totals_before_slices(
        self, df: DataFrame, value_exprs: Mapping[str, Column]
    ) -> DataFrame:
        by_slice = self._sliced(df.filter(self.is_hot), borrow=False).groupBy(
            self.key, SLICE
        )
        sums_df = by_slice.agg(
            *[F.sum(expr).alias(name) for name, expr in value_exprs.items()]
        )
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in value_exprs]
        )
        return sums_df.select(
            struct(self.key, SLICE).alias("_owner"), offsets.alias("_carry")
        )

    def _sliced(self, df: DataFrame, borrow: bool) -> DataFrame:
        if not self.is_sliced:
            return df.withColumns({IS_OVERLAP: lit(False), SLICE: lit(0)})
        in_overlap = col("_passed") % 2 == 1
        overlap_flags = explode(
            when(in_overlap, lit([False, True])).otherwise(lit([False]))
        )
        expanded_df = self._with_marks_passed(df).withColumn(
            IS_OVERLAP, overlap_flags if borrow else lit(False)
        )
        base_slice = coalesce(shiftright("_passed", 1), lit(0))
        return expanded_df.withColumn(
            SLICE, base_slice + col(IS_OVERLAP).cast("int")
        ).drop("_passed")

    def _with_marks_passed(self, df: DataFrame) -> DataFrame:
        """Add ``_passed``: the number of boundaries at or before each hot-key row, or null for other rows.

        Uses a binary search with one projection per step to stay within whole-stage codegen.
        """
        sort_key = col("_place")
        search_index = col("_passed")
        is_hot = self.is_hot
        df = df.withColumn("_place", when(is_hot, struct(self.key, *self.order)))
        df = df.withColumn("_passed", when(is_hot, 0))
        sort_key_type = df.schema["_place"].dataType
        for step in reversed(range(len(self.marks).bit_length())):
            midpoints = array_literal(
                self.marks[2**step - 1 :: 2 ** (step + 1)], sort_key_type
            )
            df = df.withColumn(
                "_passed",
                search_index * 2
                + when(get(midpoints, search_index) <= sort_key, 1).otherwise(0),
            )
        return df.drop("_place")


def _sample_slice_boundaries(
    df: DataFrame, key: str, order: Sequence[str], lookback: int, rows_per_slice: int
) -> list[dict[str, Any]]:
    """Select slice boundaries at evenly spaced rows of a sample.

    Each overlap starts ``lookback`` sampled rows before a split point, so it spans at least that many input rows.
    """
    stride = max(SAMPLES_PER_SLICE, _SLICE_TO_OVERLAP_RATIO * lookback)
    sample_df = df.select(key, *order).sample(min(stride / rows_per_slice, 1.0), seed=0)
    window = Window.partitionBy(key).orderBy(*order)
    sort_key = struct(key, *order)
    candidates_df = sample_df.select(
        (row_number().over(window) - 1).alias("position"),
        array(lag(sort_key, lookback).over(window), sort_key).alias("pair"),
    )
    split_points_df = candidates_df.filter(
        (col("position") > 0) & (col("position") % stride == 0)
    )
    boundaries = sort_array(flatten(collect_list("pair")))
    return json.loads(
        split_points_df.agg(to_json(boundaries, EXACT_JSON_OPTIONS)).first()[0]
    )
