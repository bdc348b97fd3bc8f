"""Anomaly detection with a separate isolation forest for each device."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sonolake.functions.numeric import seeded_uniform
from sonolake.models.isolation_forest import RAW_SCORE, IsolationForest, with_verdict
from sonolake.models.isolation_trees import NODE_SCHEMA, Scorer, grow
from sonolake.operators.percentiles import compute_percentiles_by_key
from sonolake.operators.rolling import (
    READING_ORDER,
    WINDOW_READINGS,
    build_device_series,
    with_rolling_features,
)
from sonolake.operators.series import Series
from sonolake.operators.skew import lookup_join
from sonolake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, schema
from sonolake.workspace import materialize

_IDENTITY_SCHEMA = schema(arrival_no=BIGINT, device_id=STRING, reading_ts=TIMESTAMP_NTZ)
_SCORED_SCHEMA = schema(_IDENTITY_SCHEMA, **{RAW_SCORE: DOUBLE})


def _feature_matrix(readings: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.array(
        [readings[name].fill_null(0).to_numpy() for name in features], np.float64
    ).T


def _grow(
    sample: np.ndarray, n_trees: int, sample_size: int, seed: int
) -> pd.DataFrame:
    return grow(sample, range(n_trees), sample_size, np.random.default_rng(seed))


@dataclass(frozen=True)
class DeviceForests:
    """Scores each reading against only the other readings from the same device.

    Devices with up to ``task_rows`` readings are fitted, scored and calibrated in a single task. Larger devices are
    scored in shards of that size and calibrated with a distributed exact percentile. Both paths train on the same
    sample, determined by the seed and the device's row count, so ``task_rows`` does not affect the results.
    """

    forest: IsolationForest
    contamination: float
    min_rows: int
    task_rows: int = 50_000

    def fit_transform(self, readings: DataFrame) -> DataFrame:
        """Return ``anomaly_score`` and ``anomaly_flag`` per clean reading; null for devices below ``min_rows``."""
        device_sizes = readings.groupBy("device_id").agg(count("*").alias("size"))
        large_devices = materialize(device_sizes.where(col("size") > self.task_rows))
        if large_devices.isEmpty():
            scored_df = self._score_whole(readings)
        else:
            small_device_readings = lookup_join(
                readings, large_devices, "device_id", "anti", deal_by=["arrival_no"]
            )
            large_device_readings = lookup_join(
                readings, large_devices, "device_id", "semi", deal_by=["arrival_no"]
            )
            scored_df = self._score_whole(small_device_readings).unionByName(
                self._score_in_shards(large_device_readings, large_devices)
            )
        return with_verdict(scored_df, col("threshold")).drop("threshold")

    def _features(self, readings: DataFrame, series: Series) -> DataFrame:
        return with_rolling_features(readings, series).select(
            *_IDENTITY_SCHEMA.names, *self.forest.features
        )

    @property
    def _pool_rows(self) -> int:
        return self.forest.n_trees * self.forest.sample_size

    def _draw(self) -> Column:
        """Return a seeded uniform value. A reading is sampled if this is below its device's sampling fraction."""
        return seeded_uniform(self.forest.seed, "tree pool", "arrival_no")

    def _score_whole(self, readings: DataFrame) -> DataFrame:
        features = self.forest.features
        contamination = self.contamination
        min_rows = self.min_rows
        forest_params = self.forest.n_trees, self.forest.sample_size, self.forest.seed
        sample_rows = self._pool_rows

        def score_device(table: pa.Table) -> pa.Table:
            table = table.sort_by("arrival_no")
            scores = thresholds = pa.nulls(len(table), pa.float64())
            if len(table) >= min_rows:
                matrix = _feature_matrix(table, features)
                sample = matrix[table["draw"].to_numpy() < sample_rows / len(table)]
                scores = Scorer(_grow(sample, *forest_params), len(features)).score(
                    matrix
                )
                thresholds = np.full(len(table), np.quantile(scores, contamination))
            id_columns = table.select(_IDENTITY_SCHEMA.names)
            return id_columns.append_column(RAW_SCORE, [scores]).append_column(
                "threshold", [thresholds]
            )

        # No device is large enough to need slicing, so the groupBy reuses the window's shuffle.
        unsliced_series = Series(
            "device_id", READING_ORDER, lookback=WINDOW_READINGS - 1
        )
        device_groups = (
            self._features(readings, unsliced_series)
            .withColumn("draw", self._draw())
            .groupBy("device_id")
        )
        return device_groups.applyInArrow(
            score_device, schema(_SCORED_SCHEMA, threshold=DOUBLE)
        )

    def _forest_per_shard(self, features_df: DataFrame) -> DataFrame:
        """Fit one forest per device and replicate its nodes for every ``shard`` of that device's readings."""
        features = list(self.forest.features)
        n_trees = self.forest.n_trees
        sample_size = self.forest.sample_size
        seed = self.forest.seed

        def fit_device_forest(group_key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
            matrix = (
                sample.sort_values("arrival_no")[features]
                .fillna(0)
                .to_numpy(np.float64)
            )
            return _grow(matrix, n_trees, sample_size, seed).assign(
                device_id=group_key[0], shards=group_key[1]
            )

        sampled_df = features_df.where(self._draw() < self._pool_rows / col("size"))
        forests = sampled_df.groupBy("device_id", "shards").applyInPandas(
            fit_device_forest, f"{NODE_SCHEMA}, device_id string, shards bigint"
        )
        return forests.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))

    def _score_in_shards(
        self, readings: DataFrame, device_sizes: DataFrame
    ) -> DataFrame:
        features = self.forest.features

        def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            scores = Scorer(nodes.to_pandas(), len(features)).score(
                _feature_matrix(shard, features)
            )
            return shard.select(_IDENTITY_SCHEMA.names).append_column(
                RAW_SCORE, [scores]
            )

        features_df = materialize(
            self._features(readings, build_device_series(readings))
        )
        features_df = lookup_join(
            features_df, device_sizes, "device_id", deal_by=["arrival_no"]
        )
        features_df = features_df.withColumn(
            "shards", ceil(col("size") / self.task_rows)
        )
        shards = features_df.withColumn(
            "shard", pmod(xxhash64("arrival_no"), "shards")
        ).groupBy("device_id", "shard")
        forests = self._forest_per_shard(features_df).groupBy("device_id", "shard")
        scored_df = materialize(
            shards.cogroup(forests).applyInArrow(score_shard, _SCORED_SCHEMA)
        )

        thresholds = compute_percentiles_by_key(
            scored_df, "device_id", RAW_SCORE, [self.contamination]
        )
        thresholds = materialize(
            thresholds.select("device_id", col("percentile_value").alias("threshold"))
        )
        return lookup_join(scored_df, thresholds, "device_id", deal_by=["arrival_no"])
