"""Detect outlier devices by comparing lifetime statistics across the fleet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from sonolake.functions.numeric import finite_or_null
from sonolake.functions.rules import all_of
from sonolake.models.isolation_forest import (
    RAW_SCORE,
    IsolationForest,
    IsolationForestModel,
)
from sonolake.operators.numbering import with_row_number
from sonolake.operators.profiling import numeric_features
from sonolake.workspace import materialize

_RANKING_ORDER = [RAW_SCORE, "device_id"]


def with_outlier_verdict(
    devices: DataFrame, calibrated: IsolationForestModel
) -> DataFrame:
    """Replace the raw score with an anomaly score and flag at the model's contamination; null for unscored devices."""
    score = col(RAW_SCORE) - lit(calibrated.threshold)
    anomaly_columns = {
        "contamination": lit(calibrated.contamination),
        "is_scored": score.isNotNull(),
        "anomaly_score": score,
        "is_anomaly": score < 0,
    }
    return devices.withColumns(anomaly_columns).drop(RAW_SCORE)


@dataclass(frozen=True)
class DeviceRanking:
    """Devices with raw scores, devices skipped for missing or non-finite statistics, and the fitted forest."""

    scored: DataFrame
    unscored: DataFrame
    forest: IsolationForestModel

    @classmethod
    def of(cls, device_stats: DataFrame, n_trees: int = 100) -> DeviceRanking:
        """Score one row per ``device_id`` using all numeric columns except ids. Missing values are not imputed."""
        devices = materialize(device_stats)
        estimator = IsolationForest(tuple(numeric_features(devices.schema)), n_trees)
        is_complete = all_of(
            [
                finite_or_null(col(name).cast("double")).isNotNull()
                for name in estimator.features
            ]
        )
        forest = estimator.fit(devices.filter(is_complete), "device_id")
        return cls(
            materialize(forest.with_raw_score(devices.filter(is_complete))),
            devices.filter(~is_complete),
            forest,
        )

    def ranked(self) -> DataFrame:
        """Return all devices with an ``outlier_rank``, which is null for unscored devices."""
        ranked_df = with_row_number(self.scored, _RANKING_ORDER, "outlier_rank")
        return ranked_df.unionByName(self.unscored, allowMissingColumns=True)

    def worst(self, calibrated: IsolationForestModel, top_n: int) -> DataFrame:
        """Return the ``top_n`` lowest-scoring devices and their statistics, lowest first, without a full sort."""
        rank = row_number().over(Window.orderBy(*_RANKING_ORDER)).cast("bigint")
        top_outliers = (
            self.scored.orderBy(*_RANKING_ORDER)
            .limit(top_n)
            .withColumn("outlier_rank", rank)
        )
        return with_outlier_verdict(top_outliers, calibrated).drop(
            "contamination", "is_scored"
        )
