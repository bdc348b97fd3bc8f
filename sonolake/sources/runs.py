"""Experiment tracking: the parameters, metrics and model path of each run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sonolake.schemas import RUN_SCHEMA
from sonolake.sources.inputs import read_input
from sonolake.workspace import create_small_df


@dataclass(frozen=True)
class Run:
    """A single model training or evaluation run."""

    name: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    model_path: str


class Experiment:
    """One execution of an experiment, tracked under ``root``.

    Runs are appended to ``<root>/training_runs.parquet``, which has the same schema as the input table of that name, so
    ``compare_runs`` can be pointed at ``root``. Each execution has its own artifact directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.started_at = datetime.now(UTC).replace(tzinfo=None)
        self.artifacts = (
            f"{root}/artifacts/{name}/{self.started_at:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )

    def record(self, runs: Iterable[Run]) -> None:
        """Append completed runs to the tracking table. Their artifacts must already be saved."""
        rows = [
            (
                uuid4().int >> 65,
                self.started_at,
                self.name,
                run.name,
                [(name, str(value)) for name, value in run.params.items()],
                [
                    (name, None if value is None else float(value))
                    for name, value in run.metrics.items()
                ],
                run.model_path,
            )
            for run in runs
        ]
        create_small_df(self.spark, rows, RUN_SCHEMA).write.parquet(
            f"{self.root}/training_runs.parquet", "append"
        )


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Read all runs recorded under ``root``."""
    return read_input(spark, root, "training_runs")
