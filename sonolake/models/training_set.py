"""Compactly encoded training data shared by both classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if

from sonolake.models.encoding import Encoding
from sonolake.operators.skew import repartition_if_small
from sonolake.operators.splitting import CLASSES, compute_class_weights
from sonolake.workspace import run_concurrently, materialize

PROBABILITY = "probability"


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data.

    ``rows`` has a unique ``key``, a 0/1 ``target``, categorical level ``positions`` and numeric features (``numbers``).
    """

    rows: DataFrame
    encoding: Encoding
    class_counts: dict[int, int]

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        key: str,
        categorical: Sequence[str],
        numeric: Sequence[str],
    ) -> TrainingSet:
        """Fit and apply an encoding. ``labelled_df`` should be cheap to scan and must contain both classes."""
        numeric_columns = [col(name).cast("double") for name in numeric]
        counts_df = labelled_df.agg(
            *[count_if(col("target") == label) for label in CLASSES]
        )
        counts, encoding = run_concurrently(
            labelled_df.sparkSession,
            counts_df.first,
            lambda: Encoding.fit(labelled_df, categorical, numeric),
        )
        if not all(counts):
            raise ValueError("A classifier needs training rows of both classes")
        encoded_df = encoding.look_up(
            repartition_if_small(labelled_df), "position", "positions"
        )
        training_df = encoded_df.select(
            col(key).alias("key"),
            "target",
            "positions",
            array(*numeric_columns).alias("numbers"),
        )
        return cls(materialize(training_df), encoding, dict(zip(CLASSES, counts)))

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_counts.values())

    @property
    def class_weights(self) -> dict[int, float]:
        """The weights that balance the classes."""
        return compute_class_weights(self.class_counts)
