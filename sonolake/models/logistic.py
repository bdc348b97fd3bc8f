"""Class-balanced logistic regression, stored as a table of named coefficients and scored with joins."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit

from sonolake.functions.numeric import finite_or_null
from sonolake.models import newton
from sonolake.models.encoding import FEATURE_TABLE, Encoding
from sonolake.models.storage import write_model_metadata
from sonolake.models.training_set import PROBABILITY, TrainingSet
from sonolake.schemas import DOUBLE, schema
from sonolake.workspace import create_scratch_dir, scratch_scope, create_small_df, store


@dataclass(frozen=True)
class Logistic:
    """Minimises total weighted log loss plus an L2 penalty (half the sum of squared coefficients, intercept excluded).

    ``tolerance`` approximately bounds each coefficient's distance from the optimum, even for a level with one row.
    ``dense_levels`` is the number of levels solved in memory; it affects the convergence path but not the optimum.
    """

    max_iter: int = 1000
    tolerance: float = 1e-4
    dense_levels: int = 48

    def fit(self, training_set: TrainingSet) -> LogisticModel:
        """Fit to convergence, or raise ``NotConvergedError``."""
        encoding = training_set.encoding
        spark = training_set.rows.sparkSession
        path = f"{create_scratch_dir(spark, 'coefficients')}/rows"
        with scratch_scope():
            intercept, slopes, level_coefs = newton.solve(
                training_set, self.max_iter, self.tolerance, self.dense_levels
            )
            numeric_coefs = create_small_df(
                spark, enumerate(slopes, encoding.n_levels), level_coefs.schema
            )
            feature_coefs = store(
                encoding.features.join(level_coefs.union(numeric_coefs), "position"),
                path,
            )
        return LogisticModel(
            replace(encoding, features=feature_coefs), intercept, slopes
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose feature table has a ``coefficient`` column. ``slopes`` copies those of numeric features."""

    name: ClassVar[str] = "logistic_regression"

    encoding: Encoding
    intercept: float
    slopes: list[float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1. Unseen levels contribute 0; null or NaN numeric features yield null."""
        logit_terms = [
            coalesce(col("_effects")[index], lit(0.0))
            for index in range(len(self.encoding.categorical))
        ]
        logit_terms += [
            finite_or_null(col(name)) * slope
            for name, slope in zip(self.encoding.numeric, self.slopes)
        ]
        probability = 1 / (1 + exp(-sum(logit_terms, lit(self.intercept))))
        joined_df = self.encoding.look_up(df, "coefficient", "_effects")
        return joined_df.withColumn(PROBABILITY, probability).drop("_effects")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding and its named coefficients to ``path``."""
        self.encoding.features.write.parquet(f"{path}/features", "overwrite")
        fitted_params = {"intercept": self.intercept, "slopes": self.slopes}
        write_model_metadata(
            spark,
            path,
            {
                "model": self.name,
                "encoding": self.encoding.description(),
                **fitted_params,
            },
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> LogisticModel:
        """Load the model at ``path`` using its saved ``metadata``."""
        features = spark.read.schema(schema(FEATURE_TABLE, coefficient=DOUBLE)).parquet(
            f"{path}/features"
        )
        return cls(
            Encoding(features, **metadata["encoding"]),
            metadata["intercept"],
            metadata["slopes"],
        )
