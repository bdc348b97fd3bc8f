"""Compare logged experiment runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at, when

from sonolake.functions.numeric import nan_to_null
from sonolake.operators.series import Series


def _last_logged(array_column: str, name_field: str, name: str) -> Column:
    return try_element_at(
        F.filter(array_column, lambda entry: entry[name_field] == name), lit(-1)
    )


def pivot_runs(
    runs: DataFrame, params: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot the given parameters and metrics into columns, using the last logged value of each."""
    return runs.select(
        "run_id",
        "experiment",
        *[
            _last_logged("params", "param_name", name)["param_value"].alias(name)
            for name in params
        ],
        *[
            nan_to_null(
                _last_logged("metrics", "metric_name", name)["metric_value"]
            ).alias(name)
            for name in metrics
        ],
    )


def with_f1_rank(runs: DataFrame, preferred_model: str) -> DataFrame:
    """Rank each experiment's scored runs by descending ``f1_score``. Ties go to ``preferred_model``, then the earlier run."""
    has_score = col("f1_score").isNotNull()
    is_preferred = col("model_type").eqNullSafe(preferred_model)
    keyed_df = runs.withColumns(
        {"_falling_score": -col("f1_score"), "_is_other_model": ~is_preferred}
    )
    series = Series.of(
        keyed_df, "experiment", ["_falling_score", "_is_other_model", "run_id"]
    )
    ranked_df = series.running_totals(keyed_df, {"f1_rank": has_score.cast("int")})
    return ranked_df.select(
        *runs.columns, when(has_score, col("f1_rank")).alias("f1_rank")
    )
