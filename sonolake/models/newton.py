"""Newton solver for L2-regularised logistic regression with high-cardinality categorical features.

The intercept, the numeric features and a bounded number of categorical levels form a small dense block. The remaining
(sparse) levels, in practice the devices, stay in a DataFrame. Each row has one device, so their block of the Hessian is
diagonal and is eliminated level by level in Spark. Only the dense block's Schur complement is solved on the driver, and
the result is an exact Newton step. If a row has several sparse levels their curvature is overestimated, which shortens
the step but does not change the optimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    expr,
    lit,
    zeroifnull,
    zip_with,
)

from sonolake.functions.literals import array_literal
from sonolake.models.decision_trees import group_batches
from sonolake.models.encoding import Encoding
from sonolake.models.training_set import TrainingSet
from sonolake.operators.skew import lookup_join
from sonolake.schemas import DOUBLE, INT, schema
from sonolake.workspace import materialize, create_small_df

_COEFFICIENTS_SCHEMA = schema(position=INT, coefficient=DOUBLE)
# Per position, ``sums`` holds the gradient, the Hessian diagonal, and the cross term with each dense coefficient.
# The dense coefficients themselves use the positions -1, -2, ...
_SUMS_SCHEMA = "position long, coefficient double, sums array<double>"
_DESIGN_ROWS = 4096


class NotConvergedError(RuntimeError):
    """Raised when the solver reaches its iteration limit without converging."""


class Solution(NamedTuple):
    """Coefficients minimising the regularised log loss. ``levels`` has a ``position`` and ``coefficient`` per level."""

    intercept: float
    slopes: list[float]
    levels: DataFrame


def solve(
    training: TrainingSet, max_iter: int, tolerance: float, max_dense_levels: int
) -> Solution:
    """Run Newton iterations until the Newton decrement falls below ``tolerance``."""
    encoding = training.encoding
    spark = training.rows.sparkSession
    dense = _dense_positions(encoding, max_dense_levels)
    level_offset = 1 + len(encoding.numeric)
    sparse_columns = [
        i
        for i, name in enumerate(encoding.categorical)
        if _has_sparse_levels(encoding.positions(name), dense)
    ]
    block = np.zeros(level_offset + len(dense))
    levels_df = None
    penalty = np.diag([0.0] + [1.0] * (len(block) - 1))
    for _ in range(max_iter):
        compute_derivatives = partial(
            _derivatives, dense=dense, block=block, weights=training.class_weights
        )
        partial_sums_df = _with_effects(
            training.rows, levels_df, sparse_columns
        ).mapInArrow(compute_derivatives, _SUMS_SCHEMA)
        sums_df = materialize(_sum_by_position(partial_sums_df, len(block)))
        schur = sums_df.mapInArrow(
            partial(_schur_complement, size=len(block)), "cell long, value double"
        )
        schur = (
            schur.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")["value"]
        )
        schur = schur.to_numpy().reshape(len(block) + 1, -1)
        gradient = schur[1:, 0] + penalty @ block
        step = np.linalg.solve(schur[1:, 1:] + penalty, gradient)
        block = block - step
        levels_df = _update_level_coefficients(sums_df, step)
        if gradient @ step - schur[0, 0] < tolerance**2:
            dense_levels_df = create_small_df(
                spark,
                zip(dense.tolist(), block[level_offset:].tolist()),
                _COEFFICIENTS_SCHEMA,
            )
            return Solution(
                float(block[0]),
                block[1:level_offset].tolist(),
                levels_df.union(dense_levels_df),
            )
    raise NotConvergedError(
        f"The logistic model did not converge in {max_iter} iterations"
    )


def _dense_positions(encoding: Encoding, limit: int) -> np.ndarray:
    """Select the most frequent levels for the dense block, taking those of the highest-cardinality column last."""
    is_highest_cardinality = col("column_name") == max(
        encoding.level_counts, key=encoding.level_counts.get
    )
    levels_df = encoding.features.filter(col("position") < encoding.n_levels)
    selected_df = levels_df.orderBy(
        is_highest_cardinality, desc("n_rows"), "position"
    ).limit(limit)
    return np.array(
        sorted(position for (position,) in selected_df.select("position").collect()),
        np.int64,
    )


def _has_sparse_levels(positions: range, dense: np.ndarray) -> bool:
    return np.count_nonzero(
        (dense >= positions.start) & (dense < positions.stop)
    ) < len(positions)


def _with_effects(
    df: DataFrame, levels_df: DataFrame | None, sparse_columns: list[int]
) -> DataFrame:
    """Add the positions (``tabled``) and coefficients (``effects``, 0 for dense levels) of ``sparse_columns``."""
    joined_df = df.select("target", "positions", "numbers")
    effects = []
    for column_index in () if levels_df is None else sparse_columns:
        position = col("positions")[column_index].alias("position")
        effect_name = f"effect_{column_index}"
        lookup_df = levels_df.withColumnRenamed("coefficient", effect_name)
        joined_df = lookup_join(
            joined_df.select("*", position),
            lookup_df,
            "position",
            "left",
            like=df.select(position),
        )
        joined_df = joined_df.drop("position")
        effects = [*effects, zeroifnull(effect_name)]
    positions = array(
        *[col("positions")[column_index] for column_index in sparse_columns]
    ).cast("array<int>")
    effects = array(*effects or [lit(0.0)] * len(sparse_columns)).cast("array<double>")
    return joined_df.select(
        "target",
        "positions",
        "numbers",
        positions.alias("tabled"),
        effects.alias("effects"),
    )


def _column_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)


def _sort_and_slice_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices small enough for a dense design matrix. Sorting first keeps each level's rows in few slices."""
    for batch in map(pa.concat_batches, group_batches(batches)):
        order = np.argsort(
            _column_matrix(batch, "tabled").max(axis=1, initial=0), kind="stable"
        )
        for start in range(0, len(order), _DESIGN_ROWS):
            yield batch.take(order[start : start + _DESIGN_ROWS])


def _derivatives(
    batches: Iterator[pa.RecordBatch],
    dense: np.ndarray,
    block: np.ndarray,
    weights: dict[int, float],
) -> Iterator[pa.RecordBatch]:
    for batch in _sort_and_slice_batches(batches):
        positions = _column_matrix(batch, "positions")
        numeric_values = _column_matrix(batch, "numbers")
        target = batch["target"].to_numpy()
        design = np.zeros((len(block), len(target)))
        design[0], design[1 : 1 + numeric_values.shape[1]] = 1, numeric_values.T
        rows, columns = np.nonzero(np.isin(positions, dense))
        design[
            len(block) - len(dense) + np.searchsorted(dense, positions[rows, columns]),
            rows,
        ] = 1

        lookup_positions = _column_matrix(batch, "tabled")
        effects = _column_matrix(batch, "effects")
        probability = 0.5 + 0.5 * np.tanh((block @ design + effects.sum(axis=1)) / 2)
        sample_weight = np.where(target == 1, weights[1], weights[0])
        gradient = sample_weight * (probability - target)
        curvature = sample_weight * probability * (1 - probability)
        weighted_design = design * curvature
        dense_sums = np.column_stack(
            [design @ gradient, np.zeros(len(block)), weighted_design @ design.T]
        )

        is_sparse = ~np.isin(lookup_positions, dense)
        rows = np.nonzero(is_sparse)[0]
        levels, first_indices, level_indices = np.unique(
            lookup_positions[is_sparse], return_index=True, return_inverse=True
        )
        terms = [gradient, curvature * is_sparse.sum(axis=1), *weighted_design]
        sparse_sums = np.column_stack(
            [np.bincount(level_indices, term[rows], len(levels)) for term in terms]
        )
        sums = np.vstack([dense_sums, sparse_sums])
        yield pa.record_batch(
            {
                "position": np.append(-1 - np.arange(len(block)), levels),
                "coefficient": np.append(block, effects[is_sparse][first_indices]),
                "sums": pa.ListArray.from_arrays(
                    np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
                ),
            }
        )


def _sum_by_position(partial_sums_df: DataFrame, size: int) -> DataFrame:
    sums = expr(
        f"array({', '.join(f'sum(sums[{index}])' for index in range(size + 2))})"
    )
    return partial_sums_df.groupBy("position").agg(
        F.max("coefficient").alias("coefficient"), sums.alias("sums")
    )


def _schur_complement(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's contribution to the dense Hessian and gradient after eliminating the sparse levels."""
    schur = np.zeros((size + 1, size + 1))
    for batch in batches:
        positions = batch["position"].to_numpy()
        sums = _column_matrix(batch, "sums")
        terms = np.delete(sums, 1, axis=1)
        is_sparse = positions >= 0
        schur[-positions[~is_sparse]] += terms[~is_sparse]
        terms[:, 0] += batch["coefficient"].to_numpy()
        schur -= terms[is_sparse].T / (sums[is_sparse, 1] + 1) @ terms[is_sparse]
    yield pa.record_batch({"cell": np.arange(schur.size), "value": schur.ravel()})


def _update_level_coefficients(sums_df: DataFrame, step: np.ndarray) -> DataFrame:
    """Update the sparse level coefficients by back-substituting the dense block's ``step``."""
    factors = array_literal([1.0, 0.0, *(-step).tolist()], DOUBLE)
    residual = aggregate(
        zip_with("sums", factors, lambda a, b: a * b),
        col("coefficient"),
        lambda acc, x: acc + x,
    )
    coefficient = col("coefficient") - residual / (col("sums")[1] + 1)
    return sums_df.filter("position >= 0").select(
        col("position").cast("int"), coefficient.alias("coefficient")
    )
