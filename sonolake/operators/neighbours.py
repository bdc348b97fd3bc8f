"""Exact nearest-neighbour search by squared Euclidean distance.

Question-item pairs are never materialized as rows. Each task compares a block of questions with a block of items in
one matrix multiplication and emits only the top k per question.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from sonolake.functions.batches import slice_batches
from sonolake.functions.literals import array_literal
from sonolake.schemas import BIGINT, DOUBLE, INT, schema
from sonolake.workspace import materialize

TOP_K = 4
# Questions are broadcast if their embeddings contain at most this many values in total.
MAX_BROADCAST_VALUES = 8_000_000
# Otherwise a task gets a block of questions and a block of items of about this many values each.
MAX_BLOCK_VALUES = 2_000_000

_QUESTION_BATCH_SIZE = 256
_ITEM_BATCH_SIZE = 2048
# Well above the relative floating-point error of the matrix product.
_ROUNDING_TOLERANCE = 1e-10


def has_valid_embedding(dimensions: int) -> Column:
    """Return true if ``embedding`` has exactly ``dimensions`` values, all finite."""
    # array_contains returns null, not false, if there is no match and an element is null. NaN is greater than infinity.
    has_no_neg_inf_or_null = ~array_contains("embedding", lit(-math.inf).cast("float"))
    return (
        (size("embedding") == dimensions)
        & has_no_neg_inf_or_null
        & (array_max("embedding") < math.inf)
    )


def to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix with one row per embedding."""
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _top_k_in_block(
    question_ids: np.ndarray,
    question_vectors: np.ndarray,
    items: pa.Table,
    tiebreak_cols: Sequence[str],
    k: int,
) -> pa.Table:
    """Return the ``k`` nearest items in this block for each question.

    The matrix product only selects candidates. Their distances are then recomputed element-wise, so that identical
    vectors get identical distances regardless of position and ties can be broken deterministically.
    """
    sorted_indices = pc.sort_indices(
        items, [(name, "ascending") for name in tiebreak_cols]
    ).to_numpy()
    item_vectors = to_embedding_matrix(items)[sorted_indices]
    sq_norms = np.square(item_vectors).sum(axis=1)
    max_sq_norm = sq_norms.max()
    k = min(k, len(items))
    hit_indices, distances = [], []
    for start in range(0, len(question_vectors), _QUESTION_BATCH_SIZE):
        question_batch = question_vectors[start : start + _QUESTION_BATCH_SIZE]
        for question, approx_scores in zip(
            question_batch, sq_norms - 2 * question_batch @ item_vectors.T
        ):
            cutoff = np.partition(approx_scores, k - 1)[k - 1] + _ROUNDING_TOLERANCE * (
                max_sq_norm + question @ question
            )
            candidates = np.flatnonzero(approx_scores <= cutoff)
            exact_distances = np.square(item_vectors[candidates] - question).sum(axis=1)
            top_k = exact_distances.argsort(kind="stable")[:k]
            hit_indices.append(candidates[top_k])
            distances.append(exact_distances[top_k])
    hits = items.drop_columns(["embedding", "cell"]).take(
        sorted_indices[np.concatenate(hit_indices)]
    )
    return hits.append_column("question_id", [question_ids.repeat(k)]).append_column(
        "distance", [np.concatenate(distances)]
    )


def _hit_schema(items_df: DataFrame) -> StructType:
    return schema(
        items_df.drop("embedding", "cell").schema, question_id=BIGINT, distance=DOUBLE
    )


def _broadcast_search(
    questions: pa.Table, items_df: DataFrame, tiebreak_cols: Sequence[str], k: int
) -> DataFrame:
    """Broadcast the questions and search each partition locally to avoid shuffling the items."""
    questions_bc = items_df.sparkSession.sparkContext.broadcast(questions)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        question_ids = questions_bc.value["question_id"].to_numpy()
        cells = questions_bc.value["cell"].to_numpy()
        question_vectors = to_embedding_matrix(questions_bc.value)
        for batch in slice_batches(batches, _ITEM_BATCH_SIZE):
            item_cells = batch["cell"].to_numpy()
            for cell in np.intersect1d(item_cells, cells):
                item_block = pa.table(batch.filter(item_cells == cell))
                yield from _top_k_in_block(
                    question_ids[cells == cell],
                    question_vectors[cells == cell],
                    item_block,
                    tiebreak_cols,
                    k,
                ).to_batches()

    filtered_items_df = items_df.filter(
        col("cell").isin(pc.unique(questions["cell"]).to_pylist())
    )
    hits_df = filtered_items_df.mapInArrow(search_batches, _hit_schema(items_df))
    return hits_df if len(questions) else hits_df.limit(0)


def _blocks_per_cell(df: DataFrame, block_rows: int) -> Column:
    """Return the number of blocks that ``df`` needs for the current row's cell, or null if it has no rows there."""
    blocks_by_cell = {
        cell: math.ceil(count / block_rows)
        for cell, count in df.groupBy("cell").count().collect()
    }
    block_counts = [
        blocks_by_cell.get(cell) for cell in range(max(blocks_by_cell, default=0) + 1)
    ]
    return get(array_literal(block_counts, INT), col("cell"))


def _blockwise_search(
    questions_df: DataFrame,
    items_df: DataFrame,
    tiebreak_cols: Sequence[str],
    k: int,
    block_rows: int,
) -> DataFrame:
    """Hash-partition both sides into blocks of bounded size, then cogroup and search every block pair in each cell."""
    n_question_blocks = _blocks_per_cell(questions_df, block_rows)
    n_item_blocks = _blocks_per_cell(items_df, block_rows)

    def assign_block_id(n_blocks: Column, *keys: str) -> Column:
        return pmod(xxhash64(*keys), n_blocks).cast("int")

    def explode_block_ids(n_blocks: Column) -> Column:
        return explode(sequence(lit(0), n_blocks - 1))

    question_blocks_df = questions_df.select(
        "*",
        assign_block_id(n_question_blocks, "question_id").alias("_row"),
        explode_block_ids(n_item_blocks).alias("_column"),
    )
    item_blocks_df = items_df.select(
        "*",
        explode_block_ids(n_question_blocks).alias("_row"),
        assign_block_id(n_item_blocks, *tiebreak_cols).alias("_column"),
    )

    def search_block_pair(question_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if not len(question_block) or not len(item_block):
            return pa.table({})
        question_ids = question_block["question_id"].to_numpy()
        return _top_k_in_block(
            question_ids,
            to_embedding_matrix(question_block),
            item_block.drop_columns(["_row", "_column"]),
            tiebreak_cols,
            k,
        )

    group_keys = ["cell", "_row", "_column"]
    return (
        question_blocks_df.groupBy(*group_keys)
        .cogroup(item_blocks_df.groupBy(*group_keys))
        .applyInArrow(search_block_pair, _hit_schema(items_df))
    )


def find_nearest_in_cells(
    questions_df: DataFrame,
    items_df: DataFrame,
    tiebreak_cols: Sequence[str],
    dimensions: int,
    k: int = TOP_K,
    broadcast_values: int = MAX_BROADCAST_VALUES,
    block_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Like ``find_nearest``, with items in a bounded number of cells and one question row per ``cell`` to search."""
    questions_df = questions_df.select("question_id", "cell", "embedding")
    max_broadcast_rows = broadcast_values // dimensions
    collected_questions = questions_df.limit(max_broadcast_rows + 1).toArrow()
    if len(collected_questions) <= max_broadcast_rows:
        candidates_df = _broadcast_search(
            collected_questions, items_df, tiebreak_cols, k
        )
    else:
        candidates_df = _blockwise_search(
            materialize(questions_df),
            items_df,
            tiebreak_cols,
            k,
            max(block_values // dimensions, 1),
        )
    rank = row_number().over(
        Window.partitionBy("question_id").orderBy("distance", *tiebreak_cols)
    )
    hits_df = candidates_df.withColumn("hit_rank", rank).filter(col("hit_rank") <= k)
    return hits_df.select(
        "question_id",
        "hit_rank",
        *items_df.drop("embedding", "cell").columns,
        "distance",
    )


def find_nearest(
    questions_df: DataFrame,
    items_df: DataFrame,
    tiebreak_cols: Sequence[str],
    dimensions: int,
    k: int = TOP_K,
    **limits: int,
) -> DataFrame:
    """Return each question's ``k`` nearest items: ``question_id``, ``hit_rank``, other item columns and ``distance``.

    Both inputs must have a valid ``embedding``. ``tiebreak_cols`` uniquely identify an item and break distance ties.
    """
    questions_df = questions_df.withColumn("cell", lit(0))
    items_df = items_df.withColumn("cell", lit(0))
    return find_nearest_in_cells(
        questions_df, items_df, tiebreak_cols, dimensions, k, **limits
    )
