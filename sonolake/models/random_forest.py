"""A class-balanced random forest over one-hot features.

MLlib's random forest stores each row as a dense array of features. With one indicator per device, that takes rows
times devices cells, which grows quadratically with the size of the service. Here each row is six integers, and all
trees grow one level per pass over the data, following Panda et al., "PLANET" (2009): tasks compute class counts for
every candidate split, and the task that receives a node's counts selects its best split. Only the selected splits
are collected to the driver, one row per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any, ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, coalesce, lit, when

from sonolake.functions.literals import count_below
from sonolake.functions.numeric import finite_or_null, seeded_hash
from sonolake.functions.rules import all_of
from sonolake.models.decision_trees import (
    COUNT_SCHEMA,
    NO_SPLIT,
    SAMPLE_SCHEMA,
    CodeCounter,
    Trees,
    SplitCandidates,
    code_matrix,
    count_samples,
    group_batches,
)
from sonolake.models.encoding import FEATURE_TABLE, Encoding
from sonolake.models.storage import write_model_metadata
from sonolake.models.training_set import PROBABILITY, TrainingSet
from sonolake.operators.numbering import with_row_number
from sonolake.schemas import DOUBLE
from sonolake.workspace import run_concurrently, materialize, scratch_scope

_UNSEEN = -1
_CLASS_COUNTS = ["zeros", "ones"]
_SPLIT_COLUMNS = ["feature", "split_column", "split_low", "split_high", "left_node"]
_BEST_SCHEMA = f"{COUNT_SCHEMA}, feature long, gain double"


@dataclass(frozen=True)
class CodeBook:
    """Assigns an integer code to every categorical level and numeric bin that a split can test.

    Categorical levels come first and use their positions in the encoding. Each numeric column follows, with one code
    per bin defined by its ``split_points``.
    """

    level_counts: Sequence[int]
    split_points: Sequence[Sequence[float]]

    @property
    def n_levels(self) -> int:
        """The number of categorical levels, which is also the first numeric feature index and the first bin code."""
        return sum(self.level_counts)

    @cached_property
    def column_ends(self) -> np.ndarray:
        """The exclusive upper bound of each column's code range."""
        return np.cumsum(
            [*self.level_counts, *[len(points) + 1 for points in self.split_points]]
        )

    @cached_property
    def bins(self) -> list[np.ndarray]:
        """The bin codes of each numeric column."""
        ends = self.column_ends[len(self.level_counts) :]
        return [
            np.arange(end - len(points) - 1, end)
            for end, points in zip(ends, self.split_points)
        ]

    def encode(self, positions: Column, numeric_cols: Sequence[Column]) -> Column:
        """Encode a row as an array with one code per column."""
        codes = [
            coalesce(positions[index], lit(_UNSEEN))
            for index in range(len(self.level_counts))
        ]
        for col, points, bins in zip(numeric_cols, self.split_points, self.bins):
            codes.append(count_below(points, DOUBLE, col) + int(bins[0]))
        return array(*codes)

    def feature_of(self, codes: np.ndarray) -> np.ndarray:
        """Map each code to its feature's position in the encoding."""
        return np.where(
            codes < self.n_levels,
            codes,
            self.n_levels + self.column_of(codes) - len(self.level_counts),
        )

    def column_of(self, codes: np.ndarray) -> np.ndarray:
        """Map each code to its column index."""
        return np.searchsorted(self.column_ends, codes, side="right")

    def draw(self, seed: int, node_id: int) -> SplitCandidates:
        """Sample sqrt(n_features) features for a node and return their codes. Every task gets the same sample."""
        n_features = self.n_levels + len(self.split_points)
        features = np.random.default_rng([seed, node_id]).choice(
            n_features, math.isqrt(n_features), replace=False
        )
        numeric_ids = features[features >= self.n_levels] - self.n_levels
        codes = np.concatenate(
            [
                features[features < self.n_levels],
                *[self.bins[index] for index in numeric_ids],
            ]
        )
        return SplitCandidates(
            codes, np.flatnonzero(np.bincount(self.column_of(codes)))
        )


def _split_points(rows: DataFrame, number: Column, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values, sampled evenly by rank if there are more than ``max_bins``."""
    distinct_df = rows.select(number.alias("value")).distinct()
    sampled_rows = distinct_df.limit(max_bins + 1).collect()
    if len(sampled_rows) > max_bins:
        ranked_df = with_row_number(distinct_df, ["value"], "rank", start=0)
        sampled_rows = ranked_df.where(
            F.col("rank") * max_bins % ranked_df.count() < max_bins
        ).collect()
    sorted_values = np.sort([row["value"] for row in sampled_rows])
    return (sorted_values[:-1] / 2 + sorted_values[1:] / 2).tolist()


def _gini_impurity(class_counts: np.ndarray, weights: dict[int, float]) -> np.ndarray:
    negatives = class_counts[:, 0] * weights[0]
    positives = class_counts[:, 1] * weights[1]
    return 2 * negatives * positives / (negatives + positives)


def _best_splits(
    counts: pd.DataFrame,
    nodes: pd.DataFrame,
    codebook: CodeBook,
    weights: dict[int, float],
) -> pd.DataFrame:
    """Return each node's split with the highest weighted Gini gain, along with its right child's class counts."""
    splits = counts.assign(feature=codebook.feature_of(counts["code"].to_numpy()))
    # A numeric split routes its own bin and all higher bins to the right child.
    splits[_CLASS_COUNTS] = (
        splits[::-1].groupby(["node", "feature"])[_CLASS_COUNTS].cumsum()
    )
    right = splits[_CLASS_COUNTS].to_numpy()
    left = nodes.loc[splits["node"], _CLASS_COUNTS].to_numpy() - right
    is_valid = left.any(axis=1)
    left, right = left[is_valid], right[is_valid]
    gain = (
        _gini_impurity(left + right, weights)
        - _gini_impurity(left, weights)
        - _gini_impurity(right, weights)
    )
    splits = splits[is_valid].assign(gain=np.maximum(gain, 0))
    return splits.loc[splits.groupby("node")["gain"].idxmax()]


def _choose_splits(
    counts: DataFrame,
    nodes: pd.DataFrame,
    codebook: CodeBook,
    weights: dict[int, float],
) -> pd.DataFrame:
    """Repartition counts by node and return each node's best split. A task buffers only a few nodes at a time."""
    class_counts = nodes[_CLASS_COUNTS]

    def select_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = None
        for batch_group in group_batches(batches):
            totals = (
                pd.concat([totals, *batch_group])
                .groupby(["node", "code"], as_index=False)
                .sum()
            )
            is_complete = totals["node"] < totals["node"].max()
            if is_complete.any():
                yield _best_splits(totals[is_complete], class_counts, codebook, weights)
                totals = totals[~is_complete]
        if totals is not None:
            yield _best_splits(totals, class_counts, codebook, weights)

    by_node = (
        counts.repartition("node")
        .groupBy("node", "code")
        .sum(*_CLASS_COUNTS)
        .toDF(*counts.columns)
    )
    return (
        by_node.sortWithinPartitions("node")
        .mapInPandas(select_splits, _BEST_SCHEMA)
        .toArrow()
        .sort_by("node")
        .to_pandas()
    )


def _build_leaf_nodes(
    tree_ids: np.ndarray,
    depth: int,
    class_counts: np.ndarray,
    weights: dict[int, float],
) -> pd.DataFrame:
    n_neg, n_pos = class_counts.T
    probability = (
        n_pos
        * weights[1]
        / np.maximum(n_neg * weights[0] + n_pos * weights[1], min(weights.values()))
    )
    columns = {
        "tree_no": tree_ids,
        "node_depth": depth,
        "zeros": n_neg,
        "ones": n_pos,
        "probability": probability,
    }
    return pd.DataFrame(
        {**columns, **dict.fromkeys(_SPLIT_COLUMNS, NO_SPLIT), "gain": 0.0}
    )


def _build_root_nodes(
    rows: DataFrame, multipliers: np.ndarray, weights: dict[int, float]
) -> pd.DataFrame:
    counts = rows.select("target", "hash").mapInArrow(
        partial(count_samples, multipliers), SAMPLE_SCHEMA
    )
    totals = (
        counts.groupBy("tree_no").sum(*_CLASS_COUNTS).toDF("tree_no", *_CLASS_COUNTS)
    )
    totals = totals.toArrow().sort_by("tree_no").to_pandas()
    return _build_leaf_nodes(
        totals["tree_no"].to_numpy(), 0, totals[_CLASS_COUNTS].to_numpy(), weights
    )


def _apply_splits(
    nodes: pd.DataFrame,
    splits: pd.DataFrame,
    codebook: CodeBook,
    weights: dict[int, float],
) -> pd.DataFrame:
    """Return the node table with ``splits`` applied to its deepest level and the new child nodes appended."""
    parents = nodes.loc[splits["node"]]
    low = splits["code"].to_numpy()
    column = codebook.column_of(low)
    high = np.where(low < codebook.n_levels, low, codebook.column_ends[column] - 1)
    left_node = len(nodes) + 2 * np.arange(len(splits))
    updated = nodes.copy()
    updated.loc[parents.index, _SPLIT_COLUMNS] = np.column_stack(
        [splits["feature"], column, low, high, left_node]
    )
    updated.loc[parents.index, "gain"] = splits["gain"].to_numpy()

    right_counts = splits[_CLASS_COUNTS].to_numpy()
    child_counts = np.hstack(
        [parents[_CLASS_COUNTS].to_numpy() - right_counts, right_counts]
    ).reshape(-1, 2)
    children = _build_leaf_nodes(
        parents["tree_no"].to_numpy().repeat(2),
        nodes["node_depth"].max() + 1,
        child_counts,
        weights,
    )
    return pd.concat([updated, children], ignore_index=True)


@dataclass(frozen=True)
class RandomForest:
    """Trains trees on bootstrap samples, splitting by Gini impurity over sqrt(n_features) features per node.

    A numeric feature can be split between any two distinct values. If it has more than ``max_bins`` of them, it is
    discretized into that many bins.
    """

    n_estimators: int = 200
    max_depth: int = 8
    seed: int = 42
    max_bins: int = 4096

    def fit(self, training_set: TrainingSet) -> RandomForestModel:
        """Train the forest. Hash-based sampling and integer counts make the result independent of row order."""
        df = training_set.rows
        encoding = training_set.encoding
        numeric_cols = [
            F.col("numbers")[index] for index in range(len(encoding.numeric))
        ]
        with scratch_scope():
            binning_jobs = [
                partial(_split_points, df, col, self.max_bins) for col in numeric_cols
            ]
            codebook = CodeBook(
                list(encoding.level_counts.values()),
                run_concurrently(df.sparkSession, *binning_jobs),
            )
            codes = codebook.encode(F.col("positions"), numeric_cols)
            row_hash = seeded_hash(self.seed, "bootstrap", "key")
            encoded_df = materialize(
                df.select(codes.alias("codes"), "target", row_hash.alias("hash"))
            )
            return RandomForestModel(
                encoding,
                codebook,
                self._grow(encoded_df, codebook, training_set.class_weights),
            )

    def _grow(
        self, rows: DataFrame, codebook: CodeBook, weights: dict[int, float]
    ) -> pd.DataFrame:
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            2**64, size=self.n_estimators, dtype=np.uint64
        ) | np.uint64(1)
        nodes = _build_root_nodes(rows, multipliers, weights)
        for depth in range(self.max_depth):
            impure_nodes = nodes[
                (nodes["node_depth"] == depth)
                & (nodes["zeros"] > 0)
                & (nodes["ones"] > 0)
            ]
            if impure_nodes.empty:
                break
            nodes_by_tree = {
                tree: ids.tolist()
                for tree, ids in impure_nodes.groupby("tree_no").groups.items()
            }
            counter = CodeCounter(
                Trees(nodes),
                nodes_by_tree,
                partial(codebook.draw, self.seed),
                multipliers,
                codebook.column_ends[-1],
            )
            best_splits = _choose_splits(
                rows.mapInArrow(counter, COUNT_SCHEMA), impure_nodes, codebook, weights
            )
            nodes = _apply_splits(nodes, best_splits, codebook, weights)
        return nodes


@dataclass(frozen=True, eq=False)
class RandomForestModel:
    """A fitted random forest. The size of ``nodes`` is bounded by tree count and depth, regardless of data volume."""

    name: ClassVar[str] = "random_forest"

    encoding: Encoding
    book: CodeBook
    nodes: pd.DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1, averaged over the trees. An unseen level matches no one-hot indicator."""
        trees = Trees(self.nodes)

        @arrow_udf(DOUBLE)
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_group in group_batches(batches):
                yield pa.array(
                    trees.predict(code_matrix(pa.concat_arrays(batch_group)))
                )

        indexed_df = self.encoding.look_up(rows, "position", "_positions")
        numeric_cols = [
            finite_or_null(F.col(name).cast("double")) for name in self.encoding.numeric
        ]
        codes = self.book.encode(F.col("_positions"), numeric_cols)
        probability = when(
            all_of([col.isNotNull() for col in numeric_cols]),
            predict_probability(codes),
        )
        return indexed_df.withColumn(PROBABILITY, probability).drop("_positions")

    def importances(self) -> DataFrame:
        """Return each feature's share of a tree's impurity decrease, averaged over the trees. Importances sum to 1."""
        splits = self.nodes[self.nodes["gain"] > 0]
        normalized_gain = splits["gain"] / splits.groupby("tree_no")["gain"].transform(
            "sum"
        )
        gains = normalized_gain.groupby(splits["feature"]).sum()
        scores = pa.table(
            {
                "position": gains.index.to_numpy(np.int32),
                "importance": (gains / gains.sum()).to_numpy(),
            }
        )
        features = self.encoding.features
        # Safe to broadcast: the number of features used in splits is bounded by the node count.
        joined_df = features.join(
            broadcast(features.sparkSession.createDataFrame(scores)), "position", "left"
        )
        return joined_df.groupBy("feature").agg(
            coalesce(F.sum("importance"), lit(0.0)).alias("importance")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding, node table and model metadata to ``path``."""
        self.encoding.features.write.parquet(f"{path}/features", "overwrite")
        nodes = pa.Table.from_pandas(self.nodes.reset_index(names="node_no"))
        spark.createDataFrame(nodes).coalesce(1).write.parquet(
            f"{path}/nodes", "overwrite"
        )
        metadata = {
            "model": self.name,
            "encoding": self.encoding.description(),
            "codes": asdict(self.book),
        }
        write_model_metadata(spark, path, metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> RandomForestModel:
        """Load the model from ``path`` using its saved ``metadata``."""
        encoding = Encoding(
            spark.read.schema(FEATURE_TABLE).parquet(f"{path}/features"),
            **metadata["encoding"],
        )
        nodes = (
            spark.read.parquet(f"{path}/nodes")
            .toArrow()
            .sort_by("node_no")
            .drop_columns("node_no")
        )
        return cls(encoding, CodeBook(**metadata["codes"]), nodes.to_pandas())
