"""Task-level routines for the random forest: tree traversal and class histogram computation.

Rows are never expanded into one-hot vectors. Each row holds one integer code per column, and the ``codes`` matrix
always has shape ``(n_columns, n_rows)``.
"""

from __future__ import annotations

import math
from collections.abc import (
    Callable,
    Collection,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
    Sized,
)
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa

NO_SPLIT = -1
SAMPLE_SCHEMA = "tree_no long, zeros long, ones long"
COUNT_SCHEMA = "node long, code long, zeros long, ones long"

# NumPy is called several times per node, so combine Arrow batches to amortize the call overhead.
_BATCH_GROUP_ROWS = 100_000
# Lookup table with 4096 entries for the inverse CDF of Poisson(1).
_DRAW_BITS = 12
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)])
_POISSON = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)

Batch = TypeVar("Batch", bound=Sized)


def group_batches(batches: Iterable[Batch]) -> Iterator[list[Batch]]:
    """Group consecutive batches, yielding each group once it reaches ``_BATCH_GROUP_ROWS`` rows or the input ends."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(map(len, group)) >= _BATCH_GROUP_ROWS:
            yield group
            group = []
    if group:
        yield group


def code_matrix(codes: pa.Array) -> np.ndarray:
    """Convert an Arrow column of code arrays to a matrix of shape ``(n_columns, n_rows)``."""
    return np.ascontiguousarray(
        codes.flatten().to_numpy().reshape(len(codes), -1).T, np.intp
    )


def bootstrap_counts(row_hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, given the tree's odd hash ``multiplier``."""
    return _POISSON.take(
        ((row_hashes * multiplier) >> np.uint64(64 - _DRAW_BITS)).view(np.intp)
    )


class Trees:
    """Decision trees backed by a node table whose first rows are the roots.

    A row is routed to the right child if its code in ``split_column`` is between ``split_low`` and ``split_high``,
    inclusive. The right child is stored immediately after the left child.
    """

    def __init__(self, nodes: pd.DataFrame):
        self.n_trees = nodes["tree_no"].nunique()
        self.splits = (
            nodes[["left_node", "split_column", "split_low", "split_high"]]
            .to_numpy()
            .tolist()
        )
        self.probabilities = nodes["probability"].tolist()

    def leaves(
        self, tree: int, codes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route ``rows`` through one tree and yield each non-empty leaf with its row indices."""
        stack = [(tree, rows)]
        while stack:
            node, rows = stack.pop()
            left, column, low, high = self.splits[node]
            if not len(rows):
                continue
            if left == NO_SPLIT:
                yield node, rows
            else:
                values = codes[column].take(rows)
                right_mask = (values >= low) & (values <= high)
                stack += [
                    (left, rows.compress(~right_mask)),
                    (left + 1, rows.compress(right_mask)),
                ]

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1, averaged over the trees."""
        all_rows = np.arange(codes.shape[1])
        probability_sum = np.zeros(codes.shape[1])
        for tree in range(self.n_trees):
            for leaf, rows in self.leaves(tree, codes, all_rows):
                np.add.at(probability_sum, rows, self.probabilities[leaf])
        return probability_sum / self.n_trees


def count_samples(
    multipliers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of ``target`` and ``hash`` into per-tree bootstrap class counts (``zeros`` and ``ones``)."""
    for batch in map(pa.concat_batches, group_batches(batches)):
        hashes = batch["hash"].to_numpy().view(np.uint64)
        target = batch["target"].to_numpy()
        hashes_by_class = hashes[target == 0], hashes[target == 1]
        zeros, ones = (
            [
                int(bootstrap_counts(class_hashes, multiplier).sum())
                for multiplier in multipliers
            ]
            for class_hashes in hashes_by_class
        )
        yield pa.record_batch(
            {"tree_no": np.arange(len(multipliers)), "zeros": zeros, "ones": ones}
        )


class SplitCandidates(NamedTuple):
    """A node's candidate split codes and the columns they belong to."""

    codes: np.ndarray
    columns: np.ndarray


@dataclass(frozen=True)
class CodeCounter:
    """Counts the rows in each tree's bootstrap sample by open node, candidate code and class.

    ``open_nodes`` maps each tree to its open nodes, and ``draw`` returns a node's split candidates. Only one tree's
    candidates are held in memory at a time.
    """

    trees: Trees
    open_nodes: Mapping[int, Sequence[int]]
    draw: Callable[[int], SplitCandidates]
    multipliers: np.ndarray
    n_codes: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate batches of ``codes``, ``target`` and ``hash`` into ``COUNT_SCHEMA`` batches."""
        for batch in map(pa.concat_batches, group_batches(batches)):
            for histograms in group_batches(self._count(batch)):
                node, code, zeros, ones = np.concatenate(histograms).T.astype(
                    np.int64, order="C"
                )
                counts = pa.record_batch(
                    {"node": node, "code": code, "zeros": zeros, "ones": ones}
                )
                yield counts.filter(zeros + ones > 0)

    def _rows_with_any(
        self, candidate_sets: Collection[SplitCandidates], codes: np.ndarray
    ) -> np.ndarray:
        """Return the indices of rows with any candidate code. In a large fleet most codes are rare, so few match."""
        is_candidate = np.zeros(self.n_codes, bool)
        is_candidate[
            np.concatenate([candidates.codes for candidates in candidate_sets])
        ] = True
        columns = {
            column for candidates in candidate_sets for column in candidates.columns
        }
        return np.flatnonzero(
            np.any([is_candidate.take(codes[column]) for column in columns], axis=0)
        )

    def _count(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        codes = code_matrix(batch["codes"])
        target = batch["target"].to_numpy().astype(np.intp)
        hashes = batch["hash"].to_numpy().view(np.uint64)
        row_weights = np.zeros(len(batch), np.uint8)
        # Each candidate code has two histogram bins, one per class. All other codes share the first two bins.
        bin_offsets = np.zeros(self.n_codes, np.intp)
        for tree, nodes in self.open_nodes.items():
            candidates_by_node = {node: self.draw(node) for node in nodes}
            matched_rows = self._rows_with_any(candidates_by_node.values(), codes)
            row_weights[matched_rows] = matched_weights = bootstrap_counts(
                hashes.take(matched_rows), self.multipliers[tree]
            )
            for node, rows in self.trees.leaves(
                tree, codes, matched_rows.compress(matched_weights > 0)
            ):
                if candidates := candidates_by_node.get(node):
                    labels, weights, n_bins = (
                        target.take(rows),
                        row_weights.take(rows),
                        2 * len(candidates.codes) + 2,
                    )
                    bin_offsets[candidates.codes] = np.arange(2, n_bins, 2)
                    bins_by_column = [
                        bin_offsets.take(codes[column].take(rows)) + labels
                        for column in candidates.columns
                    ]
                    bin_offsets[candidates.codes] = 0
                    counts = sum(
                        np.bincount(bins, weights, n_bins) for bins in bins_by_column
                    ).reshape(-1, 2)[1:]
                    yield np.column_stack(
                        [np.full(len(counts), node), candidates.codes, counts]
                    )
