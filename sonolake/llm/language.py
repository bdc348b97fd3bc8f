"""Language identification using a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, and is normalised to 1
for equal texts. A one-vs-rest kernel ridge regression is fitted with the Nystroem approximation, using the kernel
values between a labelled sample and a small set of landmark texts. Texts are scored in blocks by multiplying their
n-gram presence matrix with that of the landmarks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col

from sonolake.functions.names import unique_column_name
from sonolake.llm.arrays import (
    as_binary,
    as_matrix,
    distinct,
    ngram_hashes,
    normalized_code_points,
    to_strings,
    text_blocks,
    select_texts,
)
from sonolake.llm.groups import stratified_sample, with_texts
from sonolake.llm.saved_models import load_arrays, save_arrays
from sonolake.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of landmark length.
_NGRAM_BITS = 22
# Scales the regression outputs (+1 for a text's language, -1 for the others) to probabilities of about 0.999 and 0.
_SOFTMAX_SCALE = 4.0


def distinct_ngrams(texts: list[str], max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs as two arrays. Supports at most 1,024 texts."""
    points, sizes = normalized_code_points(texts, margin=max_n - 1)
    prefixes = np.repeat(np.arange(len(texts), dtype=np.uint32) << _NGRAM_BITS, sizes)
    keys = [
        prefixes | (hashes[: len(prefixes)] >> (32 - _NGRAM_BITS))
        for hashes in ngram_hashes(points, max_n)
    ]
    keys = distinct(np.concatenate(keys))
    return keys >> _NGRAM_BITS, keys & ((1 << _NGRAM_BITS) - 1)


class _Vocabulary:
    """Index of the landmarks' n-grams. Out-of-vocabulary n-grams affect the kernel only through the text's norm."""

    def __init__(self, grams: np.ndarray, max_n: int):
        self._columns = np.zeros(1 << _NGRAM_BITS, np.int32)
        self._size = len(grams)
        self._longest = max_n
        self._columns[grams] = np.arange(1, len(grams) + 1)

    def presence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a binary matrix of texts by observed n-grams, the n-grams' vocabulary indices, and the text norms."""
        text_indices, grams = distinct_ngrams(texts, self._longest)
        columns = self._columns[grams]
        is_used = np.zeros(self._size + 1, bool)
        is_used[columns] = is_used[0] = True
        column_map = np.cumsum(is_used, dtype=np.int32) - 1
        matrix = np.zeros((len(texts), column_map[-1] + 1), np.float32)
        matrix[text_indices, column_map[columns]] = 1
        counts = np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1, dtype=np.uint32))
        )
        return (
            matrix[:, 1:],
            np.flatnonzero(is_used[1:]),
            np.sqrt(np.maximum(counts, 1))[:, None],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmarks' presence matrix times their coefficients, with one row per n-gram in ``grams``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    longest: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = 12_000,
        landmarks: int = 384,
        max_n: int = 4,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Train on the full ``text`` and ``lang`` of up to ``sample_rows`` rows, with an equal quota per language.

        Rows with a null id, language or text, or with no letters, are ignored. Duplicate ids count once. If no rows
        remain, the model has no languages.
        """
        with scratch_scope():
            sample = with_texts(stratified_sample(docs, "lang", sample_rows), docs)
            sample = materialize(sample.filter(sample["text"].rlike(r"\p{L}")))
            basis_df = with_texts(stratified_sample(sample, "lang", landmarks), sample)
            grams, basis = _landmark_matrix(basis_df, max_n)
            if not len(grams):
                return cls((), grams, np.zeros((0, 0)), max_n)
            rows = _kernel_rows(sample, grams, basis, max_n)
            is_landmark = np.isin(
                rows["doc_id"].to_numpy(),
                basis_df.select("doc_id").toArrow()["doc_id"].to_numpy(),
            )
        kernel = as_matrix(rows["kernel"], np.float64, basis.shape[1])
        languages, classes = np.unique(rows["lang"].to_numpy(), return_inverse=True)
        targets = np.where(classes[:, None] == np.arange(len(languages)), 1.0, -1.0)
        system = kernel.T @ kernel + ridge * kernel[is_landmark]
        coefficients = (
            np.linalg.lstsq(system, kernel.T @ targets, rcond=1e-12)[0]
            / np.sqrt(basis.sum(axis=0))[:, None]
        )
        weights = np.vstack(
            [
                chunk @ coefficients
                for chunk in np.array_split(basis, len(basis) // 4096 + 1)
            ]
        )
        return cls(tuple(languages), grams, weights, max_n)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, "language", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model that ``save`` wrote to ``path``."""
        saved = load_arrays(spark, path, "language")
        return cls(
            tuple(saved["languages"].tolist()),
            saved["grams"],
            saved["weights"],
            saved["longest"].item(),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for every row, including duplicates and null ids.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first.
        """
        texts = select_texts(docs)
        return texts.select("doc_id", self.language_of(texts).alias("guess")).select(
            "doc_id", "guess.*"
        )

    def language_of(self, docs: DataFrame) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for the ``text`` column of ``docs``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.grams, self.weights)
        )
        languages, max_n = self.languages, self.longest

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grams, weights = broadcast_model.value
            vocabulary = _Vocabulary(grams, max_n)
            for batch in batches:
                blocks = (
                    to_strings(block["text"])
                    for block in text_blocks([pa.record_batch({"text": batch})])
                )
                preds = [
                    pred
                    for texts in blocks
                    for pred in _predict_languages(
                        texts, vocabulary, weights, languages
                    )
                ]
                yield pa.array(
                    preds, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
                )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the result.
        return predict_batches.asNondeterministic()(docs["text"])


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A null ``lang`` is filled with the prediction; all other
    values are unchanged.
    """
    pred_col = unique_column_name("_guess", docs)
    language = col(pred_col)["lang_pred"]
    allowed = set(model.languages if languages is None else languages)
    condition = language.isin(*sorted(allowed - {UNDETERMINED})) & (
        col(pred_col)["score"] >= min_score
    )
    filtered = docs.withColumn(pred_col, model.language_of(docs)).filter(condition)
    return filtered.withColumn("lang", coalesce("lang", language)).drop(pred_col)


def _predict_languages(
    texts: list[str],
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    languages: tuple[str, ...],
) -> list[tuple[str, float]]:
    if not languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    matrix, gram_indices, norms = vocabulary.presence(texts)
    outputs = matrix @ weights[gram_indices] / norms
    scores = (
        1
        / np.exp(_SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))).sum(
            axis=1
        )
    ).round(9)
    return [
        (
            (languages[class_index], score)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, class_index, score in zip(
            texts, outputs.argmax(axis=1), scores.tolist(), strict=True
        )
    ]


def _landmark_matrix(landmarks: DataFrame, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-grams and their presence matrix, with one column per landmark in id order."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            grams = as_binary(
                distinct_ngrams([text], max_n)[1] for text in to_strings(block["text"])
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "grams": grams})

    rows = (
        select_texts(landmarks)
        .mapInArrow(extract_ngrams, "doc_id long, grams binary")
        .toArrow()
        .sort_by("doc_id")
    )
    gram_sets = [np.frombuffer(grams, np.uint32) for grams in rows["grams"].to_pylist()]
    grams = distinct(np.concatenate([np.zeros(0, np.uint32), *gram_sets]))
    basis = np.zeros((len(grams), len(gram_sets)), bool)
    for landmark, landmark_grams in enumerate(gram_sets):
        basis[np.searchsorted(grams, landmark_grams), landmark] = True
    return grams, basis


def _kernel_rows(
    sample: DataFrame, grams: np.ndarray, basis: np.ndarray, max_n: int
) -> pa.Table:
    """Collect each sampled text's ``lang`` and its ``kernel`` values against the landmarks, ordered by id."""
    broadcast_basis = sample.sparkSession.sparkContext.broadcast(
        (grams, np.packbits(basis, axis=1))
    )
    landmark_norms = np.sqrt(basis.sum(axis=0))

    def compute_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(broadcast_basis.value[0], max_n)
        packed = broadcast_basis.value[1]
        for block in text_blocks(batches):
            matrix, gram_indices, norms = vocabulary.presence(to_strings(block["text"]))
            overlap = matrix @ np.unpackbits(
                packed[gram_indices], axis=1, count=len(landmark_norms)
            ).astype(np.float32)
            yield block.drop_columns("text").append_column(
                "kernel", as_binary(overlap / norms / landmark_norms)
            )

    kernel_df = select_texts(sample, "lang").mapInArrow(
        compute_kernel, "doc_id long, lang string, kernel binary"
    )
    return kernel_df.toArrow().sort_by("doc_id")
