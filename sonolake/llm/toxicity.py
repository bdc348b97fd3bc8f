"""Toxicity scoring with a fastText-style bag of subwords (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented by the mean embedding of its words' character n-grams, which a linear softmax layer maps to
class probabilities. The embeddings and the softmax layer are trained jointly. An unseen misspelling shares most of its
n-grams, and therefore most of its embeddings, with the original word.

Abusive content is typically a few words among hundreds, and an embedding for every n-gram would overfit to the other
words. Only n-grams that are significantly over-represented in toxic training texts get their own embedding. The rest
share a single one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log

from sonolake.llm.arrays import (
    SPACE,
    distinct,
    ngram_hashes,
    offsets,
    normalized_code_points,
    to_strings,
    text_blocks,
    select_texts,
)
from sonolake.llm.groups import stratified_sample, with_texts
from sonolake.llm.saved_models import load_arrays, save_arrays
from sonolake.workspace import materialize, scratch_scope

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Shorter texts are padded with zero vectors to this many n-grams, so one spurious match cannot dominate the score.
_MIN_NGRAMS = 3000
# Means are scaled to this many n-grams (about two pages), which keeps the embeddings near unit length.
_MEAN_SCALE = 16_000.0
_DECAY = 1.0


def _hash_subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every character n-gram, with spaces marking word boundaries."""
    code_points, sizes = normalized_code_points(texts, margin=_LONGEST - 1)
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, sizes)
    is_word = code_points != SPACE
    is_within_word = np.ones(len(row_bits), bool)
    keys = []
    for length, hashes in enumerate(ngram_hashes(code_points, _LONGEST), start=1):
        if length >= _SHORTEST:
            is_within_word &= is_word[length - 2 :][: len(row_bits)]
            keys.append(
                np.compress(
                    is_within_word,
                    row_bits | (hashes[: len(row_bits)] >> (32 - _BUCKET_BITS)),
                )
            )
    keys = np.concatenate(keys)
    return keys >> _BUCKET_BITS, keys & (_BUCKETS - 1)


@dataclass(frozen=True)
class _NgramBags:
    """A sparse COO matrix of scaled n-gram frequencies, with one row per text and one column per embedding."""

    texts: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: list[str], embedding_lookup: np.ndarray) -> _NgramBags:
        text_ids, buckets = _hash_subwords(texts)
        embedding_ids = embedding_lookup.take(buckets)
        totals = np.bincount(text_ids, minlength=len(texts))
        in_vocab = np.flatnonzero(embedding_ids != 0)
        pairs, counts = np.unique(
            text_ids[in_vocab].astype(np.int64) << 32 | embedding_ids[in_vocab],
            return_counts=True,
        )
        rows = np.append(pairs >> 32, np.arange(len(texts)))
        counts = np.append(
            counts, totals - np.bincount(text_ids[in_vocab], minlength=len(texts))
        )
        embedding_ids = np.append(pairs & 0xFFFFFFFF, np.zeros(len(texts), np.int64))
        return cls(
            rows,
            embedding_ids,
            _MEAN_SCALE * counts / np.maximum(totals, _MIN_NGRAMS)[rows],
            len(texts),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.texts, self.shares * column[self.vectors], self.count)
            for column in matrix.T
        ]
        return np.stack(sums, axis=1)

    def transposed(self, num_embeddings: int) -> _NgramBags:
        return _NgramBags(self.vectors, self.texts, self.shares, num_embeddings)


def _embedding_lookup_table(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its embedding index. Index 0 is the shared embedding."""
    table = np.zeros(_BUCKETS, np.min_scalar_type(len(buckets)))
    table[buckets] = np.arange(1, len(buckets) + 1)
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """A bag-of-subwords toxicity classifier.

    ``embeddings`` holds the shared embedding followed by one per entry in ``buckets``.
    ``output`` has one column per class.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        max_embeddings: int = 4096,
        min_g_statistic: float = 12.0,
        min_lift: float = 4.0,
        dimensions: int = 16,
        steps: int = 300,
    ) -> ToxicityModel:
        """Train on ``labels.toxic``, joined on ``doc_id``, using at most ``sample_rows`` full texts.

        Up to ``max_embeddings`` n-grams get their own embedding. Each must be at least ``min_lift`` times as frequent
        in toxic texts and have a likelihood-ratio (G-test) statistic of at least ``min_g_statistic``.
        Labels other than 0 and 1 are ignored, and an id with both counts as toxic. Without labels every score is 0.5.
        """
        toxic = col("toxic").cast("int")
        labels = (
            labels.filter(toxic.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(toxic).alias("toxic"))
        )
        with scratch_scope():
            labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "semi"))
            sample = materialize(
                with_texts(stratified_sample(labels, "toxic", sample_rows), docs)
            )
            buckets, log_lifts = _select_discriminative_buckets(
                sample, max_embeddings, min_g_statistic, min_lift
            )
            bags, classes = _sample_bags(sample, buckets)
        return cls(buckets, *_train(bags, classes, log_lifts, dimensions, steps))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, "toxicity", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the model saved at ``path``."""
        return cls(**load_arrays(spark, path, "toxicity"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) per row, including duplicate or null ids.

        A text that is null or has no words maps to the zero vector, so its score depends only on the bias.
        """
        model_params = docs.sparkSession.sparkContext.broadcast(
            (self.buckets, self.embeddings, self.output, self.bias)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buckets, embeddings, output, bias = model_params.value
            embedding_lookup = _embedding_lookup_table(buckets)
            for block in text_blocks(batches):
                mean_embeddings = _NgramBags.of(
                    to_strings(block["text"]), embedding_lookup
                ).times(embeddings)
                scores = _softmax(mean_embeddings @ output + bias)[:, 1].round(9)
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        scores = select_texts(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents in a partition that contain each bucket."""
    counts = np.zeros(2 * _BUCKETS, np.int32)
    for block in text_blocks(batches):
        text_ids, buckets = _hash_subwords(to_strings(block["text"]))
        pairs = distinct(text_ids << _BUCKET_BITS | buckets)
        classes = block["toxic"].to_numpy().astype(np.uint32)
        np.add.at(
            counts,
            classes[pairs >> _BUCKET_BITS] << _BUCKET_BITS | pairs & (_BUCKETS - 1),
            np.int32(1),
        )
    clean_counts, toxic_counts = counts.reshape(2, _BUCKETS)
    nonzero = np.flatnonzero(np.logical_or(clean_counts, toxic_counts))
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "clean": clean_counts[nonzero],
            "toxic": toxic_counts[nonzero],
        }
    )


def _select_discriminative_buckets(
    sample: DataFrame, limit: int, min_g_statistic: float, min_lift: float
) -> tuple[np.ndarray, ...]:
    """Return the buckets most significantly over-represented in toxic texts, and the log lift of each."""
    class_sizes = sample.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    if not all(class_sizes):
        return np.zeros(0, np.int64), np.zeros(0)
    counts = select_texts(sample, "toxic").mapInArrow(
        _document_frequencies, "bucket long, clean int, toxic int"
    )
    counts = counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    (clean_rows, toxic_rows), clean, toxic = class_sizes, col("clean"), col("toxic")

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        return sum(
            count * log(greatest(count, lit(1)) / num_docs)
            for count in (doc_freq, num_docs - doc_freq)
        )

    per_class_log_likelihood = log_likelihood(clean, clean_rows) + log_likelihood(
        toxic, toxic_rows
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(clean + toxic, clean_rows + toxic_rows)
    )
    lift = toxic / toxic_rows * (clean_rows + 1) / (clean + 0.5)
    ranked = counts.filter(
        (lift >= min_lift) & (g_statistic >= min_g_statistic)
    ).orderBy(g_statistic.desc(), "bucket")
    selected = (
        ranked.limit(limit)
        .select("bucket", log(lift).alias("lift"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["lift"].to_numpy()


def _sample_bags(
    sample: DataFrame, buckets: np.ndarray
) -> tuple[_NgramBags, np.ndarray]:
    """Collect the n-gram bags and class labels of a bounded sample to the driver, sorted by ``doc_id``."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        embedding_lookup = _embedding_lookup_table(buckets)
        for block in text_blocks(batches):
            bags = _NgramBags.of(to_strings(block["text"]), embedding_lookup)
            order = np.argsort(bags.texts, kind="stable")
            row_offsets = offsets(np.bincount(bags.texts))
            embedding_ids = pa.ListArray.from_arrays(
                row_offsets, bags.vectors[order].astype(np.int32)
            )
            freqs = pa.ListArray.from_arrays(
                row_offsets, bags.shares[order].astype(np.float32)
            )
            yield block.drop_columns("text").append_column(
                "vectors", embedding_ids
            ).append_column("shares", freqs)

    output_schema = "doc_id long, toxic int, vectors array<int>, shares array<float>"
    table = (
        select_texts(sample, "toxic")
        .mapInArrow(vectorize_batches, output_schema)
        .toArrow()
        .sort_by("doc_id")
    )
    embedding_ids = table["vectors"].combine_chunks()
    freqs = table["shares"].combine_chunks()
    coo_arrays = (
        embedding_ids.value_parent_indices(),
        embedding_ids.flatten().cast(pa.int64()),
        freqs.flatten(),
    )
    return (
        _NgramBags(*(array.to_numpy() for array in coo_arrays), table.num_rows),
        table["toxic"].to_numpy(),
    )


def _train(
    bags: _NgramBags,
    classes: np.ndarray,
    log_lifts: np.ndarray,
    dimensions: int,
    steps: int,
    base_lr: float = 0.02,
) -> list[np.ndarray]:
    """Train the embeddings, softmax weights and bias with full-batch Adam and balanced class weights.

    Embeddings of n-grams with a higher frequency or a lower lift are regularized more strongly toward zero.
    """
    mean_freqs = np.bincount(bags.vectors, bags.shares, len(log_lifts) + 1) / max(
        bags.count, 1
    )
    scales = (
        np.append(1.0, np.minimum(log_lifts / 4, 1) ** 2) / np.maximum(mean_freqs, 1)
    )[:, None]
    output = np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2))
    unscaled, _, bias = params = [
        np.zeros((len(scales), dimensions)),
        output,
        np.zeros(2),
    ]
    moments = [[np.zeros_like(param), np.zeros_like(param)] for param in params]
    sample_weights = (len(classes) / 2 / np.bincount(classes, minlength=2)[classes])[
        :, None
    ]
    targets = np.eye(2)[classes]
    transposed_bags = bags.transposed(len(scales))
    for step in range(1, steps + 1):
        embeddings = scales * unscaled
        lr = base_lr * (1 - step / (steps + 1))
        logit_grads = sample_weights * (
            _softmax(bags.times(embeddings @ output) + bias) - targets
        )
        ngram_grads = transposed_bags.times(logit_grads)
        grads = [
            scales * (ngram_grads @ output.T) + _DECAY * unscaled,
            embeddings.T @ ngram_grads + _DECAY * output,
        ]
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            params, [*grads, logit_grads.sum(axis=0)], moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return [scales * unscaled, output, bias]
