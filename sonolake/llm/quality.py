"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses the content view (hashed character n-grams), and another uses only the metadata view
(page source and layout). In each co-training round, or exchange, both score all unlabelled documents, and each is
retrained on the other's high-confidence pseudo-labels. Both are then calibrated on held-out labelled rows, and their
odds are multiplied. An uninformative view calibrates to the base rate and does not affect the combined score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from sonolake.llm.arrays import (
    as_binary,
    as_matrix,
    ngram_hashes,
    sigmoid,
    text_blocks,
    select_texts,
    to_utf8_bytes,
)
from sonolake.llm.groups import (
    deduplicate_by_key,
    keeping_only_result,
    stratified_sample,
)
from sonolake.llm.saved_models import load_arrays, save_arrays
from sonolake.workspace import materialize

_CONTENT_BITS = 9
_MAX_NGRAM_LENGTH = 3
_TAG_BUCKETS = 128
_NUM_LAYOUT_FEATURES = 9
# Features are quantized to bytes. Each view maps to (width, scale), where scale is the value that 255 decodes to.
_VIEWS = {
    "content": (1 << _CONTENT_BITS, 16.0),
    "metadata": (_NUM_LAYOUT_FEATURES + _TAG_BUCKETS, 16.0),
}
_TAG_VALUE = 1 / 32
_CALIBRATION_EVERY = 4
_NEWTON_STEPS = 30

_BYTE_CLASSES = np.array(
    [
        [byte in members for byte in range(256)]
        for members in (range(65, 91), range(48, 58), b".,;:?'\"")
    ],
    float,
)
_SYMBOLS = (
    np.array([33 <= byte < 127 and not chr(byte).isalnum() for byte in range(256)])
    - _BYTE_CLASSES[2]
)


def _content_features(text: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of the hashed n-grams."""
    hashes = np.concatenate(
        list(ngram_hashes(np.frombuffer(text, np.uint8), _MAX_NGRAM_LENGTH))
    )
    return np.sqrt(
        np.bincount(hashes >> (32 - _CONTENT_BITS), minlength=1 << _CONTENT_BITS)
        / max(len(hashes), 1)
    )


def _layout_features(text: bytes) -> np.ndarray:
    """Return vocabulary-independent page layout features, scaled to [0, 1]."""
    words, lines = text.split(), text.splitlines()
    byte_count = max(len(text), 1)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / byte_count
    repetition_rates = [
        sum(map(eq, words, words[1:])) / word_count,
        (len(lines) - len(set(lines))) / line_count,
    ]
    ratio_features = np.sqrt(
        [*_BYTE_CLASSES @ byte_freqs, _SYMBOLS @ byte_freqs, *repetition_rates]
    )
    length_features = np.log1p(
        [len(text), byte_count / line_count, byte_count / word_count]
    ) / [16, 12, 6]
    return np.minimum(np.concatenate([ratio_features, length_features]), 1)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, 1 << 20):
        texts, tags = to_utf8_bytes(block["text"]), np.zeros(
            (block.num_rows, _TAG_BUCKETS)
        )
        np.put_along_axis(
            tags,
            block["tags"].flatten().to_numpy().reshape(len(texts), -1),
            _TAG_VALUE,
            axis=1,
        )
        views = [
            np.array([_content_features(text) for text in texts]),
            np.hstack([[_layout_features(text) for text in texts], tags]),
        ]
        quantized = [as_binary(np.rint(view * 255).astype(np.uint8)) for view in views]
        yield pa.record_batch([block["doc_id"], *quantized], ["doc_id", *_VIEWS])


def _design_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Return a view's feature matrix with a trailing intercept column of ones."""
    width, scale = _VIEWS[view]
    inputs = np.ones((rows.num_rows, width + 1))
    np.multiply(
        as_matrix(rows[view], np.uint8, width), scale / 255, out=inputs[:, :width]
    )
    return inputs


def _fit_logistic(
    inputs: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1]) if initial_weights is None else initial_weights
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        current_loss = loss(weights)
        gradient = inputs.T @ (probs - targets) + ridge * weights
        scaled = inputs.T * np.sqrt(probs * (1 - probs))
        step = np.linalg.solve(
            scaled @ scaled.T + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _log_odds(positives: int, negatives: int) -> float:
    return float(np.log((positives + 1) / (negatives + 1)))


def _platt_scale(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Calibrate weights with Platt scaling (1999) so that the model outputs a log-likelihood ratio."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    if not positives or not negatives:
        return np.zeros_like(weights)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    slope, intercept = _fit_logistic(
        np.column_stack([inputs @ weights, inputs[:, -1]]), targets, ridge=1e-3
    )
    return np.append(
        slope * weights[:-1],
        slope * weights[-1] + intercept - _log_odds(positives, negatives),
    )


@dataclass(frozen=True)
class QualityModel:
    """A co-trained classifier with calibrated weights per view, prior log odds and pseudo-label counts per round."""

    weights: dict[str, np.ndarray]
    base_log_odds: float
    exchanged: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        sample_rows: int = 8000,
        exchanges: int = 3,
        exchange_rows: int = 1000,
        confidence: float = 0.9,
        ridge: float = 1.0,
    ) -> QualityModel:
        """Fit a model of ``labels.quality`` on at most ``sample_rows`` labelled rows of the materialized ``features``.

        Runs ``exchanges`` co-training rounds. Each adds up to ``exchange_rows`` pseudo-labels, which are sampled from
        all unlabelled rows and recomputed in the next round. Labels other than 0 and 1 are ignored, and an id with both
        is treated as positive. Unless both classes are present, every score is the smoothed base rate.
        """
        labels = labels.select(
            "doc_id", col("quality").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        labels = materialize(labels.join(features, "doc_id", "semi"))
        base_log_odds = _log_odds(
            *labels.agg(
                count_if(col("label") == 1), count_if(col("label") == 0)
            ).first()
        )
        sample = _collect_sample_features(
            features, stratified_sample(labels, "label", sample_rows)
        )
        is_holdout = np.arange(sample.num_rows) % _CALIBRATION_EVERY == 0
        holdout = sample.filter(is_holdout)
        train = sample.filter(~is_holdout)
        raw_weights = dict.fromkeys(_VIEWS)

        def fit_view(view: str, rows: pa.Table) -> np.ndarray:
            raw_weights[view] = _fit_logistic(
                _design_matrix(rows, view),
                rows["label"].to_numpy() % 2,
                ridge,
                raw_weights[view],
            )
            return _platt_scale(
                raw_weights[view],
                _design_matrix(holdout, view),
                holdout["label"].to_numpy(),
            )

        model = cls({view: fit_view(view, train) for view in _VIEWS}, base_log_odds)
        for round_num in range(1, exchanges + 1):
            pseudo_labels = materialize(
                model._lessons(features, confidence).join(labels, "doc_id", "anti")
            )
            pseudo_labels = _collect_sample_features(
                features,
                stratified_sample(pseudo_labels, "label", round_num * exchange_rows),
            )
            target_views = pseudo_labels["label"].to_numpy() // 2
            rows_by_view = {
                view: pseudo_labels.filter(target_views == view_idx)
                for view_idx, view in enumerate(_VIEWS)
            }
            weights = {
                view: fit_view(view, pa.concat_tables([train, rows_by_view[view]]))
                for view in _VIEWS
            }
            model = cls(
                weights, base_log_odds, (*model.exchanged, pseudo_labels.num_rows)
            )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. It is only valid for features built from the same metadata columns."""
        save_arrays(
            spark,
            path,
            "quality",
            **self.weights,
            base=self.base_log_odds,
            exchanged=self.exchanged,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model that ``save`` wrote to ``path``."""
        arrays = load_arrays(spark, path, "quality")
        return cls(
            {view: arrays[view] for view in _VIEWS},
            arrays["base"].item(),
            tuple(arrays["exchanged"].tolist()),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Predict each ``document_features`` row's probability of high quality, per view and combined as ``score``."""
        weights = self.weights
        base_log_odds = self.base_log_odds

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_ratios = {
                    f"{view}_score": _design_matrix(batch, view) @ weights[view]
                    for view in _VIEWS
                }
                log_ratios["score"] = sum(log_ratios.values())
                probs = {
                    name: sigmoid(base_log_odds + value).round(9)
                    for name, value in log_ratios.items()
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **probs})

        return features.mapInArrow(
            score_batches,
            "doc_id long, content_score double, metadata_score double, score double",
        )

    def _lessons(self, features: DataFrame, confidence: float) -> DataFrame:
        """Return high-confidence pseudo-labels. ``label`` is the class, plus 2 if it trains the metadata view.

        If both views are confident, a hash of the id decides which supplies the label. Conflicting labels are dropped.
        """
        content_label, metadata_label = (
            when(col(f"{view}_score") >= confidence, 1).when(
                col(f"{view}_score") <= 1 - confidence, 0
            )
            for view in _VIEWS
        )
        candidates = [metadata_label, content_label + 2]
        label = when(F.hash("doc_id") < 0, coalesce(*candidates)).otherwise(
            coalesce(*reversed(candidates))
        )
        confident_df = self.score(features).filter(
            coalesce(content_label == metadata_label, label.isNotNull())
        )
        return confident_df.select("doc_id", label.alias("label"))


def _collect_sample_features(features: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the features of a bounded sample to the driver, sorted by label and id."""
    rows = deduplicate_by_key(
        features.join(broadcast(sample), "doc_id"), ["doc_id"], list(_VIEWS)
    )
    return rows.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])


def document_features(
    docs: DataFrame, metadata_columns: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Extract both feature views, using 649 bytes per row. A null metadata value is treated as its own category."""
    tags = [
        pmod(xxhash64(lit(name), col(name)), lit(_TAG_BUCKETS))
        for name in metadata_columns
    ]
    tagged = docs.select(
        "doc_id", "text", array(*tags).cast("array<long>").alias("tags")
    )
    return select_texts(tagged, "tags").mapInArrow(
        _featurize, "doc_id long, content binary, metadata binary"
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    **settings: float,
) -> DataFrame:
    """Co-train a model on ``docs`` and score every row, including duplicates and rows with a null id.

    ``kept`` is true for scores of at least 0.5. The texts are read once. ``settings`` go to ``QualityModel.fit``.
    """
    with keeping_only_result(docs.sparkSession) as keep_result:
        features = materialize(document_features(docs, metadata_columns))
        scores = QualityModel.fit(features, labels, **settings).score(features)
        return keep_result(scores.withColumn("kept", col("score") >= 0.5))
