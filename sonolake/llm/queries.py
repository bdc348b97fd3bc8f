"""Queries that apply each operator to a full table in a data directory, using the production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from sonolake.llm.groups import deduplicate_by_key
from sonolake.llm.language import LanguageModel
from sonolake.llm.mixing import Mix, cycled_weights, mix_sources
from sonolake.llm.near_duplicates import near_duplicate_classes
from sonolake.llm.neighbours import VectorIndex
from sonolake.llm.packing import assemble_sequences, pack_pieces
from sonolake.llm.quality import score_quality
from sonolake.llm.secret_scan import BASE_RULES, RULES, ScanCache
from sonolake.llm.tokens import token_pieces
from sonolake.llm.toxicity import ToxicityModel
from sonolake.llm.warc import WebArchive
from sonolake.workspace import create_scratch_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, cycling source weights 3, 1 and 2, with at most two epochs per source."""
    return mix_sources(docs, cycled_weights(3, 1, 2), share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its size and its source's target."""
    return training_mix(read_table(spark, data_dir, "documents")).taken_words()


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read each one back by URL, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = (
        WebArchive(spark, output or create_scratch_dir(spark, "archive"))
        .write(pages)
        .read(pages)
    )
    payload_size = length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_size, "payload_digest", "record_type", "refers_to"
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return token_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        _tokenize_documents(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def materialize_sequences(
    layout: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Join the token ids onto the stored ``sequence_layout`` of ``docs`` and assemble the sequences.

    The join key includes each piece's checksum, so a text or tokenizer that has since changed raises an error.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    pieces = deduplicate_by_key(
        _tokenize_documents(docs, tokenizer_dir).select(join_key, "ids"),
        ["key"],
        ["ids"],
    )
    joined = layout.select(join_key, "doc_id", "sequence_id", "offset").join(
        pieces, "key", "left"
    )
    missing_piece_error = raise_error(
        concat(lit("No text gives the piece "), to_json("key"))
    )
    return assemble_sequences(
        joined.withColumn("ids", coalesce("ids", missing_piece_error))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def _expand_to_full_matches(scanned: DataFrame, *kinds: str) -> DataFrame:
    """Expand findings of the given kinds from the secret to the full match, then re-sort all by start and rule."""

    def expand_span(span: Column) -> Column:
        start, end = (
            when(span["kind"].isin(*kinds), span[f"match_{field}"])
            .otherwise(span[field])
            .alias(field)
            for field in ("start", "end")
        )
        rule_no = array_position(lit([rule.kind for rule in RULES]), span["kind"])
        return struct(start, rule_no.alias("rule_no"), end, span["kind"].alias("kind"))

    return scanned.withColumn(
        "findings", sort_array(transform("findings", expand_span))
    )


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda span: span["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans of all rules.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = ScanCache(spark, ledger_dir).scan(
        read_table(spark, data_dir, "documents")
    )
    return _expand_to_full_matches(scanned, *base_kinds).select(
        "doc_id",
        *(
            size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_findings(_filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and ``kept`` flag (5-word shingles, 0.75 similarity threshold)."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each row whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), count=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities, and whether it is kept."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked ``held_out`` and not trained on."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth are marked ``held_out`` and their labels excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    scores = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
