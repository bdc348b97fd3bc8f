"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written to Parquet
before the next one starts. All stages except the last preserve the document columns, including extra columns with any
name. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sonolake import cli
from sonolake.llm.language import LanguageModel, filter_languages
from sonolake.llm.near_duplicates import drop_near_duplicates
from sonolake.llm.queries import (
    materialize_sequences,
    read_table,
    sequence_layout,
    training_mix,
)
from sonolake.llm.secret_scan import ScanCache
from sonolake.sources import files
from sonolake.workspace import create_scratch_dir, scratch_scope, store

# Set below 0.5 so that documents split evenly between two languages are kept.
MIN_LANGUAGE_SCORE = 0.4

_PROGRESS_FILE = "finished_stages.txt"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set a byte limit on Arrow batches unless the session already has one.

    A batch of 10,000 texts takes tens of megabytes. Executors and their Python workers hold several copies off-heap
    and retain that memory across stages. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _with_updated_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the corpus labels and drop documents that clearly match none of its languages.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``. Null ``lang`` values are
    filled in.
    """
    _limit_arrow_batch_bytes(spark)
    return filter_languages(docs, LanguageModel.fit(docs), min_score=MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Repeated rows are deduplicated; rows with a null ID are kept."""
    _limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials. No rows are dropped, and null texts remain null."""
    _limit_arrow_batch_bytes(spark)
    return _with_updated_char_count(ScanCache(spark).redact(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count.

    Upsampled copies keep their ``doc_id``. Null is treated as a separate source, and texts without words are dropped.
    """
    return _with_updated_char_count(training_mix(docs).taken_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including upsampled copies, a position in a training sequence.

    A null or empty text produces a single end-of-document token.
    """
    _limit_arrow_batch_bytes(spark)
    return sequence_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def _finished_stages(spark: SparkSession, output: str) -> list[str]:
    """Return the stages completed by the latest run, ignoring stale stage directories from earlier runs."""
    progress_path = f"{output}/{_PROGRESS_FILE}"
    return (
        files.read_text(spark, progress_path).split()
        if files.exists(spark, progress_path)
        else []
    )


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each under ``output`` or a scratch directory.

    With ``resume``, an interrupted run continues after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or create_scratch_dir(spark, "corpus")
    finished = _finished_stages(spark, output) if resume else []
    if not finished:
        files.write_text(spark, f"{output}/{_PROGRESS_FILE}", "")
    for name, stage in STAGES:
        if name in finished:
            docs = spark.read.parquet(f"{output}/{name}")
            continue
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
        finished.append(name)
        files.write_text(spark, f"{output}/{_PROGRESS_FILE}", "\n".join(finished))
    return docs


def training_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Return the token IDs of each training sequence packed by the completed run in ``output``."""
    *_, (mixing_stage, _), (packing_stage, _) = STAGES
    if packing_stage not in _finished_stages(spark, output):
        raise FileNotFoundError(f"No finished run at {output}")
    return materialize_sequences(
        spark.read.parquet(f"{output}/{packing_stage}"),
        spark.read.parquet(f"{output}/{mixing_stage}"),
    )


if __name__ == "__main__":
    cli.main(offered=[run, training_sequences])
