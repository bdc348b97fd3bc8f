"""Jobs that index and search the knowledge base."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from sonolake.models.cell_index import CellIndex
from sonolake.models.text_encoders import HashingEncoder, TextEncoder
from sonolake.models.vector_table import VectorTable
from sonolake.operators import answering
from sonolake.operators.answering import LanguageModel
from sonolake.operators.chunking import chunked
from sonolake.operators.neighbours import has_valid_embedding, find_nearest
from sonolake.sources import files
from sonolake.sources.corpus import MARKDOWN_SUFFIX, read_documents
from sonolake.sources.inputs import read_input
from sonolake.workspace import materialize, create_scratch_dir, store

# Dimensionality of the precomputed embeddings for the supplier passages and predefined questions.
SUPPLIED_DIMENSIONS = 64


def corpus_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read every Markdown file under ``root`` and add its size in characters and bytes."""
    size_cols = {
        "n_chars": length("body").cast("bigint"),
        "n_bytes": octet_length("body").cast("bigint"),
    }
    return read_documents(spark, root).withColumns(size_cols)


def _load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Markdown articles from the ``kb_articles`` directory if it exists, otherwise from the input table."""
    if files.exists(spark, f"{data_dir}/kb_articles"):
        return read_documents(spark, f"{data_dir}/kb_articles")
    return read_input(spark, data_dir, "kb_articles").filter(
        col("source_path").endswith(MARKDOWN_SUFFIX)
    )


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into overlapping chunks of up to 800 characters, preferring heading and paragraph boundaries."""
    return chunked(_load_articles(spark, data_dir))


def build_vector_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: TextEncoder = HashingEncoder(),
) -> DataFrame:
    """Chunk and embed the articles, overwrite the vector table at ``output``, and return its contents."""
    articles_df = _load_articles(spark, data_dir)
    if articles_df.isEmpty():
        raise FileNotFoundError(f"No {MARKDOWN_SUFFIX} articles in {data_dir}")
    table = VectorTable(spark, output or create_scratch_dir(spark, "vectors"), encoder)
    table.rebuild(articles_df)
    return table.read()


def _get_or_build_vector_table(
    spark: SparkSession, data_dir: str, path: str | None, encoder: TextEncoder
) -> VectorTable:
    if path is None:
        path = create_scratch_dir(spark, "vectors")
        build_vector_table(spark, data_dir, path, encoder)
    return VectorTable(spark, path, encoder)


def search_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vector_path: str | None = None,
    encoder: TextEncoder = HashingEncoder(),
) -> DataFrame:
    """Retrieve each question's four nearest chunks, building the vector table first if ``vector_path`` is omitted.

    Writes the hits, and each question's prompt with its context and sources, to ``output``.
    """
    root = output or create_scratch_dir(spark, "search")
    questions_df = read_input(spark, data_dir, "kb_questions")
    hits_df = store(
        _get_or_build_vector_table(spark, data_dir, vector_path, encoder).search(
            questions_df
        ),
        f"{root}/hits",
    )
    store(
        answering.build_prompts(questions_df, hits_df, "chunk_text"), f"{root}/prompts"
    )
    return hits_df.drop("chunk_text")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vector_path: str | None = None,
    encoder: TextEncoder = HashingEncoder(),
    load_model: Callable[[], LanguageModel] | None = None,
) -> DataFrame:
    """Answer each question from its retrieved context, citing sources, or decline if the context lacks the answer.

    ``load_model`` supplies a language model. Without one, answers are extracted from the best-matching sentences.
    """
    questions_df = read_input(spark, data_dir, "kb_questions")
    hits_df = _get_or_build_vector_table(spark, data_dir, vector_path, encoder).search(
        questions_df
    )
    if load_model:
        answers_df = answering.generate_answers(
            questions_df, materialize(hits_df), "chunk_text", load_model
        )
    else:
        answers_df = answering.extract_answers(questions_df, hits_df, "chunk_text")
    return store(answers_df, f"{output or create_scratch_dir(spark, 'search')}/answers")


def _read_valid_embeddings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name).filter(
        has_valid_embedding(SUPPLIED_DIMENSIONS)
    )


def _retrieve_passages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    passages_df = _read_valid_embeddings(spark, data_dir, "kb_passages").select(
        "passage_id", *columns, "embedding"
    )
    return find_nearest(
        _read_valid_embeddings(spark, data_dir, "kb_questions"),
        passages_df,
        ["passage_id"],
        SUPPLIED_DIMENSIONS,
    )


def knn_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's four nearest manual passages by exact k-NN search over the precomputed embeddings."""
    return _retrieve_passages(spark, data_dir, "source_path")


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context, source list and language model messages from its nearest passages."""
    hits_df = _retrieve_passages(spark, data_dir, "source_path", "passage_text")
    return answering.build_prompts(
        read_input(spark, data_dir, "kb_questions"), hits_df, "passage_text"
    )


def build_passage_index(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Index the manual passages at ``output`` for approximate search, and return the passage count per cell."""
    CellIndex.build(
        _read_valid_embeddings(spark, data_dir, "kb_passages"),
        "passage_id",
        SUPPLIED_DIMENSIONS,
        output,
    )
    return CellIndex.load(spark, output).items.groupBy("cell").count()


def approx_knn_retrieve(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Retrieve four passages per question by approximate k-NN, building the index first if ``index_path`` is omitted.

    Increasing ``probes`` scans more cells and improves recall.
    """
    if index_path is None:
        index_path = create_scratch_dir(spark, "index")
        build_passage_index(spark, data_dir, index_path)
    return CellIndex.load(spark, index_path).search(
        _read_valid_embeddings(spark, data_dir, "kb_questions"), probes=probes
    )
