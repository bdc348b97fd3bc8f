"""Build prompts and answers from retrieved passages.

``hits_df`` has a few rows per question, with ``question_id``, ``hit_rank``, ``source_path`` and a text column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from sonolake.functions.words import split_sentences, extract_keywords, split_words
from sonolake.schemas import STRING

UNKNOWN_SOURCE = "unknown"
BLOCK_SEPARATOR = "\n\n---\n\n"
NO_ANSWER = "The knowledge base does not cover this question."
INSTRUCTIONS = (
    "You support the technicians and engineers of a remote ultrasound service. Answer only from the context below, "
    "keep it short, and name the sources you used. If the context does not hold the answer, reply with exactly this "
    f'sentence: "{NO_ANSWER}" Give no clinical advice and no diagnosis, even when asked.\n\nContext:\n'
)

# Maps a batch of (system message, user message) pairs to their replies.
LanguageModel = Callable[[Sequence[tuple[str, str]]], Sequence[str]]


def _with_passages(
    questions_df: DataFrame, hits_df: DataFrame, text_column: str, how: str
) -> DataFrame:
    source = coalesce("source_path", lit(UNKNOWN_SOURCE)).alias("source")
    passages = sort_array(
        collect_list(struct("hit_rank", source, col(text_column).alias("text")))
    )
    valid_questions_df = questions_df.select("question_id", "question").where(
        col("question").isNotNull()
    )
    return valid_questions_df.join(
        hits_df.groupBy("question_id").agg(passages.alias("passages")),
        "question_id",
        how,
    )


def _distinct_sources(passages: Column) -> Column:
    return sort_array(array_distinct(passages["source"]))


def build_prompts(
    questions_df: DataFrame,
    hits_df: DataFrame,
    text_column: str,
    instructions: str = INSTRUCTIONS,
) -> DataFrame:
    """Build the ``context``, ``sources``, and system and user messages for each non-null question with hits."""
    blocks = transform(
        "passages",
        lambda hit: concat(lit("[Source: "), hit["source"], lit("]\n"), hit["text"]),
    )
    prompts_df = _with_passages(questions_df, hits_df, text_column, "inner").select(
        "question_id",
        array_join(blocks, BLOCK_SEPARATOR).alias("context"),
        _distinct_sources(col("passages")).alias("sources"),
        col("question").alias("user_message"),
    )
    return prompts_df.withColumn("system_message", concat(lit(instructions), "context"))


def _format_answers(
    df: DataFrame,
    question_column: str,
    is_answered: Column,
    answer: Column,
    sources: Column,
) -> DataFrame:
    is_answered = is_answered.eqNullSafe(True)
    return df.select(
        "question_id",
        col(question_column).alias("question"),
        is_answered.alias("is_answered"),
        when(is_answered, answer).otherwise(NO_ANSWER).alias("answer"),
        when(is_answered, sources).otherwise(array()).alias("sources"),
    )


def generate_answers(
    questions_df: DataFrame,
    hits_df: DataFrame,
    text_column: str,
    load_model: Callable[[], LanguageModel],
) -> DataFrame:
    """Generate an answer to each prompt with a user-supplied language model. ``load_model`` runs once per task.

    Questions without hits get ``NO_ANSWER`` and are not sent to the model.
    """

    @pandas_udf(STRING)
    def generate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = load_model()
        for system_messages, user_messages in batches:
            yield pd.Series(
                model(list(zip(system_messages, user_messages))), dtype=object
            )

    n_partitions = questions_df.sparkSession.sparkContext.defaultParallelism
    prompts_df = build_prompts(questions_df, hits_df, text_column).repartition(
        n_partitions, "question_id"
    )
    replies_df = prompts_df.withColumn(
        "reply", generate.asNondeterministic()("system_message", "user_message")
    )
    answers_df = _format_answers(
        replies_df,
        "user_message",
        ~col("reply").contains(NO_ANSWER),
        col("reply"),
        col("sources"),
    )
    unmatched_df = questions_df.where(col("question").isNotNull()).join(
        hits_df, "question_id", "anti"
    )
    return answers_df.union(
        _format_answers(unmatched_df, "question", lit(False), lit(NO_ANSWER), array())
    )


def extract_answers(
    questions_df: DataFrame,
    hits_df: DataFrame,
    text_column: str,
    max_quotes: int = 3,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Answer without a model by quoting the retrieved sentences with the highest keyword overlap with the question.

    Each quote is followed by its source. A question gets ``NO_ANSWER`` unless the quotes together cover at least
    ``min_coverage`` of its keywords.
    """

    def build_candidates(hit: Column) -> Column:
        def build_candidate(sentence: Column) -> Column:
            overlap = array_intersect(split_words(sentence), "topic")
            return struct(
                overlap.alias("shared"),
                hit["source"].alias("source"),
                trim(sentence).alias("text"),
            )

        return transform(split_sentences(hit["text"]), build_candidate)

    relevant_quotes = F.filter(
        flatten(transform("passages", build_candidates)),
        lambda quote: size(quote["shared"]) > 0,
    )
    ranked_quotes = array_sort(
        array_distinct(relevant_quotes),
        lambda a, b: size(b["shared"]) - size(a["shared"]),
    )
    quotes_df = (
        _with_passages(questions_df, hits_df, text_column, "left")
        .withColumn("topic", extract_keywords(col("question")))
        .withColumn("quotes", F.slice(ranked_quotes, 1, max_quotes))
    )
    n_matched_keywords = size(array_distinct(flatten(col("quotes")["shared"])))
    citations = transform(
        "quotes",
        lambda quote: concat(quote["text"], lit(" ["), quote["source"], lit("]")),
    )
    is_answered = (n_matched_keywords > 0) & (
        n_matched_keywords >= min_coverage * size("topic")
    )
    return _format_answers(
        quotes_df,
        "question",
        is_answered,
        array_join(citations, "\n"),
        _distinct_sources(col("quotes")),
    )
