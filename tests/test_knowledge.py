"""Tests for reading, chunking, indexing and searching the knowledge base."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.models.text_encoders import HashingEncoder, ModelEncoder
from sonolake.models.vector_table import VectorTable
from sonolake.operators import answering
from sonolake.operators.chunking import SEPARATORS, split_text
from sonolake.operators.neighbours import has_valid_embedding, find_nearest
from sonolake.plans import knowledge
from sonolake.plans.knowledge_sql import NEAREST_PASSAGES, QUESTION_CONTEXTS
from sonolake.sources.inputs import read_input
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    frame,
    group_by,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)

# Synthetic articles and questions.
ARTICLES = [
    ("filter.md", "# Filter\nThe unit is grey. Replace the air filter every month."),
    ("probe.md", "# Probe\nWipe the probe with a dry cloth. Never drop it."),
]
QUESTIONS = [
    (1, "When should I replace the air filter?", None),
    (2, "Who won the cup final?", None),
    (3, "", None),
    (4, None, None),
]


def reference_chunks(text, size, overlap, separators):
    """Split text recursively into overlapping chunks, as a reference for ``split_text``."""
    separator_indices = [
        index for index, separator in enumerate(separators) if separator in text
    ]
    if separator_indices:
        first, *rest = text.split(separators[separator_indices[0]])
        splits = [first, *[separators[separator_indices[0]] + split for split in rest]]
    else:
        splits = [text]
    chunks, buffer = [], []
    for split in splits:
        if len(split) >= size:
            subchunks = (
                reference_chunks(
                    split, size, overlap, separators[separator_indices[0] + 1 :]
                )
                if separator_indices
                else [split]
            )
            chunks, buffer = [*chunks, "".join(buffer).strip(), *subchunks], []
            continue
        if len("".join(buffer) + split) > size:
            chunks.append("".join(buffer).strip())
            while len("".join(buffer)) > overlap or len("".join(buffer) + split) > size:
                buffer.pop(0)
        buffer.append(split)
    return [chunk for chunk in [*chunks, "".join(buffer).strip()] if chunk]


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(
        tmp_path / "small", kb_articles=ARTICLES, kb_questions=QUESTIONS
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from([*SEPARATORS, "\t", "a", "word", "😀é", "x" * 11, "y" * 20]),
        max_size=40,
    )
)
def test_split_text_matches_reference(parts):
    text = "".join(parts)
    assert split_text(text, 20, 6, SEPARATORS) == reference_chunks(
        text, 20, 6, SEPARATORS
    )


@pytest.mark.parametrize("tables", ["odd_dir", "training_dir"])
def test_chunks_match_reference_for_every_markdown_article(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    articles = run_sql(
        data_dir, "FROM kb_articles WHERE source_path LIKE '%.md' ORDER BY source_path"
    )
    assert collect_tuples(
        knowledge.chunk_documents(spark, data_dir),
        "source_path",
        "chunk_no",
        "chunk_text",
    ) == [
        (article["source_path"], *chunk)
        for article in articles
        for chunk in enumerate(reference_chunks(article["body"], 800, 100, SEPARATORS))
    ]


def test_directory_input_matches_table_input(spark, odd_dir, tmp_path):
    articles = make_edge_case_tables()["kb_articles"]
    for path, body in articles:
        (tmp_path / "kb_articles" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "kb_articles" / path).write_bytes(body.encode())
    corpus_df = knowledge.corpus_scan(spark, f"{tmp_path}/kb_articles")
    assert collect_tuples(corpus_df, *corpus_df.columns) == sorted(
        (path, body, len(body), len(body.encode()))
        for path, body in articles
        if path.endswith(".md")
    )
    assert_same_rows(
        knowledge.chunk_documents(spark, str(tmp_path)),
        knowledge.chunk_documents(spark, odd_dir),
    )


def test_corpus_without_markdown_raises(spark, empty_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("no Markdown here")
    with pytest.raises(FileNotFoundError):
        knowledge.corpus_scan(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        knowledge.build_vector_table(spark, empty_dir)


def test_rebuild_removes_stale_chunks(spark, odd_dir, small_dir, tmp_path):
    knowledge.build_vector_table(spark, odd_dir, f"{tmp_path}/vectors")
    rebuilt_df = knowledge.build_vector_table(spark, small_dir, f"{tmp_path}/vectors")
    assert collect_tuples(rebuilt_df, "source_path", "chunk_text") == ARTICLES


def test_search_matches_brute_force_knn(spark, odd_dir, tmp_path):
    chunks = records(
        knowledge.build_vector_table(spark, odd_dir, f"{tmp_path}/vectors")
    )
    assert len({(row["chunk_text"], *row["embedding"]) for row in chunks}) == len(
        group_by(chunks, "chunk_text")
    )
    questions_df = read_input(spark, odd_dir, "kb_questions").drop("embedding").dropna()
    expected = []
    for question in records(
        VectorTable(spark, f"{tmp_path}/vectors").encoder.encode(
            questions_df, "question"
        )
    ):
        distances = np.square(
            np.array([row["embedding"] for row in chunks]) - question["embedding"]
        ).sum(axis=1)
        nearest = sorted(
            (float(distance), row["source_path"], row["chunk_no"])
            for distance, row in zip(distances, chunks)
        )[:4]
        expected += [
            (question["question_id"], rank, *hit) for rank, hit in enumerate(nearest, 1)
        ]
        assert (nearest[0][0] == 0) == (
            question["question"] in group_by(chunks, "chunk_text")
        )
    hits_df = knowledge.search_knowledge_base(
        spark, odd_dir, f"{tmp_path}/out", f"{tmp_path}/vectors"
    )
    assert collect_tuples(
        hits_df, "question_id", "hit_rank", "distance", "source_path", "chunk_no"
    ) == sorted(expected)
    assert spark.read.parquet(f"{tmp_path}/out/prompts").count() == questions_df.count()


def test_search_requires_vector_table_built_with_same_encoder(
    spark, small_dir, tmp_path
):
    length_encoder = ModelEncoder(
        "length", 1, lambda: lambda texts: [[len(text)] for text in texts]
    )
    with pytest.raises(FileNotFoundError):
        knowledge.search_knowledge_base(
            spark, small_dir, vector_path=f"{tmp_path}/vectors"
        )
    knowledge.build_vector_table(
        spark, small_dir, f"{tmp_path}/vectors", length_encoder
    )
    with pytest.raises(ValueError, match="built with"):
        knowledge.search_knowledge_base(
            spark, small_dir, vector_path=f"{tmp_path}/vectors"
        )
    hits_df = knowledge.search_knowledge_base(
        spark, small_dir, vector_path=f"{tmp_path}/vectors", encoder=length_encoder
    )
    assert collect_tuples(hits_df.filter("question_id = 3"), "distance") == sorted(
        (len(body) ** 2,) for _, body in ARTICLES
    )


def test_knn_without_broadcast_matches_reference(spark, odd_dir):
    questions_df = read_input(spark, odd_dir, "kb_questions").filter(
        has_valid_embedding(64)
    )
    passages_df = (
        read_input(spark, odd_dir, "kb_passages")
        .filter(has_valid_embedding(64))
        .drop("passage_text")
    )
    hits_df = find_nearest(
        questions_df,
        passages_df,
        ["passage_id"],
        64,
        broadcast_values=0,
        block_values=3 * 64,
    )
    assert_same_rows(hits_df, run_sql(odd_dir, NEAREST_PASSAGES))


@pytest.mark.parametrize(
    "tables", ["empty_dir", "odd_dir", "sample_dir", "training_dir"]
)
def test_approx_knn_recall_is_at_least_90_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_hits = run_sql(data_dir, NEAREST_PASSAGES)
    kth_distances = {
        row["question_id"]: row["distance"]
        for row in exact_hits
        if row["hit_rank"] == 4
    }
    hits = records(knowledge.approx_knn_retrieve(spark, data_dir))
    assert (
        len({(row["question_id"], row["passage_id"]) for row in hits})
        == len(hits)
        == len(exact_hits)
    )
    assert sum(
        row["distance"] <= kth_distances[row["question_id"]] * (1 + 1e-9)
        for row in hits
    ) >= 0.9 * len(hits)


def test_stored_index_matches_exact_knn_when_probing_all_cells(
    spark, odd_dir, tmp_path
):
    n_cells = knowledge.build_passage_index(spark, odd_dir, str(tmp_path)).count()
    hits_df = knowledge.approx_knn_retrieve(
        spark, odd_dir, str(tmp_path), probes=2 * n_cells
    )
    assert_same_rows(
        hits_df,
        run_sql(
            odd_dir, f"SELECT {', '.join(hits_df.columns)} FROM ({NEAREST_PASSAGES})"
        ),
    )


def test_embedding_similarity_reflects_word_overlap_and_ignores_order(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [
        "w1 w98",
        "w98 w1",
        " ".join(words[:30]),
        " ".join(words[3:33]),
        " ".join(words[30:]),
    ]
    encoded_df = HashingEncoder().encode(
        frame(spark, list(enumerate(texts)), "id int, text string"), "text"
    )
    pair, reversed_pair, base, overlapping, disjoint = np.array(
        [vector for _, vector in collect_tuples(encoded_df, "id", "embedding")]
    )
    assert pair @ reversed_pair == pytest.approx(1)
    assert base @ overlapping > 0.8 > 0.3 > base @ disjoint


def test_question_without_hits_is_declined_without_calling_model(spark):
    questions_df = frame(spark, [(1, "why?")], "question_id long, question string")
    hits_df = frame(
        spark, [], "question_id long, hit_rank int, source_path string, text string"
    )
    answers_df = answering.generate_answers(questions_df, hits_df, "text", lambda: None)
    assert collect_tuples(answers_df, "question_id", "is_answered", "answer") == [
        (1, False, answering.NO_ANSWER)
    ]


def test_prompts_contain_passages_verbatim_and_in_order(spark, odd_dir):
    contexts = run_sql(odd_dir, QUESTION_CONTEXTS)
    expected = [
        row | {"system_message": answering.INSTRUCTIONS + row["context"]}
        for row in contexts
    ]
    assert_same_rows(knowledge.grounded_prompts(spark, odd_dir), expected)


def test_answers_quote_their_source_or_decline(spark, small_dir):
    answers_df = knowledge.answer_questions(spark, small_dir)
    filter_answer, *declined = collect_tuples(
        answers_df, "question_id", "is_answered", "answer", "sources"
    )
    assert filter_answer[2].startswith(
        "Replace the air filter every month. [filter.md]"
    )
    assert filter_answer[3] == ["filter.md"]
    assert declined == [
        (2, False, answering.NO_ANSWER, []),
        (3, False, answering.NO_ANSWER, []),
    ]


def test_language_model_receives_context_and_can_decline(spark, small_dir):
    refusal = answering.NO_ANSWER

    # Stub for the language model.
    def reply(system_message, user_message):
        return (
            re.search(r"every \w+", system_message).group()
            if "filter" in user_message
            else refusal
        )

    answers_df = knowledge.answer_questions(
        spark,
        small_dir,
        load_model=lambda: lambda chats: [reply(*chat) for chat in chats],
    )
    assert collect_tuples(answers_df, "question_id", "answer", "sources") == [
        (1, "every month", ["filter.md", "probe.md"]),
        (2, refusal, []),
        (3, refusal, []),
    ]
