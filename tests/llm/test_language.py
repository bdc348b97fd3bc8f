"""Test language identification on held-out documents, and n-gram extraction against a set-based reference."""

import numpy as np
import pytest

from sonolake.llm.language import LanguageModel, filter_languages, distinct_ngrams
from sonolake.llm.queries import languages
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import index_by, records, run_sql, collect_tuples

ALPHABETS = {"en": "abcdefghijklmnop", "el": "αβγδεζηθ", "xx": "mnopqrstuvwxyz"}


def test_distinct_and_shared_ngram_counts_match_reference():
    def reference_ngrams(text):
        padded = f"  {text.lower()}    "
        return {padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - 2)}

    texts = ["Banana ünd", "bandana"]
    text_indices, ngrams = distinct_ngrams(texts, 3)
    assert np.bincount(text_indices).tolist() == [
        len(reference_ngrams(text)) for text in texts
    ]
    assert len(
        np.intersect1d(ngrams[text_indices == 0], ngrams[text_indices == 1])
    ) == len(reference_ngrams(texts[0]) & reference_ngrams(texts[1]))


def test_predicts_language_of_held_out_documents(spark, training_dir):
    ground_truth = index_by(
        run_sql(training_dir, "SELECT doc_id, lang FROM documents"), "doc_id"
    )
    predictions = records(languages(spark, training_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(ground_truth) and len(held_out) == pytest.approx(
        len(predictions) / 3, rel=0.15
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
                for row in held_out
            ]
        )
        > 0.98
    )


def test_scores_edge_case_rows_and_drops_only_those_without_letters(spark):
    labelled = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang, "web")
        for n, lang in enumerate(list(ALPHABETS) * 20)
    ]
    unlabelled = [(100, random_text(100, 20, ALPHABETS["xx"]), None, None)]
    rows = labelled + unlabelled + edge_case_documents()
    docs = with_conflicting_columns(spark, rows)
    model = LanguageModel.fit(docs, sample_rows=45, landmarks=12)
    predictions = records(model.predict(docs))
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {row["doc_id"] for row in predictions if row["lang_pred"] == "und"} == {
        9000,
        9001,
        9002,
        -(2**63),
    }

    filtered_df = filter_languages(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 4
    assert collect_tuples(filtered_df.filter("doc_id = 100"), "lang", "_guess") == [
        ("xx", "_guess")
    ]
    greek_df = filter_languages(docs, model, ["el"], min_score=0.9)
    assert collect_tuples(greek_df, "doc_id") == [
        (row[0],) for row in labelled if row[2] == "el"
    ]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = with_conflicting_columns(spark, [(1, "some text", None, None)])
    model = LanguageModel.fit(docs)
    assert collect_tuples(model.predict(docs), "lang_pred", "score") == [("und", 0.0)]
    assert model.predict(docs.limit(0)).isEmpty()
