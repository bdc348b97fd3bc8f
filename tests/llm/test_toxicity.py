"""Tests for toxicity scoring on held-out documents and unseen spellings. The toxic terms are synthetic."""

import numpy as np

from sonolake.llm.queries import toxicity_scores
from sonolake.llm.toxicity import ToxicityModel
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import frame, index_by, records, run_sql, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, training_dir
):
    data_dir = training_dir.replace("sf0.01", "sf0.1")
    scores = index_by(records(toxicity_scores(spark, data_dir)), "doc_id")
    held_out = [
        row
        for row in run_sql(data_dir, "FROM labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    clean, toxic = (
        [scores[row["doc_id"]]["predicted"] for row in held_out if row["toxic"] == y]
        for y in (0, 1)
    )
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.02


def test_detects_unseen_misspellings_and_scores_edge_case_rows(spark):
    train_rows = [
        (n, f"{random_text(n, 80)} {'zurxwit ' * 3 * (n % 4 == 0)}", "en", "web")
        for n in range(200)
    ]
    spellings = {500: "ZURXWITS!", 501: "zuurxwit", 502: "quiz"}
    unseen_rows = [
        (n, f"{random_text(n, 80)} {f'{word} ' * 3}", None, None)
        for n, word in spellings.items()
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (9003, 0),
        (2, 7),
    ]
    docs_df = with_conflicting_columns(
        spark, train_rows + unseen_rows + edge_case_documents()
    )
    scores = records(
        ToxicityModel.fit(docs_df, frame(spark, labels, LABEL_SCHEMA)).score(docs_df)
    )
    assert len(scores) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert {row["doc_id"] for row in scores if row["predicted"]} == {
        *range(0, 200, 4),
        500,
        501,
    }


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = with_conflicting_columns(spark, [(1, "some text", None, None)])
    model = ToxicityModel.fit(docs_df.limit(0), frame(spark, [], LABEL_SCHEMA))
    assert collect_tuples(model.score(docs_df), "score") == [(0.5,)]
    assert model.score(docs_df.limit(0)).isEmpty()
