"""Test quality co-training: held-out accuracy and pseudo-label exchange between views. The junk text is synthetic."""

import numpy as np

from sonolake.llm.quality import QualityModel, document_features, score_quality
from sonolake.llm.queries import read_table
from sonolake.workspace import materialize
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import frame, records

LABEL_SCHEMA = "doc_id long, quality int"


def test_drops_junk_and_keeps_clean_documents_on_held_out_data(spark, training_dir):
    docs, labels = (
        read_table(spark, training_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = records(scores_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"))
    junk_kept, clean_kept = (
        [row["kept"] for row in held_out if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert (
        scores_df.count() == docs.count()
        and np.mean(clean_kept) > 0.98
        and np.mean(junk_kept) < 0.15
    )


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    clean_rows = [(n, random_text(n, 60), "en", "library") for n in range(200)]
    labelled_junk = [
        (n, random_text(n, 60, "qrs"), "en", "farm") for n in range(200, 300)
    ]
    unlabelled_junk = [
        (n, random_text(n, 60, "tuvwxyz"), "en", "farm") for n in range(300, 400)
    ]
    rows = clean_rows + labelled_junk + unlabelled_junk + edge_case_documents()
    labels = [(n, int(n < 200)) for n in range(100, 300)] + [
        (100, 0),
        (0, None),
        (None, 1),
        (9005, 1),
        (1, 7),
    ]
    features_df = materialize(document_features(with_conflicting_columns(spark, rows)))

    def score_unlabelled_junk(exchanges):
        scores = records(
            QualityModel.fit(
                features_df, frame(spark, labels, LABEL_SCHEMA), exchanges=exchanges
            ).score(features_df)
        )
        assert len(scores) == len(rows) and all(
            0 <= row["score"] <= 1 for row in scores
        )
        return np.mean(
            [row["content_score"] for row in scores if row["doc_id"] in range(300, 400)]
        )

    assert score_unlabelled_junk(2) < 0.1 < 0.25 < score_unlabelled_junk(0)


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        with_conflicting_columns(spark, []), frame(spark, [], LABEL_SCHEMA), exchanges=1
    ).isEmpty()
