"""Test that parsing is locally consistent and that fingerprint similarity tracks the text overlap between documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.llm.fingerprints import (
    fingerprint,
    compute_fingerprints,
    fingerprint_similarity,
    parse,
    extract_phrases,
)
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import frame, group_by, records, collect_tuples


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab😀\0", max_size=90), min_size=1, max_size=6))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = compute_fingerprints(texts, 8)
    assert batch_fingerprints == [compute_fingerprints([text], 8)[0] for text in texts]
    assert len(set(batch_fingerprints)) == len(set(texts))


@pytest.mark.parametrize(
    "text",
    [random_text(1, 900), "a" * 5000, "ab" * 2500, "x"],
    ids=["prose", "run", "period", "one"],
)
def test_each_level_covers_text_with_at_most_half_as_many_phrases(text):
    phrase_count = 2 * len(text)
    for level in parse([text]):
        assert level.starts.tolist() == [
            0,
            *level.lengths.cumsum()[:-1],
        ] and level.lengths.sum() == len(text)
        assert len(level.names) <= phrase_count / 2
        phrase_count = len(level.names)
    assert phrase_count == 1


def test_interior_phrases_are_independent_of_passage_offset():
    passage = random_text("passage", 600)

    def get_interior_phrases(offset):
        levels = list(
            parse(
                [random_text(offset, 50)[:offset] + passage + random_text(-offset, 20)]
            )
        )[:3]
        phrases = [
            (start - offset, name)
            for level in levels
            for start, name in zip(level.starts, level.names)
        ]
        return [
            (start, name) for start, name in phrases if 400 < start < len(passage) - 400
        ]

    assert len(get_interior_phrases(0)) > 1000
    assert all(
        get_interior_phrases(offset) == get_interior_phrases(0)
        for offset in range(1, 40)
    )


def test_similarity_estimates_text_overlap(spark):
    shared = random_text(1, 800)
    suffix = random_text(2, 400)
    unrelated = random_text(3, 400)
    pairs = [
        (shared, shared),
        (None, ""),
        (shared + suffix, unrelated + shared),
        (shared, unrelated),
        (shared, ""),
    ]
    pairs_df = frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, one string, other string",
    )
    similarity_df = pairs_df.withColumn(
        "near", fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    )
    expected = [1, 1, pytest.approx(0.5, abs=0.15), pytest.approx(0, abs=0.02), 0]
    assert [
        similarity for _, similarity in collect_tuples(similarity_df, "no", "near")
    ] == expected


def test_edge_case_rows_are_preserved_and_equal_phrase_names_imply_equal_text(spark):
    rows = [
        (1, "before " + random_text(1, 200), None, None),
        (2, random_text(1, 200), None, None),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(spark, rows)
    texts = {row[0]: row[1] or "" for row in rows}
    fingerprinted = records(docs.withColumn("print", fingerprint("text")))
    assert [row["print"] for row in fingerprinted] == compute_fingerprints(
        [row[1] or "" for row in rows], 8
    )
    phrase_groups = group_by(records(extract_phrases(docs)), "name").values()
    assert all(
        len({texts[p["doc_id"]][p["start"] :][: p["length"]] for p in group}) == 1
        for group in phrase_groups
    )
    assert any(
        {phrase["doc_id"] for phrase in group} == {1, 2} for group in phrase_groups
    )
    assert (
        extract_phrases(docs.limit(0)).isEmpty()
        and docs.limit(0).select(fingerprint("text")).isEmpty()
    )
