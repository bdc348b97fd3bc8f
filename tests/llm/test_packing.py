"""Test that token pieces match the tokenizer's output and that sequence packing is valid and near-optimal."""

import math
import os
import struct
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sonolake.llm.packing import assemble_sequences, pack_pieces
from sonolake.llm.packing_plan import plan_sequences, round_up_in_groups
from sonolake.llm.queries import TOKENIZER_NAME
from sonolake.llm.tokens import TextEncoder, token_pieces
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, group_by, index_by, records


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)


def sequence_count(histogram, capacity, groups=64):
    patterns = plan_sequences(histogram, capacity, groups, 1 / 16)
    packed_counts = Counter()
    for pattern in patterns:
        assert 0 < pattern.load <= capacity and pattern.count > 0
        for length, multiplicity in pattern.items:
            packed_counts[length] += multiplicity * pattern.count
    assert packed_counts == histogram
    return sum(pattern.count for pattern in patterns)


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word == (request.param == TOKENIZER_NAME)
    return tokenizer, encoder


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*" \n\t.,!'sAéİßǅΣ́ \x1c7", "'ll", "<|endoftext|>"])
        | st.text(max_size=2)
    )
)
def test_word_cache_does_not_change_token_ids(encoders, parts):
    tokenizer, encoder = encoders
    text = "".join(parts)
    assert (
        list(unpack_token_ids(encoder(text.encode())))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**10)),
    st.integers(1, 12),
)
def test_packing_plan_covers_any_histogram_exactly(histogram, groups):
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sequence_count(histogram, 64, groups) >= total_tokens / 64


def test_groups_have_equal_cardinality_and_round_up_to_max_length():
    sizes, demands = round_up_in_groups(np.bincount([3, 4, 4, 5, 7, 9]), 3)
    assert (sizes.tolist(), demands.tolist()) == ([4, 5, 9], [2, 2, 2])


def test_packing_plan_is_optimal_on_best_fit_decreasing_worst_case():
    # The textbook case where best-fit decreasing uses 11/9 of the optimal number of sequences.
    assert sequence_count({51: 600, 27: 600, 26: 600, 23: 1200}, 100, groups=5) == 900


def test_padding_is_below_a_tenth_of_a_percent_for_a_billion_pieces():
    rng = Random(0)
    lengths = Counter(
        int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(100_000)
    )
    histogram = {length: count * 10_000 for length, count in lengths.items()}
    assert (
        sequence_count(histogram, 2048)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_edge_case_documents_are_split_and_packed_without_gaps(spark, at_scale):
    rows = [
        (n, random_text(n, n % 90), "en", "web") for n in range(300)
    ] + edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    packed_df = pack_pieces(
        token_pieces(with_conflicting_columns(spark, rows), tokenizer_file(), 128, 0),
        128,
    )
    pieces = records(packed_df)
    assert (
        Counter(
            (p["doc_id"], p["piece"], p["start"], unpack_token_ids(p["ids"]))
            for p in pieces
        )
        == expected
    )

    sequences = index_by(records(assemble_sequences(packed_df)), "sequence_id")
    for sequence_id, sequence_pieces in group_by(pieces, "sequence_id").items():
        positions = sorted(
            p["offset"] + i for p in sequence_pieces for i in range(p["length"])
        )
        assert positions == list(range(len(positions))) and len(positions) <= 128
        assert all(
            sequences[sequence_id]["ids"][4 * p["offset"] :].startswith(p["ids"])
            for p in sequence_pieces
        )
    assert (
        len(sequences) <= math.ceil(sum(piece["length"] for piece in pieces) / 128) + 3
    )


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    rows = [(n % 10 + 1, None if n % 3 else str(n), "old", "mine") for n in range(60)]
    pieces_df = frame(
        spark, rows, "length int, rank string, offset string, times string"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["length", "rank", "times", "sequence_id", "offset"]
    assert_same_rows(pack_pieces(pieces_df.repartition(4), 10), packed_df)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert pack_pieces(
        token_pieces(with_conflicting_columns(spark, []), tokenizer_file(), 8, 0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame(spark, [(0,), (None,), (9,), (8,)], "length int"), 8)
