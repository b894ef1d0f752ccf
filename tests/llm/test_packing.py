"""Tests for tokenisation and sequence packing, using exact round trips and optimality conditions."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scholarloom.llm import jobs
from scholarloom.llm.packing import pack_pieces, build_sequences
from scholarloom.llm.packing_plan import (
    enumerate_exact_patterns,
    plan_packing,
    solve_repeats,
)
from scholarloom.llm.tokens import Encoder, tokenise_into_pieces, resolve_tokenizer_path
from tests.llm.support import (
    make_dataframe,
    sorted_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support import load_rows

FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000'.,<|sé1😀\x00",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
    "한글",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.mark.parametrize(
    ("name", "by_ranks"), [(jobs.PACKING_TOKENIZER, True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_ranks):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    assert bool(encoder.by_ranks) == by_ranks

    @settings(max_examples=1000, deadline=None, derandomize=True)
    @given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
    @example(" " * 1_100_000 + "end")
    def assert_same_token_ids(text: str) -> None:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_token_ids()


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=40))
def test_repeat_counts_are_optimal_and_plan_packs_each_piece_once(counts):
    histogram = np.array([0, *counts])
    patterns = enumerate_exact_patterns(histogram > 0)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=len(histogram))[1:] for pattern in patterns]
    ).reshape(-1, len(counts))
    repeats = solve_repeats(patterns, histogram)
    neg_gradient = (
        pattern_matrix @ (counts - repeats @ pattern_matrix) / max(*counts, 1)
    )
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-7).all()
        and (np.abs(neg_gradient[repeats > 0]) < 1e-7).all()
    )

    packed_counts = Counter()
    for pattern, n_repeats in plan_packing(histogram):
        assert n_repeats > 0 and 0 < sum(pattern) <= len(counts)
        packed_counts.update(
            {length: n_repeats * pattern.count(length) for length in pattern}
        )
    assert packed_counts == Counter(dict(enumerate(histogram)))


def test_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.bincount([5, 3, 2, 4, 4, 2], minlength=11) * 1000
    assert sum(n_repeats for _, n_repeats in plan_packing(histogram)) == 2000


def test_packs_sample_corpus_losslessly_with_high_utilisation(spark, sample, path):
    tokenizer = Tokenizer.from_file(path)
    texts = {row["doc_id"]: row["text"] for row in load_rows(sample, "documents")}
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, sample).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_sequences(spark, path, either_plan):
    documents = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "nameless"),
        (4, make_random_text(0, 20_000)),
        (5, "é😀 " * 9),
    ]
    packed_df = pack_pieces(
        tokenise_into_pieces(
            with_clashing_columns(make_dataframe(spark, documents)), path, 100
        ),
        100,
        sizes=30,
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 100).collect()
    }
    pieces_by_doc = defaultdict(dict)
    for piece in packed_df.collect():
        sequence_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        pieces_by_doc[piece.doc_id][piece.start] = sequence_tokens[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    token_ids_by_doc = {
        doc_id: [
            token_id
            for _, token_ids in sorted(pieces.items())
            for token_id in token_ids
        ]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {
        doc_id: (tokenizer.decode(token_ids[:-1]), token_ids[-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {doc_id: (text or "", 0) for doc_id, text in documents}
    assert sum(sum(row.piece_lengths) for row in sequences.values()) == sum(
        len(token_ids_by_doc[doc_id]) for doc_id, _ in documents
    )
    for row in sequences.values():
        assert len(row.ids) // 4 == (
            sum(row.piece_lengths) if sum(row.piece_lengths).bit_count() == 1 else 100
        )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS start", "id % 7 + 1 AS length", "'x' size", "9 offset"
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "size",
        "sequence_id",
        "offset",
    ]
    assert sorted_rows(packed_df) == sorted_rows(
        pack_pieces(pieces_df.repartition(7), 16)
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, path):
    assert pack_pieces(
        tokenise_into_pieces(make_dataframe(spark, []), path, 16), 16
    ).isEmpty()
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            make_dataframe(spark, [(1, 0, 17)], "doc_id int, start int, length int"), 16
        )
