"""Tests for the lattice against brute-force segmentation, and for language ID accuracy on held-out documents."""

import zlib
from collections.abc import Iterator

import numpy as np
import pytest

from scholarloom.llm import jobs, language_id
from scholarloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from scholarloom.llm.lattice import Lattice, Vocabulary
from tests.llm.support import (
    make_dataframe,
    sorted_rows,
    make_random_text,
    to_string_array,
    with_clashing_columns,
)
from tests.support import load_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"aba",
    b"bab",
    b" ababab",
    "é".encode(),
    b"ki",
]
SYLLABLES = {"aa": "ba de ki lo", "bb": "su té vo жы"}


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if text.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(text[len(token) :])
            )


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    rows = [
        (seed, make_random_text(seed, 50, syllables), language)
        for language, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [
        (50, None, "cc"),
        (51, "123", "dd"),
        (52, "unlabelled", None),
        (None, "bade", "aa"),
    ]
    return fit_language_model(
        with_clashing_columns(make_dataframe(spark, rows, LABELLED_SCHEMA)),
        Vocabulary.of(VOCABULARY),
    )


def test_lattice_sums_over_all_segmentations():
    words = ["abababab", "a", "éab", "xyz", "babakiab"]
    word_counts = np.array([3, 1, 4, 1, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)))
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word, count in zip(words, word_counts):
        segmentations = [
            (token_ids, probabilities[token_ids].prod())
            for token_ids in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in segmentations))
        for token_ids, weight in segmentations:
            np.add.at(expected_counts, token_ids, count * weight / likelihoods[-1])
    lattice = Lattice(Vocabulary.of(VOCABULARY), to_string_array(*words))
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities, word_counts), expected_counts
    )


def test_log_likelihood_is_exact_for_long_text_without_spaces():
    tokens = [*VOCABULARY, *(token.encode() for token in ("글", "한글", "한", "말"))]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(tokens)))

    def compute_log_likelihood(word: str) -> float:
        text = f" {word}".encode()
        forward_log_probs = [0.0]
        for end in range(1, len(text) + 1):
            suffix_matches = [
                (len(token), prob)
                for token, prob in zip(tokens, probabilities)
                if text.endswith(token, 0, end)
            ]
            forward_log_probs.append(
                np.logaddexp.reduce(
                    [
                        forward_log_probs[end - length] + np.log(prob)
                        for length, prob in suffix_matches
                    ]
                )
            )
        return forward_log_probs[-1]

    words = ["한글말" * 200, "ab", "ababaki" * 50, "말"]
    lattice = Lattice(Vocabulary.of(tokens), to_string_array(*words))
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), list(map(compute_log_likelihood, words))
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in load_rows(sample, "documents")}
    predictions = jobs.language_predictions(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (
            doc_id,
            "some words",
            "held" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "seen",
        )
        for doc_id in range(20)
    ]
    assert jobs.language_model(
        make_dataframe(spark, rows, LABELLED_SCHEMA)
    ).languages == ["seen"]


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = f"{make_random_text(0, 20_000, SYLLABLES['aa'])} {make_random_text(0, 60_000, SYLLABLES['bb'])}"
    identifiable_cases = {
        "KILO!": "aa",
        "ЖЫТÉ": "bb",
        "suvo" * 50_000: "bb",
        mixed_language_text: "bb",
    }
    cases = identifiable_cases | dict.fromkeys([None, "", "12 ¿😀"], "und")
    corpus_df = with_clashing_columns(
        make_dataframe(spark, [(None, text) for text in cases] * 2)
    )
    assert model.languages == ["aa", "bb"]
    predictions = identify_languages(corpus_df, model).collect()
    assert len(predictions) == 2 * len(cases)
    assert all(
        (row.lang_pred, row.score > 0.5)
        == (cases[row.text], row.text in identifiable_cases)
        for row in predictions
    )
    expected = [row for row in corpus_df.collect() if row.text in identifiable_cases]
    assert sorted_rows(filter_by_language_score(corpus_df, model)) == sorted_rows(
        expected
    )


def test_filters_out_unseen_language(spark, model):
    assert filter_by_language_score(
        make_dataframe(spark, [(1, "아주 다른 글")]), model
    ).isEmpty()


def test_breaks_ties_by_language_order(spark):
    same_text_df = make_dataframe(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(
        same_text_df,
        fit_language_model(same_text_df, Vocabulary.of(VOCABULARY), steps=1),
    )
    assert (
        sorted_rows(predictions_df.select("lang_pred", "score"))
        == [("yy", pytest.approx(0.5))] * 2
    )


def test_handles_empty_training_or_prediction_input(spark, model):
    empty_model = fit_language_model(
        make_dataframe(spark, [], LABELLED_SCHEMA), Vocabulary.of(VOCABULARY)
    )
    assert sorted_rows(
        identify_languages(make_dataframe(spark, [(1, "words")]), empty_model)
    ) == [(1, "words", "und", 0.0)]
    assert identify_languages(make_dataframe(spark, []), model).isEmpty()
