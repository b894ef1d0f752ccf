"""Tests for the divergence rules against reference counts, and for both quality filters against unseen labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from scholarloom.llm import batches, jobs
from scholarloom.llm.quality_classifier import fit_quality_model, score_quality
from scholarloom.llm.quality_rules import (
    jensen_shannon,
    evaluate_quality,
    build_language_references,
)
from scholarloom.llm.weak_labels import ABSTAIN, LabelModel
from tests.llm.support import (
    make_dataframe,
    sorted_rows,
    make_random_text,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id: int, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return dict(
        zip(
            BASE_COLUMNS,
            [
                doc_id,
                len(words),
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
                base_failed,
            ],
        )
    )


def sentences(seed: int, n_words: int, stop_words: str = "the of and") -> str:
    """Generate synthetic prose in which every third word is a stop word."""
    rng = random.Random(seed)
    words = [
        word if i % 3 else rng.choice(stop_words.split())
        for i, word in enumerate(make_random_text(seed, n_words).split())
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def compute_retention_by_quality(verdicts_df, data_dir: str) -> dict[int, float]:
    kept_by_doc = {row.doc_id: row.kept for row in verdicts_df.collect()}
    labels = [
        row for row in load_rows(data_dir, "labels") if row["doc_id"] in kept_by_doc
    ]
    return {
        quality: np.mean(
            [kept_by_doc[row["doc_id"]] for row in labels if row["quality"] == quality]
        )
        for quality in (0, 1)
    }


def test_rules_match_reference_metrics_and_labels_on_sample_corpus(spark, sample):
    verdicts_df = jobs.divergence_verdicts(spark, sample)
    expected = [
        compute_base_metrics(row["doc_id"], row["text"])
        for row in load_rows(sample, "documents")
    ]
    assert_same_rows(verdicts_df.select(BASE_COLUMNS), expected)
    retention_rates = compute_retention_by_quality(
        verdicts_df.filter("NOT base_failed"), sample
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_base_metrics_match_reference_on_edge_case_texts(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 3000)
    rng = random.Random(0)
    fragments = [*"aab #|\n\n\t\r\x0b\x1c\xa0é😀\x00", " a b c ", "\na b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [None, "", "a b", "c a b", "c", sentences(0, 100_000)]
    rows = [
        (doc_id, text, rng.choice(["xx", None])) for doc_id, text in enumerate(texts)
    ] + [(None, "a", None)] * 2
    corpus_df = with_clashing_columns(make_dataframe(spark, rows, LABELLED_SCHEMA))
    verdicts_df = evaluate_quality(corpus_df, build_language_references(corpus_df))
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [compute_base_metrics(doc_id, text) for doc_id, text, _ in rows],
    )
    assert verdicts_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_builds_reference_for_smallest_of_many_languages(spark):
    rows = [(seed, sentences(seed, 1100), f"lang{seed}") for seed in range(300)]
    corpus_df = make_dataframe(
        spark,
        [*rows, (300, sentences(300, 1000, "der und zu"), "small")],
        LABELLED_SCHEMA,
    )
    references = build_language_references(corpus_df)
    assert len(references) == 301
    assert evaluate_quality(corpus_df, references).filter("NOT kept").isEmpty()


def test_evaluates_texts_against_their_language_reference(spark):
    stop_words_by_lang = {"en": "the of and", "de": "der und zu"}
    reference_rows = [
        (seed, sentences(seed, 200, words), lang)
        for lang, words in stop_words_by_lang.items()
        for seed in range(30)
    ]
    references = build_language_references(
        make_dataframe(
            spark, [*reference_rows, (0, sentences(0, 60), "rare")], LABELLED_SCHEMA
        )
    )
    assert set(references) == set(stop_words_by_lang)
    assert all(
        set(references[lang].common_words[:3]) == set(words.split())
        for lang, words in stop_words_by_lang.items()
    )
    assert references["en"].words.sum() == 30 * 200

    english_text = sentences(99, 300)
    cases = [
        (english_text, "en", True),
        (english_text, "de", False),
        (english_text, None, True),
        (english_text, "rare", True),
    ]
    cases += [
        (english_text.upper(), "en", False),
        (make_random_text(1, 300), "en", False),
        (sentences(5, 50), "en", True),
    ]
    cases_df = make_dataframe(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
        LABELLED_SCHEMA,
    )
    verdicts = evaluate_quality(cases_df, references).orderBy("doc_id").collect()
    assert [row.kept for row in verdicts] == [
        expected_kept for *_, expected_kept in cases
    ]
    assert set(
        sorted_rows(evaluate_quality(cases_df, {}).select("kept", "word_distance"))
    ) == {(True, None)}


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([1, 1, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.55, 0.5])
    true_labels = rng.random(50_000) < 0.7
    votes = np.where(
        rng.random((len(true_labels), 6)) < accuracies,
        true_labels[:, None],
        ~true_labels[:, None],
    )
    votes = np.where(rng.random(votes.shape) < 0.3, ABSTAIN, votes)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03) and model.shares[
        1
    ] == pytest.approx(0.7, abs=0.03)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.05
    )


def test_classifier_agrees_with_unseen_labels(spark, sample):
    retention_rates = compute_retention_by_quality(
        jobs.quality_scores(spark, sample), sample
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_classifier_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [
        (seed, sentences(seed, 120) if seed < 60 else f"BUY{seed}!! " * 90)
        for seed in range(80)
    ]
    corpus_df = with_clashing_columns(
        make_dataframe(
            spark, [*rows, rows[0], (None, sentences(0, 50_000)), (81, None), (82, " ")]
        )
    )
    model = fit_quality_model(corpus_df, training_documents=60)
    np.testing.assert_allclose(
        fit_quality_model(corpus_df.repartition(5), training_documents=60).weights,
        model.weights,
    )
    scored_rows = score_quality(corpus_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows if row.kept) == Counter(
        [*range(60), 0, None]
    )
    assert [row.score for row in scored_rows if row.doc_id in (81, 82)] == [0, 0]


def test_handles_empty_input(spark):
    empty_df = make_dataframe(spark, [], LABELLED_SCHEMA)
    assert evaluate_quality(empty_df, build_language_references(empty_df)).isEmpty()
    assert score_quality(empty_df, fit_quality_model(empty_df)).isEmpty()
