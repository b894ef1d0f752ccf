"""Language identification with one unigram model per language over a shared, public vocabulary of word pieces.

A word's probability is marginalised over all its segmentations, and each language's piece probabilities are fitted to
that marginal by expectation-maximisation (EM). A text is assigned the language with the highest likelihood.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from scholarloom.llm.batches import (
    BroadcastModel,
    TokenisedTexts,
    from_utf8,
    map_batches,
    matches,
    split_words,
    to_utf8,
    with_computed_columns,
)
from scholarloom.llm.columns import deterministic_uniform
from scholarloom.llm.lattice import Lattice, Vocabulary
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.workspace import release_materialised, materialise

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5000
EM_STEPS = 3
MIN_SCORE = 0.5
# Bounds the model size: every task holds a probability for each (language, piece) pair.
MAX_LANGUAGES = 256
# Probability mass spread uniformly over all pieces, so that no word has zero probability in any language.
_SMOOTHING = 0.01
_LETTERS_ONLY = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else 32
        for byte in range(256)
    ],
    "u1",
)


class LanguageModel(NamedTuple):
    """Unigram piece probabilities, with one row per language and the languages in sorted order."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    *,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    steps: int = EM_STEPS,
) -> LanguageModel:
    """Fit a unigram model for each ``lang`` that has ``text``, using whole documents sampled by ``doc_id``.

    Each language contributes ``documents_per_language`` documents on average, or all of them if it has fewer. Rows with
    a null language or text are ignored; if none remain, the model has no languages. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.dropna(subset="lang").selectExpr(
        "doc_id", "string(lang)", "string(text)"
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    rates = [documents_per_language / count for count in doc_counts.values()]
    sampling_rates = create_local_dataframe(
        labelled.sparkSession, "lang string, rate double", list(doc_counts), rates
    )
    sample = (
        repartition_if_needed(labelled)
        .join(broadcast(sampling_rates), "lang")
        .filter(deterministic_uniform(col("doc_id")) < col("rate"))
    )
    partial_counts = map_batches(
        sample.select("lang", "text"),
        _count_words,
        "lang string, text string, count bigint",
    )
    word_counts = materialise(
        partial_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    )

    model = LanguageModel(
        vocabulary,
        sorted(doc_counts),
        np.full((len(doc_counts), vocabulary.size), 1 / vocabulary.size),
    )
    for _ in range(steps):
        model = _run_em_step(model, repartition_if_needed(word_counts))
    release_materialised(word_counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its posterior probability as ``score``.

    The prior is uniform over the model's languages plus a background language with uniform piece probabilities, so
    out-of-distribution text scores near 0. Ties go to the first language in sorted order. Text that is null or has no
    letters gets ``und`` with a score of 0, as does all text if the model has no languages. Each row is classified
    independently, using only its text. Existing ``lang_pred`` and ``score`` columns are replaced; all others are kept.
    """
    broadcast_model = BroadcastModel(documents.sparkSession, model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        repartition_if_needed(documents),
        ["text"],
        schema,
        lambda batch: _predict(broadcast_model.value, batch["text"]),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows, unchanged, for which :func:`identify_languages` finds a language scoring at least ``min_score``."""
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts into lower-cased runs of ASCII letters and non-ASCII characters."""
    data, offsets = to_utf8(pc.utf8_lower(texts))
    return split_words(from_utf8(_LETTERS_ONLY[data], offsets))


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        words = _words(batch["text"])
        distinct_words = words.vocabulary.cast(pa.string())
        counts = np.bincount(words.codes)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(distinct_words)),
                "text": distinct_words,
                "count": counts,
            }
        )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM step over the distinct words. Only the aggregated piece counts are collected to the driver."""
    broadcast_model = BroadcastModel(word_counts.sparkSession, model)

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, languages, probabilities = broadcast_model.value
        counts = {}
        for language, batch in _split_by_language(batches):
            piece_probs = probabilities[languages.index(language)]
            expected = Lattice(vocabulary, batch["text"]).expected_counts(
                piece_probs, batch["count"].to_numpy()
            )
            counts[language] = counts.get(language, 0) + expected
        for language, expected in counts.items():
            piece_ids = np.flatnonzero(expected)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(piece_ids)),
                    "piece": piece_ids,
                    "count": expected[piece_ids],
                }
            )

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "lang string, piece bigint, count double"
    )
    total_counts = (
        partial_counts.groupBy("lang", "piece")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        total_counts["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), model.vocabulary.size))
    counts[language_indices, total_counts["piece"].to_numpy()] = total_counts[
        "count"
    ].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        model.vocabulary,
        list(languages),
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1],
    )


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    if not model.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    words = _words(texts)
    lattice = Lattice(model.vocabulary, words.vocabulary)
    candidates = [
        *model.probabilities,
        np.full(model.vocabulary.size, 1 / model.vocabulary.size),
    ]
    log_likelihoods = np.array(
        [
            words.total(lattice.log_likelihoods(piece_probs)[words.codes])
            for piece_probs in candidates
        ]
    )
    has_letter = matches(texts, r"\p{L}")
    best_indices = np.where(
        has_letter, log_likelihoods[:-1].argmax(axis=0), len(model.languages)
    )
    relative_likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    posterior = relative_likelihoods[:-1].max(axis=0) / relative_likelihoods.sum(axis=0)
    return (
        pa.array([*model.languages, UNDETERMINED]).take(best_indices),
        has_letter * posterior,
    )
