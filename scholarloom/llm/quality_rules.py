"""Quality rules based on how far a document's distributions diverge from those of its language.

Each text is described by two histograms: character classes and its language's most frequent words. These are compared
by Jensen-Shannon distance with reference histograms built from all documents in that language that pass the base rules.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from scholarloom.llm.batches import (
    TokenisedTexts,
    map_batches,
    matches,
    split_words,
    with_computed_columns,
)
from scholarloom.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    count_lines,
    count_repeated_words,
)
from scholarloom.operators.partitioning import repartition_if_needed, top_per_group
from scholarloom.sources.workspace import materialise

_COUNTS_SCHEMA = "lang string, is_word boolean, item string, count bigint"
_ALL_WORDS, _SPELT_WORDS = "words", "spelt words"
_ALPHABETIC_WORD = r"^[\p{L}\p{M}']+$"
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Distances range from 0 (identical distributions) to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.3
    common_words: int = 20
    min_reference_words: int = 1000

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


class LanguageReference(NamedTuple):
    """A language's character class counts and word counts (each common word, other alphabetic words, the rest)."""

    characters: np.ndarray
    common_words: list[str]
    words: np.ndarray


def build_language_references(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> dict[str, LanguageReference]:
    """Build reference histograms for each ``lang`` from every ``text`` that passes the base rules.

    Languages with fewer than ``min_reference_words`` words are omitted. All words are counted on the executors, and
    only each language's most frequent are collected to the driver; ties are broken lexicographically.
    """
    texts = documents.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = map_batches(
        repartition_if_needed(texts),
        partial(_count_histogram_items, limits=limits),
        _COUNTS_SCHEMA,
    )
    counts = partial_counts.groupBy("lang", "is_word", "item").agg(
        F.sum("count").alias("count")
    )
    top_n = max(
        limits.common_words, len([*CHARACTER_CLASSES, _ALL_WORDS, _SPELT_WORDS])
    )
    top_items = materialise(
        top_per_group(counts, ["lang", "is_word"], [desc("count"), "item"], top_n)
    )
    language_sizes = top_items.filter(~col("is_word") & (col("item") == _ALL_WORDS))
    eligible_languages = language_sizes.filter(
        col("count") >= limits.min_reference_words
    )

    totals, word_counts = {}, {}
    for row in sorted(
        top_items.join(eligible_languages, "lang", "left_semi").collect(),
        key=lambda row: row.place,
    ):
        (word_counts if row.is_word else totals).setdefault(row.lang, {})[row.item] = (
            row["count"]
        )

    def build_reference(language: str) -> LanguageReference:
        common_counts = dict(
            list(word_counts.get(language, {}).items())[: limits.common_words]
        )
        n_alphabetic = totals[language][_SPELT_WORDS]
        other_counts = (
            n_alphabetic - sum(common_counts.values()),
            totals[language][_ALL_WORDS] - n_alphabetic,
        )
        char_counts = [totals[language][name] for name in CHARACTER_CLASSES]
        return LanguageReference(
            np.array(char_counts),
            list(common_counts),
            np.array([*common_counts.values(), *other_counts]),
        )

    return {language: build_reference(language) for language in sorted(totals)}


def evaluate_quality(
    documents: DataFrame,
    references: dict[str, LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed on each full text, and a ``kept`` flag.

    The base metrics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier line) and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts too
    short or repetitive for meaningful histograms. Other texts are kept unless ``char_distance`` or ``word_distance``
    exceeds its threshold, which is relaxed to allow for sampling noise at the text's length.

    A text whose ``lang`` is null or has no reference is compared with the nearest reference. If there are none, its
    distances are null and only the base rules apply. Null text is treated as empty and fails. Rows are evaluated
    independently. Existing columns with the names above are overwritten and all others are preserved.
    """
    evaluate_batch = partial(_evaluate_batch, references=references, limits=limits)
    return with_computed_columns(
        repartition_if_needed(documents),
        ["text", "lang"],
        _VERDICT_SCHEMA,
        evaluate_batch,
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the ``reference`` counts."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()

    def entropy(probabilities: np.ndarray) -> np.ndarray:
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _sampling_noise_bound(n_bins: int, sample_sizes: np.ndarray) -> np.ndarray:
    """Return twice the expected squared distance of a sample from the reference, a bound that noise rarely exceeds."""
    return 2 * (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))


def _normalise_vocabulary(words: TokenisedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip trailing full stops and commas."""
    return pc.ascii_rtrim(pc.utf8_lower(words.vocabulary), ".,")


def _count_histogram_items(
    batches: Iterable[pa.RecordBatch], limits: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    def build_count_batch(
        language: pa.Scalar, is_word: bool, items: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        key_columns = {
            "lang": pa.repeat(language, len(items)),
            "is_word": pa.repeat(is_word, len(items)),
        }
        return pa.record_batch(key_columns | {"item": items, "count": counts})

    for batch in batches:
        words = split_words(batch["text"])
        class_counts = count_character_classes(batch["text"])
        passes_base_rules = ~limits.base_failed(
            words.per_text, count_repeated_words(words)
        )
        vocabulary = _normalise_vocabulary(words).dictionary_encode()
        is_alphabetic = matches(vocabulary.dictionary, _ALPHABETIC_WORD)
        codes = vocabulary.indices.to_numpy()[words.codes]
        counts_per_text = class_counts | {
            _ALL_WORDS: words.per_text,
            _SPELT_WORDS: words.total(is_alphabetic[codes]),
        }
        for language in batch["lang"].unique():
            row_mask = passes_base_rules & pc.equal(batch["lang"], language).to_numpy(
                zero_copy_only=False
            )
            totals = {
                name: int(counts[row_mask].sum())
                for name, counts in counts_per_text.items()
            }
            yield build_count_batch(
                language, False, pa.array(list(totals)), np.array(list(totals.values()))
            )
            counts = (
                np.bincount(codes[row_mask[words.rows]], minlength=len(is_alphabetic))
                * is_alphabetic
            )
            yield build_count_batch(
                language,
                True,
                vocabulary.dictionary.filter(counts > 0),
                counts[counts > 0],
            )


def _evaluate_batch(
    batch: pa.RecordBatch,
    references: dict[str, LanguageReference],
    limits: QualityThresholds,
) -> list:
    texts = batch["text"]
    words = split_words(texts)
    class_counts = count_character_classes(texts)
    char_counts = np.column_stack(list(class_counts.values()))
    n_chars = char_counts.sum(axis=1)
    n_repeat_words = count_repeated_words(words)
    char_distance, word_distance = _compute_distances(
        batch["lang"], char_counts, words, references
    )
    is_outlier = (
        char_distance**2
        > limits.max_char_distance**2
        + _sampling_noise_bound(len(class_counts), n_chars)
    ) | (
        word_distance**2
        > limits.max_word_distance**2
        + _sampling_noise_bound(limits.common_words + 1, words.per_text)
    )
    base_failed = limits.base_failed(words.per_text, n_repeat_words)
    base_metrics = [
        words.per_text,
        n_chars - class_counts["space"],
        class_counts["symbol"],
        count_lines(texts)[1],
        n_repeat_words,
    ]
    distances = [
        pa.array(distance, mask=np.isnan(distance))
        for distance in (char_distance, word_distance)
    ]
    return [*base_metrics, base_failed, ~(base_failed | is_outlier), *distances]


def _compute_distances(
    languages: pa.Array,
    char_counts: np.ndarray,
    words: TokenisedTexts,
    references: dict[str, LanguageReference],
) -> np.ndarray:
    """Return each text's character and word distances from its language's reference.

    Falls back to the reference with the smallest total distance. Distances are NaN where no reference applies.
    """
    reference_indices = (
        pc.index_in(languages, pa.array(list(references), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    vocabulary = _normalise_vocabulary(words)
    best_distances = np.full((2, len(languages)), np.inf)
    is_alphabetic = matches(vocabulary, _ALPHABETIC_WORD)
    for index, reference in enumerate(references.values()):
        row_mask = ((reference_indices == index) | (reference_indices < 0)) & (
            words.per_text > 0
        )
        if row_mask.any():
            n_bins = len(reference.words)
            bins = (
                pc.index_in(
                    vocabulary, pa.array(reference.common_words, vocabulary.type)
                )
                .fill_null(-1)
                .to_numpy()
            )
            bins = np.where(bins < 0, n_bins - 1 - is_alphabetic, bins)
            word_counts = np.bincount(
                words.rows * n_bins + bins[words.codes],
                minlength=len(reference_indices) * n_bins,
            ).reshape(-1, n_bins)
            distances = np.array(
                [
                    jensen_shannon(char_counts, reference.characters),
                    jensen_shannon(word_counts, reference.words),
                ]
            )
            best_distances = np.where(
                row_mask & (distances.sum(axis=0) < best_distances.sum(axis=0)),
                distances,
                best_distances,
            )
    return np.where(np.isinf(best_distances), np.nan, best_distances)
