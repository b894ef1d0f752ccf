"""Weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristics vote on every document, and a label model estimates their accuracies from the joint vote counts.
Its posteriors are the soft labels for a logistic regression on hashed features, which generalises to documents where
the heuristics abstain or disagree.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from scholarloom.llm.batches import (
    TokenisedTexts,
    lengths_to_offsets,
    hash_texts,
    matches,
    split_words,
    with_computed_columns,
)
from scholarloom.llm.columns import deterministic_uniform
from scholarloom.llm.text_statistics import is_first_occurrence
from scholarloom.llm.weak_labels import LABELLERS, Labeller, LabelModel, apply_labellers
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.sources.workspace import release_materialised, materialise

NUM_FEATURES = 1 << 18
TRAINING_DOCUMENTS = 20_000
MIN_SCORE = 0.5
_SHARDS, _ROUNDS, _STEPS_PER_ROUND = 8, 3, 100
_DOCUMENTS_PER_STEP = 32
_LEARNING_RATE = 1.0
# Damps each feature's first AdaGrad updates; otherwise a word seen once would get as large a step as a frequent one.
_INITIAL_ACCUMULATOR = 1e-3
# A word's shape is the bitmask of the patterns it matches.
_SHAPE_PATTERNS = (
    r"\p{Ll}",
    r"^\p{Lu}",
    r".\p{Lu}",
    r"\p{N}",
    r"[.,]$",
    r"[^\p{L}\p{M}\p{N}.,]",
)
_BIAS_INDEX = NUM_FEATURES - 1


class QualityModel(NamedTuple):
    """Classifier weights and the label model's estimated accuracy for each labeller."""

    weights: np.ndarray
    accuracies: dict[str, float]


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on about ``training_documents``, sampled by ``doc_id``.

    Only the weights and one count per distinct vote vector are collected, so driver memory does not grow with the
    corpus. Training uses a fixed number of shards, averaged after every round, so the model is independent of row order
    and cluster configuration. Null text is treated as empty, and rows are not deduplicated. Empty input produces
    all-zero weights.
    """
    texts = repartition_if_needed(documents.select("doc_id", "text"))

    def compute_votes(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                map(
                    bytes,
                    apply_labellers(
                        batch["text"], split_words(batch["text"]), labellers
                    ),
                ),
                pa.binary(),
            )
        ]

    vote_counts = sorted(
        with_computed_columns(texts, ["text"], "votes binary", compute_votes)
        .groupBy("votes")
        .count()
        .collect()
    )
    counts = np.array([count for _, count in vote_counts], np.int64)
    label_model = LabelModel.fit(
        np.array([list(votes) for votes, _ in vote_counts], int).reshape(
            -1, len(labellers)
        ),
        counts,
    )

    def build_examples(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        return [
            label_model.posterior(apply_labellers(batch["text"], words, labellers)),
            *_build_sparse_features(words),
        ]

    sample = texts.filter(
        deterministic_uniform(col("doc_id"))
        < training_documents / max(int(counts.sum()), 1)
    )
    examples = with_computed_columns(
        sample,
        ["text"],
        "label double, features array<int>, values array<float>",
        build_examples,
    )
    examples = materialise(
        examples.select(
            xxhash64("doc_id", "text").alias("order"), "label", "features", "values"
        )
    )
    weights = np.zeros(NUM_FEATURES)
    for round_index in range(_ROUNDS):
        weights = _train_round(weights, examples, round_index)
    release_materialised(examples)
    return QualityModel(
        weights, dict(zip(labellers, label_model.accuracies().tolist()))
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``kept`` (``score >= min_score``).

    Null texts and texts without words score 0. Rows are scored independently. Existing ``score`` and ``kept`` columns
    are overwritten and all other columns are preserved.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = split_words(batch["text"])
        logits = words.total(
            broadcast_weights.value[_hash_features(words)].sum(axis=0)
        ) / np.maximum(words.per_text, 1)
        scores = _sigmoid(logits + broadcast_weights.value[_BIAS_INDEX]) * (
            words.per_text > 0
        )
        return [scores, scores >= min_score]

    return with_computed_columns(
        repartition_if_needed(documents),
        ["text"],
        "score double, kept boolean",
        score_batch,
    )


def _hash_features(words: TokenisedTexts) -> np.ndarray:
    """Return two hashed features per word: its lowercased unigram and a bigram of shapes and first-occurrence flags."""
    shapes = sum(
        matches(words.vocabulary, pattern).astype(int) << bit
        for bit, pattern in enumerate(_SHAPE_PATTERNS)
    )
    shape_codes = 2 * shapes[words.codes] + is_first_occurrence(words)
    previous_codes = np.where(
        np.diff(words.rows, prepend=-1) == 0, np.roll(shape_codes, 1) + 1, 0
    )
    word_hashes = (hash_texts(pc.utf8_lower(words.vocabulary)) % _BIAS_INDEX).astype(
        int
    )
    return np.array(
        [
            word_hashes[words.codes],
            (previous_codes << len(_SHAPE_PATTERNS) + 1 | shape_codes) % _BIAS_INDEX,
        ]
    )


def _build_sparse_features(words: TokenisedTexts) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct feature indices and their counts, normalised by its word count."""
    flat_indices, counts = np.unique(
        words.rows * NUM_FEATURES + _hash_features(words), return_counts=True
    )
    rows, features = np.divmod(flat_indices, NUM_FEATURES)
    offsets = lengths_to_offsets(
        np.bincount(rows, minlength=len(words.per_text))
    ).astype(np.int32)
    values = (counts / words.per_text[rows]).astype(np.float32)
    return pa.ListArray.from_arrays(
        offsets, features.astype(np.int32)
    ), pa.ListArray.from_arrays(offsets, values)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train_round(weights: np.ndarray, examples: DataFrame, seed: int) -> np.ndarray:
    """Run one round of parameter mixing: train each shard from ``weights`` and apply the size-weighted mean delta."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = (
            _adagrad(
                broadcast_weights.value, _iter_minibatches(shard.sort_by("order"), seed)
            )
            - broadcast_weights.value
        )
        return pa.table(
            {"examples": [len(shard)], "change": [delta.astype(np.float32).tobytes()]}
        )

    shards = examples.withColumn("shard", pmod("order", _SHARDS)).groupBy("shard")
    results = sorted(
        shards.applyInArrow(train_shard, "examples bigint, change binary").collect()
    )
    broadcast_weights.unpersist()
    num_examples = sum(size for size, _ in results)
    return weights + sum(
        size / num_examples * np.frombuffer(delta, np.float32)
        for size, delta in results
    )


def _iter_minibatches(shard: pa.Table, seed: int) -> Iterator[pa.RecordBatch]:
    (examples,) = shard.combine_chunks().to_batches()
    batch_indices = np.resize(
        np.random.default_rng(seed).permutation(len(shard)),
        (_STEPS_PER_ROUND, _DOCUMENTS_PER_STEP),
    )
    return map(examples.take, batch_indices)


def _adagrad(
    initial_weights: np.ndarray, minibatches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    weights = initial_weights.copy()
    accumulator = np.full(NUM_FEATURES, _INITIAL_ACCUMULATOR)
    for batch in minibatches:
        rows = np.append(
            batch["features"].value_parent_indices(), np.arange(len(batch))
        )
        features = np.append(
            batch["features"].flatten(), np.full(len(batch), _BIAS_INDEX)
        )
        values = np.append(batch["values"].flatten(), np.ones(len(batch)))
        errors = (
            _sigmoid(np.bincount(rows, weights[features] * values))
            - batch["label"].to_numpy()
        )
        active_features, inverse_indices = np.unique(features, return_inverse=True)
        gradient = np.bincount(inverse_indices, errors[rows] * values) / len(batch)
        accumulator[active_features] += gradient**2
        weights[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[active_features])
        )
    return weights
