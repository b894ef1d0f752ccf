"""Distributed skip-gram training for corpora and vocabularies of any size.

Spark ML's ``Word2Vec`` collects the vocabulary on the driver and broadcasts the whole model, which does not scale to
author names without a minimum count. Here the model is a DataFrame. One epoch is split into rounds: each shard of a
round is joined with the vectors of only its own tokens and trains them, then a shuffle by token sums the deltas of all
shards. All fields train in one job, each with its own model. When a task trains several shards of a field, they form a
shard group (the ``crew`` column), which fetches each token's vectors once and pre-aggregates its deltas.

Duplicate sentences are counted before the first shuffle, and their copies are then distributed evenly across shards.
Every copy is trained on, but a journal that makes up a third of the table causes no task skew.

The objective is skip-gram with negative sampling (Mikolov et al., 2013), in mini-batches with shared negative samples
(Ji et al., 2016). Sharding depends only on the texts and the seed, so neither row order nor cluster size affects the
vectors.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    when,
    zeroifnull,
)

from scholarloom.functions.columns import index_range, sum_if
from scholarloom.functions.matrices import (
    to_contiguous_array,
    pack_rows,
    to_lists,
    unpack,
)
from scholarloom.operators.partitioning import hash_bucket
from scholarloom.operators.vector_sums import Chunk, sum_by_key
from scholarloom.operators.vocabulary import TOKEN_KEYS, count_distinct_texts
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import VECTOR_SIZE
from scholarloom.sources.workspace import (
    release_materialised,
    materialise,
    materialise_and_measure,
)

TOKEN_VECTORS_SCHEMA = (
    "field_name string, token string, occurrences bigint, embedding array<float>"
)
# ``moved`` is the delta of a token's word and context vectors from their initial values; ``visits`` counts its uses.
_TRAINING_STATE_SCHEMA = "field_name string, token string, visits bigint, moved binary"
_SHARD_GROUP_KEYS = ("task", "field_name", "crew")

# Up to this many shards, shard count and shard size both grow with the square root of a field's token count.
_SHARDS_AT_FULL_SIZE = 32
_MAX_SHARDS_PER_TASK = 16
# A shard group may load all of its field's word vectors, so shards are grouped only if those fit in this many values.
_MOST_VALUES_PER_CREW = 2**24
_TOKEN_BATCH_SIZE = 4096
_PAIRING_BATCH_SIZE = 100_000
_PAIRS_PER_STEP = 256
_NEGATIVES_PER_STEP = 32
# A very frequent token accumulates many updates per step, and from many shards per round. Clipping the summed updates
# to these norms prevents divergence without affecting infrequent tokens.
_MAX_UPDATE_NORM = 0.25
_MAX_COMBINED_UPDATE_NORM = 0.5


@dataclass(frozen=True)
class SkipGramConfig:
    """Training hyperparameters. ``shard_tokens`` bounds the runtime and memory usage of one shard."""

    dimensions: int = VECTOR_SIZE
    window: int = 5
    step: float = 0.025
    negatives: int = 5
    min_count: int = 0
    seed: int = 1
    shard_tokens: int = 250_000

    def shards_for(self, tokens: int) -> int:
        full_shards = tokens / self.shard_tokens
        return math.ceil(
            max(1, full_shards, math.sqrt(full_shards * _SHARDS_AT_FULL_SIZE))
        )

    def rounds_for(self, tokens: int) -> int:
        """Return the number of rounds. More shards need more synchronisation: 5 rounds for 100, 45 for a million."""
        return max(1, math.ceil(math.log(self.shards_for(tokens), 8) ** 2))


class TrainingBatch(NamedTuple):
    """A mini-batch of centre-context pairs, and the fraction of the shard processed before it."""

    centres: np.ndarray
    contexts: np.ndarray
    done: float


@dataclass(frozen=True)
class Corpus:
    """Each field's distinct sentences with their ``copies``, and its total token count in multi-token sentences."""

    sentences: DataFrame
    tokens: dict[str, int]

    @classmethod
    def of(cls, rows: DataFrame, fields: Sequence[str]) -> Self:
        """Tokenise and materialise the rows for reuse across training runs."""
        sentence_counts = (
            count_distinct_texts(rows, fields)
            .groupBy("field_name", "tokens")
            .agg(F.sum("copies").alias("copies"))
        )
        length = F.size("tokens")
        count_exprs = {
            name: sum_if(
                (col("field_name") == name) & (length > 1), length * col("copies")
            )
            for name in fields
        }
        sentences, token_counts = materialise_and_measure(
            sentence_counts, **count_exprs
        )
        return cls(sentences, {name: token_counts[name] or 0 for name in fields})

    def vectors(self, config: SkipGramConfig = SkipGramConfig()) -> DataFrame:
        """Train for one epoch and return ``occurrences`` and ``embedding`` for each field and token.

        Tokens rarer than ``min_count`` are used as context but omitted from the output.
        """

        def append_embeddings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("moved").append_column(
                    "embedding", to_lists(_compute_current_vectors(batch, config)[:, 0])
                )

        return (
            self.sentences.select(
                "field_name", "copies", explode("tokens").alias("token")
            )
            .groupBy(TOKEN_KEYS)
            .agg(F.sum("copies").alias("occurrences"))
            .filter(col("occurrences") >= config.min_count)
            .join(self.progress(config).drop("visits"), TOKEN_KEYS, "left")
            .mapInArrow(append_embeddings, TOKEN_VECTORS_SCHEMA)
        )

    def progress(self, config: SkipGramConfig) -> DataFrame:
        """Run all training rounds and return each trained token's ``visits`` and vector deltas (``moved``)."""
        (shards, num_tasks), rounds = self.crews(config), self._rounds(config)
        state = materialise(
            _train_shards(shards.filter(col("round") == 0), num_tasks, rounds, config)
        )
        for round_index in range(1, rounds):
            previous_state = state
            sentences = shards.filter(col("round") == round_index)
            state = materialise(
                _train_round(sentences, previous_state, num_tasks, rounds, config)
            )
            release_materialised(previous_state)
        return state

    def crews(self, config: SkipGramConfig) -> tuple[DataFrame, int]:
        """Return :meth:`shards` with ``task`` and shard group (``crew``) columns, and the number of tasks per round."""
        num_shards = sum(self._widths(config))
        parallelism = self.sentences.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_shards,
            parallelism * math.ceil(num_shards / (parallelism * _MAX_SHARDS_PER_TASK)),
        )
        vocabulary_sizes = self._vocabulary_sizes if num_tasks < num_shards else {}
        groupable_fields = [
            name
            for name, size in vocabulary_sizes.items()
            if size * config.dimensions <= _MOST_VALUES_PER_CREW
        ]
        task_id = floor(col("shard").cast("bigint") * num_tasks / num_shards).cast(
            "int"
        )
        group_id = when(col("field_name").isin(groupable_fields), -1).otherwise(
            col("shard")
        )
        return (
            self.shards(config).withColumns({"task": task_id, "crew": group_id}),
            num_tasks,
        )

    def shards(self, config: SkipGramConfig) -> DataFrame:
        """Return the multi-token sentences with the number of ``copies`` assigned to each ``round`` and ``shard``."""
        rounds = self._rounds(config)
        shard_counts = self._widths(config)

        def lookup_by_field(values: Iterable[int]) -> Column:
            return coalesce(
                *(
                    when(col("field_name") == name, value)
                    for name, value in zip(self.tokens, values)
                )
            )

        num_buckets = lookup_by_field(shard_counts) * rounds
        bucket = (
            hash_bucket(["tokens"], num_buckets, f"seed {config.seed}") + col("turn")
        ) % num_buckets
        bucket_offset = explode(index_range(least("copies", num_buckets)))
        exploded_sentences = self.sentences.filter(F.size("tokens") > 1).withColumn(
            "turn", bucket_offset
        )
        return exploded_sentences.select(
            (bucket % rounds).alias("round"),
            (
                lookup_by_field(accumulate(shard_counts, initial=0))
                + floor(bucket / rounds)
            )
            .cast("int")
            .alias("shard"),
            "field_name",
            "tokens",
            ceil((col("copies") - col("turn")) / num_buckets).alias("copies"),
        )

    def _rounds(self, config: SkipGramConfig) -> int:
        return config.rounds_for(max(self.tokens.values()))

    def _widths(self, config: SkipGramConfig) -> list[int]:
        """Return the number of shards per round for each field."""
        return [
            math.ceil(config.shards_for(token_count) / self._rounds(config))
            for token_count in self.tokens.values()
        ]

    @cached_property
    def _vocabulary_sizes(self) -> dict[str, int]:
        """The approximate number of distinct training tokens per field."""
        training_tokens = self.sentences.filter(F.size("tokens") > 1).select(
            "field_name", explode("tokens").alias("token")
        )
        return dict(
            training_tokens.groupBy("field_name")
            .agg(approx_count_distinct("token"))
            .collect()
        )


def train_vectors(
    rows: DataFrame, fields: Sequence[str], config: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Build a corpus for a single training run and return its :meth:`Corpus.vectors`."""
    return Corpus.of(rows, fields).vectors(config)


def _train_round(
    sentences: DataFrame,
    state: DataFrame,
    num_tasks: int,
    rounds: int,
    config: SkipGramConfig,
) -> DataFrame:
    """Train one round and return the updated state. Token lookups are deduplicated per shard group."""

    @arrow_udf("binary")
    def add_deltas(previous_deltas: pa.Array, new_deltas: pa.Array) -> pa.Array:
        return pack_rows(
            _unpack_deltas(previous_deltas, config) + _unpack_deltas(new_deltas, config)
        )

    required_tokens = sentences.select(
        *_SHARD_GROUP_KEYS, explode("tokens").alias("token")
    ).distinct()
    prior_deltas = required_tokens.join(state.drop("visits"), TOKEN_KEYS)
    updates = _train_shards(sentences, num_tasks, rounds, config, prior_deltas).toDF(
        *TOKEN_KEYS, "new_visits", "change"
    )
    visits = (zeroifnull("visits") + zeroifnull("new_visits")).alias("visits")
    return state.join(updates, TOKEN_KEYS, "full").select(
        *TOKEN_KEYS, visits, add_deltas("moved", "change").alias("moved")
    )


def _train_shards(
    sentences: DataFrame,
    num_tasks: int,
    rounds: int,
    config: SkipGramConfig,
    prior_deltas: DataFrame | None = None,
) -> DataFrame:
    """Train one round's shards from the initial vectors plus any ``prior_deltas``, and aggregate their updates."""

    def train_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = (
            (
                batch.filter(batch["moved"].is_null()),
                batch.filter(batch["moved"].is_valid()),
            )
            for batch in batches
        )
        group_sentences, group_deltas = (
            pa.Table.from_batches(part).combine_chunks() for part in zip(*split_batches)
        )
        yield from _train_shard_group(group_sentences, group_deltas, rounds, config)

    def build_state_batches(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
        for tokens, sums in chunks:
            visits = pa.array(sums[:, -1].astype(np.int64))
            yield tokens.append_column("visits", visits).append_column(
                "moved", pack_rows(_clip_combined_updates(sums[:, :-1]))
            )

    prior_deltas = prior_deltas or create_local_dataframe(
        sentences.sparkSession, "token string, moved binary"
    )
    updates = (
        sentences.unionByName(prior_deltas, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .groupBy(*_SHARD_GROUP_KEYS)
        .applyInArrow(train_group, "field_name string, token string, vector binary")
    )
    return sum_by_key(updates, build_state_batches, _TRAINING_STATE_SCHEMA, np.float32)


def _train_shard_group(
    sentences: pa.Table, prior_deltas: pa.Table, rounds: int, config: SkipGramConfig
) -> Iterator[pa.RecordBatch]:
    """Train shards of one field, each from the same starting vectors, and sum their updates.

    Each sum is emitted as float32, followed by its rounding residual, so the total does not depend on shard grouping.
    """
    shard_ids = sentences["shard"].unique()
    shard_updates = (
        _train_shard(
            sentences.filter(pc.field("shard") == shard_id),
            prior_deltas,
            rounds,
            config,
        )
        for shard_id in shard_ids
    )
    if len(shard_ids) == 1:
        yield from next(shard_updates).to_batches(_TOKEN_BATCH_SIZE)
        return
    vocabulary = to_contiguous_array(sentences["tokens"]).flatten().unique()
    sums = np.zeros((len(vocabulary), 2 * (config.dimensions + 2) + 1))
    for updates in shard_updates:
        sums[pc.index_in(updates["token"], vocabulary).to_numpy()] += unpack(
            updates["vector"], np.float32
        )
    tokens = pa.record_batch(
        [pa.repeat(sentences["field_name"][0], len(vocabulary)), vocabulary], TOKEN_KEYS
    )
    for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
        batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
        rounded = sums[batch_slice].astype(np.float32)
        for part in (rounded, (sums[batch_slice] - rounded).astype(np.float32)):
            yield tokens[batch_slice].append_column("vector", pack_rows(part)).filter(
                part.any(axis=1)
            )


def _train_shard(
    sentences: pa.Table, prior_deltas: pa.Table, rounds: int, config: SkipGramConfig
) -> pa.Table:
    """Train one shard. Return each token's two vector deltas, each with its norm and squared norm, and its count."""
    shard_info = (
        sentences.slice(0, 1).select(["field_name", "round", "shard"]).to_pylist()[0]
    )
    rng = np.random.default_rng(
        [abs(config.seed), shard_info["round"], shard_info["shard"]]
    )
    sorted_indices = pc.sort_indices(
        pc.binary_join(sentences["tokens"], " ")
    ).to_numpy()
    shuffled_indices = rng.permutation(
        np.repeat(sorted_indices, sentences["copies"].to_numpy()[sorted_indices])
    )
    shuffled = to_contiguous_array(sentences["tokens"]).take(shuffled_indices)
    encoded = shuffled.flatten().dictionary_encode()
    words = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary

    tokens = pa.table(
        {
            "field_name": pa.repeat(shard_info["field_name"], len(vocabulary)),
            "token": vocabulary,
        }
    )
    aligned_deltas = prior_deltas["moved"].take(
        pc.index_in(vocabulary, prior_deltas["token"])
    )
    start_vectors = _compute_current_vectors(
        tokens.append_column("moved", aligned_deltas), config
    )
    vectors = start_vectors.copy()
    token_counts = np.bincount(words)
    steps = _generate_training_batches(
        words, shuffled.value_lengths().to_numpy(), config.window, rng
    )
    steps_with_epoch_progress = (
        step._replace(done=(shard_info["round"] + step.done) / rounds) for step in steps
    )
    _run_gradient_descent(
        vectors[:, 0],
        vectors[:, 1],
        steps_with_epoch_progress,
        token_counts**0.75,
        config,
        rng,
    )

    norms = np.linalg.norm(vectors - start_vectors, axis=2, keepdims=True)
    updates = np.concatenate(
        [vectors - start_vectors, norms, norms**2], axis=2
    ).reshape(len(tokens), -1)
    return tokens.append_column(
        "vector", pack_rows(np.column_stack([updates, token_counts.astype(np.float32)]))
    )


def _clip_combined_updates(sums: np.ndarray) -> np.ndarray:
    """Clip the summed deltas to ``_MAX_COMBINED_UPDATE_NORM`` or a typical single-shard norm, whichever is larger."""
    sums = sums.reshape(len(sums), 2, -1)
    deltas = sums[..., :-2]
    norm_sums = sums[..., -2:-1]
    squared_norm_sums = sums[..., -1:]
    max_norms = np.maximum(
        squared_norm_sums / np.where(norm_sums > 0, norm_sums, 1),
        _MAX_COMBINED_UPDATE_NORM,
    )
    clipped = (
        deltas
        * max_norms
        / np.maximum(np.linalg.norm(deltas, axis=2, keepdims=True), max_norms)
    )
    return clipped.reshape(len(sums), -1).astype(np.float32)


def _compute_current_vectors(
    tokens: pa.Table | pa.RecordBatch, config: SkipGramConfig
) -> np.ndarray:
    """Return each token's word and context vectors: hash-based initial values plus the deltas in ``moved``.

    Context vectors are initialised to roughly unit norm instead of the usual zero, so a shard learns from its very
    first pair, and in the same directions as all other shards.
    """
    dimensions = config.dimensions
    token_keys = zip(tokens["field_name"].to_pylist(), tokens["token"].to_pylist())
    hash_bytes = b"".join(
        hashlib.shake_128(f"{config.seed} {f} {t}".encode()).digest(4 * dimensions)
        for f, t in token_keys
    )
    noise = (
        np.frombuffer(hash_bytes, "<i2").reshape(-1, 2, dimensions).astype(np.float32)
        / 2**16
    )
    scales = np.array([[1 / dimensions], [math.sqrt(12 / dimensions)]], np.float32)
    return noise * scales + _unpack_deltas(tokens["moved"], config).reshape(noise.shape)


def _unpack_deltas(
    packed_deltas: pa.Array | pa.ChunkedArray, config: SkipGramConfig
) -> np.ndarray:
    matrix = np.zeros((len(packed_deltas), 2 * config.dimensions), np.float32)
    if packed_deltas.null_count < len(packed_deltas):
        matrix[np.asarray(packed_deltas.is_valid())] = unpack(
            packed_deltas.drop_null(), np.float32
        )
    return matrix


def _generate_training_batches(
    words: np.ndarray,
    sentence_lengths: np.ndarray,
    window: int,
    rng: np.random.Generator,
) -> Iterator[TrainingBatch]:
    """Yield mini-batches of centre-context pairs, using a random window size per word within sentence boundaries."""
    positions = np.arange(len(words)) - np.repeat(
        np.cumsum(sentence_lengths) - sentence_lengths, sentence_lengths
    )
    window_sizes = rng.integers(1, window + 1, len(words))
    left_window = np.minimum(window_sizes, positions)
    right_window = np.minimum(
        window_sizes, np.repeat(sentence_lengths, sentence_lengths) - 1 - positions
    )
    offsets = np.r_[-window:0, 1 : window + 1]
    for start in range(0, len(words), _PAIRING_BATCH_SIZE):
        word_slice = slice(start, start + _PAIRING_BATCH_SIZE)
        centre_indices, offset_indices = np.nonzero(
            (offsets >= -left_window[word_slice, None])
            & (offsets <= right_window[word_slice, None])
        )
        centres = words[start + centre_indices]
        contexts = words[start + centre_indices + offsets[offset_indices]]
        for batch_start in range(0, len(centre_indices), _PAIRS_PER_STEP):
            batch_slice = slice(batch_start, batch_start + _PAIRS_PER_STEP)
            yield TrainingBatch(
                centres[batch_slice],
                contexts[batch_slice],
                int(start + centre_indices[batch_start]) / len(words),
            )


def _run_gradient_descent(
    word_vectors: np.ndarray,
    context_vectors: np.ndarray,
    steps: Iterable[TrainingBatch],
    noise_weights: np.ndarray,
    config: SkipGramConfig,
    rng: np.random.Generator,
) -> None:
    """Update the word and context vectors in place by SGD, decaying the learning rate to zero over the epoch."""
    cumulative_weights = np.cumsum(noise_weights)
    for centres, contexts, progress in steps:
        negatives = np.searchsorted(
            cumulative_weights, rng.random(_NEGATIVES_PER_STEP) * cumulative_weights[-1]
        )
        rows, row_indices = np.unique(centres, return_inverse=True)
        columns, column_indices = np.unique(
            np.append(negatives, contexts), return_inverse=True
        )
        negative_indices = column_indices[: len(negatives)]
        context_indices = column_indices[len(negatives) :]

        positive_counts = np.bincount(
            row_indices * len(columns) + context_indices,
            minlength=len(rows) * len(columns),
        )
        positive_counts = positive_counts.astype(np.float32).reshape(
            len(rows), len(columns)
        )
        negatives_per_pair = np.bincount(negative_indices, minlength=len(columns)) * (
            config.negatives / len(negatives)
        )
        negative_counts = np.outer(
            positive_counts.sum(axis=1), negatives_per_pair.astype(np.float32)
        )

        word_batch = word_vectors[rows]
        context_batch = context_vectors[columns]
        probabilities = 0.5 + 0.5 * np.tanh(0.5 * (word_batch @ context_batch.T))
        gradient = (
            positive_counts - (positive_counts + negative_counts) * probabilities
        ) * config.step
        word_vectors[rows] = word_batch + _clip_updates(
            gradient @ context_batch, 1 - progress
        )
        context_vectors[columns] = context_batch + _clip_updates(
            gradient.T @ word_batch, 1 - progress
        )


def _clip_updates(updates: np.ndarray, scale: float) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", updates, updates))
    return (
        updates
        * (scale * _MAX_UPDATE_NORM / np.maximum(norms, _MAX_UPDATE_NORM))[:, None]
    )
