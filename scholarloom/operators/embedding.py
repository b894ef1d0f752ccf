"""Apply word embeddings to text columns.

A row's features are about 60 times larger than its text, so they are consumed within the task that computes them and
only become a Spark column when a job requests it. Vocabularies within the size limit are broadcast; larger ones are
joined.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    monotonically_increasing_id,
    octet_length,
    size,
    xxhash64,
)

from scholarloom.functions.columns import sum_columns, sum_if
from scholarloom.functions.matrices import (
    Unpacker,
    from_lists,
    pack_rows,
    to_lists,
    normalise_rows,
    unpack,
)
from scholarloom.functions.text import tokenise
from scholarloom.operators.feature_blocks import (
    Block,
    Vocabularies,
    embed,
    iter_feature_chunks,
    build_vocabularies,
)
from scholarloom.operators.mixtures import (
    expand_mixtures,
    encode_mixtures,
    sum_mixtures,
)
from scholarloom.operators.partitioning import (
    hash_bucket,
    prepare_join_side,
    get_task_count,
)
from scholarloom.operators.vector_sums import (
    Chunk,
    pack_chunks,
    sum_by_key,
    sum_consecutive_groups,
)
from scholarloom.operators.vocabulary import TOKEN_KEYS
from scholarloom.sources.schemas import AXES, VECTOR_SIZE
from scholarloom.sources.workspace import (
    release_materialised,
    materialise,
    materialise_and_measure,
)

# Maximum size of a broadcast vocabulary, assuming eight bytes per value.
MAX_BROADCAST_BYTES = 256 * 2**20
# Target text size of a joined block, which also bounds the number of vectors it can look up.
JOINED_BLOCK_BYTES = 4 * 2**20
# Texts are hashed to blocks, so their rows are split into parts this many times smaller to keep block sizes balanced.
_PARTS_PER_BLOCK = 8

BlockConsumer = Callable[[Iterable[Block]], Iterator[pa.RecordBatch]]
Projection = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Embedder(ABC):
    """Embeds each of ``fields`` using ``width``-dimensional word vectors. Create one with :func:`load_embedder`."""

    fields: Sequence[str]
    width: int

    @abstractmethod
    def map_blocks(
        self,
        rows: DataFrame,
        keep_cols: Sequence[str],
        consumer: BlockConsumer,
        schema: str,
    ) -> DataFrame:
        """Pass each partition's ``keep_cols`` and vectors to ``consumer``. Text fields must not be null."""

    @abstractmethod
    def _folded(self, loadings: dict[str, np.ndarray]) -> "Embedder":
        """Return an embedder with the same tokens and each field's vectors multiplied by its loading matrix."""

    def features(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` column."""

        def append_features(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("features", to_lists(features))
                for batch, features in iter_feature_chunks(blocks)
            )

        return self.map_blocks(
            rows,
            keep_cols,
            append_features,
            f"{_schema_ddl(rows, keep_cols)}, features array<double>",
        )

    def project(
        self, rows: DataFrame, keep_cols: Sequence[str], axes: np.ndarray
    ) -> DataFrame:
        """Return ``keep_cols`` and the uncentred features projected onto the axes as ``x``, ``y`` and ``z``."""
        return self.projection(axes)(rows, keep_cols)

    def projection(self, axes: np.ndarray) -> Projection:
        """Build a reusable :meth:`project` function for repeated calls, such as streaming micro-batches.

        Means and dot products commute, so the vocabulary is projected once and full feature vectors are never built.
        """
        if axes.shape != (len(AXES), len(self.fields) * self.width):
            raise ValueError(
                f"axes of shape {axes.shape} do not fit {len(self.fields)} vectors of {self.width} values"
            )
        projected_embedder = self._folded(
            dict(zip(self.fields, np.split(axes.T, len(self.fields))))
        )

        def sum_projections(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            for batch, fields in blocks:
                points = sum(field.vectors[field.text_of_row] for field in fields)
                yield pa.record_batch(
                    [*batch.columns, *map(pa.array, points.T)],
                    [*batch.column_names, *AXES],
                )

        def project(rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
            return projected_embedder.map_blocks(
                rows,
                keep_cols,
                sum_projections,
                f"{_schema_ddl(rows, keep_cols)}, x double, y double, z double",
            )

        return project

    def group_directions(
        self, rows: DataFrame, keys: Sequence[str], dtype: type
    ) -> DataFrame:
        """Return each group's L2-normalised mean features as a packed ``vector``, dropping zero vectors.

        Each task emits one partial sum per group, so rows of small groups should be co-located beforehand.
        """

        def compute_partial_sums(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            return pack_chunks(sum_consecutive_groups(iter_feature_chunks(blocks)))

        def normalise_sums(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
            for groups, sums in chunks:
                yield groups.append_column(
                    "vector", pack_rows(normalise_rows(sums).astype(dtype))
                ).filter(sums.any(axis=1))

        schema = f"{_schema_ddl(rows, keys)}, vector binary"
        partial_sums = self.map_blocks(
            rows.sortWithinPartitions(*keys), keys, compute_partial_sums, schema
        )
        return sum_by_key(partial_sums, normalise_sums, schema)

    def compact_directions(
        self, rows: DataFrame, keys: Sequence[str], dtype: type
    ) -> tuple[DataFrame, Unpacker]:
        """Return :meth:`group_directions` in this embedder's most compact encoding, and a function to unpack it."""
        return self.group_directions(rows, keys, dtype), partial(unpack, dtype=dtype)

    def _needed_columns(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return rows.select(
            *keep_cols, *(name for name in self.fields if name not in keep_cols)
        )


@dataclass(frozen=True)
class BroadcastEmbedder(Embedder):
    """Embedder for vocabularies within the size limit, which are broadcast in full to avoid shuffling rows."""

    vocabularies: Vocabularies
    context: SparkContext

    @cached_property
    def _shared(self) -> Broadcast:
        return self.context.broadcast(self.vocabularies)

    def map_blocks(
        self,
        rows: DataFrame,
        keep_cols: Sequence[str],
        consumer: BlockConsumer,
        schema: str,
    ) -> DataFrame:
        broadcast_vocabs = self._shared
        texts = self._needed_columns(rows, keep_cols)
        return texts.mapInArrow(
            lambda batches: consumer(embed(batches, keep_cols, broadcast_vocabs.value)),
            schema,
        )

    def compact_directions(
        self, rows: DataFrame, keys: Sequence[str], dtype: type
    ) -> tuple[DataFrame, Unpacker]:
        """Encode each group as token weights only, since every task already has the word vectors."""
        broadcast_vocabs = self._shared
        schema = f"{_schema_ddl(rows, keys)}, vector binary"

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_mixtures(
                encode_mixtures(batch, keys, broadcast_vocabs.value)
                for batch in filter(len, batches)
            )

        def unpack_mixtures(mixtures: pa.Array) -> np.ndarray:
            return expand_mixtures(mixtures, broadcast_vocabs.value, dtype)

        def merge_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                sums.filter(unpack_mixtures(sums["vector"]).any(axis=1))
                for sums in sum_mixtures(batches)
            )

        partial_sums = (
            self._needed_columns(rows, keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(compute_partial_sums, schema)
        )
        return (
            partial_sums.repartition(*keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(merge_partial_sums, schema),
            unpack_mixtures,
        )

    def _folded(self, loadings: dict[str, np.ndarray]) -> Embedder:
        projected = {
            name: (tokens, vectors @ loadings[name])
            for name, (tokens, vectors) in self.vocabularies.items()
        }
        return BroadcastEmbedder(self.fields, len(AXES), projected, self.context)


@dataclass(frozen=True)
class JoinedEmbedder(Embedder):
    """Embedder for vocabularies of any size, which joins each block of rows to only the token vectors it uses.

    Only the ``joined`` fields, ordered largest vocabulary first, need the join; the rest are ``broadcast``. Rows with
    the same text in the first joined field share a block, so a rare name's vector is shuffled about once rather than
    once per row. Tokens are deduplicated within each block, so frequent tokens do not skew the join.
    """

    vectors: DataFrame
    max_broadcast_bytes: int
    joined: Sequence[str]
    broadcast: BroadcastEmbedder

    def map_blocks(
        self,
        rows: DataFrame,
        keep_cols: Sequence[str],
        consumer: BlockConsumer,
        schema: str,
    ) -> DataFrame:
        fields = self.fields
        joined_fields = self.joined
        width = self.width
        broadcast_vocabs = self.broadcast._shared
        texts = _assign_blocks(
            self._needed_columns(rows, keep_cols), fields, joined_fields[0]
        )

        def extract_block_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for name in joined_fields:
                    token_lists = tokenise(batch[name])
                    block_ids = np.repeat(
                        batch["_block"].to_numpy(),
                        token_lists.value_lengths().to_numpy(),
                    )
                    tokens = pa.table(
                        [
                            block_ids,
                            pa.repeat(name, len(block_ids)),
                            token_lists.flatten(),
                        ],
                        ["_block", *TOKEN_KEYS],
                    )
                    yield from tokens.group_by(
                        tokens.column_names, use_threads=False
                    ).aggregate([]).to_batches()

        def embed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
            for block in _group_by_block(batches):
                is_vector = pc.field("embedding").is_valid()
                vocabs = broadcast_vocabs.value | build_vocabularies(
                    block.filter(is_vector), joined_fields, width
                )
                yield from embed(
                    block.filter(~is_vector).to_batches(),
                    keep_cols,
                    {name: vocabs[name] for name in fields},
                )

        lookup_texts = texts.select("_block", *joined_fields)
        block_tokens = lookup_texts.mapInArrow(
            extract_block_tokens, "_block bigint, field_name string, token string"
        )
        vectors = self.vectors.filter(col("field_name").isin(joined_fields))
        return (
            texts.unionByName(
                block_tokens.distinct().join(vectors, TOKEN_KEYS),
                allowMissingColumns=True,
            )
            .repartition(get_task_count(rows), "_block")
            .sortWithinPartitions("_block", *keep_cols)
            .mapInArrow(lambda batches: consumer(embed_blocks(batches)), schema)
        )

    def _folded(self, loadings: dict[str, np.ndarray]) -> Embedder:
        width = self.width

        def project_vectors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, matrix in loadings.items():
                    field_rows = batch.filter(pc.equal(batch["field_name"], name))
                    yield field_rows.set_column(
                        2,
                        "embedding",
                        to_lists(from_lists(field_rows["embedding"], width) @ matrix),
                    )

        projected = self.vectors.mapInArrow(
            project_vectors, "field_name string, token string, embedding array<double>"
        )
        return load_embedder(
            materialise(projected), self.fields, len(AXES), self.max_broadcast_bytes
        )


def load_embedder(
    vectors: DataFrame,
    fields: Sequence[str],
    width: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Embedder:
    """Validate a table of ``field_name``, ``token`` and ``embedding``, and choose broadcast or join based on its size.

    If ``width`` is omitted, it is inferred from the vectors.
    """
    vectors = vectors.select("field_name", "token", "embedding")
    length = size("embedding")
    size_exprs = [
        sum_if(col("field_name") == name, octet_length("token") + 8 * length)
        for name in fields
    ]
    shortest, longest, *sizes = vectors.agg(
        F.min(length), F.max(length), *size_exprs
    ).first()
    width = width or longest or VECTOR_SIZE
    if {shortest, longest} - {width, None}:
        raise ValueError(
            f"every embedding must have {width} values, but they have from {shortest} to {longest}"
        )
    sizes, names = zip(*sorted(zip(sizes, fields)))
    joined_fields = [
        name
        for name, total in zip(names, accumulate(sizes))
        if total > max_broadcast_bytes
    ][::-1]
    broadcast_fields = [name for name in fields if name not in joined_fields]
    vocabularies = build_vocabularies(
        vectors.filter(col("field_name").isin(broadcast_fields)).toArrow(),
        broadcast_fields,
        width,
    )
    broadcast = BroadcastEmbedder(
        broadcast_fields, width, vocabularies, vectors.sparkSession.sparkContext
    )
    return (
        JoinedEmbedder(
            fields, width, vectors, max_broadcast_bytes, joined_fields, broadcast
        )
        if joined_fields
        else broadcast
    )


def _assign_blocks(
    rows: DataFrame, fields: Sequence[str], partition_field: str
) -> DataFrame:
    """Assign each row a ``_block`` by hashing ``partition_field``. Frequent texts are salted across several blocks.

    The salt depends on row order, so the result is materialised immediately.
    """
    rows = rows.withColumn("_text", xxhash64(partition_field))
    text_sizes = rows.groupBy("_text").agg(
        F.sum(sum_columns(octet_length(name) + 1 for name in fields)).alias("bytes")
    )
    text_sizes, metrics = materialise_and_measure(text_sizes, bytes=F.sum("bytes"))
    num_blocks = max(math.ceil((metrics["bytes"] or 0) / JOINED_BLOCK_BYTES), 1)
    num_parts = ceil(col("bytes") * _PARTS_PER_BLOCK / JOINED_BLOCK_BYTES).alias(
        "_parts"
    )
    hot_keys = prepare_join_side(
        text_sizes.select("_text", num_parts).filter(col("_parts") > 1)
    )
    release_materialised(text_sizes)
    indexed = rows.join(hot_keys, "_text", "left").withColumn(
        "_row", monotonically_increasing_id()
    )
    salted = indexed.withColumn("_part", hash_bucket(["_row"], col("_parts")))
    return materialise(
        salted.select(
            *rows.columns[:-1],
            hash_bucket(["_text", "_part"], num_blocks).alias("_block"),
        )
    )


def _group_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into one table per ``_block``. Each block's rows must be contiguous."""
    slices = (
        batch.filter(pc.equal(batch["_block"], block_id))
        for batch in batches
        for block_id in batch["_block"].unique()
    )
    for _, block_slices in groupby(
        slices, lambda batch_slice: batch_slice["_block"][0]
    ):
        yield pa.Table.from_batches(block_slices)


def _schema_ddl(rows: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {rows.schema[name].dataType.simpleString()}" for name in columns
    )
