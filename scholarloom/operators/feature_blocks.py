"""Compute features for blocks of rows within a task: each field's mean word vector, concatenated in field order.

Journals, years and affiliations are highly repetitive, so blocks are dictionary-encoded, with one vector per distinct
text and one index per row. Operations that need no per-row features, such as projection and covariance, work directly
on the encoded form.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarloom.functions.matrices import to_contiguous_array, from_lists, grouped_sums
from scholarloom.functions.text import tokenise
from scholarloom.operators.vector_sums import Chunk

_ROWS_PER_BLOCK = 30_000
_BYTES_PER_BLOCK = 16 * 2**20
_ROWS_PER_CHUNK = 1024

# Maps each field to its sorted tokens and an embedding matrix with one row per token.
Vocabularies = dict[str, tuple[pa.Array, np.ndarray]]


class FieldMeans(NamedTuple):
    """A dictionary-encoded field: the mean word vector of each distinct text, and each row's index into them."""

    vectors: np.ndarray
    text_of_row: np.ndarray


class Block(NamedTuple):
    """The passthrough columns of a block of rows, and the vectors of their text fields."""

    rows: pa.RecordBatch
    fields: list[FieldMeans]


def build_vocabularies(
    vectors: pa.Table, fields: Sequence[str], width: int
) -> Vocabularies:
    """Build per-field vocabularies from rows of ``field_name``, ``token`` and ``embedding``, in any order."""
    by_field = {
        name: vectors.filter(pc.field("field_name") == name).sort_by("token")
        for name in fields
    }
    return {
        name: (
            to_contiguous_array(table["token"]),
            from_lists(table["embedding"], width),
        )
        for name, table in by_field.items()
    }


def embed(
    batches: Iterable[pa.RecordBatch],
    keep_cols: Sequence[str],
    vocabularies: Vocabularies,
) -> Iterator[Block]:
    """Coalesce a partition's batches into blocks and embed their text fields."""
    for batch in _coalesce_batches(batches):
        yield Block(
            batch.select(keep_cols),
            [
                _compute_field_means(batch[name], *vocab)
                for name, vocab in vocabularies.items()
            ],
        )


def iter_feature_chunks(blocks: Iterable[Block]) -> Iterator[Chunk]:
    """Yield each block's rows with their full feature vectors, in small chunks."""
    for rows, fields in blocks:
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            row_slice = slice(start, start + _ROWS_PER_CHUNK)
            yield rows[row_slice], np.hstack(
                [field.vectors[field.text_of_row[row_slice]] for field in fields]
            )


def lookup_token_indices(vocab_tokens: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each token's index in the sorted ``vocab_tokens``, or -1 if it is missing.

    Uses binary search to avoid the cost of building a hash table.
    """
    if not len(vocab_tokens):
        return np.full(len(tokens), -1)
    encoded = tokens.dictionary_encode()
    distinct_tokens = encoded.dictionary
    span = len(vocab_tokens)
    positions = np.zeros(len(distinct_tokens), np.int64)
    while half := span // 2:
        positions += half * np.asarray(
            pc.less_equal(vocab_tokens.take(positions + half), distinct_tokens)
        )
        span -= half
    return np.where(
        np.asarray(pc.equal(vocab_tokens.take(positions), distinct_tokens)),
        positions,
        -1,
    )[encoded.indices]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if (
            sum(map(len, pending)) >= _ROWS_PER_BLOCK
            or sum(part.nbytes for part in pending) >= _BYTES_PER_BLOCK
        ):
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _compute_field_means(
    texts: pa.Array, vocab_tokens: pa.Array, vectors: np.ndarray
) -> FieldMeans:
    """Compute the mean word vector of each distinct text.

    Out-of-vocabulary tokens count as zero vectors in the mean, and a text with no tokens gets a zero vector.
    """
    encoded = texts.dictionary_encode()
    token_lists = tokenise(encoded.dictionary)
    token_counts = token_lists.value_lengths().to_numpy()
    text_ids = np.repeat(np.arange(len(token_counts)), token_counts)
    token_ids = lookup_token_indices(vocab_tokens, token_lists.flatten())
    sums = grouped_sums(
        vectors, token_ids[token_ids >= 0], text_ids[token_ids >= 0], len(token_counts)
    )
    return FieldMeans(
        sums / np.maximum(token_counts, 1)[:, None], encoded.indices.to_numpy()
    )
