"""Sparse feature encoding as mixtures of word vectors: one weight per token used, instead of one value per feature.

The encoding is lossless, and a few dozen tokens take a tenth of the space of the equivalent dense vector. Features are
stored and shuffled as mixtures; a task that holds the vocabularies expands them in batches of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from scholarloom.functions.matrices import (
    ArrowColumn,
    to_contiguous_array,
    weighted_sums,
)
from scholarloom.functions.text import tokenise
from scholarloom.operators.feature_blocks import Vocabularies, lookup_token_indices
from scholarloom.operators.vector_sums import mark_group_starts

# Token id = index in the field's vocabulary * number of fields + field index.
_TERM = np.dtype([("token", "<i4"), ("weight", "<f8")])
_EXPAND_BATCH_SIZE = 512


def encode_mixtures(
    batch: pa.RecordBatch, keys: Sequence[str], vocabularies: Vocabularies
) -> pa.RecordBatch:
    """Return the key columns plus a ``vector`` column with each row's features encoded as a mixture."""
    row_indices, token_ids, weights = [], [], []
    for field_index, (field_name, (vocabulary, _)) in enumerate(vocabularies.items()):
        token_lists = tokenise(
            (encoded := batch[field_name].dictionary_encode()).dictionary
        ).take(encoded.indices)
        token_counts = token_lists.value_lengths().to_numpy()
        vocab_indices = lookup_token_indices(vocabulary, token_lists.flatten())
        row_indices.append(
            np.repeat(np.arange(len(batch)), token_counts)[vocab_indices >= 0]
        )
        token_ids.append(
            vocab_indices[vocab_indices >= 0] * len(vocabularies) + field_index
        )
        weights.append(1 / token_counts[row_indices[-1]])
    return batch.select(keys).append_column(
        "vector",
        _pack_mixtures(len(batch), *map(np.hstack, (row_indices, token_ids, weights))),
    )


def sum_mixtures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the mixtures of consecutive rows with equal keys, including across batches. Keys must not be null."""
    carry_over = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carry_over, batch])
        keys, (row_indices, terms) = rows.drop_columns("vector"), _unpack_terms(
            rows["vector"]
        )
        is_group_start = mark_group_starts(keys)
        sums = _pack_mixtures(
            is_group_start.sum(),
            (np.cumsum(is_group_start) - 1)[row_indices],
            terms["token"],
            terms["weight"],
        )
        summed = pa.record_batch(
            [*keys.filter(is_group_start).columns, sums], schema=rows.schema
        )
        carry_over = [summed[-1:]]
        yield summed[:-1]
    yield from carry_over


def expand_mixtures(
    mixtures: ArrowColumn, vocabularies: Vocabularies, dtype: type
) -> np.ndarray:
    """Expand mixtures into a dense feature matrix with L2-normalised rows. All-zero rows are left unchanged."""
    embedding_tables = [vectors for _, vectors in vocabularies.values()]
    matrix = np.empty(
        (len(mixtures), sum(table.shape[1] for table in embedding_tables)), dtype
    )
    for start in range(0, len(mixtures), _EXPAND_BATCH_SIZE):
        batch = mixtures[start : start + _EXPAND_BATCH_SIZE]
        row_indices, terms = _unpack_terms(batch)
        (vocab_indices, field_indices), field_sums = (
            np.divmod(terms["token"], len(embedding_tables)),
            [],
        )
        for field_index, table in enumerate(embedding_tables):
            field_mask = field_indices == field_index
            field_sums.append(
                weighted_sums(
                    table,
                    vocab_indices[field_mask],
                    terms["weight"][field_mask],
                    row_indices[field_mask],
                    len(batch),
                )
            )
        sums = np.hstack(field_sums)
        norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))[:, None]
        np.divide(
            sums, np.where(norms > 0, norms, 1), out=matrix[start : start + len(batch)]
        )
    return matrix


def _pack_mixtures(
    num_rows: int, row_indices: np.ndarray, token_ids: np.ndarray, weights: np.ndarray
) -> pa.Array:
    """Pack ``num_rows`` mixtures into a binary column, sorting each by token and summing duplicate tokens' weights."""
    unique_pairs, inverse_indices = np.unique(
        row_indices.astype(np.int64) << 32 | token_ids, return_inverse=True
    )
    terms = np.empty(len(unique_pairs), _TERM)
    terms["token"], terms["weight"] = unique_pairs % 2**32, np.bincount(
        inverse_indices, weights, len(unique_pairs)
    )
    offsets = pa.array(
        np.searchsorted(unique_pairs >> 32, np.arange(num_rows + 1)) * _TERM.itemsize,
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(),
        num_rows,
        [None, offsets.buffers()[1], pa.py_buffer(terms.tobytes())],
    )


def _unpack_terms(mixtures: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Unpack mixtures into parallel arrays of row indices and terms."""
    mixtures = to_contiguous_array(mixtures).cast(pa.large_binary())
    _, offsets, data = mixtures.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        mixtures.offset : mixtures.offset + len(mixtures) + 1
    ]
    terms = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(_TERM)
    return np.repeat(np.arange(len(mixtures)), np.diff(bounds) // _TERM.itemsize), terms
