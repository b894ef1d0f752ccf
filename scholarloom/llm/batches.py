"""Process text in size-bounded Arrow batches and dictionary-encode words as integer arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarloom.session import limit_arrow_batch_bytes

# Kernels use tens of bytes of memory per byte of text, so the slice size bounds a Python worker's memory usage.
SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 256

Kernel = Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]]
BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words in order, each with a vocabulary index (``codes``) and a source row index (``rows``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, values, len(self.per_text))


class BroadcastModel[Model]:
    """A model broadcast once to each executor. Unlike a plain broadcast, it also serialises the class definitions."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Model:
        return cloudpickle.loads(self._pickled.value)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``, or one oversized text.

    Unused Arrow memory is released at the end: workers are reused across tasks and would otherwise retain it.
    """
    for batch in filter(len, batches):
        end_offsets = np.cumsum(byte_lengths(batch["text"]) + _BYTES_PER_ROW)
        splits = (
            np.flatnonzero(
                np.diff(
                    (end_offsets - 1)
                    * round(end_offsets[-1] / SLICE_BYTES)
                    // end_offsets[-1]
                )
            )
            + 1
        )
        for start, end in pairwise([0, *splits, len(batch)]):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, splitting its input with :func:`slice_batches`."""
    limit_arrow_batch_bytes(df.sparkSession, SLICE_BYTES)
    return df.mapInArrow(lambda batches: transform(slice_batches(batches)), schema)


def with_computed_columns(
    df: DataFrame, input_cols: Sequence[str], schema: str, kernel: Kernel
) -> DataFrame:
    """Add the columns that ``kernel`` computes from slices of the string ``input_cols``, which must include ``text``.

    Only those columns are sent to the Python worker. Existing columns with the same name as an output are replaced.
    """
    limit_arrow_batch_bytes(df.sparkSession, SLICE_BYTES)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield pa.record_batch(
                list(kernel(batch)), schema=arrow_schema
            ).to_struct_array()

    computed = arrow_udf(apply_kernel, output_schema)(
        struct(*(col(c).cast("string").alias(c) for c in input_cols))
    )
    # The generator blocks predicate pushdown, so filtering on the new columns cannot evaluate the kernel twice.
    return df.drop(*output_schema.names).select("*", inline(array(computed)))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of :func:`to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts into non-empty words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = byte_lengths(tokens) > 0
    words = tokens.filter(non_empty).dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), token_lists.value_lengths())[non_empty]
    return TokenisedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for the regex."""
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
