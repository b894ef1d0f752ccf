"""Sum wide vectors by key, shuffling only one partial sum per task and key."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scholarloom.functions.matrices import grouped_sums, pack_rows, unpack

# A record batch and a matrix with one vector per row of the batch.
Chunk = tuple[pa.RecordBatch, np.ndarray]
ChunkConsumer = Callable[[Iterable[Chunk]], Iterator[pa.RecordBatch]]


def mark_group_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row and each row whose keys differ from the previous row's."""
    key_changes = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in keys.columns
    ]
    return np.append(True, np.any(key_changes, axis=0))


def sum_consecutive_groups(chunks: Iterable[Chunk]) -> Iterator[Chunk]:
    """Sum the vectors of consecutive rows with equal keys, including across chunks. Keys must not be null."""
    pending_keys, pending_sums = None, None
    for keys, vectors in chunks:
        is_group_start = mark_group_starts(keys)
        sums = grouped_sums(
            vectors,
            np.arange(len(keys)),
            np.cumsum(is_group_start) - 1,
            is_group_start.sum(),
        )
        if pending_keys is not None:
            num_complete = len(pending_keys)
            if pending_keys[-1:].equals(keys[:1]):
                sums[0] += pending_sums[-1]
                num_complete -= 1
            if num_complete:
                yield pending_keys[:num_complete], pending_sums[:num_complete]
        pending_keys = keys.filter(is_group_start)
        pending_sums = sums
    if pending_keys is not None:
        yield pending_keys, pending_sums


def pack_chunks(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's record batch with its vectors packed into a binary ``vector`` column."""
    for batch, vectors in chunks:
        yield batch.append_column("vector", pack_rows(vectors))


def sum_by_key(
    partials: DataFrame, finish: ChunkConsumer, schema: str, dtype: type = np.float64
) -> DataFrame:
    """Sum the packed ``vector`` column by all other columns; ``finish`` converts the sums to rows of ``schema``."""
    keys = [name for name in partials.columns if name != "vector"]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return finish(
            sum_consecutive_groups(
                (batch.select(keys), unpack(batch["vector"], dtype))
                for batch in batches
            )
        )

    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(sum_partition, schema)
    )
