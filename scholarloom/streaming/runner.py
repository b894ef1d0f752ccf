"""Helpers for reading a table as a stream and writing micro-batches with exactly-once semantics.

Spark replays an interrupted batch with the same rows and batch ID. Each batch is committed under a label derived
from that ID, and a table accepts each label only once, so a restart neither loses nor duplicates rows. None of the
streams uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scholarloom.sources.inputs import locate_table
from scholarloom.sources.schemas import INPUT_SCHEMAS
from scholarloom.sources.tables import Table

# Approximate batch size per core when processing a backlog. This also bounds the data for a single key in a batch.
_BATCH_BYTES_PER_CORE = 64 * 2**20


def read_stream(
    source: str, name: str, target: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table in ``source`` as a streaming DataFrame for the query that writes to ``target``.

    Reads the table written there by a job, or else the file or directory ``<name>.parquet``. The input must exist.
    """
    spark = target.spark
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    source_table = locate_table(spark, source, name)
    if isinstance(source_table, Table):
        return source_table.follow(reader, f"{target.path}/_first_commit")
    # Use a glob pattern so the name can match a single file; a plain path would have to be a directory.
    return reader.schema(INPUT_SCHEMAS[name]).parquet(f"{source}/{{{name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the bigint column ``key``, both within and across batches.

    Unlike a batch query, a streaming query shuffles every row to find duplicates. Each task therefore deduplicates
    its own partition first, so that a repeatedly delivered row does not skew the shuffle.
    """

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = np.empty(0, np.int64)
        for batch in batches:
            keys, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices[~np.isin(keys, seen_keys)])
            seen_keys = np.union1d(seen_keys, keys)

    return stream_df.mapInArrow(deduplicate_partition, stream_df.schema).dropDuplicates(
        [key]
    )


def write_stream(
    stream_df: DataFrame,
    table: Table,
    transform_batch: Callable[[DataFrame, str], DataFrame],
    every: str | None = None,
) -> DataFrame:
    """Append ``transform_batch(batch_df, commit_label)`` to the table for each batch, and return the table's rows.

    By default, the query stops after processing all available input. If ``every`` is a trigger interval such as
    ``"1 minute"``, it polls for new files until it is stopped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch{batch_id}"
        if table.has(commit_label):
            # The batch is already committed, but stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform_batch(batch_df, commit_label), commit_label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{table.path}/_stream").awaitTermination()
    return table.read()
