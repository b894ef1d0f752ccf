"""Pack pieces of tokenised documents into training sequences with little padding.

Only the length histogram is collected to the driver. The resulting plan has a numbered slot for every piece. Pieces are
numbered within each length bucket and joined to a slot table whose size is bounded by the context length.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from scholarloom.llm.packing_plan import Pattern, plan_packing
from scholarloom.llm.tokens import ID_BYTES
from scholarloom.operators.partitioning import with_group_index
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.workspace import materialise

WINDOW = 1024
# Maximum number of length buckets. Rounding lengths up to a bucket keeps the plan small for any context length.
SIZES = 512
_SLOT_SCHEMA = "size bigint, first_number bigint, end_number bigint, per_sequence bigint, first_sequence bigint"


def pack_pieces(
    pieces: DataFrame, context_length: int = WINDOW, sizes: int = SIZES
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``context_length``; other lengths raise ``ValueError``.
    Extra columns are preserved and existing assignments are overwritten. Pieces of equal length are assigned in
    ``doc_id``, ``start`` order regardless of partitioning. Duplicate rows and rows with null IDs each get their own
    slot. Empty input produces empty output.
    """
    sizes = min(sizes, context_length)
    piece_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    size = when(
        col("length").between(1, context_length),
        ceil(col("length") * sizes / context_length),
    )
    bucketed_pieces = materialise(
        pieces.select(
            size.alias("size"), "doc_id", "start", struct(*piece_columns).alias("piece")
        )
    )

    counts = dict(bucketed_pieces.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length from 1 to {context_length}"
        )
    histogram = np.array([counts.get(size, 0) for size in range(sizes + 1)])
    slots = _build_slot_table(pieces.sparkSession, plan_packing(histogram))

    length = col("piece.length")
    piece_index = col("number")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), piece_index
    )
    return (
        with_group_index(bucketed_pieces, "size", ["doc_id", "start"], "number")
        .join(broadcast(slots), "size")
        .filter(
            (piece_index >= col("first_number")) & (piece_index < col("end_number"))
        )
        .withColumn(
            "sequence_id",
            expr("first_sequence + (number - first_number) div per_sequence"),
        )
        .select(
            "piece.*",
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )


def build_sequences(
    packed_pieces: DataFrame, context_length: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, zero-padded ``ids`` and ``piece_lengths`` for masking.

    Sequences whose length is a power of two are not padded, since they can be batched with others of the same length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        context_length
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, (padded_length * ID_BYTES).cast("int"), lit(b"\0")
            ).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _build_slot_table(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table from piece index ranges to sequences, with one row per pattern and size."""
    rows, assigned, first_sequence = [], Counter(), 0
    for pattern, repeats in plan:
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned[size],
                    assigned[size] + repeats * per_sequence,
                    per_sequence,
                    first_sequence,
                )
            )
            assigned[size] += repeats * per_sequence
        first_sequence += repeats
    return create_local_dataframe(spark, _SLOT_SCHEMA, *zip(*rows))
