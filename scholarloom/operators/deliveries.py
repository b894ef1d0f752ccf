"""Filter and deduplicate wide rows by id, reading them once and without shuffling them.

Rows with the same id are duplicates and may be in any file. A naive deduplicate and filter shuffles every row. Instead,
a key-only scan selects a file and row index for each id. Per-file bitmaps, about one bit per row, then tell the full
scan which rows to keep.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    floor,
    map_from_entries,
    octet_length,
    size,
    struct,
)

from scholarloom.operators.partitioning import (
    WORD_BITS,
    bit_mask,
    prepare_join_side,
    count_input_splits,
)

_WORDS_PER_BITMAP = 64
# 16x the usual broadcast limit fits the bitmaps of about 600 million rows. Larger inputs fall back to a shuffle join.
_BROADCAST_ALLOWANCE = 16


def select_one_per_key(scan: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return one row of a Parquet scan for each ``key`` present in ``keys_df``."""
    ids = keys_df.select(key)
    # If the scan fits in one wave of tasks, the benefit of rebalancing outweighs the cost of the shuffle.
    if count_input_splits(scan) <= scan.sparkSession.sparkContext.defaultParallelism:
        return scan.dropDuplicates([key]).join(ids, key, "left_semi")

    row_index = col("_metadata.row_index")
    location = struct(
        struct(
            "_metadata.file_path",
            floor(row_index / (WORD_BITS * _WORDS_PER_BITMAP)).alias("part"),
        ).alias("bitmap"),
        floor(row_index / WORD_BITS).alias("word"),
        bit_mask(row_index).alias("bit"),
    )
    indexed = scan.withColumn("_place", location)
    bitmaps = (
        indexed.groupBy(key)
        .agg(F.min("_place").alias("_place"))
        .join(ids, key, "left_semi")
        .groupBy(col("_place.bitmap").alias("_bitmap"), "_place.word")
        .agg(bit_or("_place.bit").alias("bits"))
        .groupBy("_bitmap")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
    )
    bitmap_bytes = octet_length("_bitmap.file_path") + 16 * size("_words")
    is_bit_set = col("_words")[col("_place.word")].bitwiseAND(col("_place.bit")) != 0
    in_bitmap = (col("_place.bitmap") == col("_bitmap")) & is_bit_set
    return indexed.join(
        prepare_join_side(bitmaps, bitmap_bytes, allowance=_BROADCAST_ALLOWANCE),
        in_bitmap,
        "left_semi",
    ).drop("_place")
