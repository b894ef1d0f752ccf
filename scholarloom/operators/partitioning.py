"""Group-wise operations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scholarloom.functions.columns import alias_columns, all_of
from scholarloom.sources.workspace import materialise, materialise_and_measure

# Groups of up to this many rows fit in one task and are never treated as skewed, however small the table is.
SMALL_GROUP_ROWS = 1000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
SIEVE_CELLS = 1 << 27
WORD_BITS = 64
_BITMAP_WORDS_PER_ROW = 16
# Estimated size of a row with a few numeric columns in a join's hash table.
_NARROW_ROW_BYTES = 80
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def get_task_count(rows: DataFrame) -> int:
    """Return the task count for compute-heavy work on small data, which adaptive execution would otherwise coalesce."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def count_input_splits(scan: DataFrame) -> int:
    """Return a scan's partition count. The plan must not contain a shuffle, because this call would trigger it."""
    return scan.rdd.getNumPartitions()


def repartition_if_needed(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if its splits would leave half of them idle."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 2 * count_input_splits(scan) > num_cores
        else scan.repartition(num_cores)
    )


def hash_bucket(
    columns: Sequence[str], num_buckets: Column | int, seed: str = ""
) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``. The result is deterministic, so task retries are safe.

    Different seeds give independent bucket assignments.
    """
    return pmod(xxhash64(lit(seed), *columns), num_buckets)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    *,
    salt_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window over ``keys`` but without moving a large group to one task.

    The largest groups, at most one per task, get their aggregates by broadcast, and their rows are salted in the join
    with the full aggregates. Any other group holds less than one task's share of the rows, so it needs no salting.
    ``salt_by`` should distinguish rows within a group. The input is computed twice from its last shuffle onwards.
    """
    group_keys = {f"_key_{key}": col(key) for key in keys}
    keys_match = all_of(col(name).eqNullSafe(key) for name, key in group_keys.items())
    groups = rows.groupBy(alias_columns(group_keys)).agg(
        count("*").alias("_rows"), struct(alias_columns(aggregates)).alias("_all")
    )
    skewed_groups = (
        groups.filter(col("_rows") > SMALL_GROUP_ROWS)
        .orderBy(desc("_rows"))
        .limit(get_task_count(rows))
        .select(*group_keys, col("_all").alias("_largest"))
    )
    salt = when(col("_largest").isNull(), 0).otherwise(xxhash64(*salt_by))
    # Always zero. With a plain literal, the optimiser would remove it from the join keys along with the salt.
    zero_salt = least("_rows", lit(0))
    return (
        rows.join(broadcast(skewed_groups), keys_match, "left")
        .drop(*group_keys)
        .join(groups, keys_match & (salt == zero_salt), "left")
        .select(
            *rows.columns,
            *(coalesce("_largest", "_all")[name].alias(name) for name in aggregates),
        )
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], *, salt_by: Sequence[str]
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys, by broadcast if its row count is small, else on a salted key.

    Lookup rows are replicated only to the salts that occur for their key, so hot keys add no overhead for rare ones.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), "left")
    salted = rows.withColumn(
        "_salt", hash_bucket(salt_by, _SALTS_PER_TASK * get_task_count(rows))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def prepare_join_side(
    rows: DataFrame, extra_bytes: Column | int = 0, *, allowance: int = 1
) -> DataFrame:
    """Materialise one side of a join to shared storage, and add a broadcast hint if it is small enough.

    A larger side uses a shuffle join. Because it is now a plain scan, adaptive execution can split skewed partitions,
    which it cannot do for a side that ends in an aggregation. ``extra_bytes`` is the per-row size of strings and
    arrays. ``allowance`` multiplies the broadcast threshold, for joins where a broadcast is especially beneficial.
    """
    materialised, metrics = materialise_and_measure(
        rows, rows=count("*"), extra=F.sum(lit(extra_bytes))
    )
    return broadcast_if_small(
        materialised, metrics["rows"] or 0, metrics["extra"] or 0, allowance
    )


def broadcast_if_small(
    table: DataFrame, rows: int, extra_bytes: int = 0, allowance: int = 1
) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within the broadcast threshold."""
    return (
        broadcast(table)
        if rows * _NARROW_ROW_BYTES + extra_bytes <= allowance * MAX_BROADCAST_BYTES
        else table
    )


def prefilter_by_bitmap(
    rows: DataFrame, build_side: DataFrame, key: str, *, passing: bool = True
) -> DataFrame:
    """Prefilter rows before a shuffle, keeping all whose ``key`` occurs in ``build_side`` plus a few false positives.

    Only a bitmap of the key hashes is broadcast: at most 16 MB, regardless of the key count. With 15 million keys it
    still rejects about 90% of non-matching rows. With ``passing=False``, the rejected rows are returned instead.
    """
    bit_index = hash_bucket([key], SIEVE_CELLS)
    mask = bit_mask(bit_index)
    word_index = shiftright(bit_index, (WORD_BITS - 1).bit_length())
    stripe_start = word_index - word_index % _BITMAP_WORDS_PER_ROW
    word_offset = (word_index % _BITMAP_WORDS_PER_ROW).cast("int")
    words = (
        bit_or(when(col("slot") == offset, col("bit")).otherwise(0))
        for offset in range(_BITMAP_WORDS_PER_ROW)
    )
    bit_positions = build_side.select(
        stripe_start.alias("_stripe"), word_offset.alias("slot"), mask.alias("bit")
    )
    bitmap = bit_positions.groupBy("_stripe").agg(array(*words).alias("_words"))
    is_set = (stripe_start == col("_stripe")) & (
        get("_words", word_offset).bitwiseAND(mask) != 0
    )
    return rows.join(broadcast(bitmap), is_set, "left_semi" if passing else "left_anti")


def join_selective(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Inner-join a narrow table that matches few of ``rows``, by broadcast if small, else after a bitmap prefilter."""
    materialised, metrics = materialise_and_measure(build_side, rows=count("*"))
    join_side = broadcast_if_small(materialised, metrics["rows"] or 0)
    return (
        prefilter_by_bitmap(rows, materialised, key)
        if join_side is materialised
        else rows
    ).join(join_side, key)


def bit_mask(bit_index: Column) -> Column:
    """Return the bigint mask that selects ``bit_index`` within its bitmap word."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % WORD_BITS).cast("int")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their one-based rank as ``place``.

    Spark applies a ``row_number`` limit of up to 1,000 both before and after the shuffle, so each task sends at most
    ``limit`` rows per group, regardless of group size. A higher limit is first applied within salted subgroups.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *keys, hash_bucket(rows.columns, get_task_count(rows), "top")
        ).orderBy(*order_by)
        rows = rows.withColumn("place", row_number().over(salted_window)).filter(
            col("place") <= limit
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= limit)


def with_group_index(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based index within each group in the given order, without sorting a whole group in one task.

    Rows are range-partitioned and numbered within each partition. Computing the offsets then takes only one row per
    partition and group.
    """
    range_partitioned = rows.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    indexed = materialise(
        range_partitioned.withColumns(
            {"_part": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(key, "_part").agg(
        count("*").alias("_rows"), F.min("_at").alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(key).orderBy("_part")) - col(
        "_rows"
    )
    offsets = partition_stats.select(
        key, "_part", (rows_before - col("_first")).alias("_offset")
    )
    return indexed.join(offsets, [key, "_part"]).select(
        *rows.columns, (col("_at") + col("_offset")).alias(output_column)
    )


def with_surrogate_ids(
    rows: DataFrame, output_column: str, *, above: int, splits: int = 0
) -> DataFrame:
    """Assign each row a unique id greater than ``above``, without a shuffle or a second pass.

    Ids are interleaved across partitions, which leaves few gaps. The partition count is capped at that of one shuffle
    plus ``splits``; any further partitions are coalesced. The ids are stable only once they are written.
    """
    max_partitions = get_task_count(rows) + splits
    row_index = monotonically_increasing_id() % 2**_ROW_BITS
    return rows.coalesce(max_partitions).withColumn(
        output_column, row_index * max_partitions + spark_partition_id() + (above + 1)
    )
