"""Pairwise co-occurrence counts of group members, for queries that need the pairs themselves as output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from scholarloom.functions.columns import index_range
from scholarloom.operators.partitioning import (
    hash_bucket,
    get_task_count,
    with_group_aggregates,
)

BLOCK_SIZE = 128


def count_shared_groups(
    memberships: DataFrame,
    block_size: int = BLOCK_SIZE,
    *,
    small: DataFrame | None = None
) -> DataFrame:
    """Count the ``shared`` groups of each member pair ``a`` < ``b``, given distinct (``group_id``, ``member``) rows.

    Each group is split into blocks of about ``block_size`` members and each pair of blocks forms a tile, so a huge
    group is spread over many tasks, never collected in one. Groups with identical members are exploded once, weighted.

    ``small`` holds the memberships of additional groups known to have few members. It may contain duplicates, and its
    pairs are generated after a single shuffle.
    """
    weighted_tiles = (
        _tiles(memberships, block_size)
        .filter(size("firsts") + size("seconds") > 1)
        .groupBy("firsts", "seconds", (col("low") == col("high")).alias("diagonal"))
        .agg(count("*").alias("groups"))
        .repartition(get_task_count(memberships), "firsts", "seconds")
    )
    if small is not None:
        weighted_tiles = weighted_tiles.unionByName(
            _build_single_tile_groups(small), allowMissingColumns=True
        )
    subsequent_members = F.slice("firsts", col("at") + 2, size("firsts"))
    paired_members = when(col("diagonal"), subsequent_members).otherwise(col("seconds"))
    return (
        weighted_tiles.select("*", posexplode("firsts").alias("at", "one"))
        .select("groups", "one", explode(paired_members).alias("another"))
        .groupBy(
            least("one", "another").alias("a"), greatest("one", "another").alias("b")
        )
        .agg(F.sum("groups").alias("shared"))
    )


def _build_single_tile_groups(memberships: DataFrame) -> DataFrame:
    """Build one diagonal tile per group, with its distinct members as ``firsts``."""
    # Each task holds both its groups and their pairs, so use twice the usual number of partitions.
    return (
        memberships.repartition(2 * get_task_count(memberships), "group_id")
        .groupBy("group_id")
        .agg(sort_array(collect_set("member")).alias("firsts"))
        .select("firsts", lit(True).alias("diagonal"), lit(1).alias("groups"))
    )


def _tiles(memberships: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per group and block pair (``low``, ``high``), with their members as ``firsts`` and ``seconds``."""
    num_blocks = ceil(col("members") / block_size)
    own_block = col("own")
    other_block = col("other")
    member = col("member")
    return (
        with_group_aggregates(
            memberships, ["group_id"], salt_by=["member"], members=count("*")
        )
        .withColumn("own", hash_bucket(["member"], num_blocks))
        .withColumn("other", explode(index_range(num_blocks)))
        .groupBy(
            "group_id",
            least(own_block, other_block).alias("low"),
            greatest(own_block, other_block).alias("high"),
        )
        .agg(
            sort_array(collect_list(when(own_block <= other_block, member))).alias(
                "firsts"
            ),
            sort_array(collect_list(when(own_block > other_block, member))).alias(
                "seconds"
            ),
        )
    )
