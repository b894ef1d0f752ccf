"""Tests for grouped operations on skewed data, where one hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from scholarloom.operators import deliveries, partitioning
from tests.support import get_executed_plan, collect_sorted_tuples

ROWS = 3000


@pytest.fixture
def skewed(spark):
    return spark.range(ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id % 100) AS key")


def max_hot_key_partition_fraction(df) -> float:
    rows = df.selectExpr("key", "spark_partition_id() AS task").collect()
    partition_ids = [row.task for row in rows if row.key == -1]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_salted_aggregates_match_window_and_split_hot_key(skewed, as_if_large):
    aggregated = partitioning.with_group_aggregates(
        skewed, ["key"], salt_by=["id"], rows=count("*"), lowest=F.min("id")
    )
    windowed = skewed.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    )
    assert collect_sorted_tuples(aggregated) == collect_sorted_tuples(windowed)
    assert "Window" not in get_executed_plan(aggregated)
    assert max_hot_key_partition_fraction(aggregated) < 0.5


def test_group_aggregates_handle_null_keys(skewed, as_if_large):
    with_null_keys = skewed.selectExpr(
        "*", "nullif(key, -1) AS large", "nullif(key, 7) AS small"
    )
    aggregated = partitioning.with_group_aggregates(
        with_null_keys, ["large", "small"], salt_by=["id"], rows=count("*")
    )
    assert collect_sorted_tuples(aggregated, "id", "rows") == collect_sorted_tuples(
        skewed.selectExpr("id", "count(*) OVER (PARTITION BY key)")
    )
    assert max_hot_key_partition_fraction(aggregated.filter("rows > 0")) < 0.5


def test_salted_lookup_matches_left_join_and_splits_hot_key(spark, skewed, as_if_large):
    lookup = spark.range(-1, 50).selectExpr("id AS key", "id * 2 AS value")
    joined = partitioning.join_lookup(skewed, lookup, ["key"], salt_by=["id"])
    assert collect_sorted_tuples(joined, "id", "value") == collect_sorted_tuples(
        skewed.join(lookup, "key", "left"), "id", "value"
    )
    assert "Broadcast" not in get_executed_plan(joined)
    assert max_hot_key_partition_fraction(joined) < 0.5


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top = partitioning.top_per_group(skewed, ["key"], [desc("id")], 2)
    assert collect_sorted_tuples(top.filter("key = -1"), "place", "id") == [
        (1, ROWS - 3),
        (2, ROWS - 6),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top)


def test_top_per_group_falls_back_to_salting_for_large_limits(spark):
    df = spark.range(4 * ROWS).selectExpr("id", "0 AS key")
    top = partitioning.top_per_group(df, ["key"], ["id"], 2000)
    assert collect_sorted_tuples(top, "id", "place") == [
        (i, i + 1) for i in range(2000)
    ]
    assert get_executed_plan(top).count("Window [") == 2


def test_join_side_is_broadcast_only_below_size_threshold(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 100_000)
    sides = [
        partitioning.prepare_join_side(skewed.select("key").distinct(), extra_bytes)
        for extra_bytes in (0, 1000)
    ]
    assert [
        "Broadcast" in get_executed_plan(skewed.join(side, "key")) for side in sides
    ] == [True, False]


def test_small_bitmap_prefilter_has_no_false_negatives(skewed, monkeypatch):
    monkeypatch.setattr(partitioning, "SIEVE_CELLS", 200)
    candidates = collect_sorted_tuples(
        partitioning.prefilter_by_bitmap(skewed, skewed.filter("id < 50"), "id")
    )
    assert (
        set(collect_sorted_tuples(skewed.filter("id < 50"))) <= set(candidates)
        and len(candidates) < ROWS / 3
    )


def test_group_index_matches_zero_based_row_number(skewed, as_if_large):
    indexed = partitioning.with_group_index(
        skewed, "key", [col("id") % 7, desc("id")], "index"
    )
    expected = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id % 7, -id) - 1"
    )
    assert collect_sorted_tuples(indexed) == collect_sorted_tuples(expected)


def test_surrogate_ids_are_unique_and_dense(skewed):
    with_ids = partitioning.with_surrogate_ids(
        skewed.repartition(11), "fresh", above=2**62
    )
    distinct_count, min_id, max_id = with_ids.select(
        count_distinct("fresh"), F.min("fresh"), F.max("fresh")
    ).first()
    assert distinct_count == ROWS and 2**62 < min_id and max_id < 2**62 + 4 * ROWS


@pytest.fixture
def deliveries_in_many_files(spark, tmp_path):
    df = spark.range(-10 * ROWS, 10 * ROWS, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {2**62}, id) AS key"
    )
    df.selectExpr("key", "string(key) AS body").write.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.files.minPartitionNum", "1000")
    yield spark.read.parquet(f"{tmp_path}/rows").filter("key % 7 != 1")
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_select_one_per_key_deduplicates_when_bitmaps_cannot_be_broadcast(
    deliveries_in_many_files, as_if_large
):
    expected = deliveries_in_many_files.distinct().filter("key % 5 != 0")
    assert collect_sorted_tuples(
        deliveries.select_one_per_key(deliveries_in_many_files, expected, "key")
    ) == collect_sorted_tuples(expected)


def test_select_one_per_key_scans_wide_rows_once_without_shuffle(
    deliveries_in_many_files,
):
    expected = deliveries_in_many_files.distinct().filter("key % 5 != 0")
    selected = deliveries.select_one_per_key(deliveries_in_many_files, expected, "key")
    assert collect_sorted_tuples(selected) == collect_sorted_tuples(expected)
    plan = get_executed_plan(selected)
    assert "ShuffleQueryStage" not in plan
    assert sum("FileScan" in line and "body" in line for line in plan.splitlines()) == 1


def test_repartitions_only_inputs_with_few_partitions(spark):
    df = spark.range(100, numPartitions=64)
    assert partitioning.repartition_if_needed(df) is df
    assert (
        partitioning.repartition_if_needed(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
