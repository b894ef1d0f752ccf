"""Manage scratch space on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scholarloom.functions.columns import alias_columns
from scholarloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MAX_FILES_PER_CORE = 16

# The scratch folder this process created for each materialised DataFrame. Only these are deleted on release.
_materialised_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialised_in_scope: ContextVar[list[DataFrame]] = ContextVar("written_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse, which executors also share."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/scholarloom-{uuid.uuid4().hex}"
    fs, path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back, so they are computed only once.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also gives downstream plans
    accurate size statistics and allows column pruning.
    """
    return _write_to_scratch(_limit_output_files(rows))


def _write_to_scratch(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    materialised_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialised_folders[materialised_df] = folder
    _materialised_in_scope.get([]).append(materialised_df)
    return materialised_df


def _limit_output_files(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if AQE coalescing is off and a shuffle would write too many small files."""
    spark = rows.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _COALESCE_SETTINGS):
        return rows
    cores = spark.sparkContext.defaultParallelism
    plan = rows._jdf.queryExecution().executedPlan().toString()
    too_many_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_FILES_PER_CORE * cores
    )
    return (
        rows.repartition(cores)
        if too_many_partitions and re.search("Exchange (hash|range)partitioning", plan)
        else rows
    )


def materialise_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialise`, but also compute aggregates in the same pass. They may be None for empty input."""
    observation = Observation()
    # Observe in the final stage, the only one where tasks retried after executor loss are counted exactly once.
    materialised_df = _write_to_scratch(
        _limit_output_files(rows).observe(observation, *alias_columns(aggregates))
    )
    return materialised_df, dict.fromkeys(aggregates) | observation.get


def release_materialised(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialise` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialised_folders.pop(df, None):
            fs, path = files.resolve_hadoop_path(df.sparkSession, folder)
            fs.delete(path, True)


@contextmanager
def keeping_nothing() -> Iterator[list[DataFrame]]:
    """Track DataFrames materialised in the block, and release those still in the yielded list on exit."""
    materialised_dfs = []
    token = _materialised_in_scope.set(materialised_dfs)
    try:
        yield materialised_dfs
    finally:
        _materialised_in_scope.reset(token)
        release_materialised(*materialised_dfs)


@contextmanager
def keeping_only_the_last() -> Iterator[None]:
    """On exit, release every DataFrame materialised in the block except the last."""
    with keeping_nothing() as materialised_dfs:
        yield
        last_df = materialised_dfs.pop()
    _materialised_in_scope.get([]).append(last_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist the rows for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
