"""Create and tune Spark sessions, and run independent Spark actions concurrently."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended settings for these jobs. The jobs also run without them.
PREFERRED_SETTINGS = {
    # Response bodies often exceed 100 KB, so the default batch size of 4,096 rows would exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Each task writes both valid and quarantined rows. Concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state retains every response id seen, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# The data size is known, so adaptive query execution is unnecessary. With these settings, a loop runs as one job
# instead of being replanned after every stage, and its stages reuse the same generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000


def build_session(app_name: str) -> SparkSession:
    """Build a session with the Spark UI disabled, applying any preferred settings not set via ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in PREFERRED_SETTINGS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to roughly ``max_bytes``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)


def tune_for_iteration(parquet_df: DataFrame, row_count: int) -> DataFrame:
    """Reload a Parquet table of ``row_count`` narrow rows in a session tuned for iterative joins and aggregations.

    The settings are applied to a clone of the table's session, so the caller's session is unchanged.
    """
    sc = parquet_df.sparkSession.sparkContext
    num_partitions = max(
        1,
        row_count / _MAX_ROWS_PER_TASK,
        min(row_count / _MIN_ROWS_PER_TASK, sc.defaultParallelism),
    )
    tuned_session = SparkSession(
        sc, parquet_df.sparkSession._jsparkSession.cloneSession(), _LOOP_SETTINGS
    )
    tuned_session.conf.set("spark.sql.shuffle.partitions", math.ceil(num_partitions))
    return tuned_session.read.schema(parquet_df.schema).parquet(
        *parquet_df.inputFiles()
    )


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, keeping the cluster busy while individual jobs wait between stages."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
