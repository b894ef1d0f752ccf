"""Mini-batch k-means with exponential decay."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_diff

from scholarloom.operators.kmeans import Centres
from scholarloom.operators.partitioning import with_group_index

_SECONDS_PER_DAY = 86_400


def timed_by_count(batch: DataFrame, clock: float) -> DataFrame:
    """Add ``time`` as a running count of points, continuing from ``clock`` in ``point_id`` order."""
    indexed = with_group_index(
        batch.withColumn("batch", lit(0)), "batch", ["point_id"], "earlier"
    )
    return indexed.withColumn("time", col("earlier") + clock + 1)


def timed_by_arrival(batch: DataFrame, _: float | None) -> DataFrame:
    """Add ``time`` as each point's ``arrived_at`` in days since the Unix epoch."""
    epoch_seconds = timestamp_diff(
        "second", lit("1970-01-01").cast("timestamp_ntz"), "arrived_at"
    )
    return batch.withColumn("time", epoch_seconds / _SECONDS_PER_DAY)


def update_centres(
    batch: DataFrame,
    centres: Centres,
    weights: Sequence[float],
    clock: float | None,
    half_life: float,
) -> tuple[Centres, np.ndarray, np.ndarray, float | None]:
    """Update the centres from a batch of points with a ``time`` column, given their ``weights`` as of time ``clock``.

    Each point is decayed by its own age, so a late-arriving point has the same weight as if it had arrived on time. If
    ``clock`` is None, it defaults to the earliest point's time. Returns the updated centres, their weights, the number
    of points assigned to each, and the new clock.
    """
    min_time, max_time = batch.agg(F.min("time"), F.max("time")).first()
    centre_coords = centres.places.copy()
    counts = np.zeros(len(centres.ids), np.int64)
    if max_time is None:
        return centres, np.array(weights, float), counts, clock
    clock = min_time if clock is None else clock
    now = max(max_time, clock)
    point_weight = F.pow(0.5, (lit(now) - col("time")) / half_life)
    weighted_sums = array(*(F.sum(point_weight * col(axis)) for axis in centres.axes))
    cluster_stats = (
        centres.assign(batch)
        .groupBy("centre_id")
        .agg(F.count("*"), F.sum(point_weight), weighted_sums)
    )

    weights = np.array(weights, float) * 0.5 ** ((now - clock) / half_life)
    for centre_id, count, batch_weight, weighted_sum in cluster_stats.collect():
        index = centres.ids.index(centre_id)
        counts[index], weights[index] = count, weights[index] + batch_weight
        if weights[index]:
            centre_coords[index] += (
                weighted_sum - batch_weight * centre_coords[index]
            ) / weights[index]
    return replace(centres, places=centre_coords), weights, counts, now
