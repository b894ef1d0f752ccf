"""Merge strategies for keyed tables. Each reduces all versions of a key to one row, which can be merged again."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

# Maps a column name to its aggregate function, such as ``sum`` or ``max``.
Aggregates = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class AggregateMerge:
    """A merge that aggregates each key's rows."""

    keys: Sequence[str]
    totals: Aggregates

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.totals.items())
        )


@dataclass(frozen=True)
class LatestRecordMerge:
    """A merge that keeps the latest record for each key, ordered by the ``recency`` columns.

    Columns in ``totals`` are aggregated over all versions instead. Using an aggregation rather than a ranking window
    reduces hot keys before the shuffle. Each column is selected independently to allow column pruning, so ``recency``
    must break ties between any two versions that differ.
    """

    keys: Sequence[str]
    recency: Sequence[str]
    totals: Aggregates = field(default_factory=dict)

    def __call__(self, versions: DataFrame) -> DataFrame:
        sort_key = struct(*self.recency)
        agg_exprs = [
            (
                self.totals[name](name)
                if name in self.totals
                else max_by(name, sort_key)
            ).alias(name)
            for name in versions.columns
            if name not in self.keys
        ]
        return versions.groupBy(*self.keys).agg(*agg_exprs)

    def except_set_aside(
        self, versions: DataFrame, origin_cols: Sequence[str]
    ) -> DataFrame:
        """Merge valid rows and keep quarantined rows separate, in a single pass.

        Quarantined rows (those with a ``reason``) are deduplicated by key and ``origin_cols``.
        """
        with_origin = versions.withColumn(
            "_origin", when(col("reason").isNotNull(), struct(*origin_cols))
        )
        return replace(self, keys=[*self.keys, "_origin"])(with_origin).drop("_origin")
