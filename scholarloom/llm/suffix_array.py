"""The suffix array of many symbol sequences, by distributed prefix doubling. Built-in expressions only.

Once all suffixes are ranked by their first ``h`` symbols, sorting them by the ranks at ``h`` symbols' distance ranks
them by twice as many (Manber and Myers, 1993). A pass here takes two such steps with one sort, of four ranks (Dementiev
et al., 2008). Only distinct keys are sorted, so a prefix that most suffixes share is one row and loads no task.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from scholarloom.operators.partitioning import broadcast_if_small, prepare_join_side
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.workspace import (
    release_materialised,
    materialise,
    materialise_and_measure,
)

_KEY = ("part0", "part1", "part2", "part3")
# ``monotonically_increasing_id`` keeps a row's partition above this many bits.
_ROW_BITS = 33


class _Level(NamedTuple):
    """The ``count`` distinct prefixes of one length, each a ``rank`` and the ranks of its parts of ``step`` symbols."""

    prefixes: DataFrame
    count: int
    step: int

    def joinable(self) -> DataFrame:
        return broadcast_if_small(self.prefixes.select("rank", *_KEY), self.count)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """The distinct suffixes in order, each with the length of the prefix that it shares with the one before.

    ``symbols`` has a row for every ``position`` of every ``sequence``, without gaps, holding a bigint ``symbol`` and
    a ``label`` of any orderable type. A suffix ends with its sequence, and sorts before all that continue it.

    Returns a ``rank`` that rises with the order, the ``block`` of neighbouring ranks that it belongs to (there is one
    per shuffle partition at most), ``lcp``, and the least ``label`` among the suffix's occurrences.
    """
    levels = _rank_prefixes(symbols)
    suffixes = _add_dense_index(levels[-1].prefixes)
    before = suffixes.select(
        (col("place") + 1).alias("place"), col("rank").alias("left"), "symbol"
    )
    neighbours = suffixes.join(before, ["place", "symbol"]).select(
        "rank", "left", col("rank").alias("right")
    )
    measured = suffixes.join(_compute_lcp(neighbours, levels), "rank", "left")
    return materialise(
        measured.select("rank", "block", coalesce("lcp", lit(0)).alias("lcp"), "label")
    )


def find_lcp_intervals(suffixes: DataFrame, depths: Column) -> DataFrame:
    """The stretches of a suffix array that share their first ``depth`` symbols, each with its least ``label``.

    ``depths`` lists the prefix lengths of interest for a suffix. Whether a prefix is of interest must depend on nothing
    but its symbols. An interval may span any number of blocks; each block is scanned on its own, and then learns from a
    table of one row per block and depth which interval was open when it began.
    """
    opens = when(col("lcp") < col("depth"), col("rank"))
    prefixes = suffixes.select("*", explode(depths).alias("depth")).withColumn(
        "opens", opens
    )
    earlier_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        prefixes.groupBy("depth", "block")
        .agg(F.max("opens").alias("opens"))
        .select("depth", "block", F.max("opens").over(earlier_blocks).alias("carried"))
    )
    return (
        prefixes.withColumn(
            "opened",
            F.max("opens").over(Window.partitionBy("depth", "block").orderBy("rank")),
        )
        .join(prepare_join_side(carried), ["depth", "block"])
        .groupBy("depth", coalesce("opened", "carried").alias("interval"))
        .agg(F.min("label").alias("label"))
    )


def _rank_prefixes(symbols: DataFrame) -> list[_Level]:
    """Rank ever longer prefixes, until they span the longest sequence or tell no more suffixes apart."""
    along = Window.partitionBy("sequence").orderBy("position")
    ranked = symbols.withColumn("rank", col("symbol"))
    levels = []
    earlier = ranked
    while True:
        step = len(_KEY) ** len(levels)
        parts = [
            lead("rank", place * step).over(along).alias(name)
            for place, name in enumerate(_KEY)
        ]
        goes_on = (
            lead("rank", len(_KEY) * step).over(along).isNotNull().alias("goes_on")
        )
        keyed, suffixes = materialise_and_measure(
            ranked.select("sequence", "position", "symbol", "label", *parts, goes_on),
            longer=count_if("goes_on"),
        )
        release_materialised(earlier)
        distinct = keyed.groupBy(*_KEY, "symbol").agg(F.min("label").alias("label"))
        # These ranks depend on where the sort cuts its ranges, so they are used only once they are written.
        prefixes, size = materialise_and_measure(
            distinct.orderBy(*_KEY).withColumn("rank", monotonically_increasing_id()),
            rows=F.count("*"),
        )
        level = _Level(prefixes, size["rows"] or 0, step)
        if levels and level.count == levels[-1].count:
            return levels
        levels.append(level)
        if not suffixes["longer"]:
            return levels
        names = level.joinable().select(struct(*_KEY).alias("key"), "rank")
        earlier = keyed
        ranked = keyed.join(names, struct(*_KEY) == col("key"))


def _add_dense_index(prefixes: DataFrame) -> DataFrame:
    """Add each rank's ``block`` and a ``place`` without gaps, from one collected count per sorted partition."""
    blocked = prefixes.withColumn("block", shiftright("rank", _ROW_BITS))
    sizes = dict(sorted(blocked.groupBy("block").count().collect()))
    gaps = [
        (block << _ROW_BITS) - start
        for block, start in zip(sizes, accumulate(sizes.values(), initial=0))
    ]
    table = create_local_dataframe(
        prefixes.sparkSession, "block bigint, gap bigint", list(sizes), gaps
    )
    return blocked.join(broadcast(table), "block").withColumn(
        "place", col("rank") - col("gap")
    )


def _compute_lcp(pairs: DataFrame, levels: list[_Level]) -> DataFrame:
    """The ``lcp`` of the different suffixes ``left`` and ``right``: skip equal parts, descend into the first others.

    A side that has ended takes a negative number of its own, which meets no rank and crowds no partition.
    """
    pairs = pairs.withColumn("lcp", lit(0))
    ended = -1 - col("rank")
    for level in reversed(levels):
        for side in ("left", "right"):
            parts = level.joinable().select(
                col("rank").alias(side), array(*_KEY).alias(f"{side}_parts")
            )
            pairs = pairs.join(parts, side, "left")
        differs = array_position(
            zip_with("left_parts", "right_parts", lambda a, b: a.eqNullSafe(b)), False
        )
        pairs = pairs.withColumn(
            "equal", coalesce(differs.cast("int") - 1, lit(0))
        ).select(
            "rank",
            (col("lcp") + col("equal") * level.step).alias("lcp"),
            coalesce(get("left_parts", "equal"), ended).alias("left"),
            coalesce(get("right_parts", "equal"), ended).alias("right"),
        )
    return pairs.select("rank", "lcp")
