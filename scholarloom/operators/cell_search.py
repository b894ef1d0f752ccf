"""Approximate nearest neighbour search for datasets too large for an all-pairs comparison.

Items are partitioned into cells around pivots (centroids), and each item probes only its nearest cells. Recall depends
on the data, so the search measures it against exact results for a fixed-size sample and probes more cells until it
reaches the target. Vectors with no cluster structure may require probing most of the cells.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    when,
    xxhash64,
)

from scholarloom.functions.columns import index_range
from scholarloom.functions.matrices import (
    Unpacker,
    pack_rows,
    to_lists,
    normalise_rows,
    unpack,
)
from scholarloom.operators.neighbours import select_top_k_pairs, search_cells
from scholarloom.operators.partitioning import hash_bucket, join_lookup, top_per_group
from scholarloom.sources.workspace import (
    release_materialised,
    keeping_only_the_last,
    materialise,
    materialise_and_measure,
)

log = logging.getLogger(__name__)

_SAMPLES_PER_PIVOT = 32
_PIVOT_ITERATIONS = 6
# This sample size keeps the standard error of the recall estimate under two percent.
_RECALL_SAMPLE_SIZE = 400
# Single-precision dot products that differ by less than this count as equal.
_COSINE_NOISE = 1e-6


@dataclass(frozen=True)
class CellSearchConfig:
    """Configuration for the approximate nearest neighbour search.

    Cells hold about ``cell_size`` items or more, and each item searches its ``probes`` nearest cells. The probe count
    doubles until the target ``recall`` or the optional ``max_probes`` is reached. A split produces at most ``fan_out``
    cells, and cells with more than ``crowded`` members are split again. ``unpack`` decodes the ``vector`` column into
    float32 unit vectors. Each side of a tile has a memory budget of ``tile_size`` unpacked vectors, so more compact
    encodings fit more items per tile and shuffle fewer copies of them.
    """

    cell_size: int = 512
    probes: int = 4
    max_probes: float = math.inf
    recall: float = 0.9
    fan_out: int = 512
    crowded: int = 32_768
    max_depth: int = 4
    tile_size: int = 4096
    unpack: Unpacker = partial(unpack, dtype=np.float32)

    def tile_items(self, size_ratio: float) -> int:
        """Return the number of items per tile side, given the ratio of packed to unpacked vector size."""
        return max(self.tile_size, min(int(self.tile_size / size_ratio), self.crowded))

    def cells_for(self, num_items: int) -> int:
        """Return the number of cells to partition ``num_items`` items into.

        A probe costs as much as thousands of comparisons, so cell size grows at the same rate as cell count.
        """
        return math.ceil(
            min(num_items / self.cell_size, math.sqrt(num_items) / 4, self.fan_out)
        )


def approximate_neighbours(
    items: DataFrame,
    keys: Sequence[str],
    k: int,
    config: CellSearchConfig = CellSearchConfig(),
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours among the other members of the cells it probes.

    If ``max_probes`` is reached before the target recall, log a warning and return the result so far.
    """
    items, metrics = materialise_and_measure(
        items, items=count("*"), bytes=avg(octet_length("vector"))
    )
    if not (num_items := metrics["items"]):
        neighbour_keys = [col(key).alias(f"neighbour_{key}") for key in keys]
        return select_top_k_pairs(
            items.select(*keys, *neighbour_keys, lit(0.0).alias("cosine")), keys, k
        )
    num_cells = config.cells_for(num_items)
    pivots = _fit_pivots(
        _sample(items, num_items, keys, num_cells * _SAMPLES_PER_PIVOT, "pivots"),
        keys,
        num_cells,
        k,
        config,
    )
    tile_items = config.tile_items(metrics["bytes"] / pivots[0].nbytes)
    bounds = broadcast(
        materialise(_compute_exact_bounds(items, num_items, keys, k, config))
    )
    is_true_neighbour = col("cosine") >= col("bound") - _COSINE_NOISE

    neighbours, num_probed = None, 0
    while True:
        previous = neighbours
        with keeping_only_the_last():
            assignments = _rebalance_cells(
                _assign_initial_cells(items, pivots, num_probed, config),
                keys,
                k,
                config,
            )
            candidates = search_cells(assignments, keys, k, tile_items, config.unpack)
            neighbours = materialise(
                candidates
                if previous is None
                else _merge_top_k(candidates, previous, keys, k)
            )
        if previous is not None:
            release_materialised(previous)
        recall = (
            neighbours.join(bounds, list(keys))
            .agg(avg(is_true_neighbour.cast("int")))
            .first()[0]
            or 0
        )
        log.info(
            "neighbours of %d items with %d probes: recall %.3f",
            num_items,
            config.probes,
            recall,
        )
        all_cells_probed = config.probes >= len(pivots)
        all_subcells_probed = (
            num_items <= config.crowded
            or not num_probed
            and config.probes >= 2 * num_cells
        )
        if recall >= config.recall or all_cells_probed and all_subcells_probed:
            return neighbours
        if config.probes >= config.max_probes:
            log.warning(
                "the recall stays at %.3f, below %.3f; allow more probes to raise it",
                recall,
                config.recall,
            )
            return neighbours
        # Once every cell has been probed, any missing neighbours are in skipped subcells, so probe all cells again.
        num_probed = 0 if all_cells_probed else config.probes
        config = replace(config, probes=min(2 * config.probes, config.max_probes))


def _merge_top_k(
    candidates: DataFrame, previous: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    pair_keys = [name for name in candidates.columns if name not in ("place", "cosine")]
    return select_top_k_pairs(
        candidates.union(previous).repartition(*keys).dropDuplicates(pair_keys), keys, k
    )


def _sample(
    items: DataFrame, num_items: int, keys: Sequence[str], sample_size: int, salt: str
) -> pa.Table:
    """Collect a hash-based sample of about ``sample_size`` of the ``num_items`` items."""
    return items.filter(hash_bucket(keys, num_items, salt) < sample_size).toArrow()


def _compute_exact_bounds(
    items: DataFrame,
    num_items: int,
    keys: Sequence[str],
    k: int,
    config: CellSearchConfig,
) -> DataFrame:
    """For a fixed-size sample, return each item's cosine similarity to its exact ``k``-th neighbour as ``bound``."""
    sample = _sample(items, num_items, keys, _RECALL_SAMPLE_SIZE, "audit")
    query_keys = sample.select(keys)
    query_vectors = config.unpack(sample["vector"])
    # Keep one extra match, because each item's nearest match is itself.
    top_n = k + 1

    def find_top_cosines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_cosines = np.full((len(query_vectors), top_n), -1, np.float32)
        for batch in batches:
            cosines = np.hstack(
                [top_cosines, query_vectors @ config.unpack(batch["vector"]).T]
            )
            top_cosines = np.partition(cosines, -top_n)[:, -top_n:]
        repeated_keys = query_keys.take(np.arange(len(query_vectors)).repeat(top_n))
        yield from repeated_keys.append_column(
            "bound", pa.array(top_cosines.ravel())
        ).to_batches()

    candidates = items.mapInArrow(
        find_top_cosines, f"{items.select(*keys).schema.toDDL()}, bound float"
    )
    return (
        top_per_group(candidates, keys, [desc("bound")], top_n)
        .groupBy(*keys)
        .agg(F.min("bound").alias("bound"))
    )


def _rebalance_cells(
    assignments: DataFrame, keys: Sequence[str], k: int, config: CellSearchConfig
) -> DataFrame:
    """Split oversized cells and add each cell's member count (``residents``) and total row count (``visitors``)."""
    is_oversized = col("residents") > config.crowded
    for depth in range(1, config.max_depth + 1):
        counts = assignments.groupBy("cell").agg(
            count_if("home").alias("residents"), count("*").alias("visitors")
        )
        cell_sizes, metrics = materialise_and_measure(
            counts, crowded=count_if(is_oversized)
        )
        with_sizes = join_lookup(assignments, cell_sizes, ["cell"], salt_by=keys)
        if not metrics["crowded"] or depth == config.max_depth:
            break
        unsplit = with_sizes.filter(~is_oversized).select(assignments.columns)
        assignments = materialise(
            unsplit.unionByName(
                _split_cells(with_sizes.filter(is_oversized), keys, k, config)
            )
        )
    return with_sizes


def _assign_initial_cells(
    items: DataFrame, pivots: np.ndarray, num_probed: int, config: CellSearchConfig
) -> DataFrame:
    """Assign each item to its nearest ``cell`` as a member (``home``) and to the cells it probes as a query (``asks``).

    The nearest ``num_probed`` cells have already been searched and are not queried again.
    """

    @arrow_udf("array<bigint>")
    def closest_cells(vectors: pa.Array) -> pa.Array:
        return to_lists(_closest_pivots(config.unpack(vectors), pivots, config.probes))

    is_member = (col("probe") == 0).alias("home")
    is_query = (col("probe") >= num_probed).alias("asks")
    with_cells = materialise(items.withColumn("cells", closest_cells("vector")))
    ranked = with_cells.select("*", posexplode_outer("cells").alias("probe", "cell"))
    return ranked.select(*items.columns, "cell", is_member, is_query).filter(
        "home OR asks"
    )


def _demote_duplicate_vectors(
    assignments: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Keep at most ``k + 1`` copies of each vector as cell members and make the rest query-only.

    No pivot can separate identical vectors, and any ``k + 1`` copies provide the same similarities as all of them.
    """
    members = assignments.filter("home").select(
        *keys, sha2("vector", 256).alias("digest")
    )
    retained = top_per_group(members, ["digest"], keys, k + 1).select(*keys, "place")
    is_member = col("home") & col("place").isNotNull()
    return (
        assignments.join(retained, list(keys), "left")
        .withColumn("home", is_member)
        .drop("place", "residents")
    )


def _split_cells(
    assignments: DataFrame, keys: Sequence[str], k: int, config: CellSearchConfig
) -> DataFrame:
    """Split each cell around its own pivots. Members probe ``config.probes`` subcells, query-only rows half as many."""
    capped = materialise(_demote_duplicate_vectors(assignments, keys, k))
    counts = materialise(
        capped.groupBy("cell").agg(count_if("home").alias("residents"))
    )
    num_buckets = ceil(col("visitors") / config.tile_size)
    with_sizes = join_lookup(capped, counts, ["cell"], salt_by=keys).withColumn(
        "pieces", num_buckets
    )
    assignment_cols = [*keys, "vector", "cell", "home"]

    def fit_cell_pivots(sample: pa.Table) -> pa.Table:
        pivots = _fit_pivots(
            sample, keys, config.cells_for(sample["residents"][0].as_py()), k, config
        )
        return (
            sample.select(["cell", "pieces"])
            .slice(0, len(pivots))
            .append_column("pivot", pack_rows(pivots))
        )

    def assign_subcells(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = unpack(pivots.sort_by("pivot")["pivot"], np.float32)
        nearest = _closest_pivots(config.unpack(rows["vector"]), pivots, config.probes)
        return rows.select(assignment_cols).append_column("closest", to_lists(nearest))

    is_member = col("home")
    is_sampled = (
        hash_bucket(["cell", *keys], col("residents"), "pivots")
        < config.fan_out * _SAMPLES_PER_PIVOT
    )
    pivots = (
        with_sizes.filter(is_member & is_sampled)
        .groupBy("cell")
        .applyInArrow(fit_cell_pivots, "cell bigint, pieces bigint, pivot binary")
        .select(
            col("cell").alias("for_cell"),
            explode(index_range(col("pieces"))).alias("for_piece"),
            "pivot",
        )
    )
    subcells = when(is_member, col("closest")).otherwise(
        F.slice("closest", 1, math.ceil(config.probes / 2))
    )
    return (
        with_sizes.withColumn("piece", hash_bucket(keys, col("pieces"), "piece"))
        .groupBy("cell", "piece")
        .cogroup(pivots.groupBy("for_cell", "for_piece"))
        .applyInArrow(
            assign_subcells,
            f"{assignments.select(assignment_cols).schema.toDDL()}, closest array<bigint>",
        )
        .select("*", posexplode(subcells).alias("probe", "child"))
        .withColumns(
            {"cell": xxhash64("cell", "child"), "home": is_member & (col("probe") == 0)}
        )
        .select(*assignment_cols, lit(True).alias("asks"))
    )


def _fit_pivots(
    sample: pa.Table,
    keys: Sequence[str],
    num_pivots: int,
    k: int,
    config: CellSearchConfig,
) -> np.ndarray:
    """Fit pivots to a sample with spherical k-means.

    Keep only pivots with more than ``k`` members so each cell can supply ``k`` neighbours, or one if none qualifies.
    """
    vectors = config.unpack(
        sample.sort_by([(key, "ascending") for key in keys])["vector"]
    )
    pivots = np.random.default_rng(0).permutation(vectors)[:num_pivots]
    for _ in range(_PIVOT_ITERATIONS):
        labels = (vectors @ pivots.T).argmax(axis=1)
        pivots = normalise_rows(
            np.array(
                [vectors[labels == label].sum(axis=0) for label in np.unique(labels)]
            )
        )
    has_enough_members = (
        np.bincount((vectors @ pivots.T).argmax(axis=1), minlength=len(pivots)) > k
    )
    return pivots[has_enough_members] if has_enough_members.any() else pivots[:1]


def _closest_pivots(vectors: np.ndarray, pivots: np.ndarray, top_n: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :top_n]
