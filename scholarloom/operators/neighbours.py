"""Nearest-neighbour search by cosine similarity.

Items are rows of key columns and a packed unit ``vector``. They are compared in tiles of bounded size using matrix
multiplication, and each tile emits only the top k matches per item. The full cross join is never materialised.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    greatest,
    inline,
    lit,
    rint,
    struct,
    transform,
    when,
)

from scholarloom.functions.columns import index_range
from scholarloom.functions.matrices import Unpacker, unpack
from scholarloom.operators.partitioning import (
    hash_bucket,
    get_task_count,
    top_per_group,
)
from scholarloom.sources.workspace import materialise_and_measure

# Similarities that are equal to this many decimals are ties, which are broken by the neighbour's key order.
TIE_DECIMALS = 9
_TILE_KEYS = ("cell", "tile_row", "tile_column")
_QUERY_BATCH_SIZE = 512


def find_exact_neighbours(
    items: DataFrame,
    keys: Sequence[str],
    k: int,
    tile_size: int = 2048,
    dtype: type = np.float64,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by brute force. Runtime is quadratic in the number of items."""
    items, metrics = materialise_and_measure(items, items=count("*"))
    item_count = lit(metrics["items"] or 0)
    single_cell_columns = {
        "cell": lit(0),
        "home": lit(True),
        "residents": item_count,
        "visitors": item_count,
    }
    assignments = items.withColumns(single_cell_columns | {"asks": lit(True)})
    return search_cells(assignments, keys, k, tile_size, partial(unpack, dtype=dtype))


def search_cells(
    assignments: DataFrame,
    keys: Sequence[str],
    k: int,
    tile_size: int,
    unpacker: Unpacker,
) -> DataFrame:
    """Compare each query in a cell with all of the cell's candidates. Queries form tile rows, candidates tile columns.

    An assignment is an item with a ``cell``, flags marking it as a candidate (``home``) and as a query (``asks``)
    there, and the cell's candidate (``residents``) and query (``visitors``) counts. The result has the keys, the rank
    as ``place``, the neighbour's keys as ``neighbour_<key>``, and ``cosine``.
    """
    neighbour_keys = [f"neighbour_{key}" for key in keys]

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(key, "ascending") for key in keys])
        query_indices = np.flatnonzero(tile["seeks"])
        candidate_indices = np.flatnonzero(tile["offered"])
        (query_indices, neighbour_indices), similarities = _search_tile(
            tile["vector"], unpacker, query_indices, candidate_indices, k
        )
        key_table = tile.select(keys)
        columns = [
            *key_table.take(query_indices).columns,
            *key_table.take(neighbour_indices).columns,
            similarities,
        ]
        return pa.table(columns, [*keys, *neighbour_keys, "cosine"])

    key_types = [assignments.schema[key].dataType.simpleString() for key in keys]
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip([*keys, *neighbour_keys], key_types * 2)
    )
    pairs = (
        _replicate_to_tiles(assignments, keys, tile_size)
        .repartition(get_task_count(assignments), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, f"{schema}, cosine double")
    )
    return select_top_k_pairs(pairs, keys, k)


def select_top_k_pairs(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return each item's ``k`` most similar pairs, with their rank as ``place``."""
    neighbour_keys = [f"neighbour_{key}" for key in keys]
    similarity_desc = rint(col("cosine") * 10**TIE_DECIMALS).desc()
    top_pairs = top_per_group(pairs, keys, [similarity_desc, *neighbour_keys], k)
    return top_pairs.select(*keys, "place", *neighbour_keys, "cosine")


def _replicate_to_tiles(
    assignments: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Replicate each query (``seeks``) across one tile row and each candidate (``offered``) down one tile column."""
    num_tile_rows = ceil(col("visitors") / tile_size)
    num_tile_columns = greatest(ceil(col("residents") / tile_size), lit(1))
    is_primary_cell = col("home")
    own_row = col("own_row")
    own_column = col("own_column")

    def build_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("tile_row"), column.alias("tile_column"))

    row_tiles = transform(
        index_range(num_tile_columns), lambda column: build_tile_key(own_row, column)
    )
    column_tiles = transform(
        index_range(num_tile_rows), lambda row: build_tile_key(row, own_column)
    )
    is_query = col("asks") & (own_row == col("tile_row"))
    is_candidate = is_primary_cell & (own_column == col("tile_column"))
    return (
        assignments.withColumns(
            {
                "own_row": hash_bucket(keys, num_tile_rows, "row"),
                "own_column": hash_bucket(keys, num_tile_columns, "column"),
            }
        )
        .select(
            "*",
            inline(
                when(is_primary_cell, array_union(row_tiles, column_tiles)).otherwise(
                    row_tiles
                )
            ),
        )
        .filter(is_query | is_candidate)
        .select(
            *keys,
            "vector",
            *_TILE_KEYS,
            is_query.alias("seeks"),
            is_candidate.alias("offered"),
        )
    )


def _search_tile(
    packed_vectors: pa.ChunkedArray,
    unpacker: Unpacker,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs and cosine similarities for up to ``k`` nearest candidates per query, excluding itself."""
    pairs = [np.empty((2, 0), np.int64)]
    similarities = [np.empty(0)]
    if len(query_indices) and len(candidate_indices):
        candidate_vectors = unpacker(packed_vectors.take(candidate_indices))
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch_indices = query_indices[start : start + _QUERY_BATCH_SIZE]
            query_vectors = unpacker(packed_vectors.take(batch_indices))
            rows, columns = _top_k_indices(
                query_vectors @ candidate_vectors.T, batch_indices, candidate_indices, k
            )
            pairs.append(np.array([batch_indices[rows], candidate_indices[columns]]))
            similarities.append(
                np.einsum(
                    "ij,ij->i",
                    query_vectors[rows],
                    candidate_vectors[columns],
                    dtype=np.float64,
                )
            )
    return np.hstack(pairs), np.hstack(similarities)


def _top_k_indices(
    similarities: np.ndarray,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the row and column indices of up to ``k`` highest similarities per query.

    Self-matches are excluded, and ties are broken by the lowest column index.
    """
    if similarities.dtype == np.float64:
        similarities.round(TIE_DECIMALS, out=similarities)
    _, self_match_rows, self_match_columns = np.intersect1d(
        query_indices, candidate_indices, assume_unique=True, return_indices=True
    )
    similarities[self_match_rows, self_match_columns] = -np.inf
    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(query_indices))
    for _ in range(min(k, len(candidate_indices))):
        best_columns = similarities.argmax(axis=1)
        pairs.append(
            np.array([rows, best_columns])[
                :, similarities[rows, best_columns] > -np.inf
            ]
        )
        similarities[rows, best_columns] = -np.inf
    return np.hstack(pairs)
