"""Near-duplicate detection using tensored MinHash banding, with every match verified on the full shingle sets.

Candidate pairs are never enumerated. Documents with identical shingle sets are collapsed to one representative. Each
LSH bucket is then assigned to a hub document, so a group's candidates are colocated rather than spread over hundreds of
buckets. A hub's documents are compared in size-bounded blocks, and only those left outside the hub's largest component
are compared with the other blocks.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from scholarloom.functions.columns import index_range
from scholarloom.llm.batches import byte_lengths, slice_batches, with_computed_columns
from scholarloom.llm.minhash import MinHashConfig
from scholarloom.operators.connectivity import find_component_roots
from scholarloom.operators.partitioning import (
    hash_bucket,
    join_selective,
    prepare_join_side,
    repartition_if_needed,
    get_task_count,
)
from scholarloom.sources.workspace import keeping_only_the_last, materialise

# Target bytes of text per block. A fixed per-document overhead also bounds the number of documents in a block.
BLOCK_BYTES = 4 << 20
_BYTES_PER_DOCUMENT = 4096
_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, weight bigint, halves array<bigint>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for group representatives) for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A group is a connected component of the match graph,
    identified by its minimum ``doc_id``. Null texts, texts without words and rows with a null ``doc_id`` never match
    and are always kept; a null ``doc_id`` gets a null component. Duplicate rows count as one document and get the same
    result. Texts are compared in full, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select("doc_id", col("text").cast("string"))
    signatures = with_computed_columns(
        repartition_if_needed(texts),
        ["text"],
        _SIGNATURE_SCHEMA,
        lambda batch: _compute_signatures(batch["text"], config),
    )
    signatures = materialise(signatures.drop("text"))
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    duplicate_digests = prepare_join_side(
        _find_shared_keys(signatures.filter(is_eligible), "digest"),
        octet_length("digest"),
    )
    representative_id = coalesce(when(is_eligible, col("least")), "doc_id")
    signatures = (
        signatures.join(duplicate_digests, "digest", "left")
        .withColumn("node", representative_id)
        .drop("least")
    )

    members = _find_hub_members(
        signatures.filter(is_eligible & (col("node") == col("doc_id"))), config
    )
    return (
        signatures.join(
            _find_components(members, texts, config, block_bytes), "node", "left"
        )
        .select("doc_id", "n_shingles", coalesce("root", "node").alias("component_id"))
        .withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, preserving all columns."""
    with keeping_only_the_last():
        duplicate_ids = prepare_join_side(
            find_near_duplicate_groups(documents, config)
            .filter(~col("kept"))
            .select("doc_id")
        )
    return documents.join(duplicate_ids, "doc_id", "left_anti")


def _compute_signatures(texts: pa.Array, config: MinHashConfig) -> list:
    shingle_sets = config.shingle_sets(texts)
    half_keys = pa.FixedSizeListArray.from_arrays(
        config.signatures(shingle_sets).ravel(), 2 * config.half_keys
    )
    digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
    weights = byte_lengths(texts).astype(np.int64) + _BYTES_PER_DOCUMENT
    return [
        np.array([len(shingles) for shingles in shingle_sets]),
        digests,
        weights,
        half_keys.cast(pa.list_(pa.int64())),
    ]


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple documents, each with its minimum ``doc_id`` as ``least``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    )
    return id_ranges.filter(col("least") < col("greatest")).drop("greatest")


def _filter_colliding_rows(df: DataFrame, key: str) -> DataFrame:
    return join_selective(df, _find_shared_keys(df, key), key)


def _find_hub_members(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``weight`` for every document in each hub's buckets.

    Bucket keys collide only if both halves do, so keys are built from colliding half keys only. Each bucket is assigned
    to its minimum ``doc_id``, then reassigned to the minimum ID sharing any bucket with that document. This single hop
    consolidates a group's buckets without letting chains of random collisions pull the whole corpus into one hub.
    """
    half_keys = signatures.select(
        "doc_id", "weight", posexplode("halves").alias("place", "half")
    )
    is_left = col("place") < config.half_keys
    shared_half_keys = materialise(
        _filter_colliding_rows(half_keys, "half")
        .groupBy("doc_id", "weight")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
        )
        .filter((size("lefts") > 0) & (size("rights") > 0))
    )
    bucket_keys = (
        repartition_if_needed(shared_half_keys)
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select("doc_id", "weight", xxhash64("left", "right").alias("key"))
    )
    members = materialise(
        _filter_colliding_rows(bucket_keys, "key")
        .select("least", "doc_id", "weight")
        .distinct()
    )
    hub_mapping = (
        members.filter(col("least") < col("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("least"))
    )
    members = members.join(
        prepare_join_side(hub_mapping.toDF("least", "hub")), "least", "left"
    )
    return materialise(
        members.select(
            coalesce("hub", "least").alias("hub"), "doc_id", "weight"
        ).distinct()
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return each matched ``node`` with the ``root`` of its connected component, prepared for joining."""
    num_blocks = ceil(F.sum("weight") / block_bytes)
    large_hubs = prepare_join_side(
        members.groupBy("hub").agg(num_blocks.alias("blocks")).filter(col("blocks") > 1)
    )
    block_members = members.join(large_hubs, "hub", "left").withColumn(
        "block", hash_bucket(["doc_id"], coalesce("blocks", lit(1)))
    )
    tiles = block_members.select(
        struct("hub", "block").alias("tile"), "doc_id", col("doc_id").alias("component")
    )
    # Replicate the hub document to all its blocks, which usually connects them in the first pass.
    hub_replicas = large_hubs.select(
        "hub", explode(index_range(col("blocks"))).alias("block")
    )
    edges = _find_component_edges(
        tiles.union(hub_replicas.select(struct("hub", "block"), "hub", "hub")),
        texts,
        config,
    )
    roots = prepare_join_side(find_component_roots(edges))
    if large_hubs.isEmpty():
        return roots

    large_hub_members = block_members.filter(col("blocks") > 1).join(
        roots, col("doc_id") == col("node"), "left"
    )
    unmatched_tiles = _build_unmatched_tiles(
        materialise(
            large_hub_members.withColumn("component", coalesce("root", "doc_id"))
        ),
        block_bytes,
    )
    extra_edges = _find_component_edges(unmatched_tiles, texts, config)
    return (
        roots
        if extra_edges.isEmpty()
        else prepare_join_side(find_component_roots(edges.union(extra_edges)))
    )


def _build_unmatched_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that compare documents outside a hub's largest component (by weight) with all the hub's documents."""
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    hub_stats = component_weights.groupBy("hub").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
    )
    members = members.join(
        prepare_join_side(hub_stats.filter(col("stray_blocks") > 0)), "hub"
    )
    member_replicas = members.withColumn(
        "stray_block", explode(index_range(col("stray_blocks")))
    )
    unmatched_replicas = (
        members.filter(col("component") != col("main"))
        .withColumn(
            "stray_block", hash_bucket(["doc_id"], col("stray_blocks"), "stray")
        )
        .withColumn("block", explode(index_range(col("blocks"))))
    )
    tile_key = struct("hub", "block", "stray_block").alias("tile")
    return member_replicas.unionByName(unmatched_replicas).select(
        tile_key, "doc_id", "component"
    )


def _find_component_edges(
    tiles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between components whose documents match within a ``tile``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = [
            shingles
            for batch in slice_batches(tile.to_batches())
            for shingles in config.shingle_sets(batch["text"])
        ]
        edges = np.array(
            list(config.spanning_links(shingle_sets, tile["component"].to_numpy())),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_assignments = tiles.withColumn("tile", xxhash64("tile"))
    tile_texts = join_selective(texts, tile_assignments, "doc_id").repartition(
        get_task_count(texts), "tile"
    )
    return materialise(
        tile_texts.groupBy("tile").applyInArrow(find_tile_edges, "a bigint, b bigint")
    )
