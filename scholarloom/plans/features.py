"""Build feature vectors for author entries from saved word embeddings, and run PCA on them.

``model`` is the directory containing ``token_vectors``, such as a training job's output. It defaults to ``source``.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from scholarloom.operators.cell_search import CellSearchConfig, approximate_neighbours
from scholarloom.operators.coauthors import filter_complete_entries
from scholarloom.operators.components import covariance, principal_components
from scholarloom.operators.embedding import Embedder, load_embedder
from scholarloom.operators.kmeans import extract_coordinates
from scholarloom.operators.model import axes_to_dataframe
from scholarloom.operators.neighbours import find_exact_neighbours
from scholarloom.operators.partitioning import repartition_if_needed, get_task_count
from scholarloom.sources.inputs import read_complete_entries, read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import AXES, PERSON_FIELDS, TEXT_FIELDS
from scholarloom.sources.tables import Output


def _load_saved_embedder(spark: SparkSession, folder: str) -> Embedder:
    return load_embedder(read_table(spark, folder, "token_vectors"), TEXT_FIELDS)


def _read_entries(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_needed(read_complete_entries(spark, source))


def field_embeddings(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Return the mean word vector of each text field as a ``<field>_emb`` column for every complete author entry.

    These are slices of the entry's feature vector, for analyses that weight or exclude individual fields.
    """
    embedder = _load_saved_embedder(spark, model or source)
    dim = embedder.width
    embedding_cols = [
        F.slice("features", i * dim + 1, dim).alias(f"{name}_emb")
        for i, name in enumerate(embedder.fields)
    ]
    return embedder.features(_read_entries(spark, source), ["entry_id"]).select(
        "entry_id", *embedding_cols
    )


def author_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Write 768 features per complete author entry: the concatenated mean word vectors of its six fields."""
    features = _load_saved_embedder(spark, model or source).features(
        _read_entries(spark, source), ["entry_id"]
    )
    return Output(spark, output).publish("author_features", features)


def feature_covariance(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Compute the upper triangle of the features' sample covariance matrix."""
    return (
        covariance(
            _read_entries(spark, source), _load_saved_embedder(spark, model or source)
        )
        .select(
            col("feature").alias("feature_i"),
            posexplode("covariances").alias("feature_j", "covariance"),
        )
        .filter(col("feature_i") <= col("feature_j"))
    )


def principal_axes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Fit and save the top three principal axes, and return their loadings and explained variance."""
    components = principal_components(
        _read_entries(spark, source), _load_saved_embedder(spark, model or source)
    )
    axes = components.axes[: len(AXES) if components.exist else 0]
    Output(spark, output).publish("saved_axes", axes_to_dataframe(spark, axes))
    axis, feature = np.indices(axes.shape).reshape(2, -1)
    schema = (
        "axis int, feature int, loading double, variance double, variance_share double"
    )
    return create_local_dataframe(
        spark,
        schema,
        axis,
        feature,
        axes.ravel(),
        components.variances[axis],
        components.shares[axis],
    )


def project_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Fit PCA on the complete author entries and project them onto the top three components.

    The result is written to ``author_points``, the input table for the point clustering and plotting jobs.
    """
    entries = _read_entries(spark, source)
    embedder = _load_saved_embedder(spark, model or source)
    components = principal_components(entries, embedder)
    projected = embedder.project(
        entries, ["entry_id"], components.axes[: len(AXES)]
    ).filter(lit(components.exist))
    points = projected.select(
        col("entry_id").alias("point_id"), array(*AXES).alias("pca_features")
    )
    published = Output(spark, output).publish("author_points", points)
    return published.select(
        col("point_id").alias("entry_id"), *extract_coordinates("pca_features")
    )


def explained_variance_curve(
    spark: SparkSession, source: str, *, model: str | None = None, target: float = 0.95
) -> DataFrame:
    """List the top principal components needed to reach a cumulative explained variance ratio of ``target``."""
    components = principal_components(
        _read_entries(spark, source), _load_saved_embedder(spark, model or source)
    )
    cumulative_ratios = np.cumsum(components.shares)
    num_components = (
        np.searchsorted(cumulative_ratios, target) + 1 if components.exist else 0
    )
    curve = (
        np.arange(1, len(cumulative_ratios) + 1),
        components.variances,
        components.shares,
        cumulative_ratios,
    )
    schema = (
        "component int, variance double, variance_share double, cumulative_share double"
    )
    return create_local_dataframe(
        spark, schema, *(column[:num_components] for column in curve)
    )


def similar_journals(
    spark: SparkSession, source: str, *, model: str | None = None, neighbours: int = 5
) -> DataFrame:
    """Find each journal's exact nearest neighbours by cosine similarity of their mean feature vectors."""
    entries = _read_entries(spark, source).filter(col("journal_name") != "")
    journal_vectors = _load_saved_embedder(spark, model or source).group_directions(
        entries, ["journal_name"], np.float64
    )
    nearest_neighbours = find_exact_neighbours(
        journal_vectors, ["journal_name"], neighbours
    )
    return nearest_neighbours.withColumnRenamed("neighbour_journal_name", "neighbour")


def approx_similar_authors(
    spark: SparkSession, source: str, *, model: str | None = None, neighbours: int = 5
) -> DataFrame:
    """Find each author's approximate nearest neighbours by cosine similarity of their mean feature vectors.

    There are too many authors for an all-pairs comparison, so each query probes only the few nearest index cells.
    """
    entries = filter_complete_entries(read_complete_entries(spark, source))
    # Range partitioning co-locates each author's entries while splitting skewed keys across partitions.
    partitioned = entries.repartitionByRange(
        get_task_count(entries), *PERSON_FIELDS, "entry_id"
    )
    author_vectors, unpacker = _load_saved_embedder(
        spark, model or source
    ).compact_directions(partitioned, PERSON_FIELDS, np.float32)
    return approximate_neighbours(
        author_vectors, PERSON_FIELDS, neighbours, CellSearchConfig(unpack=unpacker)
    )
