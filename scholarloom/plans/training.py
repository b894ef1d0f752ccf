"""The training pipeline: per-field word vectors, PCA to three components, and k-means.

Every clustering job here saves its model as the tables ``token_vectors``, ``saved_axes`` and ``saved_centres``, so its
output folder can be passed to the scoring jobs as ``model``. A folder holds one model at a time. Word vectors have
``vector_size`` dimensions, and tokens with fewer than ``min_count`` occurrences are excluded from the vocabulary.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, stack

from scholarloom.operators.cluster_quality import compute_agreement, compute_silhouettes
from scholarloom.operators.components import principal_components
from scholarloom.operators.embedding import load_embedder
from scholarloom.operators.extraction import (
    ORIGINAL_LANGUAGE_FIELDS,
    author_rows,
    flatten_documents,
    with_record_fields,
    with_original_language_fields,
)
from scholarloom.operators.kmeans import Centres, fit_centres, build_scatter_rows
from scholarloom.operators.model import axes_to_dataframe
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.operators.skip_gram import (
    TOKEN_VECTORS_SCHEMA,
    Corpus,
    SkipGramConfig,
    train_vectors,
)
from scholarloom.plans.extraction import get_author_table
from scholarloom.plans.store import store_documents
from scholarloom.session import run_concurrently
from scholarloom.sources.inputs import read_complete_entries, fingerprint, read_table
from scholarloom.sources.schemas import (
    AUTHOR_ROW_SCHEMA,
    AXES,
    INPUT_SCHEMAS,
    PERSON_FIELDS,
    QUARANTINED_DOCUMENT_SCHEMA,
    RECORD_ORIGIN_SCHEMA,
    SCATTER_SCHEMA,
    TEXT_FIELDS,
    VECTOR_SIZE,
)
from scholarloom.sources.tables import Output

_AXES_WITH_VARIANCE_SCHEMA = f"{INPUT_SCHEMAS['saved_axes']}, variance_share double"


class FitResult(NamedTuple):
    """Projected points, cluster centres and explained variance ratio (``None`` if the features have no variance)."""

    points: DataFrame
    centres: Centres
    variance_share: float | None

    def assignments(self) -> DataFrame:
        passthrough_columns = [name for name in self.points.columns if name not in AXES]
        pca_features = array(*AXES).alias("pca_features")
        prediction = col("centre_id").cast("int").alias("prediction")
        return self.centres.assign(self.points).select(
            *passthrough_columns, pca_features, prediction, "centre"
        )


@dataclass(frozen=True)
class TrainingRun:
    """A training run that checkpoints each stage to a table. Stages already committed under ``label`` are skipped."""

    output: Output
    clusters: int = 4
    seed: int = 1
    min_count: int = 0
    vector_size: int = VECTOR_SIZE
    label: str = field(default_factory=lambda: uuid.uuid4().hex)

    def stage(
        self,
        name: str,
        schema: str,
        compute: Callable[[], DataFrame],
        quarantine_schema: str | None = None,
    ) -> DataFrame:
        """Read the table ``name``, first overwriting it with ``compute()`` unless this run made its latest commit."""
        table = self.output.table(name, schema, quarantine_schema)
        latest_commit = table.latest()
        if latest_commit is None or latest_commit.label != self.label:
            table.replace(compute(), self.label)
        return table.read()

    def fit(
        self,
        rows: DataFrame,
        fields: Sequence[str],
        passthrough_columns: Sequence[str],
        corpus: Corpus | None = None,
    ) -> FitResult:
        """Fit every stage on all rows, carrying ``passthrough_columns`` over to the projected points.

        Pass ``corpus`` to reuse it across fits on the same rows.
        """
        spark = self.output.spark
        repartitioned = repartition_if_needed(rows)
        config = SkipGramConfig(
            self.vector_size, min_count=self.min_count, seed=self.seed
        )

        def fit_vectors() -> DataFrame:
            return (corpus or Corpus.of(rows, fields)).vectors(config)

        embedder = load_embedder(
            self.stage("token_vectors", TOKEN_VECTORS_SCHEMA, fit_vectors),
            fields,
            self.vector_size,
        )

        def fit_pca() -> DataFrame:
            components = principal_components(repartitioned, embedder)
            variance_ratio = get(
                lit(components.shares[: len(AXES)]), col("axis_id").cast("int")
            )
            return axes_to_dataframe(spark, components.axes[: len(AXES)]).withColumn(
                "variance_share", variance_ratio
            )

        saved_axes = sorted(
            self.stage("saved_axes", _AXES_WITH_VARIANCE_SCHEMA, fit_pca).collect()
        )
        axes = np.array([axis.loadings for axis in saved_axes])
        points_schema = f"{rows.select(*passthrough_columns).schema.toDDL()}, x double, y double, z double"
        points = self.stage(
            "reduced_rows",
            points_schema,
            lambda: embedder.project(repartitioned, passthrough_columns, axes),
        )

        def fit_kmeans() -> DataFrame:
            return fit_centres(points, self.clusters, seed=self.seed).to_table(spark)

        centres = Centres.from_table(
            self.stage("saved_centres", INPUT_SCHEMAS["saved_centres"], fit_kmeans)
        )
        return FitResult(
            points,
            centres,
            min(sum(axis.variance_share for axis in saved_axes), 1.0) or None,
        )


def _fit_and_write_scatter(
    run: TrainingRun, authors: DataFrame, key: Sequence[str], scatter_name: str
) -> DataFrame:
    """Cluster author rows and write a scatter table containing all projected points and the cluster centres."""
    result = run.fit(authors, TEXT_FIELDS, [*key, *PERSON_FIELDS])
    scatter_schema = f"{result.points.select(*key).schema.toDDL()}, {SCATTER_SCHEMA}"
    run.stage(
        scatter_name,
        scatter_schema,
        lambda: build_scatter_rows(result.points, result.centres),
    )
    return result.assignments()


def train_token_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = 1,
    min_count: int = 0,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Train one skip-gram model per text field of the author table, and publish all six as one table."""
    config = SkipGramConfig(vector_size, min_count=min_count, seed=seed)
    vectors = train_vectors(read_complete_entries(spark, source), TEXT_FIELDS, config)
    return Output(spark, output).publish("token_vectors", vectors)


def cluster_author_entries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
    min_count: int = 0,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Embed the author table, apply PCA and k-means, and save the model for later scoring."""
    run = TrainingRun(Output(spark, output), clusters, seed, min_count, vector_size)
    result = run.fit(read_complete_entries(spark, source), TEXT_FIELDS, ["entry_id"])
    return run.output.publish("entry_assignments", result.assignments())


def cluster_articles_by_text(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
    min_count: int = 0,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Cluster the articles in the typed store by their full original-language title and abstract."""
    fields = list(ORIGINAL_LANGUAGE_FIELDS)
    articles = with_original_language_fields(
        with_record_fields(read_table(spark, source, "article_records"))
    ).dropna(subset=fields)
    run = TrainingRun(Output(spark, output), clusters, seed, min_count, vector_size)
    result = run.fit(articles.select("record_id", *fields), fields, ["record_id"])
    return run.output.publish("article_assignments", result.assignments())


def cluster_authors_from_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
    min_count: int = 0,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Extract author rows from the document store and cluster them using word vectors, PCA and k-means."""
    run = TrainingRun(Output(spark, output), clusters, seed, min_count, vector_size)
    documents = flatten_documents(
        repartition_if_needed(read_table(spark, source, "article_documents"))
    )
    table = get_author_table(run.output, "affiliated_author_rows")
    authors = table.replace(author_rows(documents, affiliated_only=True)).read()
    return _fit_and_write_scatter(
        run, authors, ["doc_id", "author_pos"], "document_scatter"
    )


def harvest_to_author_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
    min_count: int = 0,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Run the pipeline end to end: raw responses, document store, author table, model and clusters.

    When rerun with the same responses, settings and output, the job resumes after its last completed stage. Given
    new responses, it appends their pages to the store and retrains the model.
    """
    label = f"{fingerprint(spark, source, 'api_responses')}_k{clusters}_seed{seed}_min{min_count}_size{vector_size}"
    run = TrainingRun(
        Output(spark, output), clusters, seed, min_count, vector_size, label
    )
    documents = store_documents(
        read_table(spark, source, "api_responses"), run.output, label
    )
    authors = run.stage(
        "stored_author_rows",
        f"{RECORD_ORIGIN_SCHEMA}, {AUTHOR_ROW_SCHEMA}",
        lambda: author_rows(
            flatten_documents(repartition_if_needed(documents)), affiliated_only=True
        ),
        QUARANTINED_DOCUMENT_SCHEMA,
    )
    return _fit_and_write_scatter(
        run,
        authors,
        ["search_id", "page", "record_pos", "author_pos"],
        "harvest_scatter",
    )


def cluster_seed_stability(
    spark: SparkSession, source: str, *, clusters: int = 4, seeds: int = 3
) -> DataFrame:
    """Refit the pipeline with seeds 1 to ``seeds`` and measure pairwise agreement between the clusterings.

    The metrics are invariant to label permutation. An adjusted Rand index of 1 means identical clusterings, and 0
    means chance-level agreement.
    """
    if seeds < 2:
        raise ValueError("it takes at least two seeds to compare clusterings")
    entries = read_complete_entries(spark, source)
    all_seeds = range(1, seeds + 1)
    corpus = Corpus.of(entries, TEXT_FIELDS)

    def fit_predict(seed: int) -> DataFrame:
        result = TrainingRun(Output(spark, None), clusters, seed).fit(
            entries, TEXT_FIELDS, ["entry_id"], corpus
        )
        return result.centres.assign(result.points).select(
            "entry_id", col("centre_id").alias(f"under_{seed}")
        )

    labels = reduce(
        lambda left, right: left.join(right, "entry_id"),
        run_concurrently(spark, fit_predict, all_seeds),
    )
    seed_pairs = list(combinations(all_seeds, 2))
    stack_args = [
        value
        for a, b in seed_pairs
        for value in (lit(a), lit(b), f"under_{a}", f"under_{b}")
    ]
    label_pairs = labels.select(
        stack(lit(len(seed_pairs)), *stack_args).alias(
            "seed_a", "seed_b", "label_a", "label_b"
        )
    )
    contingency = label_pairs.groupBy(label_pairs.columns).agg(
        count("*").alias("entries")
    )
    column_renames = {"left_labels": "clusters_a", "right_labels": "clusters_b"}
    return compute_agreement(
        contingency, "label_a", "label_b", "seed_a", "seed_b"
    ).withColumnsRenamed(column_renames)


def vector_size_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sizes: str = "64,128,256",
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Fit the pipeline for each word vector size in the comma-separated ``sizes`` to compare model quality.

    Every entry is returned once per size, with that fit's explained ``variance_share`` and mean ``silhouette``. Each
    model is saved in the subfolder ``size_<n>``, which can be passed to the scoring jobs as ``model``.
    """
    entries = read_complete_entries(spark, source)
    folder = Output(spark, output).folder
    corpus = Corpus.of(entries, TEXT_FIELDS)

    def fit_and_evaluate(size: int) -> DataFrame:
        run = TrainingRun(
            Output(spark, f"{folder}/size_{size}"), clusters, seed, vector_size=size
        )
        result = run.fit(entries, TEXT_FIELDS, ["entry_id"], corpus)
        silhouette = (
            compute_silhouettes(result.points, result.centres)
            .agg(F.max("overall"))
            .first()[0]
        )
        metrics = {"variance_share": result.variance_share, "silhouette": silhouette}
        metric_columns = [
            lit(value).cast("double").alias(name) for name, value in metrics.items()
        ]
        return result.assignments().select(
            lit(size).alias("vector_size"), "*", *metric_columns
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, fit_and_evaluate, sorted(set(map(int, sizes.split(","))))
        ),
    )
