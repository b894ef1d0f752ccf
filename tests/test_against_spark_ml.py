"""Check that the custom operators match their Spark ML equivalents."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, Tokenizer, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, lit

from scholarloom.operators.components import principal_components
from scholarloom.operators.embedding import load_embedder
from scholarloom.operators.kmeans import Centres, select_valid_points
from scholarloom.plans.points import cluster_silhouette
from scholarloom.sources.inputs import read_complete_entries, read_table
from scholarloom.sources.schemas import AXES
from tests.support import collect_sorted_tuples

FIELDS = ("journal_name", "affiliation")
VECTOR_SIZE = 16


def collect_matrix(df, vector_col) -> np.ndarray:
    return np.array(
        [
            values
            for _, values in collect_sorted_tuples(df.select("entry_id", vector_col))
        ]
    )


def test_features_and_projections_match_spark_ml_pipeline_with_same_word_vectors(
    spark, tiny
):
    entries = read_complete_entries(spark, tiny)
    # minCount leaves some tokens out of vocabulary; they must still count in the mean's denominator.
    word2vec_params = {"vectorSize": VECTOR_SIZE, "minCount": 3, "seed": 1}
    stages = [
        *(Tokenizer(inputCol=name, outputCol=f"{name}_tokens") for name in FIELDS),
        *(
            Word2Vec(
                inputCol=f"{name}_tokens", outputCol=f"{name}_emb", **word2vec_params
            )
            for name in FIELDS
        ),
        VectorAssembler(
            inputCols=[f"{name}_emb" for name in FIELDS], outputCol="features"
        ),
        PCA(k=len(AXES), inputCol="features", outputCol="point"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(entries)
    expected = pipeline_model.transform(entries)
    pca = pipeline_model.stages[-1]

    journal_vectors, affiliation_vectors = (
        model.getVectors().select(
            lit(name), "word", vector_to_array("vector", "float32")
        )
        for name, model in zip(FIELDS, pipeline_model.stages[len(FIELDS) :])
    )
    embedder = load_embedder(
        journal_vectors.union(affiliation_vectors).toDF(
            "field_name", "token", "embedding"
        ),
        FIELDS,
        VECTOR_SIZE,
    )
    features = collect_matrix(embedder.features(entries, ["entry_id"]), "features")
    np.testing.assert_allclose(
        features, collect_matrix(expected, vector_to_array("features")), atol=1e-12
    )

    components = principal_components(entries, embedder)
    np.testing.assert_allclose(
        components.shares[: len(AXES)], pca.explainedVariance.toArray()
    )
    axes = components.axes[: len(AXES)]
    points = collect_matrix(embedder.project(entries, ["entry_id"], axes), array(*AXES))
    signs = np.sign(np.diag(axes @ pca.pc.toArray()))
    np.testing.assert_allclose(
        points * signs, collect_matrix(expected, vector_to_array("point")), atol=1e-9
    )


def test_silhouette_matches_clustering_evaluator(spark, sample):
    centres = Centres.from_table(read_table(spark, sample, "saved_centres"))
    assigned_df = centres.assign(
        select_valid_points(read_table(spark, sample, "author_points"))
    )
    labelled_df = assigned_df.withColumn("features", array_to_vector(array(*AXES)))
    expected = ClusteringEvaluator(predictionCol="centre_id").evaluate(labelled_df)
    assert cluster_silhouette(spark, sample).first().overall == pytest.approx(
        expected, rel=1e-9
    )
