"""Jobs on the co-author graph, where a person is identified by an exact (author name, affiliation) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from scholarloom.operators import coauthors
from scholarloom.operators.kmeans import TOLERANCE, fit_centres
from scholarloom.sources.inputs import read_table
from scholarloom.sources.tables import Output
from scholarloom.sources.workspace import materialise_and_measure


def coauthor_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the co-author graph: one edge per pair of co-authors, weighted by their number of shared papers."""
    edges = coauthors.build_coauthor_pairs(read_table(spark, source, "author_entries"))
    return Output(spark, output).publish("coauthor_edges", edges)


def coauthor_components(spark: SparkSession, source: str) -> DataFrame:
    """Find research communities as the connected components of the co-author graph."""
    return coauthors.find_communities(read_table(spark, source, "author_entries"))


def coauthor_power_clusters(
    spark: SparkSession, source: str, *, clusters: int = 3, iterations: int = 20
) -> DataFrame:
    """Cluster the persons who have co-authors using power iteration clustering: k-means on their smoothed degrees."""
    smoothed_degrees = coauthors.power_iteration(
        read_table(spark, source, "author_entries"), iterations
    )
    scores, metrics = materialise_and_measure(smoothed_degrees, mean=avg("score"))
    # Scores sum to 1 and therefore shrink as the graph grows, so scale the tolerance by the mean score.
    centres = fit_centres(
        scores, clusters, axes=["score"], tolerance=TOLERANCE * (metrics["mean"] or 0)
    )
    return centres.assign(scores).select(
        *scores.columns, col("centre_id").cast("int").alias("prediction")
    )
