"""Cluster PCA-reduced author points, evaluate the clusters and prepare them for plotting.

``model`` is the directory containing ``saved_centres``, such as a training job's output. It defaults to ``source``.
"""

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from scholarloom.operators.cluster_quality import compute_silhouettes
from scholarloom.operators.kmeans import (
    Centres,
    extract_coordinates,
    fit_centres,
    refine_centres,
    build_scatter_rows,
    select_valid_points,
)
from scholarloom.operators.partitioning import top_per_group
from scholarloom.session import run_concurrently
from scholarloom.sources.inputs import read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import AXES
from scholarloom.sources.tables import Output
from scholarloom.sources.workspace import cached

RADIUS_PERCENTS = (50, 90, 99)
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _read_points(spark: SparkSession, source: str) -> DataFrame:
    return select_valid_points(read_table(spark, source, "author_points"))


def _load_centres(spark: SparkSession, folder: str) -> Centres:
    return Centres.from_table(read_table(spark, folder, "saved_centres"))


def _read_assigned_points(
    spark: SparkSession, source: str, model: str | None
) -> DataFrame:
    return _load_centres(spark, model or source).assign(_read_points(spark, source))


def _with_cluster_stats(centres: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each centre's cluster size (``points``) and sum of squared distances (``cost``)."""
    stats = assignments.groupBy("centre_id").agg(
        count("*").alias("points"), F.sum("cost").alias("cost")
    )
    return centres.join(stats, "centre_id", "left").fillna(0, ["points", "cost"])


def fit_point_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Fit k-means from scratch, save the centres and cluster assignments, and return per-cluster statistics."""
    points = _read_points(spark, source)
    output_folder = Output(spark, output)
    centres = fit_centres(points, clusters, seed=seed)
    centres_df = output_folder.publish("saved_centres", centres.to_table(spark)).select(
        "centre_id", *extract_coordinates("centre")
    )
    assignments = output_folder.publish(
        "point_clusters", centres.assign(points).select("point_id", "centre_id", "cost")
    )
    prediction = col("centre_id").cast("int").alias("prediction")
    return _with_cluster_stats(centres_df, assignments).select(
        prediction, *AXES, "points", "cost"
    )


def refine_saved_centres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Retrain k-means on new points, warm-starting from the saved centres to keep cluster IDs stable."""
    points = _read_points(spark, source).select(*AXES)
    saved_centres = _load_centres(spark, model or source)
    with cached(points):
        refined_centres, iterations = refine_centres(points, saved_centres)
    Output(spark, output).publish("refined_centres", refined_centres.to_table(spark))
    schema = "centre_id bigint, x double, y double, z double, shift double"
    shifts = np.linalg.norm(refined_centres.places - saved_centres.places, axis=1)
    centres_df = create_local_dataframe(
        spark, schema, refined_centres.ids, *refined_centres.places.T, shifts
    )
    return _with_cluster_stats(centres_df, refined_centres.assign(points)).withColumn(
        "rounds", lit(iterations)
    )


def cluster_silhouette(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Compute exact per-cluster and overall silhouette scores for the saved centres over all points."""
    return compute_silhouettes(
        _read_points(spark, source), _load_centres(spark, model or source)
    ).drop("cost")


def cluster_count_sweep(
    spark: SparkSession, source: str, *, most: int = 8, seed: int = 1
) -> DataFrame:
    """Fit k-means for each k from 2 to ``most`` and return the costs and silhouette scores."""
    points = _read_points(spark, source).select(*AXES)

    def fit_and_evaluate(k: int) -> list[tuple]:
        centres = fit_centres(points, k, seed=seed)
        # A fit returns fewer than k centres only if there are fewer than k distinct points.
        clusters = (
            compute_silhouettes(points, centres).collect()
            if len(centres.ids) == k
            else []
        )
        return [
            (
                k,
                c.centre_id,
                centres.places[c.centre_id].tolist(),
                c.points,
                c.cost,
                c.overall,
            )
            for c in clusters
        ]

    with cached(points):
        results = run_concurrently(spark, fit_and_evaluate, range(2, most + 1))
    schema = "k int, prediction int, centre array<double>, points bigint, cost double, silhouette double"
    return create_local_dataframe(spark, schema, *zip(*chain.from_iterable(results)))


def cluster_extremes(
    spark: SparkSession, source: str, *, model: str | None = None, places: int = 20
) -> DataFrame:
    """List the points nearest to and farthest from each cluster centre, up to ``places`` of each."""
    sort_keys = [col("distance").alias("nearest"), (-col("distance")).alias("farthest")]
    unpivoted = _read_assigned_points(spark, source, model).unpivot(
        ["centre_id", "point_id", "distance"], sort_keys, "side", "rank"
    )
    extremes = top_per_group(
        unpivoted, ["centre_id", "side"], ["rank", "point_id"], places
    )
    return extremes.select("centre_id", "side", "place", "point_id", "distance")


def approx_distance_quantiles(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Estimate each cluster's radius at several quantiles, as thresholds for flagging outliers."""
    radii = percentile_approx(
        "distance", [percent / 100 for percent in RADIUS_PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        _read_assigned_points(spark, source, model)
        .groupBy("centre_id")
        .agg(
            count("*").alias("points"),
            map_from_arrays(lit(list(RADIUS_PERCENTS)), radii).alias("radii"),
        )
        .select("*", explode("radii").alias("percent", "distance"))
        .select("centre_id", "percent", "points", "distance")
    )


def scatter_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Write a scatter plot table containing the centres and every point with its cluster assignment."""
    rows = build_scatter_rows(
        _read_points(spark, source), _load_centres(spark, model or source)
    )
    scatter = rows.select(
        "kind", coalesce("point_id", "centre_id").alias("id"), "x", "y", "centre_id"
    )
    return Output(spark, output).publish("scatter", scatter)


def scatter_density_grid(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    cells_per_unit: int = 16,
) -> DataFrame:
    """Bin points into a square grid with each cell's dominant cluster, so plotting scales to any number of points."""
    centres = _load_centres(spark, model or source)
    cell_keys = [
        floor(cells_per_unit * col(axis)).alias(f"cell_{axis}") for axis in ("x", "y")
    ]
    counts = array(*(count_if(col("centre_id") == id_) for id_ in centres.ids))
    max_count = array_max("counts")
    top_centre_id = centres.id_at(array_position("counts", max_count).cast("int") - 1)
    return (
        centres.assign(_read_points(spark, source))
        .groupBy(cell_keys)
        .agg(count("*").alias("points"), counts.alias("counts"))
        .select(
            "cell_x",
            "cell_y",
            "points",
            top_centre_id.alias("top_centre_id"),
            max_count.alias("top_points"),
        )
    )


def scatter_sample(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    size: int = 500,
    seed: int = 1,
) -> DataFrame:
    """Uniformly sample up to ``size`` points per cluster for plotting, weighted by the inverse sampling fraction.

    Selecting the points with the lowest ID hashes makes the sample independent of row order and partitioning.
    """
    assignments = _read_assigned_points(spark, source, model).select(
        "centre_id", "point_id", "x", "y"
    )
    weights = assignments.groupBy("centre_id").agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    sampled = top_per_group(
        assignments, ["centre_id"], [xxhash64(lit(seed), "point_id"), "point_id"], size
    )
    ranked = top_per_group(sampled.drop("place"), ["centre_id"], ["point_id"], size)
    return ranked.join(weights, "centre_id").select(
        "centre_id", "place", "point_id", "x", "y", "weight"
    )
