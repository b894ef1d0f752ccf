"""Clustering quality metrics computed without pairwise comparisons of points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    ln,
    struct,
    try_divide,
    var_pop,
    when,
)

from scholarloom.functions.columns import sum_columns, sum_if
from scholarloom.operators.kmeans import Centres

# The ``grouping_id`` of each grouping set: both labels, left label only and right label only.
_LEVELS = {"both": 0, "left": 1, "right": 2}


def compute_silhouettes(points: DataFrame, centres: Centres) -> DataFrame:
    """Return ``points``, ``cost`` and mean ``silhouette`` for each non-empty cluster, plus the ``overall`` mean.

    Distances are squared Euclidean. A point's mean squared distance to a cluster is its squared distance to the
    cluster's mean plus the cluster's variance, so two passes give the same result as an all-pairs comparison.
    Both silhouettes are null if there are fewer than two non-empty clusters.
    """
    assigned = centres.assign(points)
    axes = centres.axes
    clusters = (
        assigned.groupBy("centre_id")
        .agg(F.count("*"), array(*map(avg, axes)), sum_columns(map(var_pop, axes)))
        .toDF("centre_id", "size", "centre", "variance")
        .collect()
    )

    null_double = lit(None).cast("double")
    intra_distances = [null_double]
    inter_distances = [null_double]
    for index, cluster in enumerate(clusters):
        mean_distance = get("_costs", index) + cluster.variance
        is_member = col("centre_id") == cluster.centre_id
        inter_distances.append(when(~is_member, mean_distance))
        if cluster.size > 1:
            intra_distances.append(
                when(is_member, mean_distance * (cluster.size / (cluster.size - 1)))
            )

    a, b = col("a"), col("b")
    silhouette = (
        when(b.isNull(), None)
        .when(a.isNull() | (a == b), 0.0)
        .otherwise((b - a) / greatest(a, b))
    )
    per_cluster = (
        Centres.from_rows(clusters, axes)
        .with_costs(assigned)
        .withColumns(
            {"a": coalesce(*intra_distances), "b": least(null_double, *inter_distances)}
        )
        .groupBy("centre_id")
        .agg(
            F.count("*").alias("points"),
            F.sum("cost").alias("cost"),
            avg(silhouette).alias("silhouette"),
        )
    )
    # Only one row per centre remains, so it is safe to collect them into a single array.
    overall = F.sum(col("silhouette") * col("points")) / F.sum("points")
    summary = per_cluster.agg(
        collect_list(struct("*")).alias("clusters"), overall.alias("overall")
    )
    return summary.select(inline("clusters"), "overall")


def compute_agreement(
    counts: DataFrame, left: str, right: str, *keys: str
) -> DataFrame:
    """Measure agreement between two labellings from a contingency table of ``entries`` per label pair.

    For each group of ``keys``, returns the counts ``entries``, ``left_labels`` and ``right_labels``; the ``purity`` of
    the left clusters; ``nmi``, the mutual information divided by the mean entropy; and the ``adjusted_rand`` index.
    A metric is null if its denominator is zero.
    """
    totals = counts.groupingSets(
        [(*keys, left, right), (*keys, left), (*keys, right)], *keys, left, right
    ).agg(
        grouping_id().alias("level"),
        F.sum("entries").alias("n"),
        F.max("entries").alias("largest"),
    )
    n = col("n")
    is_level = {name: col("level") == level for name, level in _LEVELS.items()}
    sums = totals.groupBy(*keys).agg(
        sum_if(is_level["both"], n).alias("entries"),
        count_if(is_level["left"]).alias("left_labels"),
        count_if(is_level["right"]).alias("right_labels"),
        sum_if(is_level["left"], col("largest")).alias("in_majority"),
        *(
            sum_if(is_level[level], n * ln(n)).alias(f"log_{level}")
            for level in _LEVELS
        ),
        *(
            sum_if(is_level[level], _pair_count(n)).alias(f"pairs_{level}")
            for level in _LEVELS
        ),
    )
    return sums.select(
        *keys,
        "entries",
        "left_labels",
        "right_labels",
        try_divide("in_majority", "entries").alias("purity"),
        _normalised_mutual_information().alias("nmi"),
        _adjusted_rand_index().alias("adjusted_rand"),
    )


def _pair_count(count: Column) -> Column:
    return count * (count - 1.0) / 2


def _normalised_mutual_information() -> Column:
    entropy = {
        level: ln("entries") - try_divide(f"log_{level}", "entries")
        for level in _LEVELS
    }
    mutual_information = greatest(
        entropy["left"] + entropy["right"] - entropy["both"], lit(0.0)
    )
    # Rounding error can make the entropy of a single label non-zero, so detect those cases by label count.
    return (
        when(greatest("left_labels", "right_labels") < 2, None)
        .when(least("left_labels", "right_labels") < 2, 0.0)
        .otherwise(
            try_divide(2 * mutual_information, entropy["left"] + entropy["right"])
        )
    )


def _adjusted_rand_index() -> Column:
    joint_pairs, left_pairs, right_pairs = (col(f"pairs_{level}") for level in _LEVELS)
    expected_pairs = try_divide(left_pairs * right_pairs, _pair_count(col("entries")))
    return try_divide(
        joint_pairs - expected_pairs, (left_pairs + right_pairs) / 2 - expected_pairs
    )
