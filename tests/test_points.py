"""Tests for k-means clustering and cluster reports."""

from itertools import combinations

import numpy as np
import pytest

from scholarloom.operators.cluster_quality import compute_agreement
from scholarloom.operators.kmeans import fit_centres
from scholarloom.plans import points as jobs
from scholarloom.sources.inputs import read_table
from scholarloom.sources.local import create_local_dataframe
from tests import brute_force
from tests.builders import points
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    collect_sorted_tuples,
)


def compute_cluster_stats(coords: np.ndarray, centres: np.ndarray) -> list[dict]:
    labels, costs = brute_force.find_nearest_centres(coords, centres)
    return [
        {"points": int((labels == i).sum()), "cost": costs[labels == i].sum()}
        | dict(zip("xyz", centre))
        for i, centre in enumerate(centres)
    ]


def test_new_fit_converges_with_cost_comparable_to_saved_model(spark, tables, output):
    _, coords = brute_force.valid_points(tables)
    fitted = jobs.fit_point_clusters(spark, tables, output)
    centres = np.array(
        [
            centre
            for _, centre in collect_sorted_tuples(
                read_table(spark, output, "saved_centres")
            )
        ]
    )
    expected = [
        row | {"prediction": i}
        for i, row in enumerate(compute_cluster_stats(coords, centres))
    ]
    assert_same_rows(fitted, expected)
    assert len(expected) == 4 and all(row["points"] for row in expected)
    assert brute_force.gain_from_recentring(coords, centres) < 0.01
    saved_cost = brute_force.find_nearest_centres(
        coords, brute_force.saved_centres(tables)
    )[1].sum()
    assert sum(row["cost"] for row in expected) <= 1.2 * saved_cost


def test_refinement_matches_lloyds_algorithm(spark, tables):
    _, coords = brute_force.valid_points(tables)
    saved = centres = brute_force.saved_centres(tables)
    iterations, max_shift = 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        labels, _ = brute_force.find_nearest_centres(coords, centres)
        means = np.array(
            [
                coords[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        iterations, max_shift, centres = (
            iterations + 1,
            np.linalg.norm(means - centres, axis=1).max(),
            means,
        )
    expected = [
        row
        | {
            "centre_id": i,
            "shift": np.linalg.norm(centres[i] - saved[i]),
            "rounds": iterations,
        }
        for i, row in enumerate(compute_cluster_stats(coords, centres))
    ]
    assert_same_rows(jobs.refine_saved_centres(spark, tables), expected)


def test_ties_break_by_lowest_id_and_empty_clusters_keep_their_centres(spark, source):
    centres = {7: [2.0, 0, 0], -3: [0.0, 0, 0], 2**40: [50.0, 0, 0]}
    append_rows(
        source,
        "saved_centres",
        [{"centre_id": id_, "centre": centre} for id_, centre in centres.items()],
    )
    invalid_coords = [
        None,
        [],
        [1.0, 0],
        [1.0, 0, 0, 0],
        [1.0, None, 0],
        [1.0, 0, np.nan],
        [-np.inf, 0, 0],
    ]
    append_rows(source, "author_points", points([1.0, 0, 0], *invalid_coords))
    refined = collect_sorted_tuples(
        jobs.refine_saved_centres(spark, source),
        "centre_id",
        "x",
        "shift",
        "points",
        "cost",
        "rounds",
    )
    assert refined == [(-3, 1, 1, 1, 0, 2), (7, 2, 0, 0, 0, 2), (2**40, 50, 0, 0, 0, 2)]
    assert collect_sorted_tuples(jobs.cluster_silhouette(spark, source)) == [
        (-3, 1, None, None)
    ]


def test_cluster_count_sweep_metrics_match_brute_force(spark, tiny):
    _, coords = brute_force.valid_points(tiny)
    sweep_results = jobs.cluster_count_sweep(spark, tiny)
    centre_rows = collect_sorted_tuples(sweep_results, "k", "prediction", "centre")
    expected = []
    for k in range(2, 9):
        centres = np.array(
            [centre for num_clusters, _, centre in centre_rows if num_clusters == k]
        )
        assert (
            len(centres) == k
            and brute_force.gain_from_recentring(coords, centres) < 0.01
        )
        fit_metrics = {
            "k": k,
            "silhouette": brute_force.mean_silhouette(
                coords, brute_force.find_nearest_centres(coords, centres)[0]
            ),
        }
        clusters = enumerate(compute_cluster_stats(coords, centres))
        expected += [
            row | fit_metrics | {"prediction": i, "centre": centres[i]}
            for i, row in clusters
        ]
    assert_same_rows(sweep_results, expected)


def test_cluster_count_is_capped_at_distinct_point_count(spark, source):
    append_rows(
        source,
        "author_points",
        points(*[[0.1, 0.1, 0.1]] * 30, *[[0.7, 0.3, 0]] * 3, [5.0, 5, 5]),
    )
    assert collect_sorted_tuples(
        jobs.fit_point_clusters(spark, source), "prediction", "points"
    ) == [(0, 30), (1, 3), (2, 1)]
    sweep_results = collect_sorted_tuples(
        jobs.cluster_count_sweep(spark, source, most=4), "k", "points"
    )
    assert sweep_results == [(2, 1), (2, 33), (3, 1), (3, 3), (3, 30)]


def test_finds_outlier_clusters_that_random_initialisation_would_miss(spark):
    values = spark.range(5000).selectExpr(
        "CASE id WHEN 1 THEN 1e18 WHEN 2 THEN 1e9 WHEN 3 THEN 1 ELSE 0D END AS value"
    )
    assert fit_centres(values, 4, axes=["value"]).places.ravel().tolist() == [
        0,
        1,
        1e9,
        1e18,
    ]


def test_distance_quantiles_are_within_rank_error(spark, tables):
    labels, costs = brute_force.find_nearest_centres(
        brute_force.valid_points(tables)[1], brute_force.saved_centres(tables)
    )
    quantiles = collect_sorted_tuples(jobs.approx_distance_quantiles(spark, tables))
    assert [row[:2] for row in quantiles] == [
        (centre_id, percentile) for centre_id in range(4) for percentile in (50, 90, 99)
    ]
    for centre_id, percentile, size, distance in quantiles:
        distances = np.sort(np.sqrt(costs[labels == centre_id]))
        ranks = np.flatnonzero(np.isclose(distances, distance, rtol=1e-12, atol=0)) + 1
        assert (
            size == len(distances)
            and np.abs(ranks - size * percentile / 100).min() <= 0.001 * size + 1
        )


def test_scatter_sample_is_unbiased_and_independent_of_row_order(spark, sample, source):
    ids, coords = brute_force.valid_points(sample)
    labels, _ = brute_force.find_nearest_centres(
        coords, brute_force.saved_centres(sample)
    )
    sampled = collect_sorted_tuples(jobs.scatter_sample(spark, sample))
    for centre_id in range(4):
        cluster = dict(zip(ids[labels == centre_id], coords[labels == centre_id, :2]))
        _, row_numbers, sampled_ids, x, y, weights = zip(
            *(row for row in sampled if row[0] == centre_id)
        )
        assert list(row_numbers) == list(range(1, min(500, len(cluster)) + 1)) and list(
            sampled_ids
        ) == sorted(set(sampled_ids))
        assert np.array_equal(
            [cluster[id_] for id_ in sampled_ids], np.transpose([x, y])
        )
        assert sum(weights) == pytest.approx(len(cluster))
        population = np.array(list(cluster.values()))
        assert (
            abs(np.mean([x, y], axis=1) - population.mean(axis=0))
            < 4 * population.std(axis=0) / len(x) ** 0.5
        ).all()

    append_rows(source, "saved_centres", load_rows(sample, "saved_centres"))
    for offset in range(2):
        append_rows(
            source, "author_points", load_rows(sample, "author_points")[offset::2][::-1]
        )
    assert collect_sorted_tuples(jobs.scatter_sample(spark, source)) == sampled


def test_adjusted_rand_index_matches_pair_counting(spark):
    rng = np.random.default_rng(0)
    left = rng.integers(4, size=60)
    right = np.where(rng.random(60) < 0.7, 3 - left, rng.integers(5, size=60))
    same_cluster = np.array(
        [
            (left[a] == left[b], right[a] == right[b])
            for a, b in combinations(range(60), 2)
        ]
    )
    chance_agreement = same_cluster.mean(axis=0).prod()
    expected = (same_cluster.all(axis=1).mean() - chance_agreement) / (
        same_cluster.mean() - chance_agreement
    )
    contingency_table = (
        create_local_dataframe(spark, "a bigint, b bigint", left, right)
        .groupBy("a", "b")
        .count()
        .toDF("a", "b", "entries")
    )
    assert compute_agreement(
        contingency_table, "a", "b"
    ).first().adjusted_rand == pytest.approx(expected)


def test_agreement_is_undefined_when_both_sides_have_one_label(spark):
    metrics = compute_agreement(
        spark.sql("SELECT 1 AS a, 2 AS b, 7L AS entries"), "a", "b"
    ).first()
    assert tuple(metrics) == (7, 1, 1, 1.0, None, None)
