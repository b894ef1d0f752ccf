"""Check features, PCA and nearest-neighbour search against NumPy reference results."""

import os

import numpy as np
import pytest

from scholarloom.functions.matrices import pack_rows, normalise_rows, unpack
from scholarloom.operators import embedding
from scholarloom.operators.cell_search import CellSearchConfig, approximate_neighbours
from scholarloom.operators.components import principal_components
from scholarloom.operators.embedding import (
    BroadcastEmbedder,
    JoinedEmbedder,
    load_embedder,
)
from scholarloom.operators.neighbours import find_exact_neighbours
from scholarloom.plans import features, scoring
from scholarloom.sources.inputs import read_complete_entries, read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import PERSON_FIELDS, TEXT_FIELDS
from tests import brute_force
from tests.builders import make_entry
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def test_covariance_matches_numpy(spark, tables):
    result = (
        features.feature_covariance(spark, tables)
        .toPandas()
        .sort_values(["feature_i", "feature_j"])
    )
    upper_indices = np.triu_indices(768)
    assert np.array_equal(result[["feature_i", "feature_j"]].T, upper_indices)
    np.testing.assert_allclose(
        result.covariance,
        np.cov(brute_force.entry_features(tables)[1].T)[upper_indices],
        atol=1e-14,
    )


def test_principal_components_match_svd(spark, sample):
    entries, matrix = brute_force.entry_features(sample)
    axes, variances = brute_force.principal_axes(matrix)
    variance_ratios = variances / variances.sum()
    explained_variance = [
        {"variance": variance, "variance_share": ratio}
        for variance, ratio in zip(variances, variance_ratios)
    ]

    loadings = [
        {"axis": a, "feature": f, "loading": axes[a, f]} | explained_variance[a]
        for a in range(3)
        for f in range(768)
    ]
    assert_same_rows(features.principal_axes(spark, sample), loadings)
    points = [
        row | dict(zip("xyz", point))
        for row, point in zip(entries, matrix @ axes[:3].T)
    ]
    assert_same_rows(features.project_features(spark, sample), points)
    curve = [
        {"component": i + 1, "cumulative_share": variance_ratios[: i + 1].sum()}
        | explained_variance[i]
        for i in range(768)
        if variance_ratios[:i].sum() < 0.95
    ]
    assert_same_rows(features.explained_variance_curve(spark, sample), curve)


def test_identical_features_have_no_principal_components(spark, source_with_model):
    journals = ["Journal of Review", "REVIEW journal of", "of review Journal"] * 7
    append_rows(
        source_with_model,
        "author_entries",
        [make_entry(i, journal_name=name) for i, name in enumerate(journals)],
    )
    for job in (
        features.principal_axes,
        features.project_features,
        features.explained_variance_curve,
    ):
        assert job(spark, source_with_model).isEmpty()
    covariance_stats = features.feature_covariance(spark, source_with_model).selectExpr(
        "count(*)", "max(abs(covariance))"
    )
    assert tuple(covariance_stats.first()) == (295_296, pytest.approx(0, abs=1e-30))


def test_joined_embedder_matches_broadcast_embedder(
    spark, tiny, as_if_large, monkeypatch
):
    monkeypatch.setattr(embedding, "JOINED_BLOCK_BYTES", 5000)
    entries = read_complete_entries(spark, tiny).repartition(3)
    vectors = read_table(spark, tiny, "token_vectors")
    broadcast = load_embedder(vectors, TEXT_FIELDS)
    joined = load_embedder(vectors, TEXT_FIELDS, max_broadcast_bytes=1000)
    assert isinstance(broadcast, BroadcastEmbedder) and isinstance(
        joined, JoinedEmbedder
    )

    assert_same_rows(
        joined.features(entries, ["entry_id"]),
        broadcast.features(entries, ["entry_id"]).toArrow(),
    )
    axes = principal_components(entries, broadcast).axes[:3]
    np.testing.assert_allclose(
        principal_components(entries, joined).axes[:3], axes, atol=1e-10
    )
    assert_same_rows(
        joined.project(entries, ["entry_id"], axes),
        broadcast.project(entries, ["entry_id"], axes).toArrow(),
    )
    year_directions = [
        embedder.group_directions(entries, ["pub_year"], np.float64)
        for embedder in (joined, broadcast)
    ]
    neighbours = [
        find_exact_neighbours(directions, ["pub_year"], 2)
        for directions in year_directions
    ]
    assert_same_rows(neighbours[0], neighbours[1].toArrow())


def test_only_large_vocabularies_are_joined_and_rare_names_stay_in_one_block(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding, "JOINED_BLOCK_BYTES", 4000)
    df = spark.range(9000).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 500)) AS name", "'0' AS year"
    )
    token_exprs = (
        "IF(id < 500, 'name', 'year') AS field_name",
        "string(id % 500) AS token",
        "array(float(id)) AS embedding",
    )
    embedder = load_embedder(
        spark.range(501).selectExpr(*token_exprs),
        ["name", "year"],
        max_broadcast_bytes=1000,
    )
    assert embedder.joined == ["name"]
    assert collect_sorted_tuples(embedder.features(df, ["id"])) == [
        (i, [i % 3 and i % 500, 500]) for i in range(9000)
    ]
    blocks = embedding._assign_blocks(df, ["name", "year"], "name")
    assert (
        blocks.where("name != '0'").select("name", "_block").distinct().count() == 499
    )
    assert max(count for _, count in blocks.groupBy("_block").count().collect()) < 2000


@pytest.mark.parametrize(
    ("table", "row"),
    [
        (
            "token_vectors",
            {"field_name": "author", "token": "short", "embedding": [1.0]},
        ),
        ("saved_axes", {"axis_id": 9, "loadings": [0.0] * 768}),
        ("saved_centres", {"centre_id": 9, "centre": [0.0, 0.0]}),
    ],
)
def test_load_model_rejects_mismatched_dimensions(spark, source_with_model, table, row):
    with pytest.raises(ValueError, match="must have|expected"):
        scoring.load_model(spark, append_rows(source_with_model, table, [row]))


def recall(results: list[tuple[int, int, int, float]], cosines: np.ndarray) -> float:
    """Validate (item, rank, neighbour, cosine) rows and return recall@5, counting ties with the true fifth neighbour as hits."""
    items, ranks, neighbours, reported_cosines = (
        np.reshape(column, (-1, 5)) for column in zip(*sorted(results))
    )
    assert (
        np.array_equal(items[:, 0], np.arange(len(cosines)))
        and (ranks == np.arange(1, 6)).all()
    )
    assert (
        all(len(set(row)) == 5 for row in neighbours)
        and (np.diff(reported_cosines) <= 1e-9).all()
    )
    np.testing.assert_allclose(reported_cosines, cosines[items, neighbours], atol=2e-7)
    return np.mean(reported_cosines >= np.sort(cosines)[:, [-5]] - 1e-6)


def test_similar_authors_meet_recall_target(spark, tables):
    person_index, cosines = brute_force.group_cosines(
        *brute_force.entry_features(tables), PERSON_FIELDS
    )
    rows = collect_sorted_tuples(features.approx_similar_authors(spark, tables))
    assert (
        recall(
            [
                (person_index[row[:2]], row[2], person_index[row[3:5]], row[5])
                for row in rows
            ],
            cosines,
        )
        >= 0.9
    )


def test_similar_authors_meet_recall_target_with_more_cells_than_probes(
    spark, source_with_model
):
    entries = load_rows(f"{os.environ['TEST_DATA_DIR']}/sf0.1", "author_entries")[
        :12_000
    ]
    append_rows(source_with_model, "author_entries", entries)
    person_index, cosines = brute_force.group_cosines(
        *brute_force.entry_features(source_with_model), PERSON_FIELDS
    )
    assert (
        CellSearchConfig().cells_for(len(person_index)) > 2 * CellSearchConfig().probes
    )
    rows = collect_sorted_tuples(
        features.approx_similar_authors(spark, source_with_model)
    )
    assert (
        recall(
            [
                (person_index[row[:2]], row[2], person_index[row[3:5]], row[5])
                for row in rows
            ],
            cosines,
        )
        >= 0.9
    )


def test_similar_authors_use_compact_vector_encoding(spark, tiny, monkeypatch):
    monkeypatch.setattr(features, "approximate_neighbours", lambda persons, *_: persons)
    assert (
        features.approx_similar_authors(spark, tiny)
        .selectExpr("avg(octet_length(vector))")
        .first()[0]
        < 768
    )


def test_unpacked_compact_directions_match_dense_directions(spark):
    schema = "field_name string, token string, embedding array<float>"
    vectors = create_local_dataframe(
        spark,
        schema,
        list("aaab"),
        ["up", "down", "", "up"],
        [[1, 2], [-1, -2], [3, 1], [0, 5]],
    )
    rows = [(1, "Up up ?", "up")] * 25_000 + [
        (1, "", " "),
        (2, "up down", "?"),
        (3, " ", " "),
        (4, " up", "up ?"),
    ]
    df = create_local_dataframe(
        spark, "id int, a string, b string", *map(list, zip(*rows))
    ).coalesce(1)
    embedder = load_embedder(vectors, ["a", "b"])
    compact, unpacker = embedder.compact_directions(df, ["id"], np.float64)
    compact, dense = (
        directions.toArrow().sort_by("id")
        for directions in (compact, embedder.group_directions(df, ["id"], float))
    )
    assert compact["id"].to_pylist() == dense["id"].to_pylist() == [1, 4]
    np.testing.assert_allclose(
        unpacker(compact["vector"]), unpack(dense["vector"]), rtol=1e-10
    )


def test_cell_search_probes_enough_cells_to_meet_recall_target(spark, monkeypatch):
    monkeypatch.setattr(CellSearchConfig, "cells_for", lambda *_: 250)
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(3000, 128)))
    items = create_local_dataframe(
        spark,
        "id bigint, vector binary",
        range(3000),
        pack_rows(vectors.astype(np.float32)),
    )
    neighbours = collect_sorted_tuples(
        approximate_neighbours(items, ["id"], 5, CellSearchConfig(probes=64))
    )
    assert (
        recall(neighbours, np.where(np.eye(3000), -np.inf, vectors @ vectors.T)) >= 0.9
    )


def test_cell_search_stops_at_max_probes_and_logs_warning(spark, caplog):
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(3000, 64)))
    items = create_local_dataframe(
        spark,
        "id bigint, vector binary",
        range(3000),
        pack_rows(vectors.astype(np.float32)),
    )
    neighbours = approximate_neighbours(
        items, ["id"], 5, CellSearchConfig(cell_size=100, probes=1, max_probes=2)
    )
    assert neighbours.count() == 5 * 3000 and "recall stays at" in caplog.text


@pytest.mark.parametrize(
    "search",
    [
        CellSearchConfig(cell_size=100),
        CellSearchConfig(cell_size=30, fan_out=8, crowded=150, tile_size=200),
    ],
    ids=["one level", "several levels"],
)
def test_cell_search_handles_skew_from_duplicate_vectors(spark, search):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
    vectors = normalise_rows(centres + rng.normal(0, 0.4, (3000, 24)))
    vectors[::3] = vectors[0]
    items = create_local_dataframe(
        spark,
        "id bigint, vector binary",
        range(3000),
        pack_rows(vectors.astype(np.float32)),
    )
    cosines = np.where(np.eye(3000), -np.inf, vectors @ vectors.T)
    assert (
        recall(
            collect_sorted_tuples(approximate_neighbours(items, ["id"], 5, search)),
            cosines,
        )
        >= 0.9
    )


def test_cell_search_increases_probes_for_unclustered_vectors(spark, caplog):
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(3000, 64)))
    items = create_local_dataframe(
        spark,
        "id bigint, vector binary",
        range(3000),
        pack_rows(vectors.astype(np.float32)),
    )
    with caplog.at_level("INFO", "scholarloom"):
        neighbours = collect_sorted_tuples(
            approximate_neighbours(
                items, ["id"], 5, CellSearchConfig(cell_size=100, probes=3)
            )
        )
    assert "with 6 probes" in caplog.text
    assert (
        recall(neighbours, np.where(np.eye(3000), -np.inf, vectors @ vectors.T)) >= 0.85
    )


def test_exact_search_breaks_ties_by_key_across_tiles(spark):
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(12, 6)))[
        np.arange(100) % 12
    ]
    items = create_local_dataframe(
        spark, "id bigint, vector binary", range(100), pack_rows(vectors)
    )
    expected_order = np.argsort(
        -np.where(np.eye(100), -np.inf, vectors @ vectors.T).round(9), kind="stable"
    )[:, :10]
    neighbours = find_exact_neighbours(items, ["id"], 10, tile_size=16)
    assert [
        row[2] for row in collect_sorted_tuples(neighbours)
    ] == expected_order.ravel().tolist()


def test_similar_authors_return_all_pairs_for_small_input(spark, source_with_model):
    oov_fields = {name: "?" for name in TEXT_FIELDS}
    rows = [
        make_entry(1),
        make_entry(2, author="Bo"),
        make_entry(3, author="Cy"),
        make_entry(4, author=""),
        make_entry(5, **oov_fields),
    ]
    neighbours = collect_dicts(
        features.approx_similar_authors(
            spark, append_rows(source_with_model, "author_entries", rows)
        )
    )
    pairs = sorted(row["author"] + row["neighbour_author"] for row in neighbours)
    assert pairs == ["AnnBo", "AnnCy", "BoAnn", "BoCy", "CyAnn", "CyBo"]
