"""Tests for invariants of word embedding training and the end-to-end clustering pipeline."""

from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from scholarloom.functions.matrices import normalise_rows
from scholarloom.operators import skip_gram
from scholarloom.operators.skip_gram import Corpus, SkipGramConfig, train_vectors
from scholarloom.plans import features, scoring, training
from scholarloom.sources.inputs import read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import SCATTER_SCHEMA, TEXT_FIELDS
from scholarloom.sources.tables import Output, Table
from scholarloom.streaming.articles_sql import AFFILIATED_AUTHOR_ROWS
from tests import brute_force
from tests.builders import make_entry, page_xml, record_xml, make_response
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def assert_valid_clustering(rows: list[dict], num_clusters: int = 4) -> None:
    points = np.array([row["pca_features"] for row in rows])
    assert np.isfinite(points).all()
    np.testing.assert_allclose(np.corrcoef(points.T), np.eye(3), atol=1e-6)
    assert (np.diff(points.var(axis=0)) < 0).all()
    labelled_centres = sorted({(row["prediction"], *row["centre"]) for row in rows})
    assert [centre[0] for centre in labelled_centres] == list(range(num_clusters))
    centres = np.array(labelled_centres)[:, 1:]
    assert brute_force.find_nearest_centres(points, centres)[0].tolist() == [
        row["prediction"] for row in rows
    ]
    assert brute_force.gain_from_recentring(points, centres) < 0.01


def test_each_token_gets_a_distinct_vector(spark, tables):
    entries = brute_force.filter_complete(load_rows(tables, "author_entries"))
    token_vectors = collect_dicts(training.train_token_vectors(spark, tables))
    counts = Counter(
        (name, word)
        for row in entries
        for name in TEXT_FIELDS
        for word in brute_force.tokens(row[name])
    )
    assert sorted(
        ((row["field_name"], row["token"]), row["occurrences"]) for row in token_vectors
    ) == sorted(counts.items())
    vectors = np.array([row["embedding"] for row in token_vectors])
    assert np.unique(vectors, axis=0).shape == (len(counts), 128)
    assert np.isfinite(vectors).all() and vectors.any(axis=1).all()

    journal_vectors = {
        row["token"]: row["embedding"]
        for row in token_vectors
        if row["field_name"] == "journal_name"
    }
    token_index = {token: i for i, token in enumerate(journal_vectors)}
    adjacency = np.zeros((len(journal_vectors), len(journal_vectors)))
    for row in entries:
        token_ids = [
            token_index[token] for token in brute_force.tokens(row["journal_name"])
        ]
        adjacency[token_ids[1:], token_ids[:-1]] = adjacency[
            token_ids[:-1], token_ids[1:]
        ] = 1
    unit_vectors = normalise_rows(np.array(list(journal_vectors.values())))
    pairs = np.triu_indices(len(journal_vectors), 1)
    cosines = (unit_vectors @ unit_vectors.T)[pairs]
    has_common_neighbour = (adjacency @ adjacency)[pairs] > 0
    assert (
        cosines[has_common_neighbour].mean()
        > cosines[~has_common_neighbour].mean() + 0.05
    )


def generate_topic_sentences(count: int, topics: int = 10) -> list[str]:
    """Generate six-word sentences, each sampled from a single topic's 20-word vocabulary."""
    rng = np.random.default_rng(0)
    return [
        " ".join(f"{i % topics}-{word}" for word in rng.integers(20, size=6))
        for i in range(count)
    ]


def same_topic_neighbour_fraction(token_vectors) -> float:
    words, vectors = zip(*collect_sorted_tuples(token_vectors, "token", "embedding"))
    unit_vectors = normalise_rows(np.array(vectors))
    topics = np.array([word.split("-")[0] for word in words])
    nearest_neighbours = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]
    return np.mean(topics[nearest_neighbours] == topics[:, None])


@pytest.mark.parametrize(
    "shard_tokens",
    [10**9, 10**6, 20_000],
    ids=["one shard", "two shards", "many shards"],
)
def test_nearest_neighbours_share_a_topic(spark, shard_tokens):
    corpus = create_local_dataframe(
        spark, "text string", generate_topic_sentences(20_000)
    )
    assert (
        same_topic_neighbour_fraction(
            train_vectors(corpus, ["text"], SkipGramConfig(shard_tokens=shard_tokens))
        )
        > 0.99
    )


def test_rare_word_vectors_stay_accurate_with_many_shards(spark):
    corpus = create_local_dataframe(
        spark, "text string", generate_topic_sentences(20_000, topics=200)
    )
    config = SkipGramConfig(shard_tokens=1000)
    assert config.shards_for(6 * 20_000) > 100
    assert same_topic_neighbour_fraction(train_vectors(corpus, ["text"], config)) > 0.97


def test_duplicate_sentences_are_all_trained_and_balanced_across_shards(spark):
    texts = [
        *generate_topic_sentences(300),
        " ".join(map(str, range(700))),
        *["said very often"] * 3001,
    ]
    corpus = Corpus.of(create_local_dataframe(spark, "text string", texts), ["text"])
    config = SkipGramConfig(shard_tokens=500)
    assert collect_sorted_tuples(corpus.progress(config), "token", "visits") == sorted(
        Counter(" ".join(texts).split()).items()
    )
    copies_per_shard = [
        copies
        for (copies,) in collect_sorted_tuples(
            corpus.shards(config).filter("tokens[0] = 'said'"), "copies"
        )
    ]
    assert (
        len(copies_per_shard) > 20
        and max(copies_per_shard) - min(copies_per_shard) == 1
    )


def test_preaggregating_shards_per_task_shuffles_fewer_rows_with_same_result(
    spark, monkeypatch
):
    row_counts = []
    original_sum_by_key = skip_gram.sum_by_key
    monkeypatch.setattr(
        skip_gram,
        "sum_by_key",
        lambda df, *args: row_counts.append(df.count())
        or original_sum_by_key(df, *args),
    )
    monkeypatch.setattr(SkipGramConfig, "rounds_for", lambda *_: 2)
    corpus = Corpus.of(
        create_local_dataframe(spark, "text string", generate_topic_sentences(8000)),
        ["text"],
    )
    config = SkipGramConfig(dimensions=8, shard_tokens=500)
    preaggregated = corpus.vectors(config).toArrow()
    monkeypatch.setattr(skip_gram, "_MOST_VALUES_PER_CREW", 0)
    assert_same_rows(corpus.vectors(config), preaggregated)
    assert 4 * sum(row_counts[:2]) < sum(row_counts[2:])


def test_tokens_below_min_count_get_no_vector(spark):
    corpus = create_local_dataframe(spark, "text string", ["a b", "A c", "c", " "])
    assert collect_sorted_tuples(
        train_vectors(corpus, ["text"], SkipGramConfig(min_count=2)), "token"
    ) == [("a",), ("c",)]


def test_vectors_depend_on_seed_but_not_on_order_case_or_partitioning(spark):
    def train_embeddings(
        texts: list[str], num_partitions: int, seed: int
    ) -> np.ndarray:
        corpus = create_local_dataframe(spark, "text string", texts).repartition(
            num_partitions
        )
        vectors = train_vectors(
            corpus, ["text"], SkipGramConfig(seed=seed, shard_tokens=2000)
        )
        return np.array(
            [
                vector
                for _, vector in collect_sorted_tuples(vectors, "token", "embedding")
            ]
        )

    texts = [f"{text} end" for text in generate_topic_sentences(500)] + [
        "so often said"
    ] * 300
    vectors = train_embeddings(texts, 1, seed=1)
    np.testing.assert_allclose(
        train_embeddings(
            [text.upper() for text in texts[:100:-1]] + texts[:101], 5, seed=1
        ),
        vectors,
    )
    assert not np.allclose(train_embeddings(texts, 1, seed=2), vectors)


def test_training_does_not_diverge_on_heavily_duplicated_sentence(spark):
    corpus = spark.range(300_000).selectExpr(
        "IF(id % 100 = 0, concat('rare ', id % 7), 'same old old story') AS text"
    )
    token_vectors = collect_dicts(train_vectors(corpus, ["text"]))
    assert {row["token"]: row["occurrences"] for row in token_vectors}[
        "old"
    ] == 2 * 297_000
    assert (
        np.linalg.norm([row["embedding"] for row in token_vectors], axis=1).max() < 10
    )


def test_saved_model_reproduces_training_predictions(spark, tables, output):
    clustered = training.cluster_author_entries(spark, tables, output)
    assert_valid_clustering(collect_dicts(clustered))

    entries = brute_force.filter_complete(load_rows(tables, "author_entries"))
    matrix = brute_force.features(
        entries, collect_dicts(read_table(spark, output, "token_vectors"))
    )
    points = matrix @ brute_force.principal_axes(matrix)[0][:3].T
    expected = [row | {"pca_features": point} for row, point in zip(entries, points)]
    assert_same_rows(clustered.select("entry_id", "pca_features"), expected)

    scored = scoring.score_author_entries(spark, tables, model=output)
    predictions = scored.selectExpr(
        "entry_id", "array(x, y, z) AS pca_features", "centre_id AS prediction"
    )
    assert_same_rows(clustered.drop("centre"), predictions.toArrow())


def test_clusters_authors_from_documents(spark, sample, output):
    clustered = training.cluster_authors_from_documents(spark, sample, output)
    assert_valid_clustering(collect_dicts(clustered))
    expected = run_sql(sample, AFFILIATED_AUTHOR_ROWS).to_pylist()
    assert_same_rows(
        clustered.select("doc_id", "author_pos", "author", "affiliation"), expected
    )
    scatter = Table(spark, f"{output}/document_scatter", SCATTER_SCHEMA).read()
    assert collect_sorted_tuples(scatter.groupBy("kind").count()) == [
        ("centre", 4),
        ("point", len(expected)),
    ]


def test_clusters_articles_by_title_and_abstract(spark, sample, output):
    def get_original_text(row: dict, group: str, element: str) -> str | None:
        entries = ((row["article_info"] or {}).get(group) or {}).get(element) or []
        return next(
            (
                item["text"] or ""
                for item in entries
                if item and item["lang"] == "original"
            ),
            None,
        )

    clustered = training.cluster_articles_by_text(spark, sample, output)
    assert_valid_clustering(collect_dicts(clustered))
    articles = [
        row | {"article_title": title, "abstract": abstract}
        for row in load_rows(sample, "article_records")
        if (title := get_original_text(row, "title_group", "article_title")) is not None
        and (abstract := get_original_text(row, "abstract_group", "abstract"))
        is not None
    ]
    vectors = collect_dicts(read_table(spark, output, "token_vectors"))
    matrix = brute_force.features(articles, vectors, ["article_title", "abstract"])
    points = matrix @ brute_force.principal_axes(matrix)[0][:3].T
    expected = [row | {"pca_features": point} for row, point in zip(articles, points)]
    assert_same_rows(clustered.select("record_id", "pca_features"), expected)


def test_restart_resumes_after_last_completed_stage(spark, tiny, source, output):
    def count_success_markers() -> Counter:
        return Counter(
            marker.parent.parent.name for marker in Path(output).glob("*/*/_SUCCESS")
        )

    append_rows(source, "api_responses", load_rows(tiny, "api_responses"))
    first_run = training.harvest_to_author_clusters(spark, source, output).toArrow()
    assert_valid_clustering(first_run.to_pylist())
    initial_counts = count_success_markers()

    for stage in ("saved_centres", "harvest_scatter"):
        next(Path(output, stage).glob("*/_SUCCESS")).unlink()
    restarted = training.harvest_to_author_clusters(spark, source, output)
    assert_same_rows(restarted, first_run)
    assert_same_rows(
        restarted.select(restarted.columns[:6]),
        brute_force.harvested_author_rows(source),
    )
    assert count_success_markers() == initial_counts and set(
        initial_counts.values()
    ) == {1}

    append_rows(
        source,
        "api_responses",
        [make_response(10**9, page_xml(record_xml()), search_id=10**9)],
    )
    assert (
        training.harvest_to_author_clusters(spark, source, output).count()
        == len(first_run) + 1
    )
    assert count_success_markers() == initial_counts + initial_counts + Counter(
        ["withdrawn_documents"]
    )


def test_interrupted_retraining_preserves_previous_model(
    spark, tiny, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    clustered = (
        training.cluster_author_entries(spark, tiny, output)
        .select("entry_id", "pca_features")
        .toArrow()
    )
    monkeypatch.setattr(training, "principal_components", raise_interrupted)
    with pytest.raises(InterruptedError):
        training.cluster_author_entries(spark, tiny, output, seed=2)
    scored = scoring.score_author_entries(spark, tiny, model=output)
    assert_same_rows(
        scored.selectExpr("entry_id", "array(x, y, z) AS pca_features"), clustered
    )


def test_reverting_settings_restores_previous_stage_output(spark, output):
    for label, size in [("first", 1), ("second", 2), ("first", 1)]:
        run = training.TrainingRun(Output(spark, output), label=label)
        run.stage("numbers", "id bigint", partial(spark.range, size))
    assert Table(spark, f"{output}/numbers", "id bigint").read().count() == 1


def test_too_few_distinct_rows_give_fewer_clusters(spark, source):
    append_rows(
        source,
        "author_entries",
        [make_entry(1), make_entry(2, author="ANN"), make_entry(3, affiliation=None)],
    )
    first, second = collect_sorted_tuples(
        training.cluster_author_entries(spark, source)
    )
    assert first[1:] == second[1:] and first[2] == 0


def test_seed_stability_compares_all_seed_pairs(spark, tiny):
    comparisons = collect_dicts(training.cluster_seed_stability(spark, tiny))
    assert sorted((row["seed_a"], row["seed_b"]) for row in comparisons) == [
        (1, 2),
        (1, 3),
        (2, 3),
    ]
    assert {row["entries"] for row in comparisons} == {
        len(brute_force.filter_complete(load_rows(tiny, "author_entries")))
    }
    assert all(
        0 < row[metric] <= 1 + 1e-9
        for row in comparisons
        for metric in ("adjusted_rand", "nmi", "purity")
    )


def test_vector_size_sweep_fits_evaluates_and_saves_each_model(spark, tiny, output):
    sweep_results = training.vector_size_sweep(spark, tiny, output, sizes="16,200")
    for size in (16, 200):
        size_results, model_path = (
            sweep_results.filter(f"vector_size = {size}"),
            f"{output}/size_{size}",
        )
        rows = collect_dicts(size_results)
        assert_valid_clustering(rows)
        scored = scoring.score_author_entries(spark, tiny, model=model_path)
        predictions = scored.selectExpr(
            "entry_id", "array(x, y, z) AS pca_features", "centre_id AS prediction"
        )
        assert_same_rows(predictions, rows)

        points, labels = (
            np.array([row[name] for row in rows])
            for name in ("pca_features", "prediction")
        )
        matrix = np.array(
            [
                row["features"]
                for row in collect_dicts(
                    features.author_features(spark, tiny, model=model_path)
                )
            ]
        )
        is_member = labels[:, None] == np.unique(labels)
        mean_sq_distances = (
            np.square(points[:, None] - points).sum(axis=2)
            @ is_member
            / (is_member.sum(axis=0) - is_member)
        )
        intra_cluster = mean_sq_distances[is_member]
        inter_cluster = np.where(is_member, np.inf, mean_sq_distances).min(axis=1)
        silhouette = np.mean(
            (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster)
        )
        expected = points.var(axis=0).sum() / matrix.var(axis=0).sum(), silhouette
        assert matrix.shape[1] == 6 * size
        assert collect_sorted_tuples(
            size_results.select("variance_share", "silhouette").distinct()
        ) == [pytest.approx(expected)]
