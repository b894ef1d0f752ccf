"""Tests for the co-author graph jobs and their underlying operators."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scholarloom.operators import overlap, partitioning
from scholarloom.operators.coauthors import build_coauthor_pairs, power_iteration
from scholarloom.operators.connectivity import find_component_roots
from scholarloom.operators.overlap import count_shared_groups
from scholarloom.plans import coauthors
from scholarloom.sources.inputs import read_table
from scholarloom.sources.local import create_local_dataframe
from tests import brute_force
from tests.builders import make_entry
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    collect_sorted_tuples,
)


def test_power_clusters_are_contiguous_ranges_of_reference_scores(spark, sample):
    clustered_df = coauthors.coauthor_power_clusters(spark, sample)
    assert_same_rows(
        clustered_df.drop("prediction"),
        brute_force.power_scores(load_rows(sample, "author_entries")),
    )
    labels = [
        label for _, label in collect_sorted_tuples(clustered_df, "score", "prediction")
    ]
    assert labels == sorted(labels) and set(labels) == {0, 1, 2}


def test_splitting_skewed_persons_and_papers_preserves_scores(
    spark, awkward, as_if_large
):
    scores = power_iteration(
        read_table(spark, awkward, "author_entries"), 5, links_per_piece=10
    )
    assert_same_rows(
        scores, brute_force.power_scores(load_rows(awkward, "author_entries"), 5)
    )


def test_large_author_list_does_not_require_pairwise_expansion(spark, source):
    rows = [
        make_entry(i, paper_id=1, author=f"author {i:05d}") for i in range(30_000)
    ] + [make_entry(-1, author="alone")]
    append_rows(source, "author_entries", rows)
    components = (
        coauthors.coauthor_components(spark, source)
        .groupBy("root_author", "members")
        .count()
    )
    assert collect_sorted_tuples(components) == [
        ("alone", 1, 1),
        ("author 00000", 30_000, 30_000),
    ]
    scores = (
        power_iteration(read_table(spark, source, "author_entries"), 2)
        .select("degree", "score")
        .distinct()
    )
    assert collect_sorted_tuples(scores) == [(29_999, pytest.approx(1 / 30_000))]


def test_finds_component_roots_of_long_chains(spark, as_if_large):
    chains = np.random.default_rng(0).permutation(90_000).reshape(3, -1) - 45_000
    edges = create_local_dataframe(
        spark, "a bigint, b bigint", chains[:, 1:].ravel(), chains[:, :-1].ravel()
    ).repartition(7)
    expected = [
        (node, root)
        for chain in chains.tolist()
        for root in [min(chain)]
        for node in chain
        if node != root
    ]
    assert collect_sorted_tuples(
        find_component_roots(edges, edges_per_union=1000)
    ) == sorted(expected)


def test_pair_counts_are_independent_of_block_size(spark, as_if_large):
    groups = [range(40), range(30, 45), range(30, 45), [3, 44], [7], range(0, 60, 7)]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    expected = Counter(pair for members in groups for pair in combinations(members, 2))
    pair_counts = count_shared_groups(
        create_local_dataframe(spark, "group_id int, member int", *zip(*rows)),
        block_size=3,
    )
    assert collect_sorted_tuples(pair_counts) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_only_large_papers_are_tiled(spark, source, monkeypatch):
    def spy_on_tiles(memberships, block_size):
        tiled_groups.extend(
            collect_sorted_tuples(memberships.groupBy("group_id").count())
        )
        return original_tiles(memberships, block_size)

    tiled_groups, original_tiles = [], overlap._tiles
    monkeypatch.setattr(overlap, "_tiles", spy_on_tiles)
    authorships = [
        (size, f"author {i}") for size in (1, 2, 16, 17, 200) for i in range(size)
    ]
    append_rows(
        source,
        "author_entries",
        [
            make_entry(i, paper_id=row[0], author=row[1])
            for i, row in enumerate(authorships)
        ],
    )
    assert (
        build_coauthor_pairs(read_table(spark, source, "author_entries")).count()
        == 200 * 199 // 2
    )
    assert tiled_groups == [(17, 17), (200, 200)]


@pytest.mark.parametrize(
    ("sieve_cells", "without_paper"), [(partitioning.SIEVE_CELLS, 3), (5, 30)]
)
def test_edge_weights_aggregate_across_small_large_and_malformed_papers(
    spark, source, as_if_large, monkeypatch, sieve_cells, without_paper
):
    monkeypatch.setattr(partitioning, "SIEVE_CELLS", sieve_cells)
    persons = [(f"author {i // 2}", ["North", "north"][i % 2]) for i in range(150)]
    invalid_persons = [(None, "North"), ("", "North"), ("Ann", None), ("Ann", "")]
    papers = {
        paper: persons[paper % 5 : paper % 12] * (1 + paper % 2)
        + invalid_persons[: paper % 4]
        for paper in range(60)
    }
    papers |= {
        None: persons[:without_paper],
        -1: persons + invalid_persons,
        -2: persons * 2,
        -3: persons[:2] * 500,
    }
    authorships = [
        (paper, *person) for paper, members in papers.items() for person in members
    ]
    rows = [
        make_entry(i % 100, paper_id=row[0], author=row[1], affiliation=row[2])
        for i, row in enumerate(authorships)
    ]
    for part in range(3):
        append_rows(source, "author_entries", rows[part::3])
    valid_author_lists = (
        sorted(set(members) - set(invalid_persons)) for members in papers.values()
    )
    expected = Counter(
        a + b for members in valid_author_lists for a, b in combinations(members, 2)
    )
    assert collect_sorted_tuples(coauthors.coauthor_edges(spark, source)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_empty_input_produces_no_edges(spark, source):
    assert coauthors.coauthor_edges(
        spark, append_rows(source, "author_entries", [])
    ).isEmpty()
