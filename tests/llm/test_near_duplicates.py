"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from scholarloom.llm import jobs, jobs_sql
from scholarloom.llm.minhash import MinHashConfig
from scholarloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    make_dataframe,
    sorted_rows,
    make_random_text,
    run_sql,
    split_words,
    to_string_array,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(documents: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * len(left & right) >= 4 * (
            len(left) + len(right) - len(left & right)
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return sorted_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in documents
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_matches_reference_sql_on_sample_corpus(spark, sample):
    expected = run_sql(sample, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.near_duplicate_components(spark, sample), expected)


def test_groups_spanning_many_blocks_stay_connected(spark, as_if_large):
    base_text = make_random_text(0, 100)
    long_text_words = make_random_text(1, 400).split()
    texts = [apply_random_edits(base_text, 2 + seed % 9, seed) for seed in range(150)]
    texts += [
        apply_random_edits(text, 1, 1000 + seed) for seed, text in enumerate(texts[::4])
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 300, 9)
    ] + [make_random_text(2, 30)] * 100
    documents = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, documents), MinHashConfig(2), block_bytes=60_000
    )
    assert sorted_rows(groups_df) == brute_force_near_duplicates(documents, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_case_documents_and_threshold_boundary(spark, width):
    words = make_random_text(3, 200).split()
    prefixes = [
        " ".join(words[: n_shingles + width - 1]) for n_shingles in (50, 40, 31)
    ]
    documents = list(
        enumerate(
            [None, None, "", " \n", "One", "\tone ", "É", "é", "one one", *prefixes], 1
        )
    )
    documents += [
        (13, make_random_text(4, 60_000)),
        (14, apply_random_edits(make_random_text(4, 60_000), 50, 0)),
        (5, "One"),
        (6, "\tone "),
    ]
    corpus_df = with_clashing_columns(
        make_dataframe(spark, [*documents, (None, "one")])
    )
    expected = [*brute_force_near_duplicates(documents, width), (None, 1, None, True)]
    assert {(11, 40, 10, False), (12, 31, 12, True)} <= set(expected)
    assert (
        sorted_rows(find_near_duplicate_groups(corpus_df, MinHashConfig(width)))
        == expected
    )


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark):
    corpus_df = with_clashing_columns(
        make_dataframe(
            spark,
            [
                (2, make_random_text(0, 200)),
                (1, apply_random_edits(make_random_text(0, 200), 1, 0)),
                (None, "a"),
            ],
        )
    )
    assert sorted_rows(drop_near_duplicates(corpus_df)) == sorted_rows(
        corpus_df.filter("doc_id IS DISTINCT FROM 2")
    )
    assert drop_near_duplicates(make_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize("shared", [40, 60, 89])
def test_lsh_collision_rate_matches_theoretical_probability(shared):
    config, n_pairs = MinHashConfig(1), 1000
    spans = range(100), range(100 - shared, 200 - shared)
    texts = [
        " ".join(f"{pair_id}-{word_id}" for word_id in span)
        for pair_id in range(n_pairs)
        for span in spans
    ]
    signatures = config.signatures(config.shingle_sets(to_string_array(*texts)))
    collision_rate = (
        (signatures[::2] == signatures[1::2]).any(axis=2).all(axis=1).mean()
    )
    expected_rate = config.candidate_chance(shared / (200 - shared))
    assert abs(collision_rate - expected_rate) < 4 * np.sqrt(
        expected_rate * (1 - expected_rate) / n_pairs
    )
