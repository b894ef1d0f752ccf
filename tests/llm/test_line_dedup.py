"""Tests for the suffix array against a naive sort, and for line deduplication against a brute-force reference."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from scholarloom.llm import jobs
from scholarloom.llm.line_dedup import dedup_lines
from scholarloom.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    make_dataframe,
    sorted_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, load_rows


def brute_force_line_dedup(documents: list[tuple], min_chars: int) -> list[dict]:
    seen_suffixes, results = defaultdict(list), []
    for doc_id, text in sorted(documents):
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            longest_match = max(
                (
                    commonprefix([lines[start:], suffix])
                    for suffix in seen_suffixes[line]
                ),
                key=len,
                default=[],
            )
            if sum(map(len, longest_match)) + len(longest_match) >= min_chars:
                removed_indices.update(range(start, start + len(longest_match)))
            seen_suffixes[line].append(lines[start:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            {
                "doc_id": doc_id,
                "text": deduped_text,
                "n_lines": len(lines),
                "n_removed": len(removed_indices),
            }
        )
    return results


def test_suffix_order_and_lcp_match_naive_sort(spark, either_plan):
    rng = random.Random(0)
    shared_prefix = rng.choices([-5, 0, 7], k=70)
    sequences = [
        shared_prefix + [1],
        shared_prefix + [2],
        shared_prefix,
        [7] * 21,
        [3],
        *(rng.choices([0, 7], k=30) for _ in range(5)),
    ]
    rows = [
        (sequence_id, position, symbol, 1000 * sequence_id + position)
        for sequence_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    first_label_by_suffix = {
        tuple(sequences[sequence_id][position:]): label
        for sequence_id, position, _, label in reversed(rows)
    }
    sorted_suffixes = sorted(first_label_by_suffix)
    expected = [
        (first_label_by_suffix[suffix], len(commonprefix([suffix, previous])))
        for suffix, previous in zip(sorted_suffixes, [(), *sorted_suffixes])
    ]
    suffix_array_df = build_suffix_array(
        make_dataframe(
            spark, rows, "sequence int, position int, symbol bigint, label int"
        )
    )
    assert [
        (row.label, row.lcp) for row in suffix_array_df.orderBy("rank").collect()
    ] == expected


@pytest.mark.parametrize(
    ("options", "min_chars"),
    [({}, 2), ({"min_chars": 50}, 50)],
    ids=["all runs", "long runs"],
)
def test_matches_brute_force_on_sample_corpus(
    spark, sample, without_python, options, min_chars
):
    expected = brute_force_line_dedup(
        [(row["doc_id"], row["text"]) for row in load_rows(sample, "documents")],
        min_chars,
    )
    assert 0 < sum(row["n_removed"] > 0 for row in expected) < len(expected)
    assert_same_rows(
        jobs.deduplicated_lines(spark, sample, **options).drop("removed_runs"), expected
    )


def test_removes_short_duplicates_and_preserves_paragraph_breaks(spark):
    # The boilerplate is synthetic test data.
    template = (
        "a{0}\nAll rights reserved.\nb{0}\n\nc{0}\nRead more\nd{0}\n版权所有\ne{0}\n*"
    )
    deduped_df = dedup_lines(
        make_dataframe(
            spark, [(doc_id, template.format(doc_id)) for doc_id in (1, 2, 3)]
        )
    )
    expected = [
        (1, template.format(1)),
        (2, "a2\nb2\n\nc2\nd2\ne2"),
        (3, "a3\nb3\n\nc3\nd3\ne3"),
    ]
    assert sorted_rows(deduped_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("min_chars", [1, 14, 40])
def test_matches_brute_force_with_few_distinct_lines(spark, as_if_large, min_chars):
    rng = random.Random(min_chars)
    lines = ["", "a", "bb", "é😀", "a longer line"]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 40))))
        for doc_id in range(-20, 40)
    ]
    documents += [
        (100 + doc_id, f"{text}\nend {doc_id}") for doc_id, text in documents[:5]
    ]
    deduped_df = dedup_lines(make_dataframe(spark, documents), min_chars)
    assert_same_rows(
        deduped_df.drop("removed_runs"), brute_force_line_dedup(documents, min_chars)
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    passage = make_random_text(1, 60)
    other_passage = make_random_text(2, 60)
    documents = [
        *[(1, passage)] * 2,
        (2, f"a\n{passage}\nb\n{other_passage}\n{other_passage}"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    corpus_df = with_clashing_columns(
        make_dataframe(spark, [*documents, (None, passage)])
    ).selectExpr("*", "0 AS removed_runs")
    deduped_df = dedup_lines(corpus_df)
    assert set(deduped_df.columns) == {*corpus_df.columns, "n_lines", "n_removed"}
    expected = [
        *[(1, passage, [])] * 2,
        (2, f"a\nb\n{other_passage}", [1, 4]),
        (3, "", [0]),
        (4, None, []),
        (5, "", []),
    ]
    assert sorted_rows(deduped_df.select("doc_id", "text", "removed_runs.first")) == [
        *expected,
        (None, passage, []),
    ]
    assert dedup_lines(make_dataframe(spark, [])).isEmpty()


def test_removes_long_duplicate_as_single_run(spark):
    text = "\n".join(map(str, range(20_000)))
    deduped_rows = (
        dedup_lines(make_dataframe(spark, [(1, text), (2, f"head\n{text}\ntail")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_runs) for row in deduped_rows] == [
        (text, []),
        ("head\ntail", [(1, 20_000)]),
    ]


def test_unchanged_texts_bypass_shuffle_and_plan_has_no_sort(spark, as_if_large):
    deduped_df = dedup_lines(
        make_dataframe(spark, [(1, "a\nb"), (2, "c\nb"), (3, "d"), (None, "b")])
    ).select("doc_id", "text")
    plan = get_executed_plan(deduped_df)
    assert "LeftAnti" in plan and "Sort" not in plan
    assert sorted_rows(deduped_df) == [(1, "a\nb"), (2, "c"), (3, "d"), (None, "b")]
