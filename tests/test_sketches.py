"""Tests that approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from scholarloom.plans.authors import approx_frequent_affiliations
from scholarloom.plans.vocabulary import approx_vocabulary_size
from scholarloom.sources.schemas import TEXT_FIELDS
from tests import brute_force
from tests.builders import make_entry
from tests.support import append_rows, load_rows, collect_sorted_tuples


@pytest.fixture(params=["sample", "long tail"])
def entries_folder(request, sample, source) -> str:
    """Return the path to the sample dataset, or to one with far more affiliations than a sketch can track."""
    if request.param == "sample":
        return sample
    affiliations = [f"common {i % 97}" if i % 2 else f"rare{i}" for i in range(120_000)]
    for batch in range(2):
        rows = [
            make_entry(i, affiliation=affiliations[i], author=" ")
            for i in range(60_000 * batch, 60_000 * (batch + 1))
        ]
        append_rows(source, "author_entries", rows)
    return source


def test_vocabulary_estimates(spark, entries_folder):
    tokens_by_key = defaultdict(list)
    for row in brute_force.filter_complete(load_rows(entries_folder, "author_entries")):
        for name in TEXT_FIELDS:
            for period in ("all", f"{row['extracted_at']:%Y-%m}"):
                tokens_by_key[name, period] += brute_force.tokens(row[name])
    expected = [
        (
            *key,
            len(tokens_by_key[key]),
            pytest.approx(len(set(tokens_by_key[key])), rel=0.03),
        )
        for key in sorted(tokens_by_key)
    ]
    assert (
        collect_sorted_tuples(approx_vocabulary_size(spark, entries_folder)) == expected
    )


def test_frequent_affiliations(spark, entries_folder):
    counts = Counter(
        row["affiliation"]
        for row in load_rows(entries_folder, "author_entries")
        if row["affiliation"]
    )
    total = counts.total()
    reported = collect_sorted_tuples(
        approx_frequent_affiliations(spark, entries_folder)
    )
    assert {
        affiliation for affiliation, count in counts.items() if count >= 0.005 * total
    } <= {row[0] for row in reported}
    assert reported and all(counts[row[0]] >= 0.004 * total for row in reported)
    assert reported == [
        (row[0], pytest.approx(counts[row[0]], abs=0.001 * total), total)
        for row in reported
    ]
