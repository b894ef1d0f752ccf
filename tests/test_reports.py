"""Tests for reports, using small tables with hand-computed expected results."""

from datetime import timedelta

import pytest

from scholarloom.plans import authors, quality, vocabulary
from tests.builders import make_entry, make_record
from tests.support import NOON, append_rows, collect_sorted_tuples


@pytest.fixture
def entries(source) -> str:
    columns = ("paper_id", "journal_name", "pub_year", "author", "affiliation")
    rows = [
        (1, "Tides", "2019", "Ann", "North"),
        (1, "Tides", "2019", "Ann", "North"),
        (1, "Tides", "2019", "Bo", "North"),
        (2, "Tides", "2021", "Ann", "West"),
        (3, "Sea Tides", "n.d.", "Ann", "West"),
        (4, "Dunes", "2020", "Bo", None),
    ]
    return append_rows(
        source,
        "author_entries",
        [make_entry(i, **dict(zip(columns, row))) for i, row in enumerate(rows)],
    )


@pytest.fixture
def records(source) -> str:
    revised = make_record(
        1, "A", journal="Revised", keyword="sea", stored_at=NOON + timedelta(days=1)
    )
    rows = [
        revised,
        make_record(2, "A"),
        make_record(3, "A"),
        make_record(4, "B"),
        make_record(5, ""),
        make_record(6, ""),
    ]
    return append_rows(source, "article_records", rows)


def test_author_profiles(spark, entries):
    expected = [
        ("Ann", 3, 2, 2, "2019", "2021", "West"),
        ("Bo", 2, 2, 1, "2019", "2020", "North"),
    ]
    assert collect_sorted_tuples(authors.author_profiles(spark, entries)) == expected


def test_journal_year_output(spark, entries):
    assert collect_sorted_tuples(authors.journal_year_output(spark, entries)) == [
        ("all", "", "", 5, 3, 3, 2),
        ("journal", "Sea Tides", "", 1, 1, 1, 1),
        ("journal", "Tides", "", 4, 2, 3, 2),
        ("year", "Sea Tides", "n.d.", 1, 1, 1, 1),
        ("year", "Tides", "2019", 3, 1, 2, 1),
        ("year", "Tides", "2021", 1, 1, 1, 1),
    ]


def test_vocabulary_cutoffs(spark, entries):
    cutoffs = vocabulary.vocabulary_cutoffs(spark, entries).filter(
        "field_name = 'author' AND min_count <= 5"
    )
    assert collect_sorted_tuples(cutoffs.drop("field_name")) == [
        (0, 2, 5, 0),
        (2, 1, 4, 1),
        (5, 0, 0, 5),
    ]


def test_repeated_articles(spark, records):
    assert quality.repeated_articles(spark, records).collect() == [
        ("A", 3, 2, 2, NOON, NOON + timedelta(days=1), 1)
    ]


def test_keyword_yield(spark, records):
    assert collect_sorted_tuples(quality.keyword_yield(spark, records)) == [
        ("sea", 1, 1, 0, 0),
        ("tide", 3, 2, 1, 1 / 3),
    ]


def test_frequent_affiliations_sketch_grows_as_threshold_decreases(spark, source):
    append_rows(
        source,
        "author_entries",
        [make_entry(i, affiliation=f"Place {i % 15_000}") for i in range(30_000)],
    )
    assert (
        authors.approx_frequent_affiliations(spark, source, share=1 / 15_000).count()
        == 15_000
    )
    with pytest.raises(ValueError, match="too small"):
        authors.approx_frequent_affiliations(spark, source, share=1e-6)
