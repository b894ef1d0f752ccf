"""Check API response ingestion jobs against brute-force results and across reruns."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from scholarloom.plans import extraction, store, training
from scholarloom.sources.inputs import read_table
from scholarloom.sources.schemas import QUARANTINED_PAGE_SCHEMA
from scholarloom.sources.tables import Table
from tests import brute_force
from tests.brute_force import ABSTRACTS_PATH, AUTHORS_PATH, TITLES_PATH, text_of
from tests.builders import page_xml, make_record, record_xml, make_response
from tests.support import (
    NOON,
    append_rows,
    assert_same_rows,
    load_rows,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def split_per_file(spark, as_if_large):
    spark.conf.set("spark.sql.files.minPartitionNum", "1000")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def quarantine(spark, table_path: str) -> list[tuple]:
    return collect_sorted_tuples(
        Table(spark, table_path, "", QUARANTINED_PAGE_SCHEMA).quarantined().fillna(-1),
        "response_id",
        "reason",
    )


def flatten_xml(element, path: str = "") -> list[tuple]:
    leaves = [(f"{path}/@{name}", value) for name, value in element.items()]
    if text_of(element) or (path and not leaves and len(element) == 0):
        leaves.append((path, text_of(element) or None))
    return leaves + [
        leaf for child in element for leaf in flatten_xml(child, f"{path}/{child.tag}")
    ]


def flatten_json(value, path: str = "") -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf
            for key in value
            for leaf in flatten_json(value[key], f"{path}/{key}".removesuffix("/#text"))
        ]
    return (
        [leaf for item in value for leaf in flatten_json(item, path)]
        if isinstance(value, list)
        else [(path, value)]
    )


def test_stored_documents_preserve_all_xml_leaf_values(spark, tables):
    def get_record_key(row: dict) -> tuple:
        return row["search_id"], row["page"], row["record_pos"], row["keyword"]

    stored = collect_dicts(store.harvest_to_store(spark, tables))
    harvested = brute_force.iter_harvested_records(tables)
    expected = {
        get_record_key(metadata): (brute_force.article_id(xml), flatten_xml(xml))
        for metadata, xml in harvested
    }
    assert len(stored) == len(expected)
    assert {
        get_record_key(row): (row["article_id"], flatten_json(json.loads(row["doc"])))
        for row in stored
    } == expected


def test_harvested_author_rows_match_brute_force(spark, tables):
    assert_same_rows(
        extraction.harvest_to_author_rows(spark, tables),
        brute_force.harvested_author_rows(tables),
    )


def test_multi_partition_harvest_is_complete_and_deduplicated(
    spark, sample, source, output, split_per_file
):
    responses = load_rows(sample, "api_responses")
    for part in range(12):
        append_rows(source, "api_responses", responses[part::12] + responses[:3])
    assert_same_rows(
        extraction.harvest_to_author_rows(spark, source),
        brute_force.harvested_author_rows(sample),
    )

    expected_keys = sorted(
        (row["search_id"], row["page"], row["record_pos"])
        for row, _ in brute_force.iter_harvested_records(sample)
    )
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                store.harvest_to_store(spark, source, output),
                "search_id",
                "page",
                "record_pos",
            )
            == expected_keys
        )
    assert read_table(spark, output, "article_documents").select(
        "doc_id"
    ).distinct().count() == len(expected_keys)


def test_harvested_article_rows_match_brute_force(spark, tables):
    expected = []
    for metadata, xml in brute_force.iter_harvested_records(tables):
        row = metadata | brute_force.extracted_fields(xml)
        row["article_title"] = text_of(xml.find(f"{TITLES_PATH}[@lang='original']"))
        row["abstract"] = text_of(xml.find(f"{ABSTRACTS_PATH}[@lang='original']"))
        row["authors"] = [
            text_of(author)
            for author in xml.findall(AUTHORS_PATH)
            if text_of(author) or author.attrib
        ]
        has_author_group = any(
            len(group) or group.attrib
            for group in xml.findall("articleInfo/author-group")
        )
        if has_author_group and None not in (
            row["article_categories"],
            row["article_title"],
            row["abstract"],
        ):
            expected.append(row)
    assert_same_rows(extraction.harvest_to_article_rows(spark, tables), expected)


def test_append_harvest_matches_brute_force(spark, tables, output):
    existing = [
        (row["keyword"] or "", (row["article_info"] or {}).get("article_id"))
        for row in load_rows(tables, "article_records")
    ]
    added = [
        (metadata["keyword"], brute_force.article_id(xml))
        for metadata, xml in brute_force.iter_harvested_records(tables)
    ]
    counts = {
        "rows_before": Counter(keyword for keyword, _ in existing),
        "rows_added": Counter(keyword for keyword, _ in added),
        "rows_after": Counter(keyword for keyword, _ in existing + added),
        "articles_after": Counter(
            keyword for keyword, article_id in set(existing + added) if article_id
        ),
    }
    expected = [
        {"keyword": k} | {name: counter[k] for name, counter in counts.items()}
        for k in counts["rows_after"]
    ]
    assert_same_rows(store.append_harvest(spark, tables, output), expected)
    assert read_table(spark, output, "article_records").select(
        "record_id"
    ).distinct().count() == len(existing + added)


def test_upsert_articles_matches_brute_force(spark, tables):
    candidates = []
    for row in load_rows(tables, "article_records"):
        article = row["article_info"] or {}
        journal = row["journal_info"] or {}
        content = (
            article.get("article_id"),
            journal.get("journal_name"),
            article.get("citation_count"),
        )
        candidates.append((row["stored_at"], False, row["record_id"], 0, content))
    existing_ids = {candidate[-1][0] for candidate in candidates}
    for metadata, xml in brute_force.iter_harvested_records(tables):
        texts = (
            text_of(xml.find(path))
            for path in ("journalInfo/journal-name", "articleInfo/citation-count")
        )
        sort_key = (
            metadata["fetched_at"],
            True,
            metadata["response_id"],
            metadata["record_pos"],
        )
        candidates.append((*sort_key, (brute_force.article_id(xml), *texts)))
    latest_by_id = {
        article_id: {
            "article_id": article_id,
            "action": (
                "inserted"
                if article_id not in existing_ids
                else "updated" if is_harvested else "kept"
            ),
            "updated_at": updated_at,
            "journal_name": journal_name,
            "citation_count": citation_count,
        }
        for updated_at, is_harvested, _, _, (
            article_id,
            journal_name,
            citation_count,
        ) in sorted(candidates)
        if article_id
    }
    assert_same_rows(store.upsert_articles(spark, tables), list(latest_by_id.values()))


def test_rerun_stores_only_new_pages(spark, source, output):
    first_response = make_response(1, page_xml(record_xml("A"), record_xml("A")))
    append_rows(
        source,
        "api_responses",
        [first_response, first_response, make_response(2, "<cut off", page=2)],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            store.harvest_to_store(spark, source, output), "page", "article_id"
        ) == [(1, "A"), (1, "A")]

    append_rows(
        source,
        "api_responses",
        [
            first_response | {"response_id": 3},
            make_response(4, page_xml(record_xml("B")), page=2),
        ],
    )
    stored_df = store.harvest_to_store(spark, source, output)
    assert collect_sorted_tuples(stored_df, "page", "article_id") == [
        (1, "A"),
        (1, "A"),
        (2, "B"),
    ]
    assert quarantine(spark, f"{output}/article_documents") == [(2, "malformed")]
    authors = collect_sorted_tuples(
        extraction.extract_author_rows(spark, output), "doc_id", "author"
    )
    assert len(set(authors)) == 3


def test_rerun_after_retries_matches_fresh_run(spark, source, output):
    def make_page_response(response_id: int, page_number: int, *names: str) -> dict:
        records = (
            record_xml(name, authors=f"<author>{name}(North)</author>")
            for name in names
        )
        return make_response(response_id, page_xml(*records), page=page_number)

    append_rows(source, "article_records", [])
    steps = [
        (
            [
                make_page_response(1, 1, "OLD"),
                make_page_response(2, 2, "P2"),
                make_page_response(3, 3, "P3"),
            ],
            ["OLD", "P2", "P3"],
        ),
        (
            [
                make_page_response(4, 1, "NEW1", "NEW2"),
                make_response(5, page=2, status=500),
            ],
            ["NEW1", "NEW2"],
        ),
        ([make_page_response(6, 2)], ["NEW1", "NEW2", "P3"]),
    ]
    for responses, names in steps:
        append_rows(source, "api_responses", responses)
        expected = [(name,) for name in names]
        assert (
            collect_sorted_tuples(
                store.harvest_to_store(spark, source, output), "article_id"
            )
            == expected
        )
        assert (
            collect_sorted_tuples(
                extraction.extract_author_rows(spark, output), "author"
            )
            == expected
        )
        assert (
            collect_sorted_tuples(
                training.harvest_to_author_clusters(spark, source, f"{output}/all"),
                "author",
            )
            == expected
        )
        store.append_harvest(spark, source, output)
        assert set(expected) <= set(
            collect_sorted_tuples(
                read_table(spark, output, "article_records"), "article_info.article_id"
            )
        )


def test_crawl_from_another_directory_preserves_existing_documents(
    spark, source, output
):
    for crawl_id in (1, 2):
        append_rows(
            f"{source}/{crawl_id}",
            "api_responses",
            [make_response(crawl_id, page_xml(record_xml()), search_id=crawl_id)],
        )
        assert (
            store.harvest_to_store(spark, f"{source}/{crawl_id}", output).count()
            == crawl_id
        )


def test_append_harvest_is_idempotent(spark, source, output):
    append_rows(
        source,
        "article_records",
        [make_record(7, "A"), make_record(2**62, None, keyword=None)],
    )
    responses = [
        make_response(1, page_xml(record_xml("A"), record_xml("B"))),
        make_response(2, "", page=2),
    ]
    append_rows(source, "api_responses", responses)
    for _ in range(2):
        assert collect_sorted_tuples(store.append_harvest(spark, source, output)) == [
            ("", 1, 0, 1, 0),
            ("tide", 1, 2, 3, 2),
        ]
    assert quarantine(spark, f"{output}/article_records") == [(2, "empty_body")]


def test_upsert_breaks_ties_and_is_idempotent(spark, source, output):
    next_day = NOON + timedelta(days=1)
    append_rows(
        source,
        "article_records",
        [
            make_record(9, "tied"),
            make_record(8, "newer", stored_at=next_day),
            make_record(7, ""),
        ],
    )
    updates = [
        record_xml("tied", "first"),
        record_xml("tied", "last"),
        record_xml("newer", "stale"),
        record_xml(""),
    ]
    append_rows(
        source,
        "api_responses",
        [make_response(1, page_xml(*updates, record_xml("fresh", "")))],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            store.upsert_articles(spark, source, output),
            "article_id",
            "action",
            "journal_name",
        ) == [
            ("fresh", "inserted", ""),
            ("newer", "kept", "Journal"),
            ("tied", "updated", "last"),
        ]
    assert quarantine(spark, f"{output}/articles") == [
        (-1, "no_article_id"),
        (1, "no_article_id"),
    ]

    append_rows(
        source,
        "api_responses",
        [make_response(2, page_xml(record_xml("later")), page=2)],
    )
    assert store.upsert_articles(spark, source, output).count() == 4
    assert quarantine(spark, f"{output}/articles") == [
        (-1, "no_article_id"),
        (1, "no_article_id"),
    ]


def test_records_violating_author_schema_are_quarantined(spark, source, output):
    responses = [
        make_response(1, page_xml(record_xml(journal=" "), record_xml())),
        make_response(2, "<html/>", page=2),
    ]
    append_rows(source, "api_responses", responses)
    assert collect_sorted_tuples(
        extraction.harvest_to_author_rows(spark, source, output), "record_pos", "author"
    ) == [(1, "Ann")]
    assert quarantine(spark, f"{output}/harvested_author_rows") == [
        (1, "null_journal_name"),
        (2, "no_output"),
    ]
