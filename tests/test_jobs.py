"""Tests common to all jobs: the CLI, empty input, job chaining, and query plans."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from scholarloom import cli
from scholarloom.operators import harvest
from scholarloom.operators.extraction import (
    article_rows,
    author_rows,
    flatten_documents,
    flatten_records,
)
from scholarloom.plans import (
    crawl,
    extraction,
    features,
    points,
    scoring,
    store,
    training,
)
from scholarloom.sources.inputs import read_table
from scholarloom.sources.tables import Table
from tests.builders import (
    make_document,
    page_xml,
    make_record,
    record_xml,
    make_response,
)
from tests.support import append_rows, get_executed_plan, collect_sorted_tuples

# Jobs that emit a fixed set of rows, such as one per field or centre, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "field_completeness": 6,
    "vocabulary_cutoffs": 30,
    "approx_vocabulary_size": 6,
    "cluster_category_agreement": 1,
    "journal_year_output": 1,
    "refine_saved_centres": 4,
    "scatter_points": 4,
    "stream_online_centres": 4,
    "stream_drifting_centres": 4,
}


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_jobs_handle_empty_input(spark, source_with_model, name):
    assert len(
        cli.discover_jobs()[name](spark, source_with_model).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_passes_paths_and_options(spark, tiny, output, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "request_plan",
            "--input",
            tiny,
            "--output",
            output,
            "--base-url",
            "https://other.invalid",
        ]
    )
    assert (
        Table(spark, f"{output}/request_plan", "url string")
        .read()
        .first()
        .url.startswith("https://other.invalid?")
    )

    cli.main(
        [
            "cluster_extremes",
            "--input",
            tiny,
            "--output",
            output,
            "--places",
            "2",
            "--show",
            "20",
        ]
    )
    assert (
        Table(spark, f"{output}/cluster_extremes", "place int").read().count()
        == 4 * 2 * 2
    )
    assert "farthest" in capsys.readouterr().out


def test_jobs_chain_end_to_end_in_one_folder(spark, source, tmp_path):
    keywords = tmp_path / "keywords.txt"
    keywords.write_text("tide\n\n sea level \ntide\n")
    queued = crawl.queue_next_crawl(spark, source, source, keywords=str(keywords))
    assert collect_sorted_tuples(queued, "search_id", "keyword") == [
        (1, "sea level"),
        (2, "tide"),
    ]
    queued_at = read_table(spark, source, "keyword_searches").first().queued_at
    assert abs(datetime.now(UTC) - queued_at.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )
    assert collect_sorted_tuples(
        crawl.request_plan(spark, source, source), "search_id", "page"
    ) == [(1, 1), (2, 1)]

    records = [
        record_xml(
            f"A{i % 5}", f"Journal {i % 5}", f"<author>Ann(Place {i % 5})</author>"
        )
        for i in range(6)
    ]
    append_rows(source, "api_responses", [make_response(1, page_xml(*records))])
    requeued = crawl.queue_next_crawl(spark, source, source)
    assert collect_sorted_tuples(requeued, "search_id", "crawl_id", "keyword") == [
        (3, 2, "tide"),
        (4, 2, "sea level"),
    ]
    assert collect_sorted_tuples(
        crawl.resume_requests(spark, source, source), "search_id"
    ) == [(2,), (3,), (4,)]

    store.harvest_to_store(spark, source, source)
    assert (
        extraction.build_author_entries(spark, source, source)
        .select("paper_id")
        .distinct()
        .count()
        == 5
    )
    clustered = training.cluster_author_entries(spark, source, source)
    features.project_features(spark, source, source)
    plotted = points.scatter_points(spark, source, source).filter("kind = 'point'")
    assert collect_sorted_tuples(plotted, "id", "centre_id") == collect_sorted_tuples(
        clustered, "entry_id", "prediction"
    )


def test_newer_article_version_replaces_all_author_rows(spark, source, output):
    june = {"stored_at": datetime(2024, 6, 1)}
    earlier = [
        make_record(1, "shrinks", "A(x)", "B(y)"),
        make_record(2, "vanishes", "C(z)"),
        make_record(3, "stays", "D", "E(w)"),
    ]
    later = [
        make_record(4, "shrinks", "F(v)", **june),
        make_record(5, "vanishes", **june),
        make_record(6, "new", "G(u)", **june),
    ]
    append_rows(source, "article_records", earlier + later)
    for since in ("2024-05-01", "2024-05-01", "2000-01-01"):
        refreshed = extraction.refresh_author_rows(spark, source, output, since=since)
        assert collect_sorted_tuples(refreshed) == [
            ("new", 0, 6, "G", "u"),
            ("shrinks", 0, 4, "F", "v"),
            ("stays", 1, 3, "E", "w"),
        ]


def test_incremental_refresh_includes_late_arriving_records(spark, source, output):
    append_rows(
        source,
        "article_records",
        [make_record(5, "revised", "A(x)"), make_record(6, "current", "B(y)")],
    )
    extraction.refresh_author_rows(spark, source, output)
    april = {"stored_at": datetime(2024, 4, 28)}
    march = {"stored_at": datetime(2024, 3, 1)}
    late_records = [
        make_record(1, "revised", "C(z)", **april),
        make_record(2, "new", "D(w)", **april),
    ]
    append_rows(
        source,
        "article_records",
        [*late_records, make_record(3, "current", "E(v)", **march)],
    )
    rerun = extraction.refresh_author_rows(spark, source, output)
    assert collect_sorted_tuples(rerun, "author") == [("B",), ("C",), ("D",)]
    assert collect_sorted_tuples(rerun) == collect_sorted_tuples(
        extraction.refresh_author_rows(spark, source)
    )


def test_entry_ids_are_stable_across_rebuilds(spark, source):
    content = {"articleInfo": {"author-group": {"author": ["A(x)", "B(y)"]}}}
    append_rows(
        source,
        "article_documents",
        [make_document(doc_id, content) for doc_id in (5, 2**62)],
    )
    before = collect_sorted_tuples(extraction.build_author_entries(spark, source))
    append_rows(
        source,
        "article_documents",
        [make_document(doc_id, content) for doc_id in (-1, 0, 1)],
    )
    after = collect_sorted_tuples(extraction.build_author_entries(spark, source))
    assert set(before) < set(after) and len({row[0] for row in after}) == 10


def test_duplicate_json_key_uses_last_value_in_new_session(spark, source):
    duplicate_key_json = (
        '{"articleInfo": {"author-group": {"author": "A", "author": "B"}}}'
    )
    append_rows(source, "article_documents", [make_document(1, duplicate_key_json)])
    assert collect_sorted_tuples(
        extraction.extract_author_rows(spark.newSession(), source), "author"
    ) == [("B",)]


def get_read_schemas(df) -> str:
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return " ".join(re.findall("ReadSchema: .*", plan))


def test_scans_prune_large_columns(spark, tiny):
    assert "status" in get_read_schemas(crawl.accepted_pages(spark, tiny))
    assert "body" not in get_read_schemas(crawl.accepted_pages(spark, tiny))
    assert "abstract" not in get_read_schemas(
        extraction.complete_author_rows(spark, tiny)
    )


def test_each_body_and_document_is_parsed_once(spark, tiny, as_if_large):
    def count_calls(function: str, df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toJSON().count(function)

    responses = read_table(spark, tiny, "api_responses")
    assert (
        count_calls("XmlToStructs", harvest.extract_accepted_author_fields(responses))
        == 1
    )
    articles = article_rows(
        flatten_records(harvest.extract_accepted_article_fields(responses))
    )
    assert (count_calls("XmlToStructs", articles), count_calls("Python", articles)) == (
        1,
        0,
    )
    assert (
        count_calls(
            "XmlToStructs",
            harvest.typed_records(harvest.get_accepted_responses(responses)),
        )
        == 1
    )
    assert count_calls("XmlToStructs", crawl.harvest_completeness(spark, tiny)) == 1
    documents = flatten_documents(read_table(spark, tiny, "article_documents"))
    assert (
        count_calls('"parseJson"', author_rows(documents))
        == count_calls('"parseJson"', article_rows(documents))
        == 1
    )


def test_cluster_profiles_scores_entries_once(spark, tiny):
    assert (
        get_executed_plan(scoring.cluster_profiles(spark, tiny)).count("MapInArrow")
        == 1
    )
