"""Tests for request planning, the crawl stop condition and response validation."""

import math
from collections import Counter
from urllib.parse import quote_plus

from scholarloom.plans import crawl
from scholarloom.sources.tables import Table
from tests import brute_force
from tests.builders import page_xml, make_response, make_search
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    collect_sorted_tuples,
)


def get_reported_total(pages: dict) -> int | None:
    return brute_force.parse_page(pages[1])[1] if 1 in pages else None


def get_required_pages(data_dir: str) -> list[dict]:
    latest_responses = brute_force.latest_page_responses(data_dir)
    required_pages = []
    for row in load_rows(data_dir, "keyword_searches"):
        pages = latest_responses[row["search_id"]]
        total = get_reported_total(pages)
        for page in range(1, max(1, math.ceil((total or 0) / 100)) + 1):
            required_pages.append(
                row | {"page": page, "total": total, "response": pages.get(page)}
            )
    return required_pages


def test_request_plan_matches_brute_force(spark, tables):
    def build_url(row: dict) -> str:
        title = quote_plus(row["keyword"], safe="*").replace("~", "%7E")
        query = f"apiCode=articleSearch&key=KEY&title={title}&displayCount=100&page={row['page']}"
        return f"{crawl.DEFAULT_BASE_URL}?{query}"

    assert_same_rows(
        crawl.request_plan(spark, tables),
        [row | {"url": build_url(row)} for row in get_required_pages(tables)],
    )


def test_resume_requests_matches_brute_force(spark, tables):
    expected = []
    for row in get_required_pages(tables):
        response = row["response"]
        if response is None:
            expected.append(row | {"reason": "missing", "attempts": 0})
        elif brute_force.parse_page(response)[0] != "ok":
            reason = "unreadable" if response["status"] == 200 else "failed"
            expected.append(row | {"reason": reason, "attempts": response["attempts"]})
    assert_same_rows(crawl.resume_requests(spark, tables), expected)


def test_validate_responses_matches_brute_force(spark, tables, output):
    delivery_counts = Counter(
        row["response_id"] for row in load_rows(tables, "api_responses")
    )
    expected = []
    for row in brute_force.distinct_responses(tables):
        verdict, total, records = brute_force.parse_page(row)
        counts = {"total": total, "records": None if records is None else len(records)}
        expected.append(
            row
            | counts
            | {"verdict": verdict, "deliveries": delivery_counts[row["response_id"]]}
        )
    assert_same_rows(crawl.validate_responses(spark, tables, output), expected)

    table = Table(
        spark,
        f"{output}/checked_responses",
        "",
        "response_id bigint, body string, reason string",
    )
    quarantined_df = table.quarantined().withColumnRenamed("reason", "verdict")
    assert_same_rows(
        quarantined_df, [row for row in expected if row["verdict"] != "ok"]
    )


def test_harvest_completeness_matches_brute_force(spark, tables):
    latest_responses = brute_force.latest_page_responses(tables)
    expected = []
    for row in load_rows(tables, "keyword_searches"):
        pages = latest_responses[row["search_id"]]
        accepted_pages, total = list(
            brute_force.take_until_failure(pages)
        ), get_reported_total(pages)
        record_count = sum(
            len(brute_force.parse_page(page)[2] or []) for page in accepted_pages
        )
        if total is None:
            outcome = {
                "shortfall": None,
                "state": "unknown" if pages else "not_started",
            }
        else:
            outcome = {
                "shortfall": total - record_count,
                "state": "partial" if total > record_count else "complete",
            }
        expected.append(
            row
            | {
                "total": total,
                "pages_kept": len(accepted_pages),
                "records": record_count,
            }
            | outcome
        )
    assert_same_rows(crawl.harvest_completeness(spark, tables), expected)


def test_page_count_is_derived_from_reported_total(spark, source):
    page_count_by_total = {
        0: 1,
        100: 1,
        101: 2,
        "　250\n": 3,
        "-5": 1,
        "１２３": 1,
        "1" * 10: 1,
        2_000_001: 20_001,
    }
    append_rows(
        source,
        "keyword_searches",
        [make_search(i) for i in range(len(page_count_by_total))],
    )
    responses = [
        make_response(i, page_xml(total=total), search_id=i)
        for i, total in enumerate(page_count_by_total)
    ]
    append_rows(source, "api_responses", responses)
    planned_pages = collect_sorted_tuples(
        crawl.request_plan(spark, source), "search_id", "page"
    )
    assert planned_pages == [
        (i, page + 1)
        for i, page_count in enumerate(page_count_by_total.values())
        for page in range(page_count)
    ]


def test_base_url_and_api_key_are_configurable(spark, source):
    append_rows(source, "keyword_searches", [make_search(1, keyword="a b&%s~*한")])
    append_rows(source, "api_responses", [])
    # The base URL and API key are dummy values.
    plan = crawl.request_plan(
        spark, source, base_url="https://other.invalid/100%", api_key="it's+fake"
    )
    assert plan.first().url == (
        "https://other.invalid/100%?apiCode=articleSearch&key=it%27s%2Bfake"
        "&title=a+b%26%25s%7E*%ED%95%9C&displayCount=100&page=1"
    )


def test_latest_attempt_determines_search_stop_point(spark, source):
    attempts = {
        "stops midway": [(1, 200), (2, 500), (3, 200)],
        "never starts": [(1, None), (2, 200)],
        "healed": [(1, 500), (2, 200), (1, 200)],
        "undone": [(1, 200), (2, 200), (2, 503)],
        "gap": [(1, 200), (3, 200)],
    }
    rows = [
        make_response(
            10 * search_id + i,
            search_id=search_id,
            keyword=keyword,
            page=page,
            status=status,
        )
        for search_id, (keyword, history) in enumerate(attempts.items())
        for i, (page, status) in enumerate(history)
    ]
    append_rows(source, "api_responses", rows + rows[::2])
    assert collect_sorted_tuples(
        crawl.accepted_pages(spark, source), "keyword", "page", "attempts"
    ) == [
        ("gap", 1, 1),
        ("gap", 3, 1),
        ("healed", 1, 2),
        ("healed", 2, 1),
        ("stops midway", 1, 1),
        ("undone", 1, 1),
    ]
