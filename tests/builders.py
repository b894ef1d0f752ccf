"""Builders for test input rows. All names, keywords and pages in the tests are synthetic."""

import json

from tests.support import NOON


def page_xml(*records: str, total: object = 1) -> str:
    records_xml = "".join(f"<record>{record}</record>" for record in records)
    return f"<MetaData><outputData><result><total>{total}</total></result>{records_xml}</outputData></MetaData>"


def record_xml(
    article_id: str = "A1",
    journal: str = "Journal",
    authors: str = "<author>Ann(North)</author>",
) -> str:
    return (
        f"<journalInfo><journal-name>{journal}</journal-name></journalInfo>"
        f'<articleInfo article-id="{article_id}"><author-group>{authors}</author-group></articleInfo>'
    )


def make_response(
    response_id: int, body: str | None = None, **overrides: object
) -> dict:
    defaults = {
        "search_id": 1,
        "keyword": "tide",
        "page": 1,
        "status": 200,
        "fetched_at": NOON,
    }
    return defaults | {"response_id": response_id, "body": body} | overrides


def make_search(search_id: int, **overrides: object) -> dict:
    return {
        "search_id": search_id,
        "crawl_id": 1,
        "list_pos": 0,
        "keyword": "tide",
        "queued_at": NOON,
    } | overrides


def make_document(doc_id: int, content: dict | str | None) -> dict:
    return {
        "doc_id": doc_id,
        "stored_at": NOON,
        "doc": json.dumps(content) if isinstance(content, dict) else content,
    }


def make_record(
    record_id: int,
    article_id: str | None,
    *authors: str,
    journal: str = "Journal",
    **overrides: object,
) -> dict:
    article = {
        "article_id": article_id,
        "author_group": {"author": [{"text": text} for text in authors] or None},
    }
    metadata = {"record_id": record_id, "keyword": "tide", "stored_at": NOON}
    return (
        metadata
        | {"journal_info": {"journal_name": journal}, "article_info": article}
        | overrides
    )


def make_entry(entry_id: int, **overrides: object) -> dict:
    text_fields = {
        "journal_name": "Journal of Tides",
        "publisher_name": "Harbour Press",
        "pub_year": "2020",
        "article_categories": "Seas",
        "author": "Ann",
        "affiliation": "North University",
    }
    return (
        {"entry_id": entry_id, "paper_id": entry_id, "extracted_at": NOON}
        | text_fields
        | overrides
    )


def points(*coordinates: list, first_id: int = 0) -> list[dict]:
    return [
        {"point_id": point_id, "pca_features": point}
        for point_id, point in enumerate(coordinates, first_id)
    ]
