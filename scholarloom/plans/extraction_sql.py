"""DuckDB SQL for extraction from the document store and the typed store."""

from scholarloom.plans.common_sql import (
    AFFILIATION_EXPR,
    ARTICLE_COLUMNS,
    AUTHOR_EXPR,
    RECORDS_CTE,
    build_documents_cte,
    first_original,
    original_or_empty,
)
from scholarloom.sources.schemas import ARTICLE_FIELDS, TEXT_FIELDS

_ABSENT_AS_EMPTY = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in ARTICLE_FIELDS
)
_NO_EMPTY_ELEMENT = " AND ".join(
    f"record_authors.{name} IS DISTINCT FROM ''" for name in ARTICLE_FIELDS
)

DOCUMENT_AUTHOR_ROWS = f"""
WITH {build_documents_cte()}
SELECT doc_id, author_pos, {ARTICLE_COLUMNS}, {AUTHOR_EXPR} AS author, {AFFILIATION_EXPR} AS affiliation
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS author_pos FROM articles)
WHERE entry IS NOT NULL AND list_count([{ARTICLE_COLUMNS}]) = 4
"""

# Omits ``entry_id``, which only needs to be unique.
AUTHOR_ENTRIES = f"""
WITH {build_documents_cte()}, extracted AS ({DOCUMENT_AUTHOR_ROWS})
SELECT CASE WHEN article_id != '' THEN min(doc_id) OVER (PARTITION BY article_id) ELSE doc_id END AS paper_id,
    stored_at AS extracted_at, extracted.* EXCLUDE (doc_id, author_pos)
FROM extracted JOIN articles USING (doc_id) JOIN article_documents USING (doc_id)
"""

DOCUMENT_ARTICLE_ROWS = f"""
WITH {build_documents_cte()}
SELECT doc_id, {ARTICLE_COLUMNS}, {original_or_empty("titles")} AS article_title,
    {original_or_empty("abstracts")} AS abstract, list_filter(entries, lambda e: e IS NOT NULL) AS authors
FROM articles
WHERE article_categories IS NOT NULL AND article_title IS NOT NULL AND abstract IS NOT NULL AND has_author_group
"""

COMPLETE_AUTHOR_ROWS = f"""
WITH {RECORDS_CTE}
SELECT record_id, author_pos, {_ABSENT_AS_EMPTY}, {AUTHOR_EXPR} AS author, {AFFILIATION_EXPR} AS affiliation
FROM record_authors WHERE {_NO_EMPTY_ELEMENT} AND affiliation IS NOT NULL
"""

ARTICLE_AUTHOR_ROWS = f"""
WITH {RECORDS_CTE}
SELECT record_id, author_pos, {_ABSENT_AS_EMPTY}, {original_or_empty("titles")} AS article_title,
    {original_or_empty("abstracts")} AS abstract, coalesce({AUTHOR_EXPR}, '') AS author, {AFFILIATION_EXPR} AS affiliation
FROM record_authors WHERE {_NO_EMPTY_ELEMENT} AND article_title IS NOT NULL AND abstract IS NOT NULL
"""

STRICT_AUTHOR_CHECK = f"""
WITH {RECORDS_CTE},
flawed AS (
    SELECT record_id, [{ARTICLE_COLUMNS}, {AUTHOR_EXPR}, {AFFILIATION_EXPR}] AS texts,
        list_filter({list(TEXT_FIELDS)}, lambda name, place: coalesce(texts[place], '') = '') AS flaws
    FROM record_authors)
SELECT record_id, count(*)::INT AS author_rows, (count(*) FILTER (flaws != []))::INT AS bad_rows,
    list_filter({list(TEXT_FIELDS)}, lambda name: list_contains(flatten(list(flaws)), name)) AS bad_fields,
    bad_rows = 0 AS passed
FROM flawed GROUP BY record_id
"""

STRICT_ARTICLE_ROWS = f"""
WITH {RECORDS_CTE}
SELECT record_id, {ARTICLE_COLUMNS}, {first_original("titles")}.text AS article_title,
    {first_original("abstracts")}.text AS abstract, list_filter(entries, lambda e: e != '') AS authors
FROM records
WHERE len(list_filter([{ARTICLE_COLUMNS}, article_title, abstract], lambda t: t != '')) = 6 AND len(authors) > 0
"""

CURRENT_AUTHOR_ROWS = f"""
WITH {RECORDS_CTE},
winners AS (
    SELECT record_id FROM records WHERE article_id != ''
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY stored_at DESC, record_id DESC) = 1)
SELECT article_id, author_pos, record_id, {AUTHOR_EXPR} AS author, {AFFILIATION_EXPR} AS affiliation
FROM record_authors JOIN winners USING (record_id) WHERE affiliation IS NOT NULL
"""
