"""Data quality reports on the article stores, in DuckDB SQL."""

from scholarloom.plans.common_sql import (
    AFFILIATION_EXPR,
    AUTHOR_EXPR,
    RECORDS_CTE,
    TEXT_COLUMNS,
    build_documents_cte,
    is_ascii_space,
    strip_whitespace,
)
from scholarloom.sources.json_documents import FIELD_PATHS

REJECTED_DOCUMENTS = f"""
WITH {build_documents_cte()}
SELECT doc_id, keyword, CASE
    WHEN articles.doc_id IS NULL THEN 'unreadable'
    WHEN article_categories IS NULL THEN 'null_category'
    WHEN NOT has_author_group THEN 'no_author_group'
    WHEN list_count(entries) = 0 THEN 'no_author'
    WHEN journal_name IS NULL THEN 'null_journal_name'
    WHEN publisher_name IS NULL THEN 'null_publisher_name'
    WHEN pub_year IS NULL THEN 'null_pub_year' END AS reason
FROM article_documents LEFT JOIN articles USING (doc_id) WHERE reason IS NOT NULL
"""

EXTRACTION_COUNTS = f"""
WITH {RECORDS_CTE},
fated AS (
    SELECT coalesce(keyword, '') AS keyword, entries, CASE
        WHEN article_categories = '' THEN 1 WHEN coalesce(len(entries), 0) = 0 THEN 2
        WHEN '' IN (journal_name, publisher_name, pub_year) THEN 3 ELSE 4 END AS fate
    FROM records)
SELECT keyword, count(*) AS scanned, count(*) FILTER (fate = 1) AS no_category,
    count(*) FILTER (fate = 2) AS no_authors, count(*) FILTER (fate = 3) AS rejected,
    count(*) FILTER (fate = 4) AS kept, coalesce(sum(len(entries)) FILTER (fate = 4), 0)::BIGINT AS author_rows,
    coalesce(sum(len(list_filter(entries, lambda e: e LIKE '%(%' AND e LIKE '%)%'))) FILTER (fate = 4), 0)::BIGINT
        AS complete_rows
FROM fated GROUP BY keyword
"""

DOCUMENT_SHAPES = f"""
WITH {build_documents_cte()}
SELECT path, CASE coalesce(json_type(body, '/' || path), 'MISSING')
    WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS shape,
    count(*) AS documents, min(doc_id) AS first_doc_id
FROM (SELECT *, unnest({list(FIELD_PATHS.values())}) AS path FROM readable) GROUP BY ALL
"""

AUTHOR_STRING_AUDIT = rf"""
WITH {RECORDS_CTE},
forms AS (
    SELECT coalesce(journal_name, '') AS journal_name, CASE
        WHEN entry IS NULL OR entry = '' THEN 'no_text'
        WHEN regexp_full_match(entry, '[^()]*[（）][^()]*') THEN 'full_width'
        WHEN regexp_full_match(entry, '[^()]*') THEN 'no_brackets'
        WHEN regexp_full_match(entry, '[^(]*|[^)]*') THEN 'unpaired'
        WHEN regexp_matches(entry, '^[^(]*\)') THEN 'reversed'
        WHEN regexp_matches(entry, '^[^)]*\([^)]*\(') THEN 'nested'
        WHEN {AFFILIATION_EXPR} = '' THEN 'empty_affiliation'
        WHEN {AUTHOR_EXPR} = '' THEN 'empty_name'
        WHEN {strip_whitespace("entry[strpos(entry, ')') + 1 :]")} != '' THEN 'trailing_text'
        ELSE 'clean' END AS form, count(*) AS entries
    FROM record_authors GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY journal_name) AS share FROM forms
"""

FIELD_COMPLETENESS = f"""
WITH counted AS (SELECT *, list_count([{TEXT_COLUMNS}]) AS filled FROM author_entries)
SELECT field_name, count(*) AS entries, count(*) - count(text) AS null_values,
    count(*) FILTER (text = '') AS empty_values, count(*) FILTER ({is_ascii_space("text")}) AS blank_values,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
    count(*) FILTER (text IS NULL AND filled = 5) AS sole_nulls, count(*) FILTER (filled = 6) AS complete_entries
FROM counted UNPIVOT INCLUDE NULLS (text FOR field_name IN ({TEXT_COLUMNS})) GROUP BY field_name
"""

REPEATED_ARTICLES = """
SELECT article_info.article_id, count(*) AS copies, count(DISTINCT keyword) AS keywords,
    count(DISTINCT (journal_info, article_info)) AS editions, min(stored_at) AS first_stored_at,
    max(stored_at) AS last_stored_at, first(record_id ORDER BY stored_at DESC, record_id DESC) AS newest_record_id
FROM article_records WHERE article_info.article_id != '' GROUP BY ALL HAVING copies > 1
"""

KEYWORD_OVERLAP = f"""
WITH {RECORDS_CTE},
finds AS (
    SELECT keyword, article_id, count(*) OVER (PARTITION BY keyword) AS articles
    FROM (SELECT DISTINCT keyword, article_id FROM records WHERE keyword != '' AND article_id != ''))
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared, a.articles AS articles_a,
    b.articles AS articles_b, shared / (articles_a + articles_b - shared) AS jaccard
FROM finds a JOIN finds b ON a.article_id = b.article_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.articles, b.articles
"""

KEYWORD_YIELD = f"""
WITH {RECORDS_CTE},
finds AS (SELECT keyword, article_id FROM records WHERE keyword != '' AND article_id != '')
SELECT keyword, count(*) AS records, count(DISTINCT article_id) AS articles,
    count(DISTINCT article_id) FILTER (finders = 1) AS sole_articles, sole_articles / count(*) AS sole_share
FROM finds JOIN (SELECT article_id, count(DISTINCT keyword) AS finders FROM finds GROUP BY ALL) USING (article_id)
GROUP BY keyword
"""
