"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules."""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
_ASCII_WHITESPACE_PATTERN = r"[\s\x0b]"

ARTICLE_COLUMNS = "journal_name, publisher_name, pub_year, article_categories"
TEXT_COLUMNS = f"{ARTICLE_COLUMNS}, author, affiliation"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_ascii_space(text: str) -> str:
    return f"regexp_full_match({text}, '{_ASCII_WHITESPACE_PATTERN}+')"


def tokens(text: str) -> str:
    split_expr = f"regexp_split_to_array(regexp_replace(lower({text}), '{_ASCII_WHITESPACE_PATTERN}+$', ''), '{_ASCII_WHITESPACE_PATTERN}')"
    return f"CASE WHEN {is_ascii_space(text)} THEN [] ELSE {split_expr} END"


def first_original(entries: str) -> str:
    return f"list_filter({entries}, lambda e: e.lang = 'original')[1]"


def original_or_empty(entries: str) -> str:
    return f"CASE WHEN {first_original(entries)} IS NOT NULL THEN coalesce({first_original(entries)}.text, '') END"


# Parse the author and affiliation from an ``entry`` column formatted as "author(affiliation)".
AUTHOR_EXPR = strip_whitespace("split_part(entry, '(', 1)")
AFFILIATION_EXPR = f"""CASE WHEN strpos(entry, '(') > 0 AND strpos(entry, ')') > 0
    THEN {strip_whitespace("entry[strpos(entry, '(') + 1 : strpos(entry, ')') - 1]")} END"""

LATEST_PAGES_CTE = """counted AS (
    SELECT DISTINCT search_id, page, response_id, keyword, status FROM api_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY search_id, page))"""

RECORDS_CTE = """records AS (
    SELECT record_id, keyword, stored_at, journal_info.journal_name, journal_info.publisher_name, journal_info.pub_year,
        article_info.article_id, article_info.article_categories, article_info.citation_count,
        article_info.title_group.article_title AS titles, article_info.abstract_group.abstract AS abstracts,
        list_transform(article_info.author_group.author, lambda a: a.text) AS entries
    FROM article_records),
record_authors AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS author_pos FROM records)"""


def _json_scalar(path: str, missing: str, empty: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') IS NULL THEN {missing} ELSE coalesce(body ->> '{path}', {empty}) END"


def _json_entries(path: str) -> str:
    return f"""list_transform(
        CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN json_extract(body, '{path}[*]')
            ELSE [json_extract(body, '{path}')] END,
        lambda e: {{'lang': e ->> '$."@lang"', 'text': CASE json_type(e)
            WHEN 'VARCHAR' THEN e ->> '$' WHEN 'OBJECT' THEN coalesce(e ->> '$."#text"', '') END}})"""


def build_documents_cte(missing: str = "''", empty: str = "NULL") -> str:
    """Build CTEs that extract fields from valid JSON documents, with SQL defaults for missing and empty elements."""
    return f"""readable AS (
    SELECT doc_id, try_cast(doc AS JSON) AS body FROM article_documents WHERE json_type(body) = 'OBJECT'),
articles AS (
    SELECT doc_id, body ->> '$.articleInfo."@article-id"' AS article_id,
        {_json_scalar("$.journalInfo.journal-name", missing, empty)} AS journal_name,
        {_json_scalar("$.journalInfo.publisher-name", missing, empty)} AS publisher_name,
        {_json_scalar("$.journalInfo.pub-year", missing, empty)} AS pub_year,
        {_json_scalar("$.articleInfo.article-categories", missing, empty)} AS article_categories,
        {_json_entries("$.articleInfo.title-group.article-title")} AS titles,
        {_json_entries("$.articleInfo.abstract-group.abstract")} AS abstracts,
        list_transform({_json_entries("$.articleInfo.author-group.author")}, lambda a: a.text) AS entries,
        coalesce(len(json_keys(body, '$.articleInfo.author-group')), 0) > 0 AS has_author_group
    FROM readable)"""


COMPLETE_ENTRIES_CTE = f"""complete AS (
    SELECT * FROM author_entries WHERE {TEXT_COLUMNS.replace(",", " IS NOT NULL AND")} IS NOT NULL)"""

ENTRY_TOKENS_CTE = f"""{COMPLETE_ENTRIES_CTE},
sentences AS (
    SELECT *, {tokens("text")} AS tokens FROM complete UNPIVOT (text FOR field_name IN ({TEXT_COLUMNS}))),
uses AS (SELECT entry_id, extracted_at, field_name, unnest(tokens) AS token FROM sentences)"""

ENTRY_FEATURES_CTE = f"""{ENTRY_TOKENS_CTE},
known AS (
    SELECT entry_id, field_name, list(embedding::DOUBLE[]) AS embeddings
    FROM uses JOIN token_vectors USING (field_name, token) GROUP BY ALL),
means AS (
    SELECT entry_id, field_name, list_transform(
        coalesce(
            list_reduce(embeddings, lambda a, b: list_transform(list_zip(a, b), lambda pair: pair[1] + pair[2])),
            list_resize([0::DOUBLE], 128, 0)),
        lambda total: total / greatest(len(tokens), 1)) AS mean
    FROM sentences LEFT JOIN known USING (entry_id, field_name)),
featured AS (
    SELECT entry_id, flatten(list(mean ORDER BY strpos('{TEXT_COLUMNS}', field_name))) AS features
    FROM means GROUP BY entry_id)"""

_NEAREST_CENTRE_SQL = """SELECT points.*, centre_id, list_distance([x, y, z], centre) AS distance FROM points, saved_centres
    QUALIFY row_number() OVER (PARTITION BY {} ORDER BY distance, centre_id) = 1"""

SCORED_ENTRIES_CTE = f"""{ENTRY_FEATURES_CTE},
points AS (
    SELECT complete.*, list_dot_product(features, axes[1]) AS x, list_dot_product(features, axes[2]) AS y,
        list_dot_product(features, axes[3]) AS z
    FROM complete JOIN featured USING (entry_id), (SELECT list(loadings ORDER BY axis_id) AS axes FROM saved_axes)),
scored AS ({_NEAREST_CENTRE_SQL.format("entry_id")})"""

ASSIGNED_POINTS_CTE = f"""points AS (
    SELECT point_id, pca_features[1] AS x, pca_features[2] AS y, pca_features[3] AS z FROM author_points
    WHERE len(pca_features) = 3 AND isfinite(x) AND isfinite(y) AND isfinite(z)),
assigned AS ({_NEAREST_CENTRE_SQL.format("point_id")})"""
