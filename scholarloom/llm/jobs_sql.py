"""The results of the corpus jobs in DuckDB SQL, where SQL can state them. The tests compare the two."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_INDEX_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_INDEX_WORDS} AS words FROM documents),
    windows AS (
        SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS terms
        FROM (SELECT item_id, {_INDEX_WORDS} AS words FROM benchmark)
        WHERE len(words) > 0
    ),
    runs AS (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS terms
        FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
            (SELECT DISTINCT len(terms) AS width FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
        FROM (
            SELECT doc_id, item_id, unnest(range(start, start + len(terms))) AS place
            FROM runs JOIN windows USING (terms)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    sets AS (
        SELECT doc_id,
            IF(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
            AS shingles
        FROM texts
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM members AS a JOIN members AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
