"""DuckDB SQL for the crawl reports that do not require XML parsing."""

from scholarloom.plans.common_sql import LATEST_PAGES_CTE

ACCEPTED_PAGES = f"""
WITH {LATEST_PAGES_CTE}
SELECT search_id, page, response_id, keyword,
    (SELECT count(DISTINCT response_id) FROM api_responses r WHERE r.search_id = c.search_id AND r.page = c.page)
        AS attempts
FROM counted c
WHERE NOT EXISTS (
    SELECT 1 FROM counted f WHERE f.search_id = c.search_id AND f.page <= c.page AND f.status IS DISTINCT FROM 200)
"""

CRAWL_STOP_POINTS = f"""
WITH {LATEST_PAGES_CTE},
steps AS (
    SELECT crawl_id, search_id, page, status,
        row_number() OVER (PARTITION BY crawl_id ORDER BY list_pos, search_id, page) AS step
    FROM keyword_searches LEFT JOIN counted USING (search_id)),
stopped AS (
    SELECT *, min(step) FILTER (page IS NOT NULL AND status IS NULL) OVER (PARTITION BY crawl_id) AS stop FROM steps)
SELECT crawl_id, count(DISTINCT search_id) AS searches,
    min(search_id) FILTER (step = stop) AS stop_search_id, min(page) FILTER (step = stop) AS stop_page,
    count(DISTINCT search_id) FILTER (step >= stop) AS searches_left,
    count(*) FILTER (status = 200 AND (stop IS NULL OR step < stop)) AS pages_before
FROM stopped GROUP BY crawl_id
"""

NEXT_CRAWL = """
WITH waiting AS (
    SELECT s.keyword, max(fetched_at) FILTER (status = 200) AS last_harvested_at,
        row_number() OVER (ORDER BY last_harvested_at NULLS FIRST, s.keyword)::INT - 1 AS list_pos
    FROM keyword_searches s LEFT JOIN api_responses USING (search_id) GROUP BY s.keyword)
SELECT (SELECT max(search_id) FROM keyword_searches) + 1 + list_pos AS search_id,
    (SELECT max(crawl_id) FROM keyword_searches) + 1 AS crawl_id, list_pos, keyword, last_harvested_at
FROM waiting
"""
