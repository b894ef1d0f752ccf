"""DuckDB reference queries for the output of the crawl streams after all input has been processed."""

from scholarloom.plans.common_sql import LATEST_PAGES_CTE

SEARCH_PROGRESS = f"""
WITH {LATEST_PAGES_CTE},
searches AS (
    SELECT search_id, count(*) AS pages_seen, min(page) FILTER (status IS DISTINCT FROM 200) AS failed_page,
        coalesce(list(page) FILTER (status = 200), []) AS good
    FROM counted GROUP BY search_id)
SELECT search_id, pages_seen, failed_page,
    len(list_filter(good, lambda page: failed_page IS NULL OR page < failed_page)) AS pages_accepted,
    list_filter(range(1, pages_seen + 2), lambda page: NOT list_contains(good, page))[1]::INT AS next_page,
    (SELECT max(fetched_at) FROM api_responses r WHERE r.search_id = searches.search_id) AS last_fetched_at
FROM searches
"""

CRAWL_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status != 200) AS http_errors,
    count(*) - count(status) AS unanswered, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    (unanswered + http_errors) / responses AS failure_share
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses) GROUP BY hour_start
"""
