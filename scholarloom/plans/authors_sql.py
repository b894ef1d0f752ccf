"""DuckDB reference queries for the exact reports on the author table."""

from scholarloom.plans.common_sql import COMPLETE_ENTRIES_CTE

AUTHOR_PROFILES = """
WITH entries AS (
    SELECT author, paper_id, nullif(journal_name, '') AS journal, nullif(affiliation, '') AS place,
        CASE WHEN regexp_full_match(pub_year, '[1-9][0-9]{3}') THEN pub_year END AS year,
        count(DISTINCT paper_id) OVER (PARTITION BY author, affiliation) AS papers_there
    FROM author_entries WHERE author != '')
SELECT author, count(DISTINCT paper_id) AS papers, count(DISTINCT journal) AS journals,
    count(DISTINCT place) AS affiliations, min(year) AS first_year, max(year) AS last_year,
    first(place ORDER BY papers_there DESC, place) FILTER (place IS NOT NULL) AS main_affiliation
FROM entries GROUP BY author
"""

JOURNAL_YEAR_OUTPUT = f"""
WITH {COMPLETE_ENTRIES_CTE}
SELECT CASE grouping(c.journal_name, c.pub_year) WHEN 0 THEN 'year' WHEN 1 THEN 'journal' ELSE 'all' END AS level,
    coalesce(c.journal_name, '') AS journal_name, coalesce(c.pub_year, '') AS pub_year, count(*) AS entries,
    count(DISTINCT paper_id) AS papers, count(DISTINCT (author, affiliation)) AS authors,
    count(DISTINCT affiliation) AS affiliations
FROM complete c GROUP BY ROLLUP (c.journal_name, c.pub_year)
"""

TOP_AFFILIATIONS_BY_CATEGORY = """
WITH entries AS (
    SELECT *, count(DISTINCT paper_id) OVER (PARTITION BY article_categories) AS total FROM author_entries
    WHERE article_categories != '' AND affiliation != '')
SELECT article_categories,
    row_number() OVER (PARTITION BY article_categories ORDER BY count(DISTINCT paper_id) DESC, affiliation)::INT
        AS place,
    affiliation, count(DISTINCT paper_id) AS papers, papers / total AS share
FROM entries GROUP BY article_categories, affiliation, total QUALIFY place <= 10
"""
