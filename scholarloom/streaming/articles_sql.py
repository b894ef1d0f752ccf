"""DuckDB reference queries for the expected output of the article streams after all input is processed."""

from scholarloom.plans.common_sql import RECORDS_CTE, original_or_empty
from scholarloom.plans.extraction_sql import DOCUMENT_AUTHOR_ROWS

AFFILIATED_AUTHOR_ROWS = (
    f"SELECT * FROM ({DOCUMENT_AUTHOR_ROWS}) WHERE affiliation IS NOT NULL"
)

NEWEST_ARTICLES = f"""
WITH {RECORDS_CTE}
SELECT article_id, record_id, stored_at, journal_name, {original_or_empty("titles")} AS article_title, citation_count,
    count(*) OVER (PARTITION BY article_id) AS copies
FROM records WHERE article_id != ''
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY stored_at DESC, record_id DESC) = 1
"""
