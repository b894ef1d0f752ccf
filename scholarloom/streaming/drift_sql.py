"""DuckDB reference queries for the output of the scoring streams after all input has been processed."""

from scholarloom.plans.common_sql import ENTRY_TOKENS_CTE, SCORED_ENTRIES_CTE

DAILY_CLUSTER_COUNTS = f"""
WITH {SCORED_ENTRIES_CTE}
SELECT extracted_at::DATE AS day, centre_id, count(*) AS entries, avg(distance) AS mean_distance
FROM scored GROUP BY ALL
"""

NEW_TOKENS = f"""
WITH {ENTRY_TOKENS_CTE}
SELECT field_name, token, count(*) AS occurrences, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM uses ANTI JOIN token_vectors USING (field_name, token) GROUP BY ALL
"""
