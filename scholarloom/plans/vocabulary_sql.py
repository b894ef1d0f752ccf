"""Vocabulary reports, in DuckDB SQL."""

from scholarloom.plans.common_sql import COMPLETE_ENTRIES_CTE, ENTRY_TOKENS_CTE, tokens
from scholarloom.sources.schemas import TEXT_FIELDS

FIELD_TOKENS = f"""
WITH {COMPLETE_ENTRIES_CTE}
SELECT entry_id, {", ".join(f"{tokens(name)} AS {name}_tokens" for name in TEXT_FIELDS)} FROM complete
"""

FIELD_VOCABULARY = f"""
WITH {ENTRY_TOKENS_CTE}
SELECT field_name, token, count(*) AS occurrences, count(DISTINCT entry_id) AS entries,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, token) - 1 AS token_index
FROM uses GROUP BY field_name, token
"""

VOCABULARY_CUTOFFS = f"""
WITH {ENTRY_TOKENS_CTE},
tried AS (
    SELECT *, unnest([0, 2, 5, 10, 100]) AS min_count
    FROM (SELECT *, count(*) OVER (PARTITION BY field_name, token) AS frequency FROM uses))
SELECT field_name, min_count, count(DISTINCT token) FILTER (frequency >= min_count) AS tokens_kept,
    count(*) FILTER (frequency >= min_count) AS occurrences_kept,
    (SELECT count(*) FROM complete) - count(DISTINCT entry_id) FILTER (frequency >= min_count) AS entries_lost
FROM tried GROUP BY field_name, min_count
"""

VOCABULARY_COVERAGE = f"""
WITH {ENTRY_TOKENS_CTE}
SELECT field_name, strftime(sentences.extracted_at, '%Y-%m') AS month, count(DISTINCT entry_id) AS entries,
    count(token) AS occurrences, count(token) - count(embedding) AS unknown_occurrences,
    count(DISTINCT token) FILTER (embedding IS NULL) AS unknown_tokens,
    entries - count(DISTINCT entry_id) FILTER (embedding IS NOT NULL) AS blind_entries
FROM sentences LEFT JOIN uses USING (entry_id, field_name) LEFT JOIN token_vectors USING (field_name, token)
GROUP BY field_name, month
"""
