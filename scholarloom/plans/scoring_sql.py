"""Scoring with the saved model, in DuckDB SQL."""

from scholarloom.plans.common_sql import SCORED_ENTRIES_CTE

SCORED_AUTHOR_ENTRIES = f"WITH {SCORED_ENTRIES_CTE} SELECT entry_id, x, y, z, centre_id, distance FROM scored"

CLUSTER_PROFILES = f"""
WITH {SCORED_ENTRIES_CTE},
counts AS (
    SELECT centre_id, field_name, field_value, count(*) AS entries
    FROM scored UNPIVOT (field_value FOR field_name IN (journal_name, pub_year, article_categories, affiliation))
    GROUP BY ALL)
SELECT centre_id, field_name,
    row_number() OVER (PARTITION BY centre_id, field_name ORDER BY entries DESC, field_value)::INT AS place,
    field_value, entries, entries / sum(entries) OVER (PARTITION BY centre_id, field_name) AS share
FROM counts QUALIFY place <= 5
"""

CLUSTER_CATEGORY_AGREEMENT = f"""
WITH {SCORED_ENTRIES_CTE},
cells AS (
    SELECT centre_id, article_categories, count(*) AS n, count(*) / sum(count(*)) OVER () AS p
    FROM scored GROUP BY centre_id, article_categories),
margins AS (
    SELECT *, sum(p) OVER (PARTITION BY centre_id) AS p_cluster,
        sum(p) OVER (PARTITION BY article_categories) AS p_category,
        row_number() OVER (PARTITION BY centre_id ORDER BY n DESC) AS place
    FROM cells)
SELECT coalesce(sum(n), 0)::BIGINT AS entries, count(DISTINCT centre_id) AS clusters,
    count(DISTINCT article_categories) AS categories, sum(n) FILTER (place = 1) / sum(n) AS purity,
    sum(p * ln(p / p_cluster / p_category)) / nullif(-sum(p * ln(p_cluster * p_category)) / 2, 0) AS nmi
FROM margins
"""
