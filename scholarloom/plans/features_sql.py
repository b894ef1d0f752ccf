"""DuckDB SQL for the feature vectors and the derived results that do not require an eigendecomposition."""

from scholarloom.plans.common_sql import ENTRY_FEATURES_CTE
from scholarloom.sources.schemas import TEXT_FIELDS

_FEATURE_VALUES_CTE = "cells AS (SELECT entry_id, unnest(features) AS value, unnest(range(768))::INT AS feature FROM featured)"
_FIELD_MEANS = ", ".join(
    f"first(mean) FILTER (field_name = '{name}') AS {name}_emb" for name in TEXT_FIELDS
)

FIELD_EMBEDDINGS = f"WITH {ENTRY_FEATURES_CTE} SELECT entry_id, {_FIELD_MEANS} FROM means GROUP BY entry_id"

AUTHOR_FEATURES = f"WITH {ENTRY_FEATURES_CTE} SELECT entry_id, features FROM featured"

SIMILAR_JOURNALS = f"""
WITH {ENTRY_FEATURES_CTE}, {_FEATURE_VALUES_CTE},
journals AS (
    SELECT journal_name, list(mean ORDER BY feature) AS vector
    FROM (
        SELECT journal_name, feature, avg(value) AS mean FROM cells JOIN complete USING (entry_id)
        WHERE journal_name != '' GROUP BY ALL)
    GROUP BY journal_name HAVING bool_or(mean != 0))
SELECT journal_name, row_number() OVER (PARTITION BY journal_name ORDER BY round(cosine, 9) DESC, neighbour)::INT
    AS place, neighbour, cosine
FROM (
    SELECT a.journal_name, b.journal_name AS neighbour, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM journals a JOIN journals b ON a.journal_name != b.journal_name)
QUALIFY place <= 5
"""
