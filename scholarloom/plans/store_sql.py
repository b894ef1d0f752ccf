"""Document store migration, in DuckDB SQL."""

from scholarloom.plans.common_sql import ARTICLE_COLUMNS, build_documents_cte

NORMALISED_DOCUMENTS = f"""
WITH {build_documents_cte(missing="NULL", empty="''")}
SELECT doc_id, article_id, {ARTICLE_COLUMNS},
    list_filter(titles, lambda e: e.text IS NOT NULL) AS titles,
    list_filter(abstracts, lambda e: e.text IS NOT NULL) AS abstracts,
    list_filter(entries, lambda e: e IS NOT NULL) AS authors
FROM articles
"""
