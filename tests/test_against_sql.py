"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from scholarloom.plans import (
    authors,
    authors_sql,
    coauthors,
    coauthors_sql,
    crawl,
    crawl_sql,
    extraction,
    extraction_sql,
    features,
    features_sql,
    points,
    points_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    store,
    store_sql,
    vocabulary,
    vocabulary_sql,
)
from scholarloom.streaming import (
    articles,
    articles_sql,
    drift,
    drift_sql,
    responses,
    responses_sql,
)
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    crawl.accepted_pages: crawl_sql.ACCEPTED_PAGES,
    crawl.crawl_stop_points: crawl_sql.CRAWL_STOP_POINTS,
    crawl.queue_next_crawl: crawl_sql.NEXT_CRAWL,
    store.normalise_documents: store_sql.NORMALISED_DOCUMENTS,
    extraction.extract_author_rows: extraction_sql.DOCUMENT_AUTHOR_ROWS,
    extraction.extract_article_rows: extraction_sql.DOCUMENT_ARTICLE_ROWS,
    extraction.complete_author_rows: extraction_sql.COMPLETE_AUTHOR_ROWS,
    extraction.article_author_rows: extraction_sql.ARTICLE_AUTHOR_ROWS,
    extraction.strict_author_check: extraction_sql.STRICT_AUTHOR_CHECK,
    extraction.strict_article_rows: extraction_sql.STRICT_ARTICLE_ROWS,
    extraction.refresh_author_rows: extraction_sql.CURRENT_AUTHOR_ROWS,
    quality.rejected_documents: quality_sql.REJECTED_DOCUMENTS,
    quality.extraction_counts: quality_sql.EXTRACTION_COUNTS,
    quality.document_shapes: quality_sql.DOCUMENT_SHAPES,
    quality.author_string_audit: quality_sql.AUTHOR_STRING_AUDIT,
    quality.field_completeness: quality_sql.FIELD_COMPLETENESS,
    quality.repeated_articles: quality_sql.REPEATED_ARTICLES,
    quality.keyword_overlap: quality_sql.KEYWORD_OVERLAP,
    quality.keyword_yield: quality_sql.KEYWORD_YIELD,
    vocabulary.field_tokens: vocabulary_sql.FIELD_TOKENS,
    vocabulary.field_vocabulary: vocabulary_sql.FIELD_VOCABULARY,
    vocabulary.vocabulary_cutoffs: vocabulary_sql.VOCABULARY_CUTOFFS,
    vocabulary.vocabulary_coverage: vocabulary_sql.VOCABULARY_COVERAGE,
    features.field_embeddings: features_sql.FIELD_EMBEDDINGS,
    features.author_features: features_sql.AUTHOR_FEATURES,
    features.similar_journals: features_sql.SIMILAR_JOURNALS,
    scoring.score_author_entries: scoring_sql.SCORED_AUTHOR_ENTRIES,
    scoring.cluster_profiles: scoring_sql.CLUSTER_PROFILES,
    scoring.cluster_category_agreement: scoring_sql.CLUSTER_CATEGORY_AGREEMENT,
    points.scatter_points: points_sql.SCATTER_POINTS,
    points.scatter_density_grid: points_sql.SCATTER_DENSITY_GRID,
    points.cluster_extremes: points_sql.CLUSTER_EXTREMES,
    points.cluster_silhouette: points_sql.CLUSTER_SILHOUETTE,
    authors.author_profiles: authors_sql.AUTHOR_PROFILES,
    authors.journal_year_output: authors_sql.JOURNAL_YEAR_OUTPUT,
    authors.top_affiliations_by_category: authors_sql.TOP_AFFILIATIONS_BY_CATEGORY,
    coauthors.coauthor_edges: coauthors_sql.COAUTHOR_EDGES,
    coauthors.coauthor_components: coauthors_sql.COAUTHOR_COMPONENTS,
    responses.stream_search_progress: responses_sql.SEARCH_PROGRESS,
    responses.stream_crawl_health: responses_sql.CRAWL_HEALTH,
    articles.stream_author_rows: articles_sql.AFFILIATED_AUTHOR_ROWS,
    articles.stream_article_upsert: articles_sql.NEWEST_ARTICLES,
    drift.stream_cluster_counts: drift_sql.DAILY_CLUSTER_COUNTS,
    drift.stream_new_tokens: drift_sql.NEW_TOKENS,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    expected = run_sql(tables, JOBS_WITH_SQL[job])
    assert len(expected) > 0
    assert_same_rows(job(spark, tables), expected)


def test_author_entries_match_reference_sql_and_have_unique_ids(spark, tables):
    entries = extraction.build_author_entries(spark, tables)
    expected = run_sql(tables, extraction_sql.AUTHOR_ENTRIES)
    assert_same_rows(entries.drop("entry_id"), expected)
    assert entries.select("entry_id").distinct().count() == len(expected)
