"""Input table schemas and field names shared across jobs."""

JOURNAL_FIELDS = ("journal_name", "publisher_name", "pub_year")
ARTICLE_FIELDS = (*JOURNAL_FIELDS, "article_categories")
PERSON_FIELDS = ("author", "affiliation")
TEXT_FIELDS = (*ARTICLE_FIELDS, *PERSON_FIELDS)
AXES = ("x", "y", "z")
VECTOR_SIZE = 128

TAGGED_TEXTS_TYPE = "array<struct<lang: string, text: string>>"
RECORD_SCHEMA = f"""
    journal_info struct<journal_name: string, publisher_name: string, pub_year: string, volume: string>,
    article_info struct<
        article_id: string,
        article_categories: string,
        title_group: struct<article_title: {TAGGED_TEXTS_TYPE}>,
        author_group: struct<author: array<struct<english: string, text: string>>>,
        abstract_group: struct<abstract: {TAGGED_TEXTS_TYPE}>,
        citation_count: string>"""

INPUT_SCHEMAS = {
    "keyword_searches": "search_id bigint, crawl_id bigint, list_pos int, keyword string, queued_at timestamp_ntz",
    "api_responses": """
        response_id bigint, search_id bigint, keyword string, page int, status int, fetched_at timestamp_ntz,
        body string""",
    "article_documents": "doc_id bigint, keyword string, stored_at timestamp_ntz, doc string",
    "article_records": f"record_id bigint, keyword string, stored_at timestamp_ntz, {RECORD_SCHEMA}",
    "author_entries": """
        entry_id bigint, paper_id bigint, extracted_at timestamp_ntz, journal_name string, publisher_name string,
        pub_year string, article_categories string, author string, affiliation string""",
    "author_points": "point_id bigint, pca_features array<double>",
    "arriving_points": "point_id bigint, arrived_at timestamp_ntz, pca_features array<double>",
    "token_vectors": "field_name string, token string, embedding array<float>",
    "saved_axes": "axis_id bigint, loadings array<double>",
    "saved_centres": "centre_id bigint, centre array<double>",
}
# Model artifact tables, in the order a training run writes them.
MODEL_TABLES = ("token_vectors", "saved_axes", "saved_centres")

# Provenance columns that identify the source page of a harvested row.
RECORD_ORIGIN_SCHEMA = "search_id bigint, page int, record_pos int"
SCATTER_SCHEMA = "kind string, x double, y double, centre_id bigint"
AUTHOR_ROW_SCHEMA = """
    author_pos int NOT NULL, journal_name string NOT NULL, publisher_name string NOT NULL, pub_year string NOT NULL,
    article_categories string NOT NULL, author string NOT NULL, affiliation string"""
ARTICLE_ROW_SCHEMA = """
    journal_name string, publisher_name string, pub_year string, article_categories string NOT NULL,
    article_title string NOT NULL, abstract string NOT NULL, authors array<string> NOT NULL"""
NORMALISED_ARTICLE_SCHEMA = f"""
    article_id string, journal_name string, publisher_name string, pub_year string, article_categories string,
    titles {TAGGED_TEXTS_TYPE} NOT NULL, abstracts {TAGGED_TEXTS_TYPE} NOT NULL, authors array<string> NOT NULL"""

QUARANTINED_PAGE_SCHEMA = (
    "response_id bigint, search_id bigint, page int, body string, reason string"
)
QUARANTINED_DOCUMENT_SCHEMA = f"{INPUT_SCHEMAS['article_documents']}, reason string"
QUARANTINED_RECORD_SCHEMA = f"{INPUT_SCHEMAS['article_records']}, reason string"
