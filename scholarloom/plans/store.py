"""Ingestion and maintenance jobs for the article stores: the schemaless JSON document store and the typed store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from scholarloom.functions.columns import first_matching_label
from scholarloom.functions.text import or_empty, null_if_empty, is_null_or_empty
from scholarloom.operators import harvest
from scholarloom.operators.crawl import PAGE_KEYS, get_accepted_pages
from scholarloom.operators.editions import LatestRecordMerge
from scholarloom.operators.extraction import (
    flatten_documents,
    with_record_fields,
    quarantine_rows,
    uniform_documents,
    normalise_records,
)
from scholarloom.operators.partitioning import (
    count_input_splits,
    repartition_if_needed,
    with_surrogate_ids,
)
from scholarloom.sources.inputs import (
    fingerprint,
    read_exported_documents,
    read_table,
    withdrawn_documents,
    exclude_tombstoned,
)
from scholarloom.sources.schemas import (
    INPUT_SCHEMAS,
    QUARANTINED_DOCUMENT_SCHEMA,
    QUARANTINED_PAGE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_ORIGIN_SCHEMA,
    NORMALISED_ARTICLE_SCHEMA,
)
from scholarloom.sources.tables import Output, Table
from scholarloom.sources.xml_pages import read_page_files

_ARTICLES_SCHEMA = f"""
    article_id string NOT NULL, updated_at timestamp_ntz, harvested boolean, source_id bigint, record_pos int,
    was_stored boolean, keyword string, journal_name string, citation_count string, {RECORD_SCHEMA}"""
_LATEST_VERSION_MERGE = LatestRecordMerge(
    ["article_id"],
    ["updated_at", "harvested", "source_id", "record_pos"],
    {"was_stored": F.max},
)


def _get_max_id(store: Table, id_column: str) -> int:
    return (store.read().agg(F.max(id_column)).first()[0] or 0) if store.exists() else 0


def _append_new_pages(
    store: Table,
    id_column: str,
    responses: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    label: str = "",
) -> Table:
    """Append the records of all accepted responses not yet ingested, in a single commit."""
    pages = get_accepted_pages(responses)
    max_id = _get_max_id(store, id_column)
    if store.exists():
        pages = harvest.find_pending_pages(pages, store.read(), store.quarantined())
    records = parse(harvest.get_accepted_responses(responses, pages)).withColumnRenamed(
        "fetched_at", "stored_at"
    )
    return store.append(
        with_surrogate_ids(
            records, id_column, above=max_id, splits=count_input_splits(responses)
        ),
        label,
    )


def _get_document_store(output: Output) -> Table:
    schema = f"{INPUT_SCHEMAS['article_documents']}, article_id string, response_id bigint, {RECORD_ORIGIN_SCHEMA}"
    return output.table("article_documents", schema, QUARANTINED_PAGE_SCHEMA)


def _with_null_origin(rows: DataFrame) -> DataFrame:
    """Add null lineage columns to rows that did not come from an API page."""
    return rows.withColumns(
        dict.fromkeys(["response_id", *PAGE_KEYS, "record_pos"], lit(None))
    )


def store_documents(responses: DataFrame, output: Output, label: str = "") -> DataFrame:
    """Sync the document store with the responses, unless a commit with this label already exists.

    Returns the active (non-tombstoned) documents.
    """
    store = _get_document_store(output)
    if not store.has(label):
        if store.exists():
            withdrawn_documents(output.spark, output.folder).replace(
                harvest.find_stale_records(store.read(), responses)
            )
        _append_new_pages(store, "doc_id", responses, harvest.documents, label)
    return exclude_tombstoned(store.read(), output.folder)


def harvest_to_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append every record of the accepted pages to the document store as a complete JSON document.

    An article returned by two searches is stored twice, but reruns never ingest the same response again. If a page
    is refetched, with any outcome, the documents it supersedes are tombstoned, so a rerun gives the same result as a
    fresh run. The output folder can be used as the source for jobs that read ``article_documents``.
    """
    documents = store_documents(
        read_table(spark, source, "api_responses"), Output(spark, output)
    )
    return documents.select(
        "search_id", "page", "record_pos", "keyword", "article_id", "doc"
    )


def import_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append a folder of JSON Lines files, such as a document database export, to the document store.

    Lines are stored unchanged, including malformed ones, which the extraction jobs quarantine later. The import is
    idempotent as long as none of the folder's files change. Returns the documents imported from this folder, though
    this only holds until the store is compacted.
    """
    store = _get_document_store(Output(spark, output))
    label = f"import_{fingerprint(spark, source)}"
    if not store.has(label):
        lines = read_exported_documents(spark, source)
        max_id = _get_max_id(store, "doc_id")
        documents = _with_null_origin(
            flatten_documents(lines).drop("reason")
        ).withColumn("keyword", lit(None))
        store.append(
            with_surrogate_ids(
                documents, "doc_id", above=max_id, splits=count_input_splits(lines)
            ),
            label,
        )
    return store.read(label).select("doc_id", "stored_at", "article_id", "doc")


def append_harvest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append a harvest to a copy of the typed store without merging, and report the growth per keyword.

    The store is append-only, so a page that is refetched after a run adds duplicate records.
    """
    schema = f"{INPUT_SCHEMAS['article_records']}, response_id bigint, {RECORD_ORIGIN_SCHEMA}"
    store = Output(spark, output).table(
        "article_records", schema, QUARANTINED_PAGE_SCHEMA
    )
    if not store.exists():
        store.replace(_with_null_origin(read_table(spark, source, "article_records")))
    _append_new_pages(
        store,
        "record_id",
        read_table(spark, source, "api_responses"),
        harvest.typed_records,
    )
    return (
        store.read()
        .groupBy(or_empty(col("keyword")).alias("keyword"))
        .agg(
            count_if(col("search_id").isNull()).alias("rows_before"),
            count("search_id").alias("rows_added"),
            count("*").alias("rows_after"),
            count_distinct(null_if_empty(col("article_info.article_id"))).alias(
                "articles_after"
            ),
        )
    )


def _select_latest_versions(records: DataFrame, *, harvested: bool) -> DataFrame:
    """Return the latest record for each article, plus all records without an article id, marked for quarantine."""
    versions = with_record_fields(records).withColumns(
        {"harvested": lit(harvested), "was_stored": lit(not harvested)}
    )
    validated = quarantine_rows(
        versions, no_article_id=is_null_or_empty(col("article_id"))
    )
    return _LATEST_VERSION_MERGE.except_set_aside(
        validated, ["source_id", "record_pos"]
    )


def upsert_articles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a harvest into a table that holds the latest version of each article.

    The table is initialised from the typed store. Timestamp ties prefer the harvest, then the higher record or response
    id, then the later position on the page. ``action`` reports whether each article was inserted, updated or kept.
    """
    quarantine_schema = (
        f"{QUARANTINED_PAGE_SCHEMA}, source_id bigint, record_pos int, {RECORD_SCHEMA}"
    )
    table = Output(spark, output).table(
        "articles", _ARTICLES_SCHEMA, quarantine_schema, _LATEST_VERSION_MERGE
    )
    responses = read_table(spark, source, "api_responses")
    pages = get_accepted_pages(responses)
    if table.exists():
        # Responses with quarantined rows were already fully merged. Merging them again would duplicate those rows.
        pages = pages.join(
            table.quarantined().select("response_id").distinct(),
            "response_id",
            "left_anti",
        )
    else:
        existing = read_table(spark, source, "article_records").withColumn(
            "record_pos", lit(0)
        )
        existing = existing.withColumnsRenamed(
            {"stored_at": "updated_at", "record_id": "source_id"}
        )
        table.replace(_select_latest_versions(existing, harvested=False))

    incoming = harvest.typed_records(harvest.get_accepted_responses(responses, pages))
    incoming = incoming.withColumns(
        {"updated_at": col("fetched_at"), "source_id": col("response_id")}
    )
    table.append(
        _select_latest_versions(incoming, harvested=True),
        label=fingerprint(spark, source, "api_responses"),
    )

    action = first_matching_label(
        inserted=~col("was_stored"), updated=col("harvested"), otherwise="kept"
    )
    return table.read().select(
        "article_id",
        action.alias("action"),
        "updated_at",
        "journal_name",
        "citation_count",
    )


def normalise_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Migrate the document store to a single typed schema in which every repeatable field is an array."""
    table = Output(spark, output).table(
        "typed_articles",
        f"doc_id bigint, {NORMALISED_ARTICLE_SCHEMA}",
        QUARANTINED_DOCUMENT_SCHEMA,
    )
    return table.replace(
        uniform_documents(
            repartition_if_needed(read_table(spark, source, "article_documents"))
        )
    ).read()


def load_xml_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a folder of ``<response_id>.xml`` files as typed articles, quarantining unreadable files."""
    table = Output(spark, output).table(
        "landed_articles",
        f"response_id bigint, {NORMALISED_ARTICLE_SCHEMA}",
        "response_id bigint, file string, reason string",
    )
    return table.replace(
        normalise_records(harvest.typed_records(read_page_files(spark, source)))
    ).read()
