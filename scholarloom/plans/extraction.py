"""Extract flat author and article tables from the document store, the typed store or raw API responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    try_multiply,
    when,
    xxhash64,
)

from scholarloom.functions.articles import original_text
from scholarloom.functions.authors import extract_affiliation, extract_author_name
from scholarloom.functions.columns import all_of, any_of
from scholarloom.functions.text import or_empty, is_null_or_empty
from scholarloom.operators import harvest
from scholarloom.operators.editions import LatestRecordMerge
from scholarloom.operators.extraction import (
    ORIGINAL_LANGUAGE_FIELDS,
    article_rows,
    author_rows,
    flatten_documents,
    flatten_records,
    is_quarantined,
    with_record_fields,
    quarantine_rows,
    with_original_language_fields,
)
from scholarloom.operators.partitioning import (
    prepare_join_side,
    repartition_if_needed,
    with_group_aggregates,
)
from scholarloom.sources.inputs import read_table
from scholarloom.sources.schemas import (
    ARTICLE_FIELDS,
    ARTICLE_ROW_SCHEMA,
    AUTHOR_ROW_SCHEMA,
    INPUT_SCHEMAS,
    PERSON_FIELDS,
    QUARANTINED_DOCUMENT_SCHEMA,
    QUARANTINED_PAGE_SCHEMA,
    QUARANTINED_RECORD_SCHEMA,
    RECORD_ORIGIN_SCHEMA,
    TEXT_FIELDS,
)
from scholarloom.sources.tables import Output, Table

_DATED_AUTHOR_ROW_SCHEMA = f"doc_id bigint NOT NULL, stored_at timestamp_ntz, article_id string, {AUTHOR_ROW_SCHEMA}"
_CURRENT_AUTHORS_SCHEMA = """
    article_id string NOT NULL, stored_at timestamp_ntz, record_id bigint,
    persons array<struct<author_pos: int, author: string, affiliation: string>>"""
_ENTRIES_PER_DOCUMENT = 2**16


def get_author_table(output: Output, name: str = "author_rows") -> Table:
    """Return the table of author rows extracted from documents. Its quarantine stores whole documents."""
    return output.table(
        name,
        f"doc_id bigint NOT NULL, {AUTHOR_ROW_SCHEMA}",
        QUARANTINED_DOCUMENT_SCHEMA,
    )


def _entry_id() -> Column:
    """Pack ``doc_id`` and ``author_pos`` into a surrogate key, falling back to a hash in the rare case of overflow."""
    base_id = try_multiply("doc_id", lit(_ENTRIES_PER_DOCUMENT))
    offset = when(col("author_pos") < _ENTRIES_PER_DOCUMENT, col("author_pos"))
    return coalesce(base_id + offset, xxhash64("doc_id", "author_pos"))


def _extract_into(
    table: Table, documents: DataFrame, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    observation = Observation()
    table.replace(
        extract(
            flatten_documents(
                repartition_if_needed(documents).observe(
                    observation, count("*").alias("documents_scanned")
                )
            )
        )
    )
    table.report({"documents_scanned": 0} | observation.get)
    return table.read()


def extract_author_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the document store into one row per author, with separate name and affiliation columns.

    Unparseable documents and those with an empty journal, publisher or year are quarantined.
    """
    documents = read_table(spark, source, "article_documents")
    return _extract_into(
        get_author_table(Output(spark, output)), documents, author_rows
    )


def extract_article_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten documents into one row per article, with original-language title and abstract and raw author strings."""
    table = Output(spark, output).table(
        "article_rows",
        f"doc_id bigint NOT NULL, {ARTICLE_ROW_SCHEMA}",
        QUARANTINED_DOCUMENT_SCHEMA,
    )
    return _extract_into(
        table, read_table(spark, source, "article_documents"), article_rows
    )


def build_author_entries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build ``author_entries``, the input table for reporting, training and scoring, from the document store.

    The store contains one copy of an article per search that returned it. To avoid double counting, duplicates share a
    ``paper_id``: the minimum ``doc_id`` among the copies with authors. A document without an article ID is treated as a
    separate paper. Each entry also gets an ID that is stable across rebuilds and its document's storage timestamp.
    """
    output_folder = Output(spark, output)
    documents = repartition_if_needed(read_table(spark, source, "article_documents"))
    staging_table = output_folder.table(
        "dated_author_rows", _DATED_AUTHOR_ROW_SCHEMA, QUARANTINED_DOCUMENT_SCHEMA
    )
    rows = staging_table.replace(author_rows(flatten_documents(documents))).read()
    article_id = col("article_id")
    paper_keys = {
        "article_id": article_id,
        "lone_doc_id": when(is_null_or_empty(article_id), col("doc_id")),
    }
    rows_with_paper_id = with_group_aggregates(
        rows.withColumns(paper_keys),
        list(paper_keys),
        salt_by=["doc_id"],
        paper_id=F.min("doc_id"),
    )
    entries = rows_with_paper_id.withColumn("entry_id", _entry_id()).withColumnRenamed(
        "stored_at", "extracted_at"
    )
    return (
        output_folder.table("author_entries", INPUT_SCHEMAS["author_entries"])
        .replace(entries)
        .read()
    )


def harvest_to_author_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract author rows with affiliation, journal and publication year directly from raw API responses.

    Unparseable pages and records with an empty journal, publisher or year are quarantined.
    """
    rejected_record_schema = ", ".join(
        ["record_pos int", *(f"{name} string" for name in ARTICLE_FIELDS)]
    )
    table = Output(spark, output).table(
        "harvested_author_rows",
        f"{RECORD_ORIGIN_SCHEMA}, {AUTHOR_ROW_SCHEMA}",
        f"{QUARANTINED_PAGE_SCHEMA}, {rejected_record_schema}, authors array<string>",
    )
    records = harvest.extract_accepted_author_fields(
        read_table(spark, source, "api_responses")
    )
    return table.replace(
        author_rows(flatten_records(records), affiliated_only=True)
    ).read()


def harvest_to_article_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract article rows with original-language titles and abstracts directly from raw API responses."""
    table = Output(spark, output).table(
        "harvested_article_rows",
        f"{RECORD_ORIGIN_SCHEMA}, {ARTICLE_ROW_SCHEMA}",
        QUARANTINED_PAGE_SCHEMA,
    )
    records = harvest.extract_accepted_article_fields(
        read_table(spark, source, "api_responses")
    )
    return table.replace(article_rows(flatten_records(records))).read()


def complete_author_rows(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the typed store into author rows for clustering, keeping only those with an affiliation."""
    articles = flatten_records(
        with_record_fields(read_table(spark, source, "article_records"))
    )
    rows = author_rows(articles, affiliated_only=True)
    return rows.filter(~is_quarantined()).select(
        "record_id", "author_pos", *TEXT_FIELDS
    )


def article_author_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return each author in the typed store with their article's original-language title and abstract."""
    articles = (
        with_original_language_fields(
            flatten_records(
                with_record_fields(read_table(spark, source, "article_records"))
            )
        )
        .dropna(subset=list(ORIGINAL_LANGUAGE_FIELDS))
        .withColumn("authors", transform("authors", or_empty))
    )
    rows = author_rows(articles).filter(~is_quarantined())
    return rows.select(
        "record_id",
        "author_pos",
        *ARTICLE_FIELDS,
        *ORIGINAL_LANGUAGE_FIELDS,
        *PERSON_FIELDS,
    )


def _with_author_validation(articles: DataFrame) -> DataFrame:
    """Add each article's ``author_rows`` and ``bad_rows`` counts, and list its missing fields in ``bad_fields``."""

    def flag_missing_fields(entry: Column) -> Column:
        return struct(
            is_null_or_empty(extract_author_name(entry)).alias("author"),
            is_null_or_empty(extract_affiliation(entry)).alias("affiliation"),
        )

    is_missing = {name: is_null_or_empty(col(name)) for name in ARTICLE_FIELDS}
    is_invalid_article = any_of(is_missing.values())
    is_missing |= {
        name: array_contains(f"flaws.{name}", True) for name in PERSON_FIELDS
    }
    return articles.withColumn(
        "flaws", transform("authors", flag_missing_fields)
    ).withColumns(
        {
            "author_rows": size("authors"),
            "bad_rows": size(
                F.filter(
                    "flaws",
                    lambda flags: flags["author"]
                    | flags["affiliation"]
                    | is_invalid_article,
                )
            ),
            "bad_fields": array_compact(
                array(
                    *(when(condition, name) for name, condition in is_missing.items())
                )
            ),
        }
    )


def strict_author_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate that none of an article's author rows has a null or empty field.

    The author rows of valid articles are written; invalid articles are quarantined as whole records.
    """
    articles = with_record_fields(read_table(spark, source, "article_records")).filter(
        size("authors") > 0
    )
    validated = _with_author_validation(articles).withColumn(
        "passed", col("bad_rows") == 0
    )
    table = Output(spark, output).table(
        "strict_author_rows",
        f"record_id bigint, {AUTHOR_ROW_SCHEMA}",
        QUARANTINED_RECORD_SCHEMA,
    )
    table.replace(
        author_rows(quarantine_rows(validated, unfilled_field=~col("passed")))
    )
    return validated.select(
        "record_id", "author_rows", "bad_rows", "bad_fields", "passed"
    )


def strict_article_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the articles in the typed store that have no null or empty fields and at least one author."""
    original_language_cols = [
        original_text(col(source_col)).alias(name)
        for name, source_col in ORIGINAL_LANGUAGE_FIELDS.items()
    ]
    authors = F.filter("authors", lambda entry: entry != "")
    return (
        with_record_fields(read_table(spark, source, "article_records"))
        .select(
            "record_id",
            *ARTICLE_FIELDS,
            *original_language_cols,
            authors.alias("authors"),
        )
        .filter(
            all_of(
                col(name) != "" for name in (*ARTICLE_FIELDS, *ORIGINAL_LANGUAGE_FIELDS)
            )
            & (size("authors") > 0)
        )
    )


def refresh_author_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: str = "2024-05-01",
) -> DataFrame:
    """Incrementally upsert the latest version of each article into the author table.

    New versions are detected by record ID rather than timestamp, so late-arriving records are included. The initial run
    loads the records stored before ``since`` and merges the rest. An article's authors are stored as a single array, so
    a newer version inserts, updates and deletes its author rows in one step, even if it has no authors.
    """

    def parse_author(entry: Column, position: Column) -> Column:
        name = extract_author_name(entry)
        affiliation = extract_affiliation(entry)
        return struct(
            position.alias("author_pos"),
            name.alias("author"),
            affiliation.alias("affiliation"),
        )

    affiliated_authors = F.filter(
        transform("authors", parse_author),
        lambda author: author["affiliation"].isNotNull(),
    )
    versions = (
        with_record_fields(read_table(spark, source, "article_records"))
        .filter(col("article_id") != "")
        .select(
            "article_id", "stored_at", "record_id", affiliated_authors.alias("persons")
        )
    )
    keep_latest = LatestRecordMerge(["article_id"], ["stored_at", "record_id"])
    table = Output(spark, output).table(
        "current_authors", _CURRENT_AUTHORS_SCHEMA, merge=keep_latest
    )
    if not table.exists():
        table.replace(
            keep_latest(
                versions.filter(col("stored_at") < lit(since).cast("timestamp_ntz"))
            )
        )
    latest_ids = keep_latest(versions.drop("persons")).select("record_id")
    missing_ids = prepare_join_side(
        latest_ids.join(table.unmerged().select("record_id"), "record_id", "left_anti")
    )
    table.append(versions.join(missing_ids, "record_id", "left_semi"))
    return (
        table.read()
        .select("*", inline("persons"))
        .select("article_id", "author_pos", "record_id", *PERSON_FIELDS)
    )
