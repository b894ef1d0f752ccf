"""Flatten nested articles into author rows and article rows.

JSON documents and typed records are first normalised to a common flat schema, so each extraction rule is defined once:

* the four article fields, ``''`` where the element is absent and null where it is empty;
* ``titles`` and ``abstracts`` as arrays of language and text;
* ``authors`` as an array of unparsed entries, null where an entry should be skipped;
* ``reason``, which is set on quarantined rows. These rows pass through extraction without being exploded.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    posexplode_outer,
    struct,
    transform,
    when,
)

from scholarloom.functions.articles import (
    normalise_stored_value,
    original_text_or_empty,
)
from scholarloom.functions.authors import (
    extract_affiliation,
    extract_author_name,
    has_affiliation,
)
from scholarloom.functions.columns import all_of, first_matching_label
from scholarloom.functions.text import or_empty
from scholarloom.sources import json_documents
from scholarloom.sources.json_documents import (
    ARTICLE_ID_PATH,
    AUTHOR_GROUP_PATH,
    FIELD_PATHS,
)
from scholarloom.sources.schemas import ARTICLE_FIELDS, JOURNAL_FIELDS

# Maps each flat column to its nested path in a typed record.
RECORD_FIELDS = {
    "article_id": "article_info.article_id",
    "journal_name": "journal_info.journal_name",
    "publisher_name": "journal_info.publisher_name",
    "pub_year": "journal_info.pub_year",
    "article_categories": "article_info.article_categories",
    "citation_count": "article_info.citation_count",
    "titles": "article_info.title_group.article_title",
    "abstracts": "article_info.abstract_group.abstract",
    "authors": "article_info.author_group.author.text",
}
# Maps each original-language column to the array column it is extracted from.
ORIGINAL_LANGUAGE_FIELDS = {"article_title": "titles", "abstract": "abstracts"}


def quarantine_rows(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching condition, preserving any existing reason."""
    reason = first_matching_label(**conditions)
    return rows.withColumn(
        "reason", coalesce("reason", reason) if "reason" in rows.columns else reason
    )


def is_quarantined() -> Column:
    return col("reason").isNotNull()


def null_field_conditions(columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``null_<name>`` condition per column for :func:`quarantine_rows`."""
    return {f"null_{name}": col(name).isNull() for name in columns}


def with_record_fields(records: DataFrame) -> DataFrame:
    """Add the fields of typed records as flat columns, exactly as they are stored."""
    return records.withColumns(
        {name: col(path) for name, path in RECORD_FIELDS.items()}
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Convert the output of :func:`with_record_fields` to the flat schema."""
    return records.withColumns(
        {name: normalise_stored_value(col(name)) for name in ARTICLE_FIELDS}
    )


@cache
def _document_columns(missing: str | None, empty: str | None) -> dict[str, Column]:
    """Build the field expressions for a parsed document. Cached because they are large and used in every micro-batch."""
    return {
        **{
            name: json_documents.scalar_text(
                FIELD_PATHS[name], missing=missing, empty=empty
            )
            for name in ARTICLE_FIELDS
        },
        "article_id": json_documents.value_at(ARTICLE_ID_PATH, "string"),
        "titles": json_documents.tagged_entries(FIELD_PATHS["titles"]),
        "abstracts": json_documents.tagged_entries(FIELD_PATHS["abstracts"]),
        "authors": json_documents.entry_texts(FIELD_PATHS["authors"]),
        "has_author_group": json_documents.has_keys(AUTHOR_GROUP_PATH),
    }


def _extract_document_fields(
    documents: DataFrame, *, missing: str | None, empty: str | None
) -> DataFrame:
    parsed = json_documents.parse_documents(documents).withColumns(
        _document_columns(missing, empty)
    )
    return quarantine_rows(parsed, unreadable=~col("readable")).drop("json", "readable")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Convert JSON documents to the flat schema and flag those with a non-empty author group."""
    return _extract_document_fields(documents, missing="", empty=None)


def uniform_documents(documents: DataFrame) -> DataFrame:
    """Flatten JSON documents using the typed store's null semantics. Arrays are never null and contain no nulls."""
    return _extract_document_fields(documents, missing=None, empty="").withColumn(
        "authors", array_compact("authors")
    )


def normalise_records(records: DataFrame) -> DataFrame:
    """Normalise typed records to match the output of :func:`uniform_documents`."""

    def normalise_entry(entry: Column) -> Column:
        return struct(
            entry["lang"].alias("lang"), or_empty(entry["text"]).alias("text")
        )

    normalisers = {
        "titles": normalise_entry,
        "abstracts": normalise_entry,
        "authors": or_empty,
    }
    array_cols = {
        name: coalesce(transform(name, func), array())
        for name, func in normalisers.items()
    }
    return with_record_fields(records).withColumns(array_cols)


def with_original_language_fields(articles: DataFrame) -> DataFrame:
    """Add the original-language ``article_title`` and ``abstract``, null where an article has none."""
    return articles.withColumns(
        {
            name: original_text_or_empty(col(source_col))
            for name, source_col in ORIGINAL_LANGUAGE_FIELDS.items()
        }
    )


def author_rows(articles: DataFrame, *, affiliated_only: bool = False) -> DataFrame:
    """Explode flattened articles into one row per author entry, with ``author_pos``, ``author`` and ``affiliation``.

    Articles with an empty category are skipped. Those with an empty journal, publisher or year would violate the
    author schema and are quarantined.
    """
    entries = when(
        ~is_quarantined() & col("article_categories").isNotNull(), col("authors")
    )
    entry = col("entry")
    entry_filter = has_affiliation(entry) if affiliated_only else entry.isNotNull()
    return (
        quarantine_rows(articles, **null_field_conditions(JOURNAL_FIELDS))
        .select("*", posexplode_outer(entries).alias("author_pos", "entry"))
        .filter(entry_filter | is_quarantined())
        .withColumns(
            {
                "author": extract_author_name(entry),
                "affiliation": extract_affiliation(entry),
            }
        )
    )


def article_rows(documents: DataFrame) -> DataFrame:
    """Return flattened documents that have a category, an author group, and an original-language title and abstract."""
    is_complete = col("has_author_group") & all_of(
        col(name).isNotNull()
        for name in ("article_categories", *ORIGINAL_LANGUAGE_FIELDS)
    )
    return (
        with_original_language_fields(documents)
        .filter(is_complete | is_quarantined())
        .withColumn("authors", array_compact("authors"))
    )
