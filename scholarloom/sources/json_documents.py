"""Extract fields from schemaless JSON documents using Spark's VARIANT type.

Unlike a fixed schema, VARIANT distinguishes a missing key from JSON null and a string from a list. Functions that
take a path return a column expression over the output of :func:`parse_documents`. They request typed values wherever
possible, because extracting a nested VARIANT re-encodes it each time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    is_variant_null,
    lit,
    regexp_replace,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from scholarloom.functions.columns import first_matching_label
from scholarloom.functions.text import or_empty

# Document path of each field used by the extraction jobs.
FIELD_PATHS = {
    "journal_name": "journalInfo/journal-name",
    "publisher_name": "journalInfo/publisher-name",
    "pub_year": "journalInfo/pub-year",
    "article_categories": "articleInfo/article-categories",
    "authors": "articleInfo/author-group/author",
    "titles": "articleInfo/title-group/article-title",
    "abstracts": "articleInfo/abstract-group/abstract",
}
ARTICLE_ID_PATH = "articleInfo/@article-id"
AUTHOR_GROUP_PATH = "articleInfo/author-group"

# Casts double as type checks: a value casts to a struct iff it is an object, and to binary iff it is a string.
_ANY_OBJECT_TYPE = "struct<_unread: boolean>"
_ANY_STRING_TYPE = "binary"
_TEXT_OBJECT_TYPE = "struct<`#text`: string>"
_TAGGED_OBJECT_TYPE = "struct<`@lang`: string, `#text`: string>"

# Matches an unquoted number in a text field. VARIANT would lose its formatting, turning 2019.10 into 2019.1.
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?:journal-name|publisher-name|pub-year|article-categories|@article-id|@lang|#text)"\s*:\s*)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)
_NUMERIC_VALUE_PATTERN = r":\s*+[-0-9]"
# The parser stops after the first value. It reaches this sentinel only if the document has no trailing content.
_END_SENTINEL = "end of stored document"


def parse_documents(documents: DataFrame, *, numbers_as_text: bool = True) -> DataFrame:
    """Parse ``doc`` into a ``json`` column and add a ``readable`` flag, true for exactly one valid JSON object.

    JSON allows duplicate keys, and the last value takes precedence. Spark controls this through a session config
    rather than a parser option, so this function enables that config as a side effect.
    """
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col("doc")
    if numbers_as_text:
        text = when(
            text.rlike(_NUMERIC_VALUE_PATTERN),
            regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
        ).otherwise(text)
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    ends_at_sentinel = try_variant_get("json", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    # explode blocks predicate pushdown. With a plain projection, each pushed-down filter would repeat the parse.
    parsed_df = documents.withColumn("json", explode(array(parsed)))
    return parsed_df.withColumn(
        "readable", ends_at_sentinel & _has_type(_ANY_OBJECT_TYPE, "")
    )


def value_at(path: str, data_type: str = "variant") -> Column:
    """Return the value at ``path`` cast to ``data_type``, or null if the path is missing or the cast fails."""
    json_path = "".join(f'["{key}"]' for key in path.split("/") if key)
    return try_variant_get("json", f"$[0]{json_path}", data_type)


def _has_type(data_type: str, path: str) -> Column:
    return value_at(path, data_type).isNotNull()


def has_keys(path: str) -> Column:
    """Return whether the value is an object with at least one key."""
    return coalesce(size(value_at(path, "map<string, boolean>")) > 0, lit(False))


def shape(path: str) -> Column:
    """Return the name of the value's JSON type, or ``missing`` if the path does not exist."""
    value = value_at(path)
    return first_matching_label(
        object=_has_type(_ANY_OBJECT_TYPE, path),
        list=_has_type(f"array<{_ANY_OBJECT_TYPE}>", path),
        string=_has_type(_ANY_STRING_TYPE, path),
        missing=value.isNull(),
        null=is_variant_null(value),
        boolean=value_at(path, "string").isin("true", "false"),
        otherwise="number",
    )


def scalar_text(path: str, *, missing: str | None, empty: str | None) -> Column:
    """Return the text of a non-repeating element, with separate defaults for missing and empty elements."""
    text = when(
        _has_type(_ANY_OBJECT_TYPE, path), value_at(f"{path}/#text", "string")
    ).otherwise(value_at(path, "string"))
    return coalesce(text, when(value_at(path).isNull(), missing).otherwise(empty))


def _transform_entries(
    path: str, object_type: str, transform: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``transform`` to each entry of a repeatable element, which is stored as a list only when it repeats.

    ``transform`` receives the entry as both a string and an object. An argument is null if the entry is not that type.
    """
    strings, objects = (
        coalesce(
            value_at(path, f"array<{data_type}>"), array(value_at(path, data_type))
        )
        for data_type in (_ANY_STRING_TYPE, object_type)
    )
    return zip_with(strings, objects, transform)


def _entry_text(as_string: Column, as_object: Column) -> Column:
    return when(as_object.isNull(), as_string.cast("string")).otherwise(
        or_empty(as_object["#text"])
    )


def _tagged_entry(as_string: Column, as_object: Column) -> Column:
    return struct(
        as_object["@lang"].alias("lang"),
        _entry_text(as_string, as_object).alias("text"),
    )


def entry_texts(path: str) -> Column:
    """Return the texts of a repeatable element as an array. Entries that are not strings or objects become null."""
    return _transform_entries(path, _TEXT_OBJECT_TYPE, _entry_text)


def tagged_entries(path: str) -> Column:
    """Return the string and object entries of a repeatable element as ``(lang, text)`` structs."""
    return F.filter(
        _transform_entries(path, _TAGGED_OBJECT_TYPE, _tagged_entry),
        lambda entry: entry["text"].isNotNull(),
    )
