"""Parse XML pages from the search service into typed records in the JVM using ``from_xml``.

The parser skips fields outside its schema several times faster than it parses them, so each job requests only the
fields it needs.
"""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    from_xml,
    get,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from scholarloom.functions.columns import alias_columns, first_matching_label
from scholarloom.functions.text import null_if_empty, strip_whitespace, is_null_or_empty
from scholarloom.sources.files import count_listed_files, get_listed_paths

# Read schemas for a record. Entry text is an array because XML comments split it into multiple text nodes.
_JOURNAL_SCHEMA = "journalInfo: struct<`journal-name`: string, `publisher-name`: string, `pub-year`: string, volume: string>"
_TAGGED_ENTRIES_TYPE = "array<struct<`@lang`: string, `#text`: array<string>>>"
_TEXT_GROUPS_SCHEMA = f"`title-group`: struct<`article-title`: {_TAGGED_ENTRIES_TYPE}>, `abstract-group`: struct<abstract: {_TAGGED_ENTRIES_TYPE}>"
# ``from_xml`` only exposes attributes declared in its schema, so this marker attribute is injected into every author
# and author-group element that has any attribute.
_HAS_ATTRIBUTES_MARKER = "has-attributes"
RECORD_COUNT_ONLY_SCHEMA = "struct<_unread: string>"
RECORD_AUTHORS_SCHEMA = f"""struct<
    {_JOURNAL_SCHEMA},
    articleInfo: struct<
        `article-categories`: string,
        `author-group`: struct<author: array<struct<`#text`: array<string>>>>>>"""
RECORD_ARTICLES_SCHEMA = f"""struct<
    {_JOURNAL_SCHEMA},
    articleInfo: struct<
        `article-categories`: string,
        {_TEXT_GROUPS_SCHEMA},
        `author-group`: struct<
            `@{_HAS_ATTRIBUTES_MARKER}`: string,
            author: array<struct<`@{_HAS_ATTRIBUTES_MARKER}`: string, `#text`: array<string>>>,
            xs_any: array<string>>>>"""
FULL_RECORD_SCHEMA = f"""struct<
    {_JOURNAL_SCHEMA},
    articleInfo: struct<
        `@article-id`: string,
        `article-categories`: string,
        {_TEXT_GROUPS_SCHEMA},
        `author-group`: struct<author: array<struct<`@english`: string, `#text`: array<string>>>>,
        `citation-count`: string>>"""

_PARSER_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
# Matches the prolog before the root element: byte order mark, XML declaration, comments and DOCTYPE.
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)*+"
)
_NON_MARKUP_PATTERN = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
_ATTRIBUTE_PATTERN = r"""[^\s=<>/]++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
_SCHEMA_FIELD_PATTERN = re.compile(r"(?<![\w#-])(@?)([A-Za-z][A-Za-z-]*)`?:")
_FILES_PER_TASK = 256


def _insert_into_tags(body: Column, tag_pattern: str, text: str) -> Column:
    """Insert ``text`` after ``tag_pattern`` in every tag where the pattern matches directly after the ``<``."""
    return regexp_replace(
        body,
        rf"(?s)\G(?:[^<]++|<(?![!?]|{tag_pattern})|{_NON_MARKUP_PATTERN}|<!)*+<(?:{tag_pattern})",
        f"$0{text}",
    )


def _build_case_mismatch_pattern(schema: str) -> str:
    """Build a regex matching a start tag from after ``<`` up to a name that differs from the schema only in case."""

    def build_lookahead(prefix: str, delimiter: str) -> str:
        names = "|".join(
            sorted(
                {
                    name
                    for field_prefix, name in _SCHEMA_FIELD_PATTERN.findall(schema)
                    if field_prefix == prefix
                }
            )
        )
        return f"(?!(?:{names}){delimiter})(?=(?i:{names}){delimiter})"

    element_mismatch = build_lookahead("", r"[\s/>]")
    attribute_mismatch = build_lookahead("@", r"[\s=]")
    attribute_branch = (
        rf"|[^\s<>/]++(?:\s++{_ATTRIBUTE_PATTERN})*?\s++{attribute_mismatch}"
        if "@" in schema
        else ""
    )
    return element_mismatch + attribute_branch


def _from_xml(body: Column, record: str) -> Column:
    """Parse an XML body after enclosing its root in a wrapper element.

    ``from_xml`` ignores the root's name and anything after its closing tag. The wrapper exposes both: unexpected roots
    go to the wildcard column ``xs_any`` and text outside the root to ``#text``. ``from_xml`` is also case-insensitive,
    unlike XML, so names with mismatched case are renamed, but only in the few bodies flagged by a cheap pre-check.
    """
    schema = f"""struct<
        MetaData: array<struct<outputData: struct<result: struct<total: string>, record: array<{record}>>>>,
        xs_any: array<string>, `#text`: string, _corrupt_record: string>"""
    prolog = regexp_extract(substring_index(body, "<MetaData", 1), _PROLOG_PATTERN, 0)
    with_start_tag = overlay(
        body.cast("binary"), lit(b"<landed-page>"), octet_length(prolog) + 1, 0
    )
    page = concat(with_start_tag.cast("string"), lit("</landed-page>"))
    mismatch_pattern = _build_case_mismatch_pattern(schema)
    page = when(
        body.rlike(f"<(?!/)(?:{mismatch_pattern})"),
        _insert_into_tags(page, f"/?+{mismatch_pattern}", "_"),
    ).otherwise(page)
    if _HAS_ATTRIBUTES_MARKER in record:
        page = _insert_into_tags(
            page, r"author(?:-group)?(?=\s++[^/>])", f' {_HAS_ATTRIBUTES_MARKER}=""'
        )
    return from_xml(page, schema, _PARSER_OPTIONS)


def _array_size_or_zero(elements: Column) -> Column:
    return coalesce(array_size(elements), lit(0))


def parse_pages(pages: DataFrame, record: str = FULL_RECORD_SCHEMA) -> DataFrame:
    """Parse each row's ``body`` and add the following columns.

    * ``reason``: why the page is unreadable (``empty_body``, ``malformed`` or ``no_output``), otherwise null.
    * ``total``: the reported number of hits, if it is one to nine digits.
    * ``record_count`` and ``records``, using the ``record`` schema. Malformed pages yield no partial results.
    """
    body, xml = col("body"), col("xml")
    root_count = _array_size_or_zero(xml["MetaData"]) + _array_size_or_zero(
        xml["xs_any"]
    )
    output = get(xml["MetaData"], 0)["outputData"]
    reason = first_matching_label(
        empty_body=is_null_or_empty(body),
        malformed=xml["_corrupt_record"].isNotNull()
        | xml["#text"].isNotNull()
        | (root_count != 1),
        no_output=output.isNull(),
    )
    is_readable = col("reason").isNull()
    total = strip_whitespace(output["result"]["total"])
    return (
        pages.withColumn("xml", _from_xml(body, record))
        .withColumn("reason", reason)
        .select(
            *pages.columns,
            "reason",
            when(
                is_readable & total.rlike(r"\A[0-9]{1,9}\z"), total.try_cast("int")
            ).alias("total"),
            when(is_readable, _array_size_or_zero(output["record"])).alias(
                "record_count"
            ),
            when(is_readable, output["record"]).alias("records"),
        )
    )


def _struct_if_present(element: Column, fields: dict[str, Column]) -> Column:
    return when(element.isNotNull(), struct(alias_columns(fields)))


def _journal_fields(journal: Column) -> dict[str, Column]:
    return {
        "journal_name": strip_whitespace(journal["journal-name"]),
        "publisher_name": strip_whitespace(journal["publisher-name"]),
        "pub_year": strip_whitespace(journal["pub-year"]),
    }


def _entry_text(entry: Column) -> Column:
    return array_join(entry["#text"], "")


def _typed_group(group: Column, element: str, attribute: str) -> Column:
    def to_typed_entry(entry: Column) -> Column:
        return struct(
            entry[f"@{attribute}"].alias(attribute),
            null_if_empty(strip_whitespace(_entry_text(entry))).alias("text"),
        )

    return _struct_if_present(
        group, {element.replace("-", "_"): transform(group[element], to_typed_entry)}
    )


def to_typed_records(df: DataFrame) -> DataFrame:
    """Convert a :data:`FULL_RECORD_SCHEMA` ``record`` to the typed store's ``journal_info`` and ``article_info``.

    In the typed store, missing elements are null, empty elements are ``''`` and text is trimmed.
    """
    journal = col("record.journalInfo")
    article = col("record.articleInfo")
    journal_fields = _journal_fields(journal) | {
        "volume": strip_whitespace(journal["volume"])
    }
    article_fields = {
        "article_id": article["@article-id"],
        "article_categories": strip_whitespace(article["article-categories"]),
        "title_group": _typed_group(article["title-group"], "article-title", "lang"),
        "author_group": _typed_group(article["author-group"], "author", "english"),
        "abstract_group": _typed_group(article["abstract-group"], "abstract", "lang"),
        "citation_count": strip_whitespace(article["citation-count"]),
    }
    typed_columns = {
        "journal_info": _struct_if_present(journal, journal_fields),
        "article_info": _struct_if_present(article, article_fields),
    }
    return df.withColumns(typed_columns).drop("record")


def extract_author_fields(df: DataFrame) -> DataFrame:
    """Flatten a :data:`RECORD_AUTHORS_SCHEMA` ``record`` into the four article fields, as stored, and ``authors``."""
    article = col("record.articleInfo")
    fields = _journal_fields(col("record.journalInfo")) | {
        "article_categories": strip_whitespace(article["article-categories"]),
        "authors": transform(article["author-group"]["author"], _entry_text),
    }
    return df.withColumns(fields).drop("record")


def extract_article_fields(df: DataFrame) -> DataFrame:
    """Flatten a :data:`RECORD_ARTICLES_SCHEMA` ``record`` into stored article fields, titles, abstracts and authors.

    An author with no text or attributes is null. ``has_author_group`` is true if the group has a child or an attribute.
    """
    article = col("record.articleInfo")
    group = article["author-group"]
    marker_field = f"@{_HAS_ATTRIBUTES_MARKER}"
    authors = transform(
        group["author"],
        lambda author: coalesce(
            null_if_empty(strip_whitespace(_entry_text(author))), author[marker_field]
        ),
    )
    fields = _journal_fields(col("record.journalInfo")) | {
        "article_categories": strip_whitespace(article["article-categories"]),
        "titles": _typed_group(article["title-group"], "article-title", "lang")[
            "article_title"
        ],
        "abstracts": _typed_group(article["abstract-group"], "abstract", "lang")[
            "abstract"
        ],
        "authors": coalesce(authors, array()),
        "has_author_group": group[marker_field].isNotNull()
        | (
            _array_size_or_zero(group["author"]) + _array_size_or_zero(group["xs_any"])
            > 0
        ),
    }
    return df.withColumns(fields).drop("record")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<response_id>.xml`` file in a folder as one row with ``file``, ``body`` and ``response_id``."""
    scan_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder)
    )
    # Coalesce to limit output files: Spark plans a task for every few small files, and each task writes its own output.
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(count_listed_files(scan_df) / _FILES_PER_TASK),
    )
    # Invalid UTF-8 is not well-formed XML. Substitute a bare ampersand so the page is still reported as malformed.
    body = coalesce(try_validate_utf8(col("content").cast("string")), lit("&"))
    content_df = scan_df.coalesce(num_partitions).select(
        col("_metadata.file_name").alias("file"), body.alias("body")
    )
    # The scan skips zero-length files and files with names like ``_metadata``, but they must still be reported.
    listed_df = get_listed_paths(scan_df).withColumn(
        "file", substring_index("path", "/", -1)
    )
    is_skipped = (col("length") == 0) | col("file").rlike(r"\A_[^=]*\z")
    skipped_df = listed_df.filter(is_skipped).select("file", lit("").alias("body"))
    return content_df.union(skipped_df).withColumn(
        "response_id", substring_index("file", ".", 1).try_cast("bigint")
    )
