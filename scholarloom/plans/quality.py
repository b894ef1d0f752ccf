"""Data quality reports that profile the stores and the records dropped during extraction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    length,
    max_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from scholarloom.functions.authors import classify_entry_format, has_affiliation
from scholarloom.functions.columns import (
    sum_columns,
    any_of,
    first_matching_label,
    sum_if,
)
from scholarloom.functions.text import is_ascii_whitespace, or_empty
from scholarloom.operators.extraction import (
    flatten_documents,
    flatten_records,
    is_quarantined,
    null_field_conditions,
    with_record_fields,
    quarantine_rows,
)
from scholarloom.operators.overlap import count_shared_groups
from scholarloom.operators.partitioning import (
    repartition_if_needed,
    with_group_aggregates,
)
from scholarloom.operators.vocabulary import unpivot_fields, with_field_placeholders
from scholarloom.sources.inputs import read_table
from scholarloom.sources.json_documents import FIELD_PATHS, parse_documents, shape
from scholarloom.sources.schemas import JOURNAL_FIELDS, TEXT_FIELDS
from scholarloom.sources.tables import Output


def rejected_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the documents that produce no author rows, with rejection reasons, and write them out unchanged."""
    documents = read_table(spark, source, "article_documents")
    validated = quarantine_rows(
        flatten_documents(repartition_if_needed(documents)),
        null_category=col("article_categories").isNull(),
        no_author_group=~col("has_author_group"),
        no_author=~exists("authors", lambda entry: entry.isNotNull()),
        **null_field_conditions(JOURNAL_FIELDS),
    )
    rejected = validated.filter(is_quarantined()).select(*documents.columns, "reason")
    return (
        Output(spark, output)
        .publish("rejected_documents", rejected)
        .select("doc_id", "keyword", "reason")
    )


def extraction_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the typed records scanned, kept and dropped (by reason) during author extraction, per keyword."""
    drop_conditions = {
        "no_category": col("article_categories").isNull(),
        "no_authors": col("authors").isNull() | (size("authors") == 0),
        "rejected": any_of(null_field_conditions(JOURNAL_FIELDS).values()),
    }
    is_valid = col("loss").isNull()
    return (
        flatten_records(
            with_record_fields(read_table(spark, source, "article_records"))
        )
        .withColumn("loss", first_matching_label(**drop_conditions))
        .groupBy(or_empty(col("keyword")).alias("keyword"))
        .agg(
            count("*").alias("scanned"),
            *(
                count_if(col("loss") == reason).alias(reason)
                for reason in drop_conditions
            ),
            count_if(is_valid).alias("kept"),
            sum_if(is_valid, size("authors")).alias("author_rows"),
            sum_if(is_valid, size(F.filter("authors", has_affiliation))).alias(
                "complete_rows"
            ),
        )
    )


def document_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Profile the JSON shapes found in the document store for each field used by extraction."""
    documents = parse_documents(
        repartition_if_needed(read_table(spark, source, "article_documents")),
        numbers_as_text=False,
    )
    paths = list(FIELD_PATHS.values())
    # Shape combinations have low cardinality, so pre-aggregate by combination before unpivoting.
    combination_counts = (
        documents.filter("readable")
        .groupBy(*(shape(path).alias(path) for path in paths))
        .agg(count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
    )
    return (
        combination_counts.unpivot(
            ["documents", "first_doc_id"], paths, "path", "shape"
        )
        .groupBy("path", "shape")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
    )


def author_string_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count author strings by journal and format to show where name/affiliation parsing drops or corrupts data."""
    return (
        with_record_fields(read_table(spark, source, "article_records"))
        .select(
            or_empty(col("journal_name")).alias("journal_name"),
            explode("authors").alias("entry"),
        )
        .groupBy("journal_name", classify_entry_format(col("entry")).alias("form"))
        .agg(count("*").alias("entries"))
        # After aggregation there is one row per journal and format, so each window partition has at most ten rows.
        .withColumn(
            "share",
            col("entries") / F.sum("entries").over(Window.partitionBy("journal_name")),
        )
    )


def field_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness of each text field in ``author_entries``, including the rows lost by dropping nulls."""
    null_count = sum_columns(col(name).isNull().cast("int") for name in TEXT_FIELDS)
    value_counts = (
        unpivot_fields(
            read_table(spark, source, "author_entries").withColumn("nulls", null_count),
            TEXT_FIELDS,
            "nulls",
        )
        .groupBy("field_name", "text")
        .agg(
            count("*").alias("copies"),
            count_if(col("nulls") == 1).alias("with_one_null"),
            count_if(col("nulls") == 0).alias("without_nulls"),
        )
    )
    text, frequency = col("text"), col("copies")
    return (
        with_field_placeholders(value_counts, TEXT_FIELDS)
        .fillna(0)
        .groupBy("field_name")
        .agg(
            F.sum(frequency).alias("entries"),
            sum_if(text.isNull(), frequency).alias("null_values"),
            sum_if(text == "", frequency).alias("empty_values"),
            sum_if(is_ascii_whitespace(text), frequency).alias("blank_values"),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
            sum_if(text.isNull(), col("with_one_null")).alias("sole_nulls"),
            F.sum("without_nulls").alias("complete_entries"),
        )
    )


def repeated_articles(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate articles in the typed store, with their distinct keyword and version counts."""
    # Compare versions by a hash of their full content to avoid shuffling the abstracts.
    content = to_json(
        struct("journal_info", "article_info"), {"ignoreNullFields": "false"}
    )
    return (
        with_record_fields(read_table(spark, source, "article_records"))
        .filter(col("article_id") != "")
        .groupBy("article_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("keyword").alias("keywords"),
            count_distinct(unhex(sha2(content, 256))).alias("editions"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
            max_by("record_id", struct("stored_at", "record_id")).alias(
                "newest_record_id"
            ),
        )
        .filter(col("copies") > 1)
    )


def _read_keyword_hits(spark: SparkSession, source: str) -> DataFrame:
    """Return ``keyword`` and ``article_id`` for each typed record where both are non-empty."""
    records = with_record_fields(read_table(spark, source, "article_records"))
    return records.filter((col("keyword") != "") & (col("article_id") != "")).select(
        "keyword", "article_id"
    )


def keyword_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute shared article counts and Jaccard similarity for keyword pairs, to help prune redundant keywords."""
    hits_with_counts = with_group_aggregates(
        _read_keyword_hits(spark, source).distinct(),
        ["keyword"],
        salt_by=["article_id"],
        articles=count("*"),
    )
    memberships = hits_with_counts.select(
        col("article_id").alias("group_id"),
        struct("keyword", "articles").alias("member"),
    )
    shared_count = col("shared")
    count_a = col("a.articles")
    count_b = col("b.articles")
    return count_shared_groups(memberships).select(
        col("a.keyword").alias("keyword_a"),
        col("b.keyword").alias("keyword_b"),
        shared_count,
        count_a.alias("articles_a"),
        count_b.alias("articles_b"),
        (shared_count / (count_a + count_b - shared_count)).alias("jaccard"),
    )


def keyword_yield(spark: SparkSession, source: str) -> DataFrame:
    """Report the record volume saved and the article coverage lost by removing each keyword from the crawl.

    ``records`` counts the keyword's rows in the typed store, ``articles`` its distinct articles and ``sole_articles``
    the articles returned by no other keyword. ``sole_share`` is ``sole_articles / records``.
    """
    hit_counts = (
        _read_keyword_hits(spark, source)
        .groupBy("keyword", "article_id")
        .agg(count("*").alias("copies"))
    )
    return (
        with_group_aggregates(
            hit_counts, ["article_id"], salt_by=["keyword"], finders=count("*")
        )
        .groupBy("keyword")
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("articles"),
            count_if(col("finders") == 1).alias("sole_articles"),
        )
        .withColumn("sole_share", col("sole_articles") / col("records"))
    )
