"""Streaming jobs that incrementally update the flattened tables as articles are ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarloom.functions.text import is_null_or_empty
from scholarloom.operators.editions import LatestRecordMerge
from scholarloom.operators.extraction import (
    author_rows,
    flatten_documents,
    with_record_fields,
    with_original_language_fields,
)
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.plans.extraction import get_author_table
from scholarloom.sources.inputs import exclude_tombstoned
from scholarloom.sources.schemas import QUARANTINED_RECORD_SCHEMA
from scholarloom.sources.tables import Output
from scholarloom.streaming.runner import read_stream, write_stream

_NEWEST_ARTICLES_SCHEMA = """
    article_id string NOT NULL, record_id bigint, stored_at timestamp_ntz, journal_name string, article_title string,
    citation_count string, copies bigint"""


def stream_author_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Incrementally extract author rows with an affiliation from new documents, without rescanning the store.

    Rows from documents that are later tombstoned remain in the table but are excluded from the returned DataFrame.
    """

    def extract_authors(batch_df: DataFrame, _: str) -> DataFrame:
        return author_rows(
            flatten_documents(repartition_if_needed(batch_df)), affiliated_only=True
        )

    table = get_author_table(Output(spark, output), "streamed_author_rows")
    authors_df = write_stream(
        read_stream(source, "article_documents", table), table, extract_authors, every
    )
    return exclude_tombstoned(authors_df, source)


def stream_article_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert each article's latest version and copy count, handling late and duplicate records.

    State is kept in the output table, so streaming state does not grow with the number of articles.
    """
    merge_latest = LatestRecordMerge(
        ["article_id"], ["stored_at", "record_id"], {"copies": F.sum}
    )
    table = Output(spark, output).table(
        "newest_articles",
        _NEWEST_ARTICLES_SCHEMA,
        QUARANTINED_RECORD_SCHEMA,
        merge_latest,
    )

    def build_upserts(batch_df: DataFrame, _: str) -> DataFrame:
        versions_df = with_original_language_fields(
            with_record_fields(batch_df)
        ).withColumn("copies", lit(1))
        # Scan twice so that abstracts are read only for the quarantine and are never shuffled.
        missing_id_df = versions_df.filter(
            is_null_or_empty(col("article_id"))
        ).withColumn("reason", lit("no_article_id"))
        merged_df = merge_latest(
            versions_df.filter(col("article_id") != "").select(table.columns)
        )
        return merged_df.unionByName(missing_id_df, allowMissingColumns=True)

    return write_stream(
        read_stream(source, "article_records", table), table, build_upserts, every
    )
