"""Streaming jobs that ingest API responses and monitor the crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    window,
)

from scholarloom.operators.crawl import (
    HTTP_OK,
    PAGE_KEYS,
    compute_search_progress,
    is_successful,
    has_no_response,
)
from scholarloom.operators.editions import LatestRecordMerge
from scholarloom.operators.extraction import with_record_fields
from scholarloom.operators.harvest import typed_records
from scholarloom.operators.partitioning import join_lookup
from scholarloom.sources.schemas import (
    QUARANTINED_PAGE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_ORIGIN_SCHEMA,
)
from scholarloom.sources.tables import Output
from scholarloom.streaming.runner import deduplicate_stream, read_stream, write_stream

_LANDED_RECORDS_SCHEMA = f"response_id bigint, {RECORD_ORIGIN_SCHEMA}, keyword string, fetched_at timestamp_ntz, {RECORD_SCHEMA}"
_PAGE_STATES_SCHEMA = "search_id bigint, page int, response_id bigint, status int, last_fetched_at timestamp_ntz"
_SEARCH_PROGRESS_SCHEMA = """
    search_id bigint, pages_seen bigint, failed_page int, pages_accepted bigint, next_page int,
    last_fetched_at timestamp_ntz, version bigint"""
_CRAWL_HEALTH_SCHEMA = """
    hour_start timestamp_ntz, responses bigint, succeeded bigint, http_errors bigint, unanswered bigint,
    body_bytes bigint, failure_share double"""


def stream_harvest_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming successful responses and append their records to a table."""
    table = Output(spark, output).table(
        "landed_records", _LANDED_RECORDS_SCHEMA, QUARANTINED_PAGE_SCHEMA
    )
    responses_df = deduplicate_stream(
        read_stream(source, "api_responses", table).filter(is_successful()),
        "response_id",
    )
    records_df = with_record_fields(
        write_stream(
            responses_df, table, lambda batch_df, _: typed_records(batch_df), every
        )
    )
    author_count = coalesce(array_size("authors"), lit(0)).alias("author_count")
    return records_df.select(
        "response_id",
        "record_pos",
        "keyword",
        "article_id",
        "journal_name",
        author_count,
    )


def stream_search_progress(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track each search's progress: the pages received, the first failed page, and the next page to request.

    A state table stores the latest attempt for each page. Each batch upserts into it, then recomputes progress for
    the affected searches only.
    """
    output_folder = Output(spark, output)
    pages_table = output_folder.table(
        "page_states",
        _PAGE_STATES_SCHEMA,
        merge=LatestRecordMerge(PAGE_KEYS, ["response_id"], {"last_fetched_at": F.max}),
    )
    progress_table = output_folder.table(
        "search_progress",
        _SEARCH_PROGRESS_SCHEMA,
        merge=LatestRecordMerge(["search_id"], ["version"]),
    )

    def update_progress(batch_df: DataFrame, commit_label: str) -> DataFrame:
        pages_table.append(pages_table.merge(batch_df), commit_label)
        updated_searches_df = (
            pages_table.read(commit_label)
            .select("search_id", lit(True).alias("touched"))
            .distinct()
        )
        affected_pages_df = join_lookup(
            pages_table.unmerged(), updated_searches_df, ["search_id"], salt_by=["page"]
        ).filter("touched")
        return compute_search_progress(pages_table.merge(affected_pages_df)).withColumn(
            "version", lit(pages_table.latest().number)
        )

    attempts_df = read_stream(
        source, "api_responses", progress_table
    ).withColumnRenamed("fetched_at", "last_fetched_at")
    return write_stream(
        attempts_df.select(pages_table.columns), progress_table, update_progress, every
    ).drop("version")


def stream_crawl_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly request, failure and data volume metrics from deduplicated responses."""
    # Hourly counts only increase, so the row with the most responses is the latest for that hour.
    table = Output(spark, output).table(
        "crawl_health",
        _CRAWL_HEALTH_SCHEMA,
        merge=LatestRecordMerge(["hour_start"], ["responses"]),
    )
    failures = col("unanswered") + col("http_errors")
    body_bytes = coalesce(octet_length("body"), lit(0)).alias("body_bytes")
    responses_df = read_stream(source, "api_responses", table).select(
        "response_id", "fetched_at", "status", body_bytes
    )
    hourly_metrics_df = (
        deduplicate_stream(responses_df, "response_id")
        .groupBy(window("fetched_at", "1 hour").alias("hour"))
        .agg(
            count("*").alias("responses"),
            count_if(is_successful()).alias("succeeded"),
            count_if(col("status") != HTTP_OK).alias("http_errors"),
            count_if(has_no_response()).alias("unanswered"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .withColumns(
            {
                "hour_start": col("hour.start"),
                "failure_share": failures / col("responses"),
            }
        )
    )
    return write_stream(hourly_metrics_df, table, lambda batch_df, _: batch_df, every)
