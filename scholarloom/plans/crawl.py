"""Crawl planning and validation jobs. These make no HTTP requests; they produce tables for a fetcher to consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, convert_timezone, lit, localtimestamp

from scholarloom.operators import crawl
from scholarloom.operators.harvest import summarise_pages, response_verdicts
from scholarloom.operators.partitioning import with_group_index
from scholarloom.sources.inputs import read_keywords, read_table
from scholarloom.sources.schemas import INPUT_SCHEMAS
from scholarloom.sources.tables import Output
from scholarloom.sources.workspace import materialise

# Placeholder API URL and key; real runs must override them.
DEFAULT_BASE_URL = "https://api.example.invalid/search"
DEFAULT_API_KEY = "KEY"


def queue_next_crawl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keywords: str | None = None,
) -> DataFrame:
    """Queue a new crawl with one search per known keyword, least recently harvested first.

    A crawl stops at its first unanswered request, so a fixed order would starve the last keywords. Keywords are instead
    ordered by ``last_harvested_at``, the latest successful fetch of any of their pages, with nulls first. ``keywords``
    is the path to a text file of additional keywords, one per line, and is the only input an initial crawl needs.
    IDs continue from the existing maximum, and only the new searches are returned.
    """
    searches = read_table(spark, source, "keyword_searches", required=not keywords)
    successful_responses = read_table(
        spark, source, "api_responses", required=False
    ).filter(crawl.is_successful())
    max_search_id, max_crawl_id = (
        id_ or 0 for id_ in searches.agg(F.max("search_id"), F.max("crawl_id")).first()
    )

    candidates = searches.join(
        successful_responses.groupBy("search_id").agg(F.max("fetched_at").alias("at")),
        "search_id",
        "left",
    )
    if keywords:
        candidates = candidates.unionByName(
            read_keywords(spark, keywords), allowMissingColumns=True
        )
    pending_keywords = (
        candidates.groupBy("keyword")
        .agg(F.max("at").alias("last_harvested_at"))
        .withColumn("crawl_id", lit(max_crawl_id + 1).cast("bigint"))
    )
    ranked_keywords = with_group_index(
        pending_keywords, "crawl_id", ["last_harvested_at", "keyword"], "list_pos"
    )
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    new_searches = ranked_keywords.withColumns(
        {"search_id": col("list_pos") + (max_search_id + 1), "queued_at": now}
    )
    searches_table = Output(spark, output).table(
        "keyword_searches", INPUT_SCHEMAS["keyword_searches"]
    )
    searches_table.replace(searches.unionByName(new_searches, allowMissingColumns=True))
    return new_searches.select(
        "search_id",
        "crawl_id",
        col("list_pos").cast("int"),
        "keyword",
        "last_harvested_at",
    )


def request_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    base_url: str = DEFAULT_BASE_URL,
    api_key: str = DEFAULT_API_KEY,
) -> DataFrame:
    """List the pages to request for each search, with their URLs.

    Page 1 is always required; the remaining pages are derived from the total hit count in the latest attempt at page 1.
    """
    first_pages = summarise_pages(
        read_table(spark, source, "api_responses", required=False).filter(
            col("page") == 1
        )
    )
    pages = crawl.get_required_pages(
        read_table(spark, source, "keyword_searches"), first_pages
    )
    return Output(spark, output).publish(
        "request_plan", crawl.with_urls(pages, base_url, api_key)
    )


def resume_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the missing, failed and unparseable pages that an interrupted crawl still has to fetch."""
    pages = materialise(summarise_pages(read_table(spark, source, "api_responses")))
    remaining = crawl.find_incomplete_pages(
        read_table(spark, source, "keyword_searches"), pages
    )
    return Output(spark, output).publish("remaining_requests", remaining)


def accepted_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return each search's pages before its first failed page, using only the latest attempt per page."""
    return crawl.get_accepted_pages(read_table(spark, source, "api_responses"))


def validate_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each response and quarantine those whose ``verdict`` is not ``ok``, preserving the raw body."""
    counts_schema = "response_id bigint, total int, records int, deliveries bigint"
    table = Output(spark, output).table(
        "checked_responses",
        counts_schema,
        f"{counts_schema}, body string, reason string",
    )
    table.replace(response_verdicts(read_table(spark, source, "api_responses")))
    validated = table.read().unionByName(table.quarantined(), allowMissingColumns=True)
    verdict = coalesce("reason", lit("ok"))
    return validated.select(
        "response_id", verdict.alias("verdict"), "total", "records", "deliveries"
    )


def harvest_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the hit count reported by the API with the harvested record count for each search."""
    pages = summarise_pages(read_table(spark, source, "api_responses"))
    return crawl.compute_search_completeness(
        read_table(spark, source, "keyword_searches"), pages
    )


def crawl_stop_points(spark: SparkSession, source: str) -> DataFrame:
    """Find the unanswered request that stopped each crawl and count the remaining searches."""
    attempts = read_table(spark, source, "api_responses").select(
        *crawl.PAGE_KEYS, "response_id", "status"
    )
    return crawl.find_stop_points(
        read_table(spark, source, "keyword_searches"),
        crawl.get_latest_attempts(attempts),
    )
