"""Extract records from raw harvested responses.

The body is by far the largest column, so the pagination stop rule is evaluated separately on a few narrow columns.
Only accepted pages are then parsed; in a large harvest, each is parsed in the task that reads it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    posexplode_outer,
    when,
)

from scholarloom.functions.columns import first_matching_label
from scholarloom.operators.crawl import (
    HTTP_OK,
    PAGE_KEYS,
    get_accepted_pages,
    get_latest_attempts,
    is_successful,
    has_no_response,
)
from scholarloom.operators.deliveries import select_one_per_key
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.sources import xml_pages
from scholarloom.sources.xml_documents import convert_pages


def _parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Parse the envelopes of successful responses only, keeping the raw body as ``landed_body``."""
    body = col("body")
    masked_responses = repartition_if_needed(responses).withColumns(
        {"landed_body": body, "body": when(is_successful(), body)}
    )
    return xml_pages.parse_pages(masked_responses, xml_pages.RECORD_COUNT_ONLY_SCHEMA)


def summarise_pages(responses: DataFrame) -> DataFrame:
    """Return each page's latest attempt with its ``total`` and ``record_count`` (null if failed or unparseable)."""
    return get_latest_attempts(
        _parse_successful_responses(responses).select(
            *PAGE_KEYS, "response_id", "status", "total", "record_count"
        )
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Return one validation result per response. Invalid responses include the failure ``reason`` and raw ``body``."""
    is_invalid = col("total").isNull()
    failure_reason = first_matching_label(
        no_answer=has_no_response(), http_error=~is_successful()
    )
    validated = _parse_successful_responses(responses).select(
        "response_id",
        "total",
        col("record_count").alias("records"),
        coalesce(failure_reason, "reason", when(is_invalid, "bad_total")).alias(
            "reason"
        ),
        when(is_invalid, col("landed_body")).alias("body"),
    )
    first_values = [first(name).alias(name) for name in validated.columns[1:]]
    return validated.groupBy("response_id").agg(
        *first_values, count("*").alias("deliveries")
    )


def get_accepted_responses(
    responses: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Return one response per accepted page, optionally restricted to the subset given in ``pages``."""
    return select_one_per_key(
        responses.filter(is_successful()),
        get_accepted_pages(responses) if pages is None else pages,
        "response_id",
    )


def find_pending_pages(
    accepted: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return the accepted pages whose response has been neither stored nor quarantined."""
    processed_ids = (
        stored.select("response_id").union(quarantined.select("response_id")).distinct()
    )
    return accepted.join(processed_ids, "response_id", "left_anti")


def find_stale_records(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the stored records whose page has since been refetched or is now past the end of its search.

    Stored attempts are included when evaluating the stop rule, so ``responses`` may be just the latest crawl increment.
    """
    harvested = stored.dropna(subset="response_id")
    attempt_columns = [*PAGE_KEYS, "response_id", "keyword", "status"]
    attempts = responses.select(attempt_columns).union(
        harvested.withColumn("status", lit(HTTP_OK)).select(attempt_columns)
    )
    return harvested.join(get_accepted_pages(attempts), "response_id", "left_anti")


def _explode_records(pages: DataFrame) -> DataFrame:
    """Explode pages into ``record`` and ``record_pos``. A page with an error ``reason`` gets one row with its ``body``."""
    has_error = col("reason").isNotNull()
    return (
        pages.withColumn("body", when(has_error, col("body")))
        .select("*", posexplode_outer("records").alias("record_pos", "record"))
        .drop("records")
        .filter(col("record_pos").isNotNull() | has_error)
    )


def typed_records(pages: DataFrame) -> DataFrame:
    """Parse pages into records in the typed store's schema. An unparseable page yields one row with its ``reason``."""
    return xml_pages.to_typed_records(_explode_records(xml_pages.parse_pages(pages)))


def documents(pages: DataFrame) -> DataFrame:
    """Convert records to ``article_id`` and JSON ``doc``. An unparseable page yields one row with its ``reason``."""
    return _explode_records(convert_pages(pages)).select("*", "record.*").drop("record")


def extract_accepted_author_fields(responses: DataFrame) -> DataFrame:
    """Extract only the article fields and ``authors`` from accepted pages, keeping rows for unparseable pages."""
    parsed = xml_pages.parse_pages(
        get_accepted_responses(responses), xml_pages.RECORD_AUTHORS_SCHEMA
    )
    return xml_pages.extract_author_fields(_explode_records(parsed))


def extract_accepted_article_fields(responses: DataFrame) -> DataFrame:
    """Extract the article fields and their three arrays from accepted pages, keeping rows for unparseable pages."""
    parsed = xml_pages.parse_pages(
        get_accepted_responses(responses), xml_pages.RECORD_ARTICLES_SCHEMA
    )
    return xml_pages.extract_article_fields(_explode_records(parsed))
