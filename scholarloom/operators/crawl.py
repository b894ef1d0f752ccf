"""State tracking for a paginated keyword crawl: latest attempts, where searches end, and pages left to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    try_add,
    url_encode,
    when,
)

from scholarloom.functions.columns import first_matching_label, sum_if
from scholarloom.operators.partitioning import get_task_count, with_group_aggregates

# Pagination and request format of the search API.
PAGE_SIZE = 100
URL_FORMAT = (
    f"%s?apiCode=articleSearch&key=%s&title=%s&displayCount={PAGE_SIZE}&page=%d"
)
HTTP_OK = 200

PAGE_KEYS = ["search_id", "page"]
# A single reported total can imply ten million pages, so page numbers are generated in ranges of this size.
_PAGES_PER_RUN = 10_000


def is_successful() -> Column:
    """Return whether a request received an HTTP 200 response. Never null."""
    return col("status").eqNullSafe(HTTP_OK)


def has_no_response() -> Column:
    return col("status").isNull()


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest attempt for each search and page, with the number of ``attempts`` made."""
    latest_cols = [
        max_by(name, "response_id").alias(name)
        for name in responses.columns
        if name not in PAGE_KEYS
    ]
    return responses.groupBy(PAGE_KEYS).agg(
        *latest_cols, count_distinct("response_id").alias("attempts")
    )


def _with_end_page(pages: DataFrame, end_condition: Column) -> DataFrame:
    """Add ``end_page``, each search's lowest page matching the condition, and a ``before_end`` flag."""
    page, end_page = col("page"), col("end_page")
    pages_with_end = with_group_aggregates(
        pages,
        ["search_id"],
        salt_by=["page"],
        end_page=F.min(when(end_condition, page)),
    )
    return pages_with_end.withColumn(
        "before_end", end_page.isNull() | (page < end_page)
    )


def get_accepted_pages(responses: DataFrame) -> DataFrame:
    """Return the latest attempt of each page before its search's first failed page, without reading response bodies."""
    pages = get_latest_attempts(
        responses.select(*PAGE_KEYS, "response_id", "keyword", "status")
    )
    return (
        _with_end_page(pages, ~is_successful())
        .filter("before_end")
        .select(*PAGE_KEYS, "response_id", "keyword", "attempts")
    )


def get_required_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages each search needs: page 1, plus any others implied by the ``total`` in its latest attempt."""
    totals = pages.filter(col("page") == 1).select("search_id", "total")
    page_ranges = (
        searches.select("search_id", "keyword")
        .join(totals, "search_id", "left")
        .withColumn(
            "last_page", greatest(ceil(col("total") / PAGE_SIZE).cast("int"), lit(1))
        )
        .withColumn(
            "run_start", explode(sequence(lit(1), "last_page", lit(_PAGES_PER_RUN)))
        )
    )
    page_numbers = sequence(
        "run_start", least(col("run_start") + (_PAGES_PER_RUN - 1), "last_page")
    )
    repartitioned = page_ranges.repartition(
        get_task_count(page_ranges), "search_id", "run_start"
    )
    return repartitioned.select(
        "search_id", explode(page_numbers).alias("page"), "keyword", "total"
    )


def with_urls(requests: DataFrame, base_url: str, api_key: str) -> DataFrame:
    """Add the request ``url`` for each row's keyword and page."""
    url = format_string(
        URL_FORMAT,
        lit(base_url),
        url_encode(lit(api_key)),
        url_encode("keyword"),
        "page",
    )
    return requests.withColumn("url", url)


def find_incomplete_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the required pages whose latest response is missing or has no parsable total, with the ``reason``."""
    reason = first_matching_label(
        missing=col("attempts").isNull(),
        failed=~is_successful(),
        otherwise="unreadable",
    )
    return (
        get_required_pages(searches, pages)
        .drop("total")
        .join(
            pages.select(*PAGE_KEYS, "status", "attempts", "total"), PAGE_KEYS, "left"
        )
        .filter(col("total").isNull())
        .select(*PAGE_KEYS, "keyword", reason.alias("reason"), "attempts")
        .fillna({"attempts": 0})
    )


def compute_search_completeness(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile each search's reported ``total`` with the record count of its accepted pages."""
    search_stats = (
        _with_end_page(pages, ~is_successful())
        .groupBy("search_id")
        .agg(
            F.max(when(col("page") == 1, col("total"))).alias("total"),
            count_if("before_end").alias("pages_kept"),
            sum_if(col("before_end"), col("record_count")).alias("records"),
        )
    )
    shortfall = col("total") - col("records")
    state = first_matching_label(
        not_started=col("pages_kept").isNull(),
        unknown=col("total").isNull(),
        partial=shortfall > 0,
        otherwise="complete",
    )
    return (
        searches.join(search_stats, "search_id", "left")
        .select(
            *search_stats.columns, shortfall.alias("shortfall"), state.alias("state")
        )
        .fillna(0, ["pages_kept", "records"])
    )


def find_stop_points(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Find each crawl's first request with no response, in list order.

    Also count the successful pages before that request and the searches remaining.
    """
    search_stats = (
        _with_end_page(pages, has_no_response())
        .groupBy("search_id")
        .agg(
            F.min("end_page").alias("end_page"),
            count_if(col("before_end") & is_successful()).alias("good_pages"),
        )
    )
    searches_with_stats = searches.select("crawl_id", "list_pos", "search_id").join(
        search_stats, "search_id", "left"
    )
    first_stop = F.min(
        when(col("end_page").isNotNull(), struct("list_pos", "search_id", "end_page"))
    )
    is_stopped = col("stop").isNotNull()
    position = struct("list_pos", "search_id")
    stop_position = struct("stop.list_pos", "stop.search_id")
    return (
        with_group_aggregates(
            searches_with_stats, ["crawl_id"], salt_by=["search_id"], stop=first_stop
        )
        .groupBy("crawl_id")
        .agg(
            count("*").alias("searches"),
            F.min("stop.search_id").alias("stop_search_id"),
            F.min("stop.end_page").alias("stop_page"),
            count_if(is_stopped & (position >= stop_position)).alias("searches_left"),
            sum_if(~is_stopped | (position <= stop_position), col("good_pages")).alias(
                "pages_before"
            ),
        )
    )


def compute_search_progress(pages: DataFrame) -> DataFrame:
    """Summarise each search's progress from its latest attempts, including the next page to request.

    The next page is either page 1 or follows a successful page, so each page emits those two candidates and the lowest
    one that has not succeeded is selected. This needs only aggregations, whereas scanning for the first gap would sort
    all pages of the search.
    """
    page, number = col("page"), col("number")
    successor = when(is_successful() & (page > 0), try_add(page, lit(1)))
    is_attempted = col("role") == 0
    candidates = (
        _with_end_page(pages, ~is_successful())
        .select("*", posexplode(array(page, lit(1), successor)).alias("role", "number"))
        .groupBy("search_id", "number")
        .agg(
            bool_or(is_attempted).alias("seen"),
            bool_or(is_attempted & is_successful()).alias("good"),
            bool_or(is_attempted & col("before_end")).alias("accepted"),
            F.min("end_page").alias("end_page"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )
    return candidates.groupBy("search_id").agg(
        count_if("seen").alias("pages_seen"),
        F.min("end_page").alias("failed_page"),
        count_if("accepted").alias("pages_accepted"),
        F.min(when((number > 0) & ~col("good"), number)).alias("next_page"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
