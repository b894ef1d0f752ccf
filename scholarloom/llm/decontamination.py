"""Detect benchmark contamination in training documents with a positional index. Uses only built-in expressions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
)

from scholarloom.llm import positional_index
from scholarloom.operators.partitioning import prepare_join_side, repartition_if_needed
from scholarloom.sources.workspace import keeping_only_the_last, materialise

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def index_corpus(documents: DataFrame) -> DataFrame:
    """Build the documents' positional index and materialise it in scratch space. It is reusable across benchmarks."""
    return materialise(
        positional_index.build_postings(
            repartition_if_needed(documents.select("doc_id", "text"))
        )
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams of ``window`` words, as ``item_id``, ``phrase_id`` and ``terms``.

    A shorter item yields a single n-gram, and one with no words yields none. Identical n-grams share an id across items.
    """
    items_df = benchmark.select(
        "item_id", positional_index.words("text").alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = array_distinct(
        transform(starts, lambda start: F.slice("words", start, window))
    )
    phrase_id = unhex(md5(array_join("terms", " ")))
    return items_df.select("item_id", explode(ngrams).alias("terms")).withColumn(
        "phrase_id", phrase_id
    )


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Count the words in each indexed document that are covered by benchmark n-gram matches.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``, which is true if
    ``n_hit`` is positive and at least ``min_hit_percent`` of ``n_words``. A non-zero ``slop`` allows proximity matches.

    Null or empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate documents
    and items count once. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Texts are
    never truncated, and other columns are ignored.
    """
    ngrams_df = build_benchmark_ngrams(benchmark, window)
    phrases_df = ngrams_df.select("phrase_id", "terms").distinct()
    phrase_items_df = prepare_join_side(
        ngrams_df.select("phrase_id", "item_id").distinct(), octet_length("phrase_id")
    )
    matches_df = positional_index.find_phrases(index, phrases_df, slop).join(
        phrase_items_df, "phrase_id"
    )

    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = col("last") - greatest(
        col("first") - 1, F.max("last").over(preceding_rows)
    )
    hits_df = (
        matches_df.withColumn("newly_hit", greatest(newly_hit, lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        positional_index.get_document_lengths(index)
        .join(hits_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns. Rows with a null id are kept."""
    with keeping_only_the_last():
        scores_df = measure_contamination(index_corpus(documents), benchmark, **options)
        contaminated_ids_df = prepare_join_side(
            scores_df.filter("contaminated").select("doc_id")
        )
    return documents.join(contaminated_ids_df, "doc_id", "left_anti")
