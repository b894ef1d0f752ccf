"""Vocabulary reports on the author table: the tokens used to train word vectors and the resulting model size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    to_date,
)

from scholarloom.functions.columns import sum_if
from scholarloom.functions.text import tokens
from scholarloom.operators import vocabulary
from scholarloom.operators.partitioning import with_group_index, repartition_if_needed
from scholarloom.sources.inputs import read_complete_entries, read_table
from scholarloom.sources.schemas import TEXT_FIELDS

MIN_COUNTS = (0, 2, 5, 10, 100)
# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _with_month(entries: DataFrame) -> DataFrame:
    # Avoid ``date_format``, which would apply the session time zone to these timezone-naive timestamps.
    return entries.withColumn(
        "month", substring_index(to_date("extracted_at").cast("string"), "-", 2)
    )


def field_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokenise the six text fields of the complete author entries, as the word-vector models receive them."""
    token_columns = [tokens(col(name)).alias(f"{name}_tokens") for name in TEXT_FIELDS]
    return repartition_if_needed(read_complete_entries(spark, source)).select(
        "entry_id", *token_columns
    )


def field_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Count the tokens in each field and index them by descending frequency within that field."""
    counts = vocabulary.count_tokens(read_complete_entries(spark, source), TEXT_FIELDS)
    return with_group_index(
        counts, "field_name", [desc("occurrences"), "token"], "token_index"
    )


def vocabulary_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Report, per field, how each minimum token count affects model size and coverage."""
    return vocabulary.compute_cutoff_stats(
        read_complete_entries(spark, source), TEXT_FIELDS, MIN_COUNTS
    )


def vocabulary_coverage(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Report monthly out-of-vocabulary counts for the saved word vectors, to help decide when to retrain them."""
    entries = _with_month(read_complete_entries(spark, source))
    return vocabulary.compute_coverage(
        entries,
        TEXT_FIELDS,
        read_table(spark, model or source, "token_vectors"),
        "month",
    )


def approx_vocabulary_size(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each field's vocabulary size per month and overall, using HLL sketches to avoid shuffling tokens."""
    monthly_sketches = (
        vocabulary.count_distinct_texts(
            _with_month(read_complete_entries(spark, source)), TEXT_FIELDS, "month"
        )
        .select("field_name", "month", "copies", explode_outer("tokens").alias("token"))
        .groupBy("field_name", "month")
        .agg(
            sum_if(col("token").isNotNull(), col("copies")).alias("occurrences"),
            # The sketch ignores empty strings, so add a prefix to ensure the empty token is counted.
            hll_sketch_agg(concat(lit("#"), "token"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        vocabulary.with_field_placeholders(monthly_sketches, TEXT_FIELDS)
        .fillna({"occurrences": 0})
        .withColumn("period", explode(array_compact(array("month", lit("all")))))
        .groupBy("field_name", "period")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tokens"),
        )
    )
