"""Token counts and vocabulary statistics for text fields.

Journals, years and affiliations are highly repetitive, so texts are deduplicated first and only the distinct values
are tokenised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from scholarloom.functions.columns import sum_if
from scholarloom.functions.text import tokens
from scholarloom.operators.partitioning import join_lookup, with_group_aggregates
from scholarloom.sources.local import create_local_dataframe

TOKEN_KEYS = ["field_name", "token"]
# Placeholder for texts without tokens. It cannot collide with a real token, as the tokeniser splits on whitespace.
_NO_TOKEN_SENTINEL = " "


def unpivot_fields(df: DataFrame, fields: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``text``, with one row per input row and field."""
    return df.unpivot(list(id_cols), list(fields), "field_name", "text")


def count_distinct_texts(
    df: DataFrame, fields: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return each field's distinct texts with their row count (``copies``) and ``tokens``."""
    text_counts = (
        unpivot_fields(df, fields, *group_cols)
        .groupBy(*group_cols, "field_name", "text")
        .agg(count("*").alias("copies"))
    )
    return text_counts.withColumn("tokens", tokens(col("text")))


def with_field_placeholders(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each field, so that grouping by ``field_name`` also reports fields without rows."""
    return df.unionByName(
        create_local_dataframe(df.sparkSession, "field_name string", fields),
        allowMissingColumns=True,
    )


def _explode_tokens(
    df: DataFrame, fields: Sequence[str], *group_cols: str
) -> DataFrame:
    """Explode each distinct text into one row per ``token``; a text without tokens gets one row with a null token."""
    return (
        count_distinct_texts(df, fields, *group_cols)
        .withColumn("token", explode_outer("tokens"))
        .drop("tokens")
    )


def count_tokens(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count each token's ``occurrences`` and the ``entries`` that contain it, per field."""
    # Append the distinct tokens to the full list, so that a single explode produces both counts.
    exploded_tokens = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "at", "token"
    )
    in_full_list = col("at") < col("length")
    copies = col("copies")
    return (
        count_distinct_texts(df, fields)
        .select("field_name", "copies", size("tokens").alias("length"), exploded_tokens)
        .groupBy(TOKEN_KEYS)
        .agg(
            sum_if(in_full_list, copies).alias("occurrences"),
            sum_if(~in_full_list, copies).alias("entries"),
        )
    )


def compute_cutoff_stats(
    df: DataFrame, fields: Sequence[str], min_counts: Sequence[int]
) -> DataFrame:
    """Count the retained tokens and occurrences, and the rows left without tokens, per field and minimum count."""
    token = col("token")
    copies = col("copies")
    frequency = col("frequency")
    occurrences = _explode_tokens(df, fields).fillna({"token": _NO_TOKEN_SENTINEL})
    with_frequency = with_group_aggregates(
        occurrences,
        TOKEN_KEYS,
        salt_by=["text"],
        frequency=F.sum(when(token != _NO_TOKEN_SENTINEL, copies)),
    )
    # A row retains at least one token as long as its most frequent token meets the minimum count.
    texts_and_tokens = with_frequency.groupingSets(
        [["field_name", "text"], TOKEN_KEYS], "field_name", "text", "token"
    ).agg(F.max(frequency).alias("frequency"), F.max(copies).alias("copies"))
    meets_min_count = coalesce(frequency >= col("min_count"), lit(False))
    return (
        with_field_placeholders(texts_and_tokens, fields)
        .withColumn("min_count", explode(lit(list(min_counts))))
        .groupBy("field_name", "min_count")
        .agg(
            count_if(token.isNotNull() & meets_min_count).alias("tokens_kept"),
            sum_if(token.isNotNull() & meets_min_count, frequency).alias(
                "occurrences_kept"
            ),
            sum_if(col("text").isNotNull() & ~meets_min_count, copies).alias(
                "entries_lost"
            ),
        )
    )


def compute_coverage(
    df: DataFrame, fields: Sequence[str], vectors: DataFrame, group_col: str
) -> DataFrame:
    """Count out-of-vocabulary tokens and rows with no in-vocabulary token, per field and ``group_col`` value."""
    known_tokens = vectors.select(*TOKEN_KEYS, lit(True).alias("is_known"))
    text_coverage = (
        join_lookup(
            _explode_tokens(df, fields, group_col),
            known_tokens,
            TOKEN_KEYS,
            salt_by=["text"],
        )
        .groupBy("field_name", group_col, "text", "copies")
        .agg(
            count("token").alias("length"),
            count("is_known").alias("known"),
            collect_set(when(col("is_known").isNull(), col("token"))).alias("unknown"),
        )
    )
    # Each text is exploded into one row per unknown token. Count its copies only on the first to avoid double counting.
    first_row_copies = when(col("at") > 0, 0).otherwise(col("copies"))
    token_count = col("length")
    known_count = col("known")
    return (
        text_coverage.select("*", posexplode_outer("unknown").alias("at", "token"))
        .groupBy("field_name", group_col)
        .agg(
            F.sum(first_row_copies).alias("entries"),
            F.sum(first_row_copies * token_count).alias("occurrences"),
            F.sum(first_row_copies * (token_count - known_count)).alias(
                "unknown_occurrences"
            ),
            count_distinct("token").alias("unknown_tokens"),
            sum_if(known_count == 0, first_row_copies).alias("blind_entries"),
        )
    )
