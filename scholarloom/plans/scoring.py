"""Score the author table with a saved model and profile the resulting clusters.

``model`` is the folder containing the model's three tables, such as a training job's output. It defaults to ``source``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count

from scholarloom.operators.cluster_quality import compute_agreement
from scholarloom.operators.extraction import (
    is_quarantined,
    null_field_conditions,
    quarantine_rows,
)
from scholarloom.operators.model import ClusterModel
from scholarloom.operators.partitioning import top_per_group
from scholarloom.operators.vocabulary import unpivot_fields
from scholarloom.sources.inputs import (
    read_complete_entries,
    read_model_tables,
    read_table,
)
from scholarloom.sources.schemas import INPUT_SCHEMAS, TEXT_FIELDS
from scholarloom.sources.tables import Output, Table

PROFILED_FIELDS = ("journal_name", "pub_year", "article_categories", "affiliation")


def load_model(spark: SparkSession, folder: str) -> ClusterModel:
    """Load the author clustering model from the tables in ``folder``."""
    return ClusterModel.from_tables(*read_model_tables(spark, folder))


def get_scored_table(output: Output, name: str = "scored_entries") -> Table:
    """Return the table for scored author entries. Its quarantine holds entries with a null field."""
    base_schema = "entry_id bigint, extracted_at timestamp_ntz, x double, y double, z double, centre_id bigint NOT NULL"
    return output.table(
        name,
        f"{base_schema}, distance double",
        f"{INPUT_SCHEMAS['author_entries']}, reason string",
    )


def score_or_quarantine(entries: DataFrame, model: ClusterModel) -> DataFrame:
    """Score complete entries and quarantine the rest, producing the rows for :func:`get_scored_table`."""
    scored = model.score(
        entries.dropna(subset=TEXT_FIELDS), ["entry_id", "extracted_at"]
    )
    quarantined = quarantine_rows(entries, **null_field_conditions(TEXT_FIELDS)).filter(
        is_quarantined()
    )
    return scored.unionByName(quarantined, allowMissingColumns=True)


def score_author_entries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute each complete author entry's coordinates, nearest centre and distance using a saved model."""
    rows = score_or_quarantine(
        read_table(spark, source, "author_entries"), load_model(spark, model or source)
    )
    return (
        get_scored_table(Output(spark, output))
        .replace(rows)
        .read()
        .drop("extracted_at")
    )


def cluster_profiles(
    spark: SparkSession, source: str, *, model: str | None = None, places: int = 5
) -> DataFrame:
    """Return the most frequent journals, years, categories and affiliations in each cluster."""
    scored = load_model(spark, model or source).score(
        read_complete_entries(spark, source), PROFILED_FIELDS
    )
    group_keys = ["centre_id", "field_name"]
    entry_count = col("entries")
    counts = (
        unpivot_fields(scored, PROFILED_FIELDS, "centre_id")
        .groupBy(*group_keys, "text")
        .agg(count("*").alias("entries"))
    )
    # Add the cluster size as a subtotal row with null text, which always ranks first in its group.
    with_subtotals = counts.groupingSets(
        [[*group_keys, "text"], group_keys], *group_keys, "text"
    ).agg(F.sum(entry_count).alias("entries"))
    return (
        top_per_group(
            with_subtotals,
            group_keys,
            [entry_count.desc(), asc_nulls_first("text")],
            places + 1,
        )
        .select(
            *group_keys,
            (col("place") - 1).alias("place"),
            col("text").alias("field_value"),
            entry_count,
            (
                entry_count / F.max(entry_count).over(Window.partitionBy(*group_keys))
            ).alias("share"),
        )
        .filter(col("place") > 0)
    )


def cluster_category_agreement(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Compute the purity and normalised mutual information of the clusters against the subject categories."""
    scored = load_model(spark, model or source).score(
        read_complete_entries(spark, source), ["article_categories"]
    )
    contingency = scored.groupBy("centre_id", "article_categories").agg(
        count("*").alias("entries")
    )
    metrics = compute_agreement(contingency, "centre_id", "article_categories").drop(
        "adjusted_rand"
    )
    return metrics.withColumnsRenamed(
        {"left_labels": "clusters", "right_labels": "categories"}
    )
