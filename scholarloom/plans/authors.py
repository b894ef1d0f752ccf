"""Reports on the authors, affiliations and journals in the author table, using exact string matching."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from scholarloom.functions.columns import sum_if
from scholarloom.functions.text import null_if_empty
from scholarloom.operators.identities import resolve_persons
from scholarloom.operators.partitioning import top_per_group
from scholarloom.sources.inputs import read_complete_entries, read_table
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import PERSON_FIELDS
from scholarloom.sources.tables import Output

# The error bound of a frequent-items sketch is this factor times the row count divided by the number of tracked items.
_SKETCH_ERROR = 3.5
_MAX_TRACKED = 1_000_000
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def author_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarise papers, journals, active years and affiliations per author name, which also reveals ambiguous names."""
    entries = read_table(spark, source, "author_entries").filter(col("author") != "")
    year = when(
        col("pub_year").rlike(r"\A[1-9][0-9]{3}\z"), col("pub_year").try_cast("int")
    )
    publication_stats = entries.groupBy("author").agg(
        count_distinct("paper_id").alias("papers"),
        count_distinct(null_if_empty(col("journal_name"))).alias("journals"),
        F.min(year).cast("string").alias("first_year"),
        F.max(year).cast("string").alias("last_year"),
    )
    most_papers_first = struct(-col("papers"), "affiliation")
    affiliation_stats = (
        entries.filter(col("affiliation") != "")
        .groupBy(*PERSON_FIELDS)
        .agg(count_distinct("paper_id").alias("papers"))
        .groupBy("author")
        .agg(
            count("*").alias("affiliations"),
            min_by("affiliation", most_papers_first).alias("main_affiliation"),
        )
    )
    return (
        publication_stats.join(affiliation_stats, "author", "left")
        .fillna({"affiliations": 0})
        .select(
            "author",
            "papers",
            "journals",
            "affiliations",
            "first_year",
            "last_year",
            "main_affiliation",
        )
    )


def resolve_author_identities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign a ``person_id`` to every named author entry, merging spelling variants and disambiguating shared names.

    Entries with the same name resolve to one person if they are transitively linked by shared papers, affiliations or
    co-authors. Unlike the reports, this job normalises case, whitespace and Unicode form.
    """
    persons = resolve_persons(read_table(spark, source, "author_entries"))
    return Output(spark, output).publish("author_identities", persons)


def journal_year_output(spark: SparkSession, source: str) -> DataFrame:
    """Count entries, papers, persons and affiliations per journal and year, per journal, and overall."""
    group_cols = ["journal_name", "pub_year"]
    entity_cols = ["paper_id", *PERSON_FIELDS]
    # Deduplicate papers, persons and affiliations per journal and year, so every rollup level aggregates fewer rows.
    grouping_sets = [
        [*group_cols, "paper_id"],
        [*group_cols, *PERSON_FIELDS],
        [*group_cols, "affiliation"],
    ]
    entity_counts = (
        read_complete_entries(spark, source)
        .groupingSets(grouping_sets, *group_cols, *entity_cols)
        .agg(count("*").alias("entries"))
    )

    def build_rollup_key(level: str, *level_cols: str) -> Column:
        columns = [
            (col(column) if column in level_cols else lit("")).alias(column)
            for column in group_cols
        ]
        return struct(lit(level).alias("level"), *columns)

    rollup_keys = array(
        build_rollup_key("year", *group_cols),
        build_rollup_key("journal", "journal_name"),
        build_rollup_key("all"),
    )
    # Emit a grand total row even when the input is empty.
    grand_total = create_local_dataframe(
        spark, "level string, journal_name string, pub_year string", ["all"], [""], [""]
    )
    return (
        entity_counts.select(inline(rollup_keys), *entity_cols, "entries")
        .groupBy("level", *group_cols, *entity_cols)
        .agg(F.sum("entries").alias("entries"))
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            sum_if(col("paper_id").isNotNull(), col("entries")).alias("entries"),
            count("paper_id").alias("papers"),
            count("author").alias("authors"),
            (count("affiliation") - count("author")).alias("affiliations"),
        )
    )


def top_affiliations_by_category(
    spark: SparkSession, source: str, *, places: int = 10
) -> DataFrame:
    """Rank the affiliations with the most papers in each subject category."""
    category_col = "article_categories"
    entries = read_table(spark, source, "author_entries").filter(
        (col(category_col) != "") & (col("affiliation") != "")
    )
    paper_counts = entries.groupBy(category_col, "affiliation").agg(
        count_distinct("paper_id").alias("papers")
    )
    category_totals = entries.groupBy(category_col).agg(
        count_distinct("paper_id").alias("total")
    )
    return (
        top_per_group(
            paper_counts, [category_col], [desc("papers"), "affiliation"], places
        )
        .join(category_totals, category_col)
        .select(
            category_col,
            "place",
            "affiliation",
            "papers",
            (col("papers") / col("total")).alias("share"),
        )
    )


def approx_frequent_affiliations(
    spark: SparkSession, source: str, *, share: float = 0.005
) -> DataFrame:
    """Find the affiliations that account for at least ``share`` of the entries, and so influence training the most.

    Only sketches are shuffled. The threshold is 10% below ``share``, and the sketches are sized to keep their error
    within that margin, so there are no false negatives. Raises ``ValueError`` if ``share`` would require larger
    sketches than Spark allows.
    """
    sketch_size = math.ceil(_SKETCH_ERROR / (0.1 * share))
    if sketch_size > _MAX_TRACKED:
        raise ValueError(f"a share of {share} is too small for a sketch to guarantee")
    threshold = 0.9 * share
    max_items_tracked = lit(sketch_size)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "affiliation", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    candidates = call_function(
        "approx_top_k_estimate", "sketch", lit(int(2 / threshold))
    )
    return (
        read_table(spark, source, "author_entries")
        .filter(col("affiliation") != "")
        .select("affiliation", (spark_partition_id() % _SKETCH_GROUPS).alias("part"))
        .groupBy("part")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows; a global aggregation over zero sketches would fail.
        .groupBy(lit("everything"))
        .agg(F.sum("rows").alias("total"), merged_sketch.alias("sketch"))
        .select(inline(candidates).alias("affiliation", "entries"), "total")
        .filter(col("entries") >= threshold * col("total"))
    )
