"""Entity resolution for author entries.

Entries with the same name are linked by a shared paper, affiliation or co-author. The first two rules are cheap and
resolve most names. Co-author matching multiplies the row count, so it runs only for names that still span several
groups, and those pairs are shuffled once, as a few numeric columns.
"""

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_distinct, struct, when

from scholarloom.operators.connectivity import find_component_roots
from scholarloom.operators.partitioning import (
    join_selective,
    prepare_join_side,
    prefilter_by_bitmap,
    repartition_if_needed,
    with_group_aggregates,
)
from scholarloom.sources.workspace import materialise

# Unicode whitespace. Excludes four separator characters that Python treats as whitespace but Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def text_key(text: str | None) -> str:
    """Normalise text into a match key: apply NFC, lowercase, collapse whitespace and trim."""
    return _WHITE_SPACE.sub(
        " ", unicodedata.normalize("NFC", text or "").lower()
    ).strip(" ")


def resolve_persons(entries: DataFrame) -> DataFrame:
    """Return each named entry's ``name_key``, ``person_id`` (the person's lowest entry id) and ``papers`` count."""
    match_key_udf = arrow_udf(_build_match_keys, "string")
    match_keys = match_key_udf("author").alias("name_key"), match_key_udf(
        "affiliation"
    ).alias("affiliation_key")
    rows = materialise(
        repartition_if_needed(entries).select("entry_id", "paper_id", *match_keys)
    ).filter(col("name_key") != "")
    rows = materialise(_resolve_by_affiliation(rows))
    rows = _merge_persons(rows, _build_match_edges(rows, ["name_key", "paper_id"]))
    rows = _merge_persons(rows, _build_coauthor_edges(rows))

    paper_counts = prepare_join_side(
        rows.groupBy("person_id").agg(count_distinct("paper_id").alias("papers"))
    )
    return rows.join(paper_counts, "person_id").select(
        "entry_id", "name_key", "person_id", "papers"
    )


def _build_match_keys(texts: pa.Array) -> pa.Array:
    encoded = texts.fill_null("").dictionary_encode()
    return pa.array(map(text_key, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def _resolve_by_affiliation(rows: DataFrame) -> DataFrame:
    """Replace the affiliation with a ``person_id``: the lowest entry id with the same name and non-empty affiliation.

    The same id is used as the entry's ``coauthor`` id, which is null if it occurs on one paper and so cannot link any.
    """
    aggregates = {
        "lowest": F.min("entry_id"),
        "recurs": F.min("paper_id") < F.max("paper_id"),
    }
    min_entry_id = when(col("affiliation_key") != "", col("lowest"))
    return with_group_aggregates(
        rows, ["name_key", "affiliation_key"], salt_by=["entry_id"], **aggregates
    ).select(
        "entry_id",
        "paper_id",
        "name_key",
        coalesce(min_entry_id, "entry_id").alias("person_id"),
        when(col("recurs"), min_entry_id).alias("coauthor"),
    )


def _build_match_edges(rows: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    """Build edges from each ``person_id`` to the lowest one with the same values in ``match_columns``.

    Few keys are shared by different persons, and only the rows with those keys are joined back.
    """
    join_key = struct(*match_columns).alias("mark")
    id_ranges = rows.groupBy(*match_columns).agg(
        F.min("person_id").alias("lowest"), F.max("person_id").alias("highest")
    )
    shared_keys = id_ranges.filter(col("lowest") < col("highest")).select(
        join_key, "lowest"
    )
    return join_selective(
        rows.select(join_key, "person_id"), shared_keys, "mark"
    ).select("person_id", "lowest")


def _merge_persons(rows: DataFrame, edges: DataFrame) -> DataFrame:
    roots = prepare_join_side(
        find_component_roots(edges.toDF("a", "b")).withColumnRenamed(
            "node", "person_id"
        )
    )
    joined = rows.join(roots, "person_id", "left")
    return materialise(
        joined.withColumn("person_id", coalesce("root", "person_id")).drop("root")
    )


def _build_coauthor_edges(rows: DataFrame) -> DataFrame:
    """Build edges between groups that have the same name and share a co-author.

    A match involves two papers, so each name's largest paper is not expanded into co-authors: the co-authors of its
    other papers are looked up in it instead. The cost of a single large paper is therefore linear in its row count.
    """
    coauthors = materialise(
        rows.dropna(subset="coauthor")
        .select("paper_id", "coauthor", "name_key")
        .distinct()
    )
    coauthor_counts = prepare_join_side(coauthors.groupBy("paper_id").count())
    mentions = materialise(
        rows.select("name_key", "paper_id", "person_id")
        .distinct()
        .join(coauthor_counts, "paper_id")
    )
    name_aggregates = {
        "name_id": F.min("person_id"),
        "divided": F.min("person_id") < F.max("person_id"),
        "largest": F.max(struct("count", "paper_id", "person_id")),
    }
    coauthor_pairs = materialise(
        with_group_aggregates(
            mentions, ["name_key"], salt_by=["paper_id"], **name_aggregates
        )
        .filter(col("divided") & (col("paper_id") != col("largest.paper_id")))
        .join(coauthors.withColumnRenamed("name_key", "co_name"), "paper_id")
        .filter(col("co_name") != col("name_key"))
        .select("name_id", "person_id", "largest", "coauthor")
    )
    authorship_keys = coauthors.select(struct("paper_id", "coauthor").alias("place"))
    unmerged_pairs = coauthor_pairs.filter(col("person_id") != col("largest.person_id"))
    candidates = unmerged_pairs.withColumn(
        "place", struct("largest.paper_id", "coauthor")
    )
    largest_paper_matches = prefilter_by_bitmap(
        candidates, authorship_keys, "place"
    ).join(authorship_keys, "place", "left_semi")
    return _build_match_edges(coauthor_pairs, ["name_id", "coauthor"]).union(
        largest_paper_matches.select("person_id", "largest.person_id")
    )
