"""Deleting later copies of repeated runs of lines, found with a suffix array. Built-in expressions only.

Every line becomes a 64-bit id. A line that occurs once can be in no repeat, so it only divides its document into
stretches of recurring lines, and the suffix array is built over those. All occurrences of a run then lie in one
interval of that array, and all but the interval's earliest are later copies. Texts themselves are never sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scholarloom.functions.columns import index_range
from scholarloom.llm.suffix_array import find_lcp_intervals, build_suffix_array
from scholarloom.operators.partitioning import prepare_join_side, prefilter_by_bitmap
from scholarloom.sources.workspace import keeping_only_the_last, materialise

# One character and its line break. Every run has that, except a lone empty line, which only parts paragraphs.
MIN_RUN_CHARS = 2


def dedup_lines(documents: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Every row with the lines of :func:`copied_runs` taken out of its ``text``.

    Adds ``n_lines`` (before), ``n_removed`` and ``removed_runs``, the ``first`` and ``last`` line number from 0 of each
    run taken out. Columns of these names are replaced and all others kept. A text that loses every line becomes empty.
    A null text stays null and has no lines. Repeated rows are one document and get the same result; a row without a
    ``doc_id`` is left as it is. An empty table gives an empty one.
    """
    listed = sort_array(collect_list(struct("first", "last"))).alias("removed_runs")
    with keeping_only_the_last():
        per_document = materialise(
            find_duplicate_runs(documents, min_chars).groupBy("doc_id").agg(listed)
        )
    runs = coalesce("removed_runs", array())
    removed = flatten(transform(runs, lambda run: sequence(run["first"], run["last"])))
    lines = F.split(col("text").cast("string"), "\n")
    # The list of one binds the lines to a name; otherwise the text would be split again for every line that stays.
    remaining = transform(
        array(lines),
        lambda own: transform(
            array_except(index_range(size(own)), removed), lambda at: own[at]
        ),
    )[0]
    return _join_duplicate_runs(
        documents.drop("removed_runs"), per_document
    ).withColumns(
        {
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed": size(removed).cast("long"),
            "text": when(size(runs) > 0, array_join(remaining, "\n")).otherwise(
                col("text")
            ),
            "removed_runs": runs,
        }
    )


def find_duplicate_runs(
    documents: DataFrame, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """The maximal runs of lines that repeat earlier text, as ``doc_id`` with the ``first`` and ``last`` line from 0.

    A line is a copy if it lies in a run of whole lines, of at least ``min_chars`` characters with a line break each,
    that also starts at an earlier place: in a document with a lower id or further up in the same one. The first
    occurrence of anything therefore stays. By default every later copy goes, however short, but an empty line only
    along with a neighbour. Lines end at ``\\n`` and are compared exactly. No task holds more than one document's lines
    at a time, however often a line recurs.
    """
    symbols = materialise(_labelled(_find_repeated_lines(documents), min_chars))
    intervals = find_lcp_intervals(build_suffix_array(symbols), col("label.depths"))
    originals = intervals.select("label.doc_id", "label.line", "depth")
    runs = symbols.select(
        "label.doc_id", "label.line", explode("label.depths").alias("depth")
    )
    copies = runs.join(originals, ["doc_id", "line", "depth"], "left_anti")

    along = Window.partitionBy("doc_id").orderBy("line", "depth")
    end = col("line") + col("depth")
    reached = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.withColumn(
            "opens", when(reached.isNull() | (col("line") > reached), col("line"))
        )
        .withColumn("first", F.max("opens").over(along))
        .groupBy("doc_id", "first")
        .agg((F.max(end) - 1).alias("last"))
    )


def _join_duplicate_runs(documents: DataFrame, per_document: DataFrame) -> DataFrame:
    """Left-join the runs, which grow with the corpus. Nearly all texts without any stay where they are read."""
    touched = prefilter_by_bitmap(documents, per_document, "doc_id").join(
        per_document.hint("shuffle_hash"), "doc_id", "left"
    )
    return touched.unionByName(
        prefilter_by_bitmap(documents, per_document, "doc_id", passing=False),
        allowMissingColumns=True,
    )


def _find_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` number, id (``symbol``) and ``chars`` of the lines that occur more than once."""
    split = posexplode(F.split(col("text").cast("string"), "\n")).alias(
        "line", "content"
    )
    lines = materialise(
        documents.dropna(subset="doc_id")
        .select("doc_id", split)
        .select(
            "doc_id",
            "line",
            xxhash64("content").alias("symbol"),
            (length("content") + 1).alias("chars"),
        )
    )
    recurring = prepare_join_side(
        lines.groupBy("symbol").count().filter(col("count") > 1).select("symbol")
    )
    return lines.join(recurring, "symbol", "left_semi")


def _labelled(lines: DataFrame, min_chars: int) -> DataFrame:
    """The lines as sequences for the suffix array, labelled with their place and the run lengths worth looking up.

    A run that is long enough is covered by those of its parts that are long enough but would not be without their two
    outer lines. Only these ``depths`` need looking up, and there are at most three per line on average.
    """
    in_document = Window.partitionBy("doc_id").orderBy("line", "symbol")
    stretch = Window.partitionBy("doc_id", "stretch")
    in_order = stretch.orderBy("before")
    shortest = (
        count("*").over(in_order.rangeBetween(0, max(min_chars, 1) - 1)).cast("int")
    )
    longest = lead("shortest", 1, 0).over(in_order) + 1
    long_enough = F.sum("chars").over(stretch) - col("before") >= min_chars
    depths = when(long_enough, sequence("shortest", longest)).alias("depths")
    return (
        lines.withColumn("again", lag("line").over(in_document).eqNullSafe(col("line")))
        .filter(~col("again"))
        .withColumn("stretch", col("line") - row_number().over(in_document))
        .withColumn(
            "before", F.sum("chars").over(stretch.orderBy("line")) - col("chars")
        )
        .withColumn("shortest", shortest)
        .select(
            struct("doc_id", "stretch").alias("sequence"),
            col("line").alias("position"),
            "symbol",
            struct("doc_id", "line", depths).alias("label"),
        )
    )
