"""A positional inverted index of a corpus, with phrase and proximity search. Built-in expressions only.

The index is partitioned by document, as its source is. Building it therefore shuffles nothing, and the list of a
frequent word is spread over all files instead of filling one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    when,
)

from scholarloom.llm.columns import ascii_lower, empty_if_null
from scholarloom.operators.partitioning import prepare_join_side, prefilter_by_bitmap

WORD_PATTERN = r"[0-9a-z\P{ASCII}]+"
# So many of a phrase's rarest terms propose its matches. The lists of the others are consulted only at those places.
NUM_ANCHOR_TERMS = 2
_MATCH_KEYS = ("phrase_id", "doc_id", "start")


def words(column: str) -> Column:
    """A text's runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null has none."""
    return regexp_extract_all(ascii_lower(empty_if_null(column)), lit(WORD_PATTERN), 0)


def build_postings(documents: DataFrame) -> DataFrame:
    """The index's rows, to be stored as Parquet: ``doc_id``, ``position`` from 0 and ``term`` of every word.

    A document without words has one row with a null position and term. Rows without a ``doc_id`` are not indexed.
    """
    each_word = posexplode_outer(words("text")).alias("position", "term")
    return documents.dropna(subset="doc_id").select("doc_id", each_word)


def get_document_lengths(index: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every indexed document."""
    return index.groupBy("doc_id").agg(
        coalesce(F.max("position") + 1, lit(0)).cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every occurrence of the phrases, each a distinct ``phrase_id`` with a list of ``terms``, in a stored index.

    Less its offset in the phrase, every term of an exact match has the same position. In a proximity match these
    adjusted positions lie at most ``slop`` apart, which lets words be inserted or swapped; a word that a phrase repeats
    within that distance may then be matched by one word of the document.

    Returns ``phrase_id``, ``doc_id``, the ``first`` and ``last`` position matched, and whether the match is ``exact``.
    Repeated postings count once, and a phrase without terms matches nothing.
    """
    terms = _rank_terms_by_rarity(index, phrases)
    shift = explode(sequence(lit(0), lit(slop))).alias("shift")

    anchors = terms.filter(col("rarity") <= NUM_ANCHOR_TERMS)
    proposed = prepare_join_side(
        prefilter_by_bitmap(index, anchors, "term")
        .join(anchors.select("*", shift), "term")
        .withColumn("start", col("position") - col("offset") - col("shift"))
        .groupBy(*_MATCH_KEYS, "length")
        .agg(bit_count(bit_or(expr("shiftleft(1, rarity)"))).alias("found"))
        .filter(col("found") == least("length", lit(NUM_ANCHOR_TERMS)))
        .select(*_MATCH_KEYS)
    )
    expected = (
        proposed.join(terms, "phrase_id")
        .select("*", shift)
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )
    unshifted = size(collect_set(when(col("shift") == 0, col("offset"))))
    return (
        prefilter_by_bitmap(index, proposed, "doc_id")
        .join(expected.hint("merge"), ["doc_id", "position", "term"])
        .groupBy(*_MATCH_KEYS, "length")
        .agg(
            size(collect_set("offset")).alias("found"),
            unshifted.alias("unshifted"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        .filter((col("found") == col("length")) & (col("unshifted") > 0))
        .select(
            "phrase_id",
            "doc_id",
            "first",
            "last",
            (col("unshifted") == col("length")).alias("exact"),
        )
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each term of each phrase with its ``offset``, the phrase's ``length`` and its ``rarity``, 1 for the rarest."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_bytes = octet_length("term")
    frequencies = prepare_join_side(
        prefilter_by_bitmap(index, terms, "term").groupBy("term").count(), term_bytes
    )
    rarity = row_number().over(
        Window.partitionBy("phrase_id").orderBy(asc_nulls_first("count"), "offset")
    )
    return prepare_join_side(
        terms.join(frequencies, "term", "left")
        .withColumn("rarity", rarity)
        .drop("count"),
        term_bytes,
    )
