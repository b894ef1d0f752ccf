"""Helpers for trimming and tokenising text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    split,
    when,
)

ASCII_WHITE_SPACE = " \t\n\v\f\r"
# All Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: Column) -> Column:
    """Replace null with ``''``."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace ``''`` with null."""
    return nullif(text, lit(""))


def is_null_or_empty(text: Column) -> Column:
    """Check whether the text is null or empty."""
    return or_empty(text) == ""


def is_ascii_whitespace(text: Column) -> Column:
    """Check whether the text is non-empty and contains only ASCII whitespace."""
    return text.rlike(r"\A\s++\z")


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens exactly like Spark ML's ``Tokenizer``, using expressions Catalyst can optimise.

    Each ASCII whitespace character is a delimiter and only trailing empty tokens are dropped, so ``''`` yields one
    empty token while whitespace-only text yields none.
    """
    # ``split`` recompiles its regex for every row unless the pattern is a single character.
    normalised = regexp_replace(lower(text), r"[\t-\r]", " ")
    return when(is_ascii_whitespace(text), array()).otherwise(
        split(rtrim(normalised), " ")
    )


def tokenise(texts: pa.Array) -> pa.ListArray:
    """Arrow equivalent of :func:`tokens` for use on executors. The input must not contain nulls."""
    # Arrow lowercases each character independently, which is wrong for a final sigma and a dotted capital I.
    lowered = pa.array(
        [text.lower() for text in texts.to_numpy(zero_copy_only=False)], pa.string()
    )
    trimmed = pc.ascii_rtrim(lowered, ASCII_WHITE_SPACE)
    token_lists = pc.split_pattern(
        pc.replace_substring_regex(trimmed, r"[\t-\r]", " "), " "
    )
    is_blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(lowered, ""))
    return pc.if_else(is_blank, pa.scalar([], token_lists.type), token_lists)
