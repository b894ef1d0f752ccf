"""Column expressions for article fields."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_position, get, when

from scholarloom.functions.text import or_empty

# Language tag for a title or abstract in its original language.
ORIGINAL = "original"


def original_text(entries: Column) -> Column:
    """Return the text of the first original-language title or abstract, or null if the entry or its text is missing."""
    return get(
        entries["text"], array_position(entries["lang"], ORIGINAL).cast("int") - 1
    )


def original_text_or_empty(entries: Column) -> Column:
    """Like :func:`original_text`, but return ``''`` for missing text, so null means there is no original entry."""
    return when(
        array_contains(entries["lang"], ORIGINAL), or_empty(original_text(entries))
    )


def normalise_stored_value(value: Column) -> Column:
    """Convert a value from the typed store to the null convention used by extraction.

    The store represents a missing element as null and an empty one as ``''``. Extraction swaps the two: a missing
    element becomes ``''`` (accepted) and an empty one becomes null (rejected).
    """
    return when(value.isNull(), "").when(value != "", value)
