"""Parse author entries of the form ``Name(Affiliation)``. Only ASCII parentheses are treated as delimiters."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, substr, substring_index, when

from scholarloom.functions.columns import first_matching_label
from scholarloom.functions.text import strip_whitespace, is_null_or_empty


def extract_author_name(entry: Column) -> Column:
    """Return the text before the first opening parenthesis, or the whole entry if there is none."""
    return strip_whitespace(substring_index(entry, "(", 1))


def has_affiliation(entry: Column) -> Column:
    """Check whether the entry contains both an opening and a closing parenthesis, in any order."""
    return entry.contains("(") & entry.contains(")")


def extract_affiliation(entry: Column) -> Column:
    """Return the text between the first ``(`` and the first ``)``: null if either is missing, empty if reversed."""
    affiliation = substr(substring_index(entry, ")", 1), instr(entry, "(") + 1)
    return when(has_affiliation(entry), strip_whitespace(affiliation))


def classify_entry_format(entry: Column) -> Column:
    """Label an entry with the first format check it fails, or ``clean`` if it passes them all."""
    open_pos = instr(entry, "(")
    close_pos = instr(entry, ")")
    affiliation = extract_affiliation(entry)
    no_brackets = open_pos + close_pos == 0
    return first_matching_label(
        no_text=is_null_or_empty(entry),
        full_width=no_brackets & entry.rlike("[（）]"),
        no_brackets=no_brackets,
        unpaired=~has_affiliation(entry),
        reversed=close_pos < open_pos,
        nested=affiliation.contains("("),
        empty_affiliation=affiliation == "",
        empty_name=extract_author_name(entry) == "",
        trailing_text=strip_whitespace(substr(entry, close_pos + 1)) != "",
        otherwise="clean",
    )
