"""Column functions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
)

_HASH_BUCKETS = 1 << 53


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def empty_if_null(col_name: str) -> Column:
    """Cast the column to string and replace null with ``''``."""
    return coalesce(col(col_name).cast("string"), lit(""))


def deterministic_uniform(value: Column) -> Column:
    """Hash the value to a uniform number in [0, 1), so that task retries produce the same result."""
    return pmod(xxhash64(value), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
