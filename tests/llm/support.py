"""Helpers for building small test corpora. All texts, pages, addresses and credentials in these tests are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scholarloom.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Column names that the operators use internally.
CLASHING_COLUMNS = "row count rank size start end offset line term position score kept root node key label host n_words".split()


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, schema, *zip(*rows)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def make_random_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu ra sen tor vil zu"
) -> str:
    """Generate random text in which repeated word sequences are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_string_array(*texts: str | None) -> pa.Array:
    return pa.array(texts, pa.string())


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
