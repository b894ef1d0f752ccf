"""Test helpers for building small input tables and comparing results."""

import itertools
import random
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarloom.sources.schemas import INPUT_SCHEMAS

NOON = datetime(2024, 4, 1, 12)
_file_numbers = itertools.count()


def append_rows(data_dir: str | Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to an input table as a new Parquet part file. Missing columns are written as null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )
    pq.write_table(table, table_dir / f"part-{next(_file_numbers):05d}.parquet")
    return str(data_dir)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if Path(data_dir, f"{table_name}.parquet").exists():
                connection.register(
                    table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
                )
        return pa.table(connection.sql(sql))


def _is_float_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    actual = actual_df.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = expected.to_pylist()
    float_columns = [
        field.name for field in actual.schema if _is_float_type(field.type)
    ]

    def get_row_key(row: dict) -> str:
        return repr(
            [
                row[column]
                for column in actual.column_names
                if column not in float_columns
            ]
        )

    actual_rows = sorted(actual.to_pylist(), key=get_row_key)
    expected_rows = sorted(expected, key=get_row_key)
    key_pairs = itertools.zip_longest(
        map(get_row_key, actual_rows), map(get_row_key, expected_rows)
    )
    first_mismatch = next((pair for pair in key_pairs if pair[0] != pair[1]), None)
    assert (
        first_mismatch is None
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for column in float_columns:
        values = (
            np.array([row[column] for row in rows], float)
            for rows in (actual_rows, expected_rows)
        )
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-12, err_msg=column)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


_NON_NULLABLE_COLUMNS = {
    "keyword_searches": {"search_id", "crawl_id", "list_pos", "keyword", "queued_at"},
    "api_responses": {"response_id", "search_id", "keyword", "page", "fetched_at"},
    "article_documents": {"doc_id", "stored_at"},
    "article_records": {"record_id", "stored_at"},
    "author_entries": {"entry_id", "paper_id", "extracted_at"},
    "author_points": {"point_id"},
}


def _inject_nulls(value: object, rng: random.Random) -> object:
    if rng.random() < 0.02:
        return None
    if isinstance(value, dict):
        return {
            field_name: _inject_nulls(field_value, rng)
            for field_name, field_value in value.items()
        }
    return (
        [_inject_nulls(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def _assign_hot_key(table_name: str, row: dict, template_row: dict) -> dict:
    """Return a copy of the row reassigned to the hot key that a third of the table will share."""
    if table_name == "api_responses":
        return row | {
            "search_id": template_row["search_id"],
            "page": row["response_id"] // 3 + 1,
            "status": 200,
        }
    if table_name == "article_records":
        return row | {
            "article_info": row["article_info"]
            and row["article_info"] | {"article_id": "often stored"}
        }
    hot_key_columns = {
        "keyword_searches": ["crawl_id", "list_pos"],
        "article_documents": ["keyword", "doc"],
        "author_entries": ["author", "affiliation", "journal_name"],
        "author_points": ["pca_features"],
    }
    return row | {
        column: template_row[column] for column in hot_key_columns[table_name]
    }


def write_skewed_copy_with_nulls(source_dir: str, target_dir: Path) -> str:
    """Write shuffled copies of the tables, with random nulls in nullable columns and a third of rows on one hot key."""
    for table_name in INPUT_SCHEMAS:
        rows = load_rows(source_dir, table_name)
        if table_name in _NON_NULLABLE_COLUMNS:
            id_column = next(iter(rows[0]))
            template_row = next(
                row
                for row in rows
                if all(value not in (None, "") for value in row.values())
            )
            rows = [
                (
                    _assign_hot_key(table_name, row, template_row)
                    if row[id_column] % 3 == 0
                    else row
                )
                for row in rows
            ]
            for row in rows:
                # Seed with the row ID so that duplicate responses stay identical.
                rng = random.Random(row[id_column])
                row.update(
                    {
                        column: _inject_nulls(value, rng)
                        for column, value in row.items()
                        if column not in _NON_NULLABLE_COLUMNS[table_name]
                    }
                )
        random.Random(0).shuffle(rows)
        for part in range(3):
            append_rows(target_dir, table_name, rows[part::3])
    return str(target_dir)
