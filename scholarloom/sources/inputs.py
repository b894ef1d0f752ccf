"""Read input tables using their declared schemas.

A table ``name`` in a ``source`` folder resolves to the table a job committed there, falling back to the Parquet file
or folder ``<name>.parquet``. One job's output folder can therefore be the next job's source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, convert_timezone, lit, xxhash64

from scholarloom.functions.text import strip_whitespace
from scholarloom.sources import files
from scholarloom.sources.schemas import INPUT_SCHEMAS, MODEL_TABLES, TEXT_FIELDS
from scholarloom.sources.tables import Table


def locate_table(
    spark: SparkSession, source: str, name: str, *, required: bool = True
) -> Table | str:
    """Return the committed table, falling back to the plain Parquet path.

    If neither exists, raise ``FileNotFoundError`` when ``required``, and otherwise return an empty table.
    """
    table = Table(spark, f"{source}/{name}", INPUT_SCHEMAS[name])
    parquet_path = f"{source}/{name}.parquet"
    if not table.exists():
        if files.exists(spark, parquet_path):
            return parquet_path
        if required:
            raise FileNotFoundError(
                f"{source} holds neither {name}.parquet nor a finished table {name}"
            )
    return table


def read_table(
    spark: SparkSession, source: str, name: str, *, required: bool = True
) -> DataFrame:
    """Read an input table. A missing table raises an error if ``required``, and otherwise reads as empty."""
    table_or_path = locate_table(spark, source, name, required=required)
    if isinstance(table_or_path, str):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_or_path)
    return (
        exclude_tombstoned(table_or_path.read(), source)
        if name == "article_documents"
        else table_or_path.read()
    )


def withdrawn_documents(spark: SparkSession, folder: str) -> Table:
    """Return the folder's tombstone table: the ids of documents whose response was superseded by a later attempt."""
    return Table(spark, f"{folder}/withdrawn_documents", "doc_id bigint")


def exclude_tombstoned(df: DataFrame, folder: str) -> DataFrame:
    """Filter out rows whose ``doc_id`` is tombstoned in the folder's document store."""
    tombstones = withdrawn_documents(df.sparkSession, folder)
    return (
        df.join(tombstones.read(), "doc_id", "left_anti") if tombstones.exists() else df
    )


def read_model_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the model tables as of the last completed training run, even if a later run wrote only some of them."""
    tables = [
        Table(spark, f"{folder}/{name}", INPUT_SCHEMAS[name]) for name in MODEL_TABLES
    ]
    final_commit = tables[-1].latest()
    if final_commit and all(table.has(final_commit.label) for table in tables):
        return [table.read(final_commit.label) for table in tables]
    return [read_table(spark, folder, name) for name in MODEL_TABLES]


def fingerprint(spark: SparkSession, source: str, name: str | None = None) -> str:
    """Hash the file metadata of a table (by default, the whole folder) to detect changes without opening any files."""
    location = f"{source}/{{{name},{name}.parquet}}" if name else source
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.select(F.hex(digest)).first()[0] or "0"


def read_complete_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read the author entries used as model input: those with no null text fields."""
    return read_table(spark, source, "author_entries").dropna(subset=TEXT_FIELDS)


def read_exported_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files, which may be compressed.

    Each non-blank line becomes a ``doc``, with its file's modification time in UTC as ``stored_at``.
    """
    lines = spark.read.text(folder, pathGlobFilter="*.{json,jsonl}*")
    stored_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    return lines.filter(strip_whitespace(col("value")) != "").select(
        col("value").alias("doc"), stored_at.alias("stored_at")
    )


def read_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Read one ``keyword`` per line from a text file or a folder of text files, skipping blank lines."""
    lines = spark.read.text(location)
    return lines.select(strip_whitespace(col("value")).alias("keyword")).filter(
        col("keyword") != ""
    )
