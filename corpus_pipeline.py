"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Each stage consumes the full output of the previous one. Its result is checkpointed to Parquet and read back, so losing
executors only requires recomputing the current stage. All stages except the last preserve their input columns,
regardless of name, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from scholarloom.llm import (
    decontamination,
    jobs,
    language_id,
    line_dedup,
    near_duplicates,
)
from scholarloom.session import build_session
from scholarloom.sources.tables import Output


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, such as texts that are null, empty or have no letters.

    The model is trained on the documents' own language labels. Rows with a null label or id are scored like any other,
    as is each duplicate row.
    """
    return language_id.filter_by_language_score(docs, jobs.language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Null texts and rows with a null id pass through unchanged. Duplicate
    rows all get the same result.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are not clustered and are kept. Duplicate rows are kept or dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark table in ``sf_dir``.

    Rows with no words or a null id are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Null text is treated as empty."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a table named after each to ``output`` or scratch space."""
    output_folder = Output(spark, output)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write each stage's table to")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source, arguments.output)
