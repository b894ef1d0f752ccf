"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds the next."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scholarloom import cli
from scholarloom.llm import jobs
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_dataframe,
    sorted_rows,
    make_random_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = make_random_text(100, 30)


@pytest.fixture
def corpus_folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus_folder, output):
    passage = make_random_text(1, 60)
    texts = {
        1: f"{make_random_text(2, 300)}\n{passage}",
        2: f"{passage}\n{make_random_text(3, 40)}",
        3: passage,
        4: f"{make_random_text(2, 300)} more\n{passage} more",
        5: f"{make_random_text(4, 100)} {BENCHMARK_QUESTION}",
        6: "12345",
        7: None,
        8: make_random_text(5, 3000),
    }
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    documents_df = with_clashing_columns(
        make_dataframe(spark, [*rows, rows[-1]], DOCUMENT_SCHEMA)
    )
    documents_df.write.parquet(f"{corpus_folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, corpus_folder, output)

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}/0*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 8, 8],
        [1, 2, 4, 5, 8, 8],
        [1, 2, 5, 8, 8],
        [1, 2, 8, 8],
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    expected_deduped_row = (
        2,
        make_random_text(3, 40),
        None,
        None,
        len(make_random_text(3, 40)),
        *["extra"] * len(CLASHING_COLUMNS),
    )
    assert stage_dfs[-1].filter("doc_id = 2").first() == expected_deduped_row
    assert (
        sorted(row.doc_id for row in packed_df.filter("start = 0").collect())
        == doc_ids_by_stage[-1]
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, corpus_folder, name, stage
):
    empty_text_rows = [
        (1, None, "xx", "web", 0),
        (2, "", None, None, None),
        (None, None, None, None, None),
    ]
    valid_text_rows = [
        *[(3, make_random_text(3, 60), "xx", "web", None)] * 2,
        (None, make_random_text(4, 60), "xx", None, 7),
    ]
    valid_text_rows.append((5, make_random_text(5, 30_000), None, "web", 1))
    result_df = stage(
        spark,
        make_dataframe(spark, empty_text_rows + valid_text_rows, DOCUMENT_SCHEMA),
        corpus_folder,
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(
            empty_text_rows + valid_text_rows
        )
    else:
        assert sorted_rows(result_df) == sorted_rows(
            valid_text_rows
            if name == "language_id"
            else empty_text_rows + valid_text_rows
        )


def test_line_dedup_stage_removes_short_duplicates(spark, corpus_folder):
    # The boilerplate is synthetic test data.
    rows = [
        (doc_id, f"{make_random_text(doc_id, 20)}\nAll rights reserved.")
        for doc_id in (1, 2)
    ]
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_dataframe(spark, rows), corpus_folder
    )
    assert sorted_rows(deduped_df) == [rows[0], (2, make_random_text(2, 20))]


def test_cli_runs_corpus_job(spark, tiny, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["url_verdicts", "--input", tiny, "--output", output], [jobs])
    assert (
        len(cli.discover_jobs([jobs])) == 10
        and "verdict" in spark.read.parquet(f"{output}/url_verdicts/0*").columns
    )


def test_handles_empty_corpus(spark, corpus_folder):
    make_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_folder).isEmpty()
