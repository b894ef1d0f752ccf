"""Test the positional index and benchmark contamination detection against brute-force text scans."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from scholarloom.llm import jobs, jobs_sql
from scholarloom.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    index_corpus,
)
from scholarloom.llm.positional_index import find_phrases
from tests.llm.support import (
    ascii_lower,
    make_dataframe,
    sorted_rows,
    make_random_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)))


def get_contamination_results(documents: list[tuple], items: list[tuple]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words(text)) - 12, bool(words(text)))):
            item_ids_by_ngram[words(text)[start : start + 13]].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in dict(documents).items():
        doc_words = words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[doc_words[start : start + length]] - {
                        None
                    }
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(doc_words),
                "n_hit": len(hit_positions),
                "item_ids": sorted(item_ids),
                "n_items": len(item_ids),
            }
            | {
                "items_sha256": hashlib.sha256(
                    ",".join(sorted(map(str, item_ids))).encode()
                ).hexdigest()
            }
            | {
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(doc_words)
            }
        )
    return [result for result in results if result["doc_id"] is not None]


def test_matches_reference_on_sample_corpus(spark, sample, without_python):
    documents = [(row["doc_id"], row["text"]) for row in load_rows(sample, "documents")]
    expected = get_contamination_results(
        documents, [tuple(row.values()) for row in load_rows(sample, "benchmark")]
    )
    assert any(row["contaminated"] for row in expected)
    result_df = jobs.benchmark_contamination(spark, sample)
    assert_same_rows(result_df, expected)
    assert_same_rows(result_df, run_sql(sample, jobs_sql.BENCHMARK_CONTAMINATION))


def test_handles_document_and_benchmark_edge_cases(spark, either_plan):
    question = make_random_text(1, 20)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Élan, ÉLAN!"),
        (3, "la " * 14),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "nameless item"), (6, "needle")]
    documents = [
        (1, question.upper().replace(" ", "_\n")),
        (2, " ".join(question.split()[:12])),
        (3, f"{make_random_text(2, 30_000)} {question}"),
        (4, "élan élan ÉLAN Élan"),
        (5, "la " * 40),
        (5, "la " * 40),
        (6, None),
        (7, ""),
        (8, "a nameless item"),
        (9, "needle " + "hay " * 19),
        (10, "needle " + "hay " * 20),
        (None, question),
    ]
    corpus_df, benchmark_df = (
        with_clashing_columns(make_dataframe(spark, *args))
        for args in ((documents,), (items, BENCHMARK_SCHEMA))
    )
    assert_same_rows(
        measure_contamination(index_corpus(corpus_df), benchmark_df),
        get_contamination_results(documents, items),
    )
    decontaminated_df = drop_contaminated(corpus_df, benchmark_df)
    assert decontaminated_df.columns == corpus_df.columns
    assert {row.doc_id for row in decontaminated_df.collect()} == {2, 3, 6, 7, 10, None}


def test_handles_empty_corpus_or_benchmark(spark):
    assert measure_contamination(
        index_corpus(make_dataframe(spark, [])),
        make_dataframe(spark, [(1, "a")], BENCHMARK_SCHEMA),
    ).isEmpty()
    result_df = measure_contamination(
        index_corpus(make_dataframe(spark, [(1, "a b")])),
        make_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert sorted_rows(result_df) == [(1, 2, 0, [], False)]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches(spark, slop):
    rng = random.Random(slop)
    documents = [(doc_id, rng.choices("abcdef", k=60)) for doc_id in range(12)]
    phrases = [
        (phrase_id, rng.sample("abcdef", size))
        for phrase_id, size in enumerate([0, 1, 2, 3, 3, 4, 5])
    ]
    expected = []
    for phrase_id, terms in phrases[1:]:
        for doc_id, doc_words in documents:
            for start in range(-len(terms), len(doc_words)):
                term_positions = [
                    [
                        pos
                        for pos, word in enumerate(doc_words)
                        if word == term and 0 <= pos - offset - start <= slop
                    ]
                    for offset, term in enumerate(terms)
                ]
                is_exact = [
                    start + offset in positions
                    for offset, positions in enumerate(term_positions)
                ]
                if all(term_positions) and any(is_exact):
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            min(map(min, term_positions)),
                            max(map(max, term_positions)),
                            all(is_exact),
                        )
                    )
    index = index_corpus(
        make_dataframe(
            spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in documents]
        )
    )
    matches_df = find_phrases(
        index,
        make_dataframe(spark, phrases, "phrase_id int, terms array<string>"),
        slop,
    )
    assert sorted_rows(matches_df) == sorted_rows(expected)


def test_slop_matches_phrase_with_inserted_words(spark):
    item_words = make_random_text(3, 13).split()
    index = index_corpus(
        make_dataframe(
            spark, [(1, " ".join([*item_words[:6], "well", *item_words[6:]]))]
        )
    )
    benchmark_df = make_dataframe(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    assert [
        measure_contamination(index, benchmark_df, slop=slop).first().n_hit
        for slop in (0, 1)
    ] == [0, 14]
