"""Tests for the NumPy helpers and for row-level functions on all short strings of edge-case characters."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from scholarloom.functions import matrices
from scholarloom.functions.authors import (
    extract_affiliation,
    extract_author_name,
    classify_entry_format,
)
from scholarloom.functions.text import WHITE_SPACE, strip_whitespace, tokenise, tokens
from scholarloom.operators.vector_sums import sum_consecutive_groups
from scholarloom.sources.local import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_author_split_matches_brute_force(spark):
    texts = generate_all_strings("a😀() 　", 5)
    author_cols = extract_author_name(col("text")).alias("author"), extract_affiliation(
        col("text")
    ).alias("affiliation")
    expected = [{"text": text} | brute_force.split_author(text) for text in texts]
    assert_same_rows(
        create_local_dataframe(spark, "text string", texts).select(
            "text", *author_cols
        ),
        expected,
    )


def test_classifies_entry_formats(spark):
    expected_formats = {
        None: "no_text",
        "Ann（North）": "full_width",
        " ": "no_brackets",
        "Ann(North）": "unpaired",
        "x)y(z": "reversed",
        "P(A(B))": "nested",
        "(\xa0)": "empty_affiliation",
        "\t(A)": "empty_name",
        "Ann(A)(B)": "trailing_text",
        " Ann ( A )\n": "clean",
    }
    result_df = create_local_dataframe(
        spark, "text string", list(expected_formats)
    ).select("text", classify_entry_format(col("text")))
    assert dict(result_df.collect()) == expected_formats


def test_strip_whitespace_matches_python(spark):
    texts = [f"{char}{char}a{char}b{char}" for char in WHITE_SPACE + "​﻿\x00᠎"] + [
        WHITE_SPACE
    ]
    result_df = create_local_dataframe(spark, "text string", texts).select(
        "text", strip_whitespace(col("text"))
    )
    assert dict(result_df.collect()) == {text: text.strip() for text in texts}


def test_tokens_match_spark_ml_and_brute_force(spark):
    texts = generate_all_strings("A \n\v　 \x85", 4) + [
        "ΟΔΟΣ İSTANBUL\r\fÉCOLE",
        "a\x1cb\tc",
    ]
    df = create_local_dataframe(spark, "text string", texts)
    expected = [{"text": text, "tokens": brute_force.tokens(text)} for text in texts]
    assert_same_rows(df.withColumn("tokens", tokens(col("text"))), expected)
    assert_same_rows(
        Tokenizer(inputCol="text", outputCol="tokens").transform(df), expected
    )
    assert tokenise(pa.array(texts)).to_pylist() == [row["tokens"] for row in expected]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=8))
def test_grouped_sums(groups):
    matrix = np.arange(10.0).reshape(5, 2) ** 2
    row_indices = np.array(sum(groups, []), int)
    group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups] or 0)
    sums = matrices.grouped_sums(
        matrix, row_indices[::-1], group_ids[::-1], len(groups)
    )
    assert sums.tolist() == [matrix[group].sum(axis=0).tolist() for group in groups]


@settings(deadline=None)
@given(st.lists(st.sampled_from("abcd"), max_size=12).map(sorted), st.integers(1, 5))
def test_sums_consecutive_groups_across_chunk_boundaries(keys, chunk_size):
    key_chunks = [
        keys[start : start + chunk_size] for start in range(0, len(keys), chunk_size)
    ]
    chunks = [
        (pa.record_batch({"key": key_chunk}), np.ones((len(key_chunk), 1)))
        for key_chunk in key_chunks
    ]
    sums = [
        pair
        for batch, totals in sum_consecutive_groups(chunks)
        for pair in zip(batch["key"].to_pylist(), totals[:, 0])
    ]
    assert sums == [(key, keys.count(key)) for key in sorted(set(keys))]


def test_matrices_round_trip_through_sliced_and_chunked_arrays():
    matrix = np.arange(20, dtype=np.float32).reshape(5, 4)
    packed = matrices.pack_rows(matrix)
    lists = matrices.to_lists(matrix)
    assert np.array_equal(matrices.unpack(packed[2:4], np.float32), matrix[2:4])
    assert np.array_equal(
        matrices.unpack(pa.chunked_array([packed[3:], packed[:1]]), np.float32),
        matrix[[3, 4, 0]],
    )
    assert np.array_equal(
        matrices.from_lists(pa.chunked_array([lists[3:], lists[:1]]), 4),
        matrix[[3, 4, 0]],
    )
