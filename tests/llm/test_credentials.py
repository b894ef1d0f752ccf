"""Test credential scanning against a Python regex reference implementation. All keys and passwords here are fake."""

import hashlib
import random
import re

from scholarloom.llm import jobs
from scholarloom.llm.credentials import DETECTORS, SECRET, find_secrets
from tests.llm.support import (
    make_dataframe,
    sorted_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load_rows

ACCESS_KEY = "AKIA" + "MADEUPFORTEST123"
OPAQUE_SECRET = "MadeUp0ForThe1Tests2Only3/abcdEFGH+ijkl5"


def scan_spans(text: str, max_gap: int = 200) -> list[tuple]:
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[\t\r ]*\n", text)]
    candidates = [
        (
            match.start(),
            match.end(),
            detector,
            sum(offset < match.start() for offset in paragraph_breaks),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.check, match[0], re.ASCII)
    ]

    def is_linked(start: int, end: int, detector, paragraph: int) -> bool:
        return any(
            (other_detector.role == SECRET) != (detector.role == SECRET)
            and max(other_start - end, start - other_end) <= max_gap
            for other_start, other_end, other_detector, other_paragraph in candidates
            if other_paragraph == paragraph
        )

    spans = [
        (candidate[2].kind, *candidate[:2], is_linked(*candidate))
        for candidate in candidates
        if candidate[2].strong or is_linked(*candidate)
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_credential_kinds(spark, *texts: str | None) -> list[list[str]]:
    spans = (
        find_secrets(make_dataframe(spark, list(enumerate(texts))))
        .orderBy("start", "kind")
        .collect()
    )
    return [
        [span.kind for span in spans if span.doc_id == doc_id]
        for doc_id in range(len(texts))
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        OPAQUE_SECRET: [],
        "user = ann at https://db.invalid": [],
        f"{ACCESS_KEY}\n{OPAQUE_SECRET}": ["access", "opaque"],
        f"{ACCESS_KEY}\n \n{OPAQUE_SECRET}": ["access"],
        f"{ACCESS_KEY}{' ' * 200}{OPAQUE_SECRET}": ["access", "opaque"],
        f"{ACCESS_KEY}{' ' * 201}{OPAQUE_SECRET}": ["access"],
        "Server=db.invalid;Uid=ann;Pwd=made!up": ["host", "account", "passphrase"],
        "see postgres://ann:madeup@db.invalid/x": ["url", "login"],
        f"pin: 1234 {OPAQUE_SECRET}": [],
        "token=token: abcdefgh": [],
    }
    assert detect_credential_kinds(spark, *cases) == list(cases.values())


def test_spans_use_code_point_offsets_and_are_hashed_in_order(spark, tmp_path):
    text = f"😀é API_KEY\": '{'ab' * 12}' {ACCESS_KEY} secret=short"
    make_dataframe(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "assign:3:38,hex:14:38,access:40:60"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (expected_spans, "")
    ]
    expected = [(1, 1, 1, 1, digests[0], expected_spans), (2, 0, 0, 0, digests[1], "")]
    assert sorted_rows(jobs.secret_spans(spark, str(tmp_path))) == expected


def test_matches_reference_on_sample_corpus(spark, sample, without_python):
    expected = [
        row
        | {
            "spans": ",".join(
                f"{kind}:{start}:{end}"
                for kind, start, end, _ in scan_spans(row["text"])
            )
        }
        for row in load_rows(sample, "documents")
    ]
    assert any(row["spans"] for row in expected)
    assert_same_rows(
        jobs.secret_spans(spark, sample).select("doc_id", "spans"), expected
    )


def test_handles_dense_matches_and_edge_cases(spark, either_plan):
    rng = random.Random(0)
    fragments = [
        ACCESS_KEY,
        OPAQUE_SECRET,
        "f" * 23,
        "Passwd",
        "token",
        "=",
        ":",
        '"',
        " ",
        " ",
        "\n",
        "\n\n",
        "ſ😀",
    ]
    fragments += [
        "user=ann",
        "host: a.invalid",
        "ftp://",
        "pwd=",
        "x" * 30,
        " and some more words ",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(80)
    ]
    documents += [
        (80, f"{make_random_text(0, 50_000)} {ACCESS_KEY}"),
        (81, "0f" * 100_000 + " user=ann"),
        (82, ""),
    ]
    expected = [
        (doc_id, *span) for doc_id, text in documents for span in scan_spans(text, 25)
    ]
    corpus_df = with_clashing_columns(
        make_dataframe(
            spark, [*documents, documents[0], (83, None), (None, ACCESS_KEY)]
        )
    )
    spans_df = find_secrets(corpus_df, reach=25).select(
        "doc_id", "kind", "start", "end", "linked"
    )
    assert sorted_rows(spans_df) == sorted_rows(expected)


def test_empty_input_returns_no_spans(spark):
    assert find_secrets(make_dataframe(spark, [])).isEmpty()
