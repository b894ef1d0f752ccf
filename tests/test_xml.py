"""Edge-case tests for both XML parsers. All malformed and malicious pages are synthetic."""

import json
from functools import partial

import pyarrow as pa
import pytest

from scholarloom.operators.harvest import typed_records
from scholarloom.plans.extraction import harvest_to_article_rows
from scholarloom.plans.store import load_xml_files
from scholarloom.sources import xml_documents, xml_pages
from scholarloom.sources.tables import Table
from scholarloom.sources.xml_documents import convert_pages
from scholarloom.sources.xml_pages import (
    RECORD_ARTICLES_SCHEMA,
    RECORD_AUTHORS_SCHEMA,
    RECORD_COUNT_ONLY_SCHEMA,
    parse_pages,
)
from tests import brute_force
from tests.builders import page_xml, record_xml, make_response
from tests.support import (
    append_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)

VALID_PAGE = page_xml(record_xml(), "")
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
RECORD_PARTS = (RECORD_ARTICLES_SCHEMA, RECORD_AUTHORS_SCHEMA, RECORD_COUNT_ONLY_SCHEMA)
EDGE_CASE_PAGES = [
    None,
    "",
    " \n",
    "plain text",
    XML_DECLARATION,
    XML_DECLARATION + VALID_PAGE,
    " " + XML_DECLARATION + VALID_PAGE,
    "﻿" + XML_DECLARATION + VALID_PAGE,
    XML_DECLARATION.replace("UTF-8", "EUC-KR") + VALID_PAGE,
    f"{XML_DECLARATION}<!-- <b> --><?style a?>\n<!DOCTYPE MetaData [<!ELEMENT a ANY>]>{VALID_PAGE}\n<!-- end --><?done?>\n",
    VALID_PAGE + "trailing",
    "leading" + VALID_PAGE,
    VALID_PAGE + VALID_PAGE,
    VALID_PAGE + "<script/>",
    "<br/>" + VALID_PAGE,
    VALID_PAGE + "<",
    VALID_PAGE + "</MetaData>",
    VALID_PAGE + "　",
    VALID_PAGE.replace("Journal", "A & B"),
    VALID_PAGE.replace("Journal", "&nbsp;"),
    VALID_PAGE.replace("Journal", "\x01"),
    VALID_PAGE.replace("Journal", "<![CDATA[</MetaData><record>]]>"),
    VALID_PAGE.replace("MetaData", "metadata"),
    VALID_PAGE.replace("outputData", "OutputData"),
    VALID_PAGE.replace("outputData", "OutputData") + "<!-- <outputData> -->",
    VALID_PAGE.replace("record>", "Record>", 2),
    VALID_PAGE.replace("</record>", "</Record>", 1),
    VALID_PAGE.replace("<author>", '<author value="v" VALUE="w" text="x">'),
    VALID_PAGE.replace("<MetaData>", '<MetaData value="v" corrupt_record="c">'),
    VALID_PAGE.replace("</articleInfo>", "<a>" * 300 + "</a>" * 300 + "</articleInfo>"),
    VALID_PAGE.replace("MetaData", "Other"),
    VALID_PAGE.replace(
        "<outputData>", "<inputData><record/>a<b>c</b></inputData><outputData>"
    ),
    VALID_PAGE.replace("</outputData>", "</outputData><note>a & b</note>"),
    f"<wrapper>{VALID_PAGE}</wrapper>",
    "<MetaData/>",
    "<MetaData><outputData/></MetaData>",
    "<MetaData>text<outputData>text</outputData></MetaData>",
    "<MetaData><error>quota</error></MetaData>",
    "<!DOCTYPE html><html><body>Please <b>wait</b></body></html>",
    "<html><body><hr></body></html>",
    *(VALID_PAGE[:length] for length in range(1, len(VALID_PAGE), 7)),
]


def parse_bodies(spark, parse, *bodies):
    return collect_dicts(
        parse(spark.createDataFrame([(body,) for body in bodies], "body string"))
    )


@pytest.mark.parametrize(
    "parse",
    [
        parse_pages,
        *(partial(parse_pages, record=schema) for schema in RECORD_PARTS),
        convert_pages,
    ],
    ids=["whole records", "articles", "authors", "envelope", "documents"],
)
def test_parsers_match_strict_parser_on_edge_cases(spark, parse):
    mismatches = []
    for page in parse_bodies(spark, parse, *EDGE_CASE_PAGES):
        expected_status, _, records = brute_force.parse_page(
            {"status": 200, "body": page["body"]}
        )
        if (page["reason"], len(page["records"] or [])) != (
            expected_status if records is None else None,
            len(records or []),
        ):
            mismatches.append((page["body"], page["reason"], expected_status))
    assert mismatches == []


@pytest.mark.parametrize("parse", [parse_pages, convert_pages])
def test_external_entities_are_not_resolved(spark, parse, tmp_path):
    secret_file = tmp_path / "private.txt"
    secret_file.write_text("not for the store")
    body = (
        f'<!DOCTYPE MetaData [<!ENTITY x SYSTEM "{secret_file.as_uri()}">]>'
        + VALID_PAGE.replace("Journal", "&x;")
    )
    assert "not for the store" not in repr(parse_bodies(spark, parse, body))


def test_element_and_attribute_names_are_case_sensitive(spark):
    authors = """<Author>B</Author><author t=' English="' English="no" english="yes"><![CDATA[<Author>]]></author>"""
    body = (
        page_xml(record_xml(authors=authors))
        .replace("journal-name", "Journal-Name")
        .replace("total", "Total")
    )
    (row,) = parse_bodies(
        spark, typed_records, body.replace("article-id", "Article-ID")
    )
    assert (
        row["total"],
        row["journal_info"]["journal_name"],
        row["article_info"]["article_id"],
    ) == (None, None, None)
    assert row["article_info"]["author_group"]["author"] == [
        {"english": "yes", "text": "<Author>"}
    ]


@pytest.mark.parametrize("depth", [1500, 200_000])
def test_deeply_nested_page_does_not_crash_parsers(spark, depth):
    nested_page = VALID_PAGE.replace(
        "</articleInfo>", "<a>" * depth + "</a>" * depth + "</articleInfo>"
    )
    assert [
        page["reason"]
        for page in parse_bodies(spark, convert_pages, nested_page, VALID_PAGE)
    ] == ["too_deep", None]
    nested_row, valid_row = parse_bodies(spark, parse_pages, nested_page, VALID_PAGE)
    assert (nested_row["record_count"] == 2 or nested_row["reason"]) and valid_row[
        "record_count"
    ] == 2


def test_typed_records_distinguish_missing_from_empty_values(spark):
    body = page_xml("""<journalInfo>
             <journal-name kind="x">　 A <![CDATA[<&>]]> &amp;<!-- note --> &#66;\xa0</journal-name>
             <publisher-name> </publisher-name><volume>007</volume><issue>3</issue>
           </journalInfo>
           <articleInfo article-id="">
             <title-group>
               <article-title lang="original">one <!-- note -->two</article-title><article-title lang=""/>
             </title-group>
             <author-group/>
           </articleInfo>""")
    records = parse_bodies(
        spark,
        lambda pages_df: typed_records(pages_df).select("journal_info", "article_info"),
        body,
    )
    assert records == [
        {
            "journal_info": {
                "journal_name": "A <&> & B",
                "publisher_name": "",
                "pub_year": None,
                "volume": "007",
            },
            "article_info": {
                "article_id": "",
                "article_categories": None,
                "title_group": {
                    "article_title": [
                        {"lang": "original", "text": "one two"},
                        {"lang": "", "text": None},
                    ]
                },
                "author_group": {"author": None},
                "abstract_group": None,
                "citation_count": None,
            },
        }
    ]


def test_documents_preserve_arbitrary_record_content(spark):
    record = """<articleInfo article-id="A1"><new a="1"> 007 </new><b/><c>x</c><b>　</b><b k="">y</b></articleInfo>"""
    records = parse_bodies(spark, convert_pages, page_xml(record, " ", "just text"))[0][
        "records"
    ]
    article = {
        "@article-id": "A1",
        "new": {"@a": "1", "#text": "007"},
        "b": [None, None, {"@k": "", "#text": "y"}],
    }
    assert [(row["article_id"], json.loads(row["doc"])) for row in records] == [
        ("A1", {"articleInfo": article | {"c": "x"}}),
        (None, {}),
        (None, {"#text": "just text"}),
    ]


def test_author_or_group_with_any_attribute_is_non_empty(spark, source):
    authors_by_group = {
        "<author-group/>": None,
        "<author-group > </author-group>": None,
        "<author-group\nsize='0'/>": [],
        "<author-group><editor/></author-group>": [],
        "<author-group><author /><author> </author></author-group>": [],
        '<author-group><author role="x"/><author/><author><![CDATA[<author a>]]></author></author-group>': [
            "",
            "<author a>",
        ],
    }
    title_and_abstract = (
        '<title-group><article-title lang="original"/></title-group>'
        '<abstract-group><!-- <![CDATA[ --><abstract lang="original">A</abstract></abstract-group>'
    )
    body = page_xml(
        *(
            f"<articleInfo>{title_and_abstract}{group}</articleInfo>"
            for group in authors_by_group
        )
    )
    append_rows(source, "api_responses", [make_response(1, body)])
    expected = [
        (record_pos, authors)
        for record_pos, authors in enumerate(authors_by_group.values())
        if authors is not None
    ]
    assert (
        collect_sorted_tuples(
            harvest_to_article_rows(spark, source), "record_pos", "authors"
        )
        == expected
    )


def test_load_xml_files_quarantines_unparseable_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, body in {
        "1.xml": VALID_PAGE,
        "2.xml": VALID_PAGE[:-3],
        "3.xml": "",
        "notes.txt": "not a page",
    }.items():
        (landing_dir / name).write_text(body)
    (landing_dir / "4.xml").write_text(
        VALID_PAGE.replace("Journal", "Café"), encoding="latin-1"
    )
    articles_df = load_xml_files(spark, str(landing_dir), output)
    assert collect_sorted_tuples(articles_df, "response_id", "authors", "titles") == [
        (1, [], []),
        (1, ["Ann(North)"], []),
    ]
    quarantined_df = Table(
        spark, f"{output}/landed_articles", "", "file string, reason string"
    ).quarantined()
    assert collect_sorted_tuples(quarantined_df) == [
        ("2.xml", "malformed"),
        ("3.xml", "empty_body"),
        ("4.xml", "malformed"),
    ]


def test_read_page_files_scans_once_without_shuffle(spark, tmp_path):
    for name, body in {"1.xml": VALID_PAGE, "2.xml": ""}.items():
        (tmp_path / name).write_text(body)
    plan = get_executed_plan(xml_pages.read_page_files(spark, str(tmp_path)))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [
        ({}, []),
        ({"1.xml": "", "2.xml": ""}, [("1.xml", "", 1), ("2.xml", "", 2)]),
        (
            {"7.xml": "x", "7.old.xml": "", "07.xml": ""},
            [("07.xml", "", 7), ("7.old.xml", "", 7), ("7.xml", "x", 7)],
        ),
        (
            {"a b%.xml": "", "a c%.xml": "x"},
            [("a%20b%25.xml", "", None), ("a%20c%25.xml", "x", None)],
        ),
        (
            {"_metadata.xml": "x", "_a=1.xml": "x"},
            [("_a=1.xml", "x", None), ("_metadata.xml", "", None)],
        ),
        (
            {"1.xml": "x", "_2.xml": "", ".3.xml": "", "4.txt": "", "old/5.xml": ""},
            [("1.xml", "x", 1)],
        ),
        (
            {"day=1/1.xml": "x", "day=2/2.xml": ""},
            [("1.xml", "x", 1), ("2.xml", "", 2)],
        ),
    ],
)
def test_read_page_files_handles_empty_files_and_unusual_names(
    spark, tmp_path, bodies, expected
):
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    assert (
        collect_sorted_tuples(xml_pages.read_page_files(spark, str(tmp_path)))
        == expected
    )


def test_convert_pages_limits_arrow_batch_size(spark, monkeypatch):
    def report_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([{"reason": str(bodies.nbytes)}] * len(bodies), result_type)

    result_type = xml_documents._CONVERSION_RESULT_TYPE
    monkeypatch.setattr(xml_documents, "_convert_batches", report_batch_bytes)
    pages_df = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .selectExpr("concat(id, repeat(' ', 100000)) AS body")
    )
    assert convert_pages(pages_df).selectExpr("max(int(reason))").first()[0] < 3 << 20


def test_large_batch_is_converted_in_slices(monkeypatch):
    bodies = pa.array([VALID_PAGE, None, VALID_PAGE, ""] * 5)
    (unsliced,) = xml_documents._convert_batches(iter([bodies]))
    monkeypatch.setattr(xml_documents, "SLICE_BYTES", 2 * len(VALID_PAGE))
    slices = list(xml_documents._convert_batches(iter([bodies])))
    assert max(map(len, slices)) == 4 and pa.concat_arrays(slices) == unsliced
