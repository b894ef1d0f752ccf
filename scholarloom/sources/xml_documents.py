"""Convert XML pages from the search service to schemaless JSON documents.

The document store preserves each record in full, including elements outside any schema, and keeps numeric text as
strings. ``from_xml`` can do either but not both, so the conversion uses an Arrow-batched Python UDF.
"""

import json
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from scholarloom.session import limit_arrow_batch_bytes

# Far deeper than any real article, and somewhat below the nesting limit of the JSON readers.
MAX_DEPTH = 400
# Bounds worker memory, since pages take several times their raw size as Python objects.
SLICE_BYTES = 2 << 20
_CONVERSION_RESULT_TYPE = pa.struct(
    {
        "reason": pa.string(),
        "records": pa.list_(pa.struct({"article_id": pa.string(), "doc": pa.string()})),
    }
)
_to_json = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
).encode


def _convert_element(element: ElementTree.Element, depth: int = 0) -> dict | str | None:
    """Convert an element, mapping attributes to ``@name``, repeated children to lists and mixed text to ``#text``."""
    if depth > MAX_DEPTH:
        raise RecursionError(f"a record is nested more than {MAX_DEPTH} deep")
    text = element.text or ""
    attributes = element.items()
    if not attributes and not len(element):
        return text.strip() or None
    fields = {f"@{name}": value for name, value in attributes}
    for child in element:
        tag = child.tag
        content = _convert_element(child, depth + 1)
        text += child.tail or ""
        if tag not in fields:
            fields[tag] = content
        elif isinstance(fields[tag], list):
            fields[tag].append(content)
        else:
            fields[tag] = [fields[tag], content]
    if text := text.strip():
        fields["#text"] = text
    return fields


def _record_to_document(record: ElementTree.Element) -> dict:
    content = _convert_element(record) or {}
    article = record.find("articleInfo")
    return {
        "article_id": None if article is None else article.get("article-id"),
        "doc": _to_json({"#text": content} if isinstance(content, str) else content),
    }


def _convert_page(body: str | None) -> dict:
    if not body:
        return {"reason": "empty_body"}
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return {"reason": "malformed"}
    output = root.find("outputData") if root.tag == "MetaData" else None
    if output is None:
        return {"reason": "no_output"}
    try:
        return {
            "records": [
                _record_to_document(record) for record in output.findall("record")
            ]
        }
    except RecursionError:
        return {"reason": "too_deep"}


def _convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert batches of pages, flushing results after every ``SLICE_BYTES`` of input and at the end of each batch."""
    for bodies in batches:
        converted, input_bytes = [], 0
        for body in bodies:
            converted.append(_convert_page(body.as_py()))
            input_bytes += body.as_buffer().size if body.is_valid else 0
            if input_bytes >= SLICE_BYTES:
                yield pa.array(converted, _CONVERSION_RESULT_TYPE)
                converted, input_bytes = [], 0
        if converted:
            yield pa.array(converted, _CONVERSION_RESULT_TYPE)


def convert_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``records`` (``article_id`` and JSON ``doc``), or a failure ``reason`` if it is unreadable."""
    limit_arrow_batch_bytes(pages.sparkSession, SLICE_BYTES)
    convert_udf = arrow_udf(_convert_batches, from_arrow_type(_CONVERSION_RESULT_TYPE))
    return pages.withColumn("converted", convert_udf("body")).select(
        *pages.columns, "converted.*"
    )
