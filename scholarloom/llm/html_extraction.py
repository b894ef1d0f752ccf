"""Main text extraction from web pages using the site style tree of Yi, Liu and Li (2003).

The DOM trees of a host's pages are merged into one style tree. A region's key is a hash of its host and path, so the
merge is a group-by on that key and no task ever holds a whole site. Text shared by all pages is treated as template,
and text that varies as content. Each node gets two entropy-based scores:

* Presentation importance: the entropy of the layouts of the node's children across pages.
* Content importance: one minus the mean entropy of the node's distinct texts across pages. Each distinct text is
  weighted by length and counted once, so widely duplicated articles do not make their node look like template. A text
  on ``template_pages`` distinct pages has maximum entropy; otherwise rotating ads would be classified as content.
  Short texts are counted across all sites, since the same ad or notice is often served to many of them.
"""

import re
from collections import defaultdict
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    size,
    when,
)

from scholarloom.functions.columns import sum_if
from scholarloom.llm.batches import with_computed_columns
from scholarloom.llm.dom import Block, Region, fingerprint, parse_page
from scholarloom.llm.url_filter import extract_host
from scholarloom.operators.partitioning import prepare_join_side, repartition_if_needed
from scholarloom.sources.workspace import materialise

MIN_IMPORTANCE = 0.3
MIN_PAGES = 3
TEMPLATE_PAGES = 16
# Per-layout decay of the content weight: the more layouts a node has, the more its presentation importance dominates.
_ATTENUATION = 0.9
# Number of ancestor levels a text contributes to. The cap keeps the work linear regardless of DOM depth.
_BRANCH_LEVELS = 8
_NODE_FIELDS = "node: bigint, branches: array<bigint>, layout: bigint, hint: double"
_PARSED_SCHEMA = (
    "blocks array<struct<node: bigint, text: string>>, edition bigint, "
    f"nodes array<struct<{_NODE_FIELDS}, texts: array<struct<text: bigint, chars: bigint, plain_chars: bigint>>>>"
)
_DIGITS = re.compile("[0-9]+")
_MAX_FORMULA_CHARS = 80
_MAX_NOTICE_CHARS = 200
_SEPARATOR = re.compile(" [-–—·•|] ")


def extract_main_text(
    pages: DataFrame,
    *,
    min_importance: float = MIN_IMPORTANCE,
    min_pages: int = MIN_PAGES,
    template_pages: int = TEMPLATE_PAGES,
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A node's text is dropped if its content importance is below ``min_importance``. A whole branch is dropped if its
    combined importance is below that threshold, unless one of its nodes scores at least twice the threshold. The
    remaining blocks are joined in order with a single space. Link text has zero importance, and a node on fewer than
    ``min_pages`` distinct pages has zero entropy. Markup that identifies a region as boilerplate or as the article
    overrides the entropy scores, which would otherwise classify user comments as content.

    Null HTML yields empty text. Pages without a host are treated as one site. Duplicate rows and rows with a null id
    each get a result, but duplicates of a page count once in the site's tree. Other columns are ignored.
    """
    with_host = repartition_if_needed(
        pages.select(
            "page_id",
            "url",
            extract_host("url").alias("host"),
            col("html").alias("text"),
        )
    )
    parsed = with_computed_columns(
        with_host, ["host", "text"], _PARSED_SCHEMA, _parse_batch
    ).drop("host", "text")
    parsed = materialise(parsed.withColumn("row", monotonically_increasing_id()))

    noisy_nodes = prepare_join_side(
        _find_noisy_nodes(
            materialise(_build_style_tree(parsed, min_pages, template_pages)),
            min_importance,
        )
    )
    removed_nodes = (
        parsed.select("row", explode(array_distinct("blocks.node")).alias("node"))
        .join(noisy_nodes, "node", "left_semi")
        .groupBy("row")
        .agg(collect_list("node").alias("removed"))
    )
    content_blocks = F.filter(
        "blocks",
        lambda block: col("removed").isNull()
        | ~array_contains("removed", block["node"]),
    )
    return (
        parsed.join(
            prepare_join_side(removed_nodes, 8 * size("removed")), "row", "left"
        )
        .select("page_id", "url", array_join(content_blocks["text"], " ").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _build_style_tree(
    parsed: DataFrame, min_pages: int, template_pages: int
) -> DataFrame:
    """Return each ``node`` with its ``branches``, ``chars`` of text, and ``presentation`` and ``content`` importance."""
    nodes = materialise(
        parsed.select("edition", inline("nodes")).distinct().drop("edition")
    )
    page_count = col("pages")
    count = col("count")
    template_threshold = lit(max(template_pages, 2))
    layout_stats = (
        nodes.groupBy("node", "branches", "hint", "layout")
        .count()
        .groupBy("node", "branches", "hint")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("layouts"),
            F.sum(count * log(count)).alias("layout_spread"),
        )
    )
    texts = nodes.select("node", inline("texts"))
    notices = (
        texts.filter(col("chars") <= _MAX_NOTICE_CHARS)
        .groupBy("text")
        .count()
        .filter(count >= template_threshold)
    )
    is_notice = col("in_crawl").isNotNull()
    content_stats = (
        texts.join(prepare_join_side(notices.toDF("text", "in_crawl")), "text", "left")
        .groupBy("node", "text", "in_crawl")
        .agg(
            F.count("*").alias("count"),
            avg("chars").alias("chars"),
            avg("plain_chars").alias("plain_chars"),
        )
        .groupBy("node")
        .agg(
            F.sum(count * col("chars")).alias("chars"),
            F.sum("chars").alias("distinct_chars"),
            F.sum("plain_chars").alias("plain_chars"),
            sum_if(is_notice, col("plain_chars")).alias("notice_chars"),
            sum_if(
                ~is_notice, col("plain_chars") * log(least(count, template_threshold))
            ).alias("text_spread"),
        )
    )

    def zero_below_min_pages(entropy: Column) -> Column:
        return when(page_count >= max(min_pages, 2), entropy).otherwise(0.0)

    template_chars = zero_below_min_pages(
        col("notice_chars")
        + col("text_spread") / log(least(page_count, template_threshold))
    )
    content_importance = (col("plain_chars") - template_chars) / col("distinct_chars")
    return layout_stats.join(content_stats, "node", "left").select(
        "node",
        "branches",
        "layouts",
        "chars",
        (
            1
            - zero_below_min_pages(col("layout_spread") / log(page_count)) / page_count
        ).alias("presentation"),
        when(col("chars").isNotNull(), coalesce("hint", content_importance)).alias(
            "content"
        ),
    )


def _find_noisy_nodes(tree: DataFrame, min_importance: float) -> DataFrame:
    """Return the text nodes that have low importance or belong to a low-importance branch."""
    leaves = tree.dropna(subset="content").select(
        "node", "chars", "content", explode("branches").alias("branch")
    )
    branch_stats = leaves.groupBy("branch").agg(
        (F.sum(col("chars") * col("content")) / F.sum("chars")).alias("mean"),
        F.max("content").alias("peak"),
    )
    content_weight = F.pow(_ATTENUATION, "layouts")
    combined_importance = (1 - content_weight) * col(
        "presentation"
    ) + content_weight * col("mean")
    noisy_branches = (
        tree.join(branch_stats, col("node") == col("branch"))
        .filter(
            (combined_importance < min_importance) & (col("peak") < 2 * min_importance)
        )
        .select("branch")
    )
    in_noisy_branch = leaves.join(
        prepare_join_side(noisy_branches), "branch", "left_semi"
    )
    return in_noisy_branch.select("node").union(
        tree.filter(col("content") < min_importance).select("node")
    )


def _parse_batch(batch: pa.RecordBatch) -> list[list]:
    columns = [[], [], []]
    for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
        regions, blocks = parse_page(host, html or "")
        content_hash = fingerprint(
            "\n".join(block.text for block in blocks if not block.region.furniture),
            regions[0].key,
        )
        row = (
            [(block.region.key, block.text) for block in blocks],
            content_hash,
            _build_node_rows(regions, blocks),
        )
        for column, value in zip(columns, row):
            column.append(value)
    return columns


def _build_node_rows(regions: list[Region], blocks: list[Block]) -> list[tuple]:
    """Build the node rows that one page contributes to its site's style tree.

    Segments of a line like "© Owner | Slogan" are counted separately. Digits are ignored when hashing short texts.
    """
    texts_by_region = defaultdict(dict)
    for region, text, link_chars in blocks:
        for part in (
            _SEPARATOR.split(text) if len(text) <= _MAX_NOTICE_CHARS else [text]
        ):
            key = fingerprint(
                _DIGITS.sub("", part) if len(part) <= _MAX_FORMULA_CHARS else part
            )
            texts_by_region[region][key] = (
                key,
                len(part),
                len(part) * (len(text) - link_chars) // len(text),
            )
    branches, rows = {None: []}, []
    for region in regions:
        branches[region] = [
            region.key,
            *islice(branches[region.parent], _BRANCH_LEVELS - 1),
        ]
        hint = 0.0 if region.furniture else 1.0 if region.landmark else None
        layout_hash = fingerprint(repr(region.children))
        rows.append(
            (
                region.key,
                branches[region],
                layout_hash,
                hint,
                list(texts_by_region[region].values()),
            )
        )
    return rows
