"""Main text extraction from web pages using a site style tree.

Implements Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
DOM trees of a host's pages are merged, and whatever repeats across pages is treated as boilerplate.
For a node that appears on ``m`` pages, using base-``m`` logarithms:

- a presentation node's importance is the entropy of its styles (its sequences of children);
- a content node's importance is 1 minus the mean entropy of its phrases across pages;
- a node that appears on only one page has importance 1.

Pages are deduplicated by main content, ignoring boilerplate and timestamps, so that a widely copied
article is not mistaken for boilerplate. ``pruning`` then selects each page's article subtree.

A node's id is a hash of its host and path, so merging is a plain aggregation and no task has to
process an entire host. Pages with the same tree share a *layout*, whose importance scores are
looked up once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from caseloom.llm.page_outline import MAIN, parse_outline
from caseloom.llm.pruning import PageNode, PruningPolicy
from caseloom.llm.texts import get_passthrough_columns, map_slices, text_or_empty
from caseloom.llm.url_filter import url_host
from caseloom.operators.groups import skew_join_by_size
from caseloom.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"
# Page deduplication ignores shorter texts, such as timestamps, if the page has much longer ones.
SMALL_TEXT_CHARS = 120

_PHRASE_END_PATTERN = r"[.!?|·•] |\n\n|。"
_PARSED_PAGE_SCHEMA = (
    "layout string, digest binary, texts array<string>, nodes array<struct<"
    "node: bigint, parent: int, look: string, style: bigint, marks: int>>"
)


def extract_main_text(
    pages: DataFrame,
    policy: PruningPolicy = PruningPolicy(),
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract each page's main ``text``: its retained blocks in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML
    yields an empty text, as does a page containing only boilerplate. Pages without a host are not
    compared with other pages. Pages with the same main content each get an output row but count
    once in the statistics. When weights tie, the first node is chosen as the core content node.

    Ids may be null, and pages are parsed in full regardless of length or depth. Empty input returns
    no rows. Other columns are ignored unless listed in ``carry``.
    """
    columns = get_passthrough_columns(carry, ["text"])
    parsed = _parse_pages(pages, columns)
    layouts = _aggregate_layouts(parsed)
    style_tree = materialize(_merge_style_trees(parsed, layouts))

    layout_nodes = layouts.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    scores = style_tree.select("node", "importance", "n_styles")
    key_sizes = style_tree.select("node", col("n_layouts").alias("n"))
    scored_node = struct("pos", "parent", "look", "marks", "importance", "n_styles")
    scored_layouts = (
        skew_join_by_size(layout_nodes, scores, ["node"], key_sizes, ["layout"])
        .groupBy("layout")
        .agg(sort_array(collect_list(scored_node)).alias("nodes"))
    )

    def prune_batch(page_nodes: pa.ListArray) -> list:
        fields = zip(*(field.to_pylist() for field in page_nodes.flatten().flatten()))
        nodes = map(PageNode._make, fields)
        sizes = page_nodes.value_lengths().to_pylist()
        return [[policy.kept_places(list(islice(nodes, size))) for size in sizes]]

    def add_char_count(node: Column, text: Column) -> Column:
        return node.dropFields("pos").withField("n_chars", length(text))

    scored_pages = skew_join_by_size(
        parsed.drop("nodes"), scored_layouts, ["layout"], layouts, ["page"]
    )
    inputs = [zip_with("nodes", "texts", add_char_count)]
    pruned = map_slices(
        scored_pages, inputs, prune_batch, "kept array<int>", ["page", "texts"]
    )
    text = array_join(transform("kept", lambda pos: get("texts", pos)), BLOCK_SEPARATOR)
    return pruned.select(*(f"page.{name}" for name in columns), text.alias("text"))


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build the site style tree, with one row per merged ``node``.

    Each row has the node's ``host``, ``look``, page and style counts, and its own ``importance``.
    """
    parsed = _parse_pages(pages, [])
    return _merge_style_trees(parsed, _aggregate_layouts(parsed)).drop("n_layouts")


def _parse_pages(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse pages into nodes and texts in document order, materialized to avoid reparsing."""

    def parse_batch(htmls: pa.Array, hosts: pa.Array) -> list:
        return list(zip(*map(_flatten_page, htmls.to_pylist(), hosts.to_pylist())))

    page = struct(xxhash64("url").alias("_url_hash"), *columns).alias("page")
    with_host = pages.select(page, url_host().alias("host"), "html")
    inputs = [text_or_empty("html"), col("host")]
    return materialize(
        map_slices(
            with_host, inputs, parse_batch, _PARSED_PAGE_SCHEMA, ["page", "host"]
        )
    )


def _flatten_page(
    html: str, host: str
) -> tuple[str, bytes, list[str | None], list[tuple]]:
    """Return a page's layout hash, per-host deduplication digest, texts and nodes.

    A child whose signature (``look``) is unique among its siblings has the same id under every
    style of its parent. Other children can only be identified by their position within one style.
    """
    nodes = []
    texts = []
    content_mask = []
    site_id = _name(host or html)
    stack = [(parse_outline(html), site_id, -1, False)]
    while stack:
        node, node_id, parent_pos, is_boilerplate = stack.pop()
        is_boilerplate = not node.marks & MAIN and (is_boilerplate or node.marks > 0)
        signature_counts = Counter(child.look for child in node.children)
        style = _name([child.look for child in node.children])
        for pos, child in reversed(list(enumerate(node.children))):
            path_segment = (
                child.look if signature_counts[child.look] == 1 else (style, pos)
            )
            stack.append(
                (child, _name((node_id, path_segment)), len(nodes), is_boilerplate)
            )
        nodes.append((node_id, parent_pos, node.look, style, node.marks))
        texts.append(BLOCK_SEPARATOR.join(node.blocks) or None)
        content_mask.append(not is_boilerplate)
    layout = xxhash.xxh3_128_hexdigest(repr(nodes).encode())
    digest = xxhash.xxh3_128_digest(
        repr((site_id, _select_significant_texts(texts, content_mask))).encode()
    )
    return layout, digest, texts, nodes


def _select_significant_texts(
    texts: list[str | None], content_mask: list[bool]
) -> list[str]:
    """Select the texts used to fingerprint a page.

    Short texts are skipped, as is boilerplate that is shorter than the page's longest text.
    """
    max_length = max(map(len, filter(None, texts)), default=0)
    min_length = min(SMALL_TEXT_CHARS, max_length / 4)
    thresholds = (
        min_length if is_content else max_length for is_content in content_mask
    )
    return [
        text
        for text, threshold in zip(texts, thresholds)
        if text and len(text) >= threshold
    ]


def _name(value: Any) -> int:
    return xxhash.xxh3_64_intdigest(repr(value).encode()) - 2**63


def _aggregate_layouts(parsed: DataFrame) -> DataFrame:
    """Return each layout with its total (``n``) and deduplicated (``n_distinct``) page counts."""
    layouts = parsed.groupBy("layout", "host", "nodes").agg(count("*").alias("n"))
    deduped = parsed.groupBy("digest").agg(F.min("layout").alias("layout"))
    distinct_counts = deduped.groupBy("layout").agg(count("*").alias("n_distinct"))
    return materialize(layouts.join(distinct_counts, "layout", "left"))


def _merge_style_trees(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Merge layouts into one style tree per host and compute each node's own importance."""
    style_stats = (
        layouts.select("host", "n_distinct", inline("nodes"))
        .groupBy("host", "node", "look", "style")
        .agg(F.sum("n_distinct").alias("n"), count("*").alias("n_layouts"))
        .groupBy("host", "node", "look")
        .agg(
            F.sum("n").alias("n_pages"),
            count("n").alias("n_styles"),
            F.sum("n_layouts").alias("n_layouts"),
            _mean_log_count().alias("style_sameness"),
        )
    )
    phrase_stats = (
        _extract_phrase_hashes(parsed)
        .groupBy("node", "phrase")
        .agg(count("*").alias("n"))
        .groupBy("node")
        .agg(_mean_log_count().alias("phrase_sameness"))
    )
    # Both importance formulas reduce to 1 - mean(log_m(n)), where n is the number of pages that
    # share a page's style or one of its phrases.
    similarity = try_divide(
        coalesce("phrase_sameness", "style_sameness"), ln("n_pages")
    )
    importance = F.round(1 - coalesce(similarity, lit(0.0)), 9)
    joined = style_stats.join(phrase_stats, "node", "left").withColumn(
        "importance", importance
    )
    return joined.drop("phrase_sameness", "style_sameness")


def _extract_phrase_hashes(parsed: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``phrase`` of each distinct page. Only hashes are shuffled."""

    def hash_phrases(content: Column) -> Column:
        phrases = transform(
            split(content.texts, _PHRASE_END_PATTERN), lambda text: xxhash64(text)
        )
        return struct(
            content.node.alias("node"), array_distinct(phrases).alias("phrases")
        )

    nodes = arrays_zip(col("nodes.node").alias("node"), "texts")
    contents = transform(
        F.filter(nodes, lambda node: isnotnull(node.texts)), hash_phrases
    )
    pages = parsed.select(
        "digest", struct("layout", contents.alias("contents")).alias("page")
    )
    deduped = pages.groupBy("digest").agg(F.min("page").contents.alias("contents"))
    return deduped.select(inline("contents")).select(
        "node", explode("phrases").alias("phrase")
    )


def _mean_log_count() -> Column:
    return F.sum(col("n") * ln("n")) / F.sum("n")
