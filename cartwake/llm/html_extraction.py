"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts the pages per host that contain it. Recurring subtrees are removed.
Elements explicitly marked up as menus, ads or similar boilerplate are also removed, since they may vary between pages
and a small host has too few pages to compare. Template detection shuffles only hashes.
"""

from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from cartwake.llm.html_content import PROSE_TAGS, PageContent
from cartwake.llm.html_outline import Outline
from cartwake.llm.kernels import column, to_kernel_text, with_kernel_columns
from cartwake.operators.columns import unique_column_name
from cartwake.operators.skew import skew_join
from cartwake.session import materialize

# Sentinel subtree hash that represents the page itself.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateRules:
    """Template thresholds: the minimum count and share of a host's distinct pages that must contain a subtree.

    A container outside the article only needs to be `recurring`. Prose and anything inside an article must be
    `sitewide`. A container on at least `section_pages` pages is recurring regardless of share, since a large host has
    many sections.
    """

    recurring_pages: int = 3
    recurring_share: float = 0.01
    sitewide_pages: int = 5
    sitewide_share: float = 0.8
    section_pages: int = 100


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if `url` has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def find_templates(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per `host` and template `subtree` hash, flagged as `recurring`, `sitewide` or both.

    Pages whose main text differs only in a few labels, such as dates or counters, are counted once. Pages without a
    host are ignored, and empty input produces no templates. A subtree is `common` if it meets either share threshold.
    The number of common subtrees is bounded by a multiple of the host's mean number of subtrees per page.
    """
    host_pages = pages.select(
        extract_host(column(url)).alias("host"), column(html).alias("html")
    ).filter("host IS NOT NULL")
    hashed = with_kernel_columns(
        host_pages,
        _hash_subtrees,
        "page long, subtrees array<long>",
        to_kernel_text("html"),
    )
    occurrences = hashed.select("host", "page", explode("subtrees").alias("subtree"))
    counts = occurrences.groupBy("host", "subtree").agg(
        count_distinct("page").alias("pages")
    )
    counts = materialize(
        counts.filter(col("pages") >= min(rules.recurring_pages, rules.sitewide_pages)),
        "subtrees",
    )

    host_totals = counts.filter(col("subtree") == _WHOLE_PAGE).selectExpr(
        "host", "pages AS all_pages"
    )
    subtrees = skew_join(
        counts.filter(col("subtree") != _WHOLE_PAGE),
        host_totals,
        ["host"],
        ["subtree"],
        "inner",
    )
    page_count = col("pages")
    share = col("pages") / col("all_pages")
    recurring = (page_count >= rules.recurring_pages) & (share >= rules.recurring_share)
    sitewide = (page_count >= rules.sitewide_pages) & (share >= rules.sitewide_share)
    in_section = page_count >= max(rules.section_pages, rules.recurring_pages)
    flags = {
        "recurring": recurring | in_section,
        "sitewide": sitewide,
        "common": recurring | sitewide,
    }
    templates = (
        subtrees.withColumns(flags)
        .filter("recurring OR sitewide")
        .select("host", "subtree", *flags)
    )
    return materialize(templates, "templates")


def extract_main_text(
    pages: DataFrame, templates: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add the main `text` and `n_template_blocks`, the number of blocks removed by the host's `templates`.

    Blocks are separated by a blank line, with character references decoded and whitespace collapsed. If a page marks
    its content with an article or main element, only that is kept; otherwise, link-only blocks are also dropped.
    An article that mostly matches the template is assumed to be published under multiple URLs and is kept intact.

    Null pages and pages with no remaining content produce an empty string. A page without a host has no template.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    temp_cols = [
        unique_column_name(pages, name)
        for name in ("host", "recurring", "sitewide", "markup", "boxes")
    ]
    host_col, recurring_col, sitewide_col, html_hash_col, containers_col = temp_cols
    hash_aggs = (
        collect_list(when(col(flag), col("subtree")))
        for flag in ("recurring", "sitewide")
    )
    lookup = (
        templates.filter("common")
        .groupBy("host")
        .agg(*hash_aggs)
        .toDF(host_col, recurring_col, sitewide_col)
    )
    host_pages = pages.withColumn(host_col, extract_host(column(url)))
    inputs = [
        to_kernel_text(html),
        col(host_col),
        col(recurring_col),
        col(sitewide_col),
    ]
    # The number of section containers per host is unbounded, so join each page only to those it contains.
    if not (section_templates := templates.filter("NOT common")).isEmpty():
        page_containers = _find_page_containers(
            host_pages.select(host_col, to_kernel_text(html)).toDF("host", "html"),
            section_templates,
        ).toDF(host_col, html_hash_col, containers_col)
        host_pages = skew_join(
            host_pages.withColumn(html_hash_col, xxhash64(to_kernel_text(html))),
            page_containers,
            [host_col, html_hash_col],
            spread_by=[url],
        )
        inputs.append(col(containers_col))
    joined = skew_join(
        host_pages,
        materialize(lookup, "host-templates"),
        [host_col],
        spread_by=[url, html],
    )
    return with_kernel_columns(
        joined, _extract, "text string, n_template_blocks int", *inputs
    ).drop(*temp_cols)


def _find_page_containers(pages: DataFrame, section_templates: DataFrame) -> DataFrame:
    """Return each page's containers that match `section_templates`, keyed by `host` and HTML hash (`markup`)."""
    pages = skew_join(
        pages,
        materialize(section_templates.select("host").distinct(), "hosts"),
        ["host"],
        ["html"],
        "inner",
    )
    hashed = with_kernel_columns(
        pages, _hash_containers, "boxes array<long>", col("html")
    )
    containers = materialize(
        hashed.select("host", xxhash64("html").alias("markup"), "boxes"), "boxes"
    )
    containers = containers.select("host", "markup", explode("boxes").alias("subtree"))
    matched = skew_join(
        containers,
        section_templates.select("host", "subtree"),
        ["host", "subtree"],
        ["markup"],
        "inner",
    )
    return materialize(
        matched.groupBy("host", "markup").agg(collect_set("subtree").alias("boxes")),
        "held-boxes",
    )


def _hash_containers(pages: pa.Array) -> dict:
    outlines = map(Outline, pages.to_pylist())
    return {
        "boxes": [
            [
                *{
                    element.digest
                    for element in outline.elements
                    if element.tag not in PROSE_TAGS
                }
            ]
            for outline in outlines
        ]
    }


def _hash_subtrees(pages: pa.Array) -> dict:
    page_hashes, subtree_hashes = [], []
    for outline in map(Outline, pages.to_pylist()):
        page_hashes.append(
            xxhash.xxh3_64_intdigest(PageContent(outline).identity().encode()) >> 1
        )
        subtree_hashes.append(
            [_WHOLE_PAGE, *{element.digest for element in outline.elements}]
        )
    return {"page": page_hashes, "subtrees": subtree_hashes}


def _extract(
    pages: pa.Array,
    hosts: pa.Array,
    recurring: pa.ListArray,
    sitewide: pa.ListArray,
    boxes: pa.ListArray | None = None,
) -> dict:
    templates_by_host = {}
    texts = []
    template_block_counts = []
    for row, (outline, host) in enumerate(
        zip(map(Outline, pages.to_pylist()), hosts.to_pylist(), strict=True)
    ):
        if host not in templates_by_host:
            host_hashes = (
                hashes[row : row + 1].flatten().to_numpy()
                for hashes in (recurring, sitewide)
            )
            templates_by_host[host] = [set(hashes.tolist()) for hashes in host_hashes]
        recurring_hashes, sitewide_hashes = templates_by_host[host]
        matched_hashes = {
            element.digest for element in outline.elements
        } & recurring_hashes
        content = PageContent(
            outline,
            matched_hashes.union(boxes is not None and boxes[row].as_py() or ()),
            sitewide_hashes,
        )
        texts.append("\n\n".join(compress(outline.blocks, content.kept)))
        template_block_counts.append(sum(content.in_template))
    return {"text": texts, "n_template_blocks": template_block_counts}
