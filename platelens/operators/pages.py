"""Operators over a table of crawled pages: page facts, latest pages, links and cards.

HTML never crosses a shuffle. Every successful fetch is parsed once, in a
narrow ``mapInPandas`` right after the scan, into a small row of facts; all
joins, rankings and de-duplication then run on those facts and on link rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.functions.html import PageSelectors, extract_fields
from platelens.operators.aggregate import carry_forward, first_n_per_group, first_occurrence
from platelens.functions.text import form_encode

SEARCH_URL_PREFIX = "https://recipes.example.com/search/results/?wt="
SEARCH_URL_SUFFIX = "&sort=re"

PAGE_FACTS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("has_section", T.BooleanType()),
    T.StructField("image", T.StringType()),
    T.StructField("has_grid", T.BooleanType()),
    T.StructField("grid_links", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])


def successful_fetches(crawled: DataFrame) -> DataFrame:
    """Fetches with status 200 and a page body; both filters reach the Parquet scan."""
    return crawled.filter((F.col("status") == 200) & F.col("html").isNotNull())


def page_facts(crawled: DataFrame, selectors: PageSelectors = PageSelectors()) -> DataFrame:
    """Parse every successful fetch once into title, image section, image and links.

    Runs as Arrow batches in the scan's own tasks (no shuffle before it).
    """
    return parse_pages(successful_fetches(crawled).select("page_id", "url", "fetched_at", "html"), selectors)


def parse_pages(pages: DataFrame, selectors: PageSelectors = PageSelectors(), with_text: bool = False) -> DataFrame:
    """Parse ``(page_id, url, fetched_at, html)`` rows into page facts, one pass per page.

    ``with_text`` adds the text that the page shows as ``text``.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fields = [extract_fields(h, selectors) for h in pdf["html"]]
            yield pd.DataFrame({
                "page_id": pdf["page_id"],
                "url": pdf["url"],
                "fetched_at": pdf["fetched_at"],
                "title": [f.title for f in fields],
                "has_section": [f.has_section for f in fields],
                "image": [f.image for f in fields],
                "has_grid": [f.has_grid for f in fields],
                "grid_links": [f.grid_links for f in fields],
                "links": [f.links for f in fields],
                **({"text": [f.page_text for f in fields]} if with_text else {}),
            })

    text = [T.StructField("text", T.StringType())] if with_text else []
    return pages.mapInPandas(parse, T.StructType([*PAGE_FACTS_SCHEMA.fields, *text]))


def latest_page_ids(pages: DataFrame) -> DataFrame:
    """For every URL, the page of its latest fetch (ties: larger ``page_id``).

    ``pages`` holds successful fetches only. A ranking window keeps one row per
    URL; Spark plans it with a partial ``WindowGroupLimit``, so a URL fetched
    many times sends one row per partition to the shuffle.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_pages_summary(crawled: DataFrame) -> DataFrame:
    """One row per URL with a successful fetch: its latest page and all its fetches.

    A single aggregate: the latest successful fetch is the maximum of
    ``(fetched_at, page_id)`` over successful rows, counted beside all rows.
    """
    ok = (F.col("status") == 200) & F.col("_has_html")
    latest = F.max(F.when(ok, F.struct(F.col("fetched_at").alias("fetched_at"), F.col("page_id").alias("page_id"))))
    return (crawled.select("url", "status", "fetched_at", "page_id", F.col("html").isNotNull().alias("_has_html"))
            .groupBy("url").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_fetches"))
            .filter(F.col("_l").isNotNull())
            .select("url", F.col("_l.page_id").alias("page_id"), F.col("_l.fetched_at").alias("fetched_at"),
                    "n_fetches"))


def search_url(label: Column, prefix: str = SEARCH_URL_PREFIX, suffix: str = SEARCH_URL_SUFFIX) -> Column:
    """The search-results URL of a label: prefix, form-encoded label, suffix."""
    return F.concat(F.lit(prefix), form_encode(label), F.lit(suffix))


def label_search_urls(vocab: DataFrame) -> DataFrame:
    """``(label, url)`` for every vocabulary label."""
    return vocab.select("label", search_url(F.col("label")).alias("url"))


def grid_links(facts: DataFrame) -> DataFrame:
    """``(page_id, pos, href)``: the ordered links of each page's search grid."""
    return facts.select("page_id", F.posexplode("grid_links").alias("pos", "href")) \
        .select("page_id", F.col("pos").cast("int").alias("pos"), "href")


def link_checks(links: DataFrame, literal: bool = False, min_length: int = 50,
                exclude: str = "video") -> DataFrame:
    """Add ``_short``, ``_excluded`` and ``_no_label`` flags to ``(label, pos, href)`` rows.

    A link must be longer than ``min_length``, must not contain ``exclude`` and
    must contain the label, or (unless ``literal``) the label with spaces as
    ``-``. All tests are case-sensitive.
    """
    href, label = F.col("href"), F.col("label")
    has_label = href.contains(label)
    if not literal:
        has_label = has_label | href.contains(F.replace(label, F.lit(" "), F.lit("-")))
    return links.withColumns({
        "_short": F.length(href) <= min_length,
        "_excluded": href.contains(exclude),
        "_no_label": ~has_label,
    })


def link_filter(links: DataFrame, literal: bool = False, longer_than: int = 50,
                exclude: str = "video") -> DataFrame:
    """Keep usable links: longer than ``longer_than``, without ``exclude``, naming the label."""
    checked = link_checks(links, literal, longer_than, exclude)
    return checked.filter(~F.col("_short") & ~F.col("_excluded") & ~F.col("_no_label")) \
        .drop("_short", "_excluded", "_no_label")


def candidate_links(links: DataFrame, literal: bool = False, n: int = 10) -> DataFrame:
    """Per label, the first ``n`` distinct usable links: ``(label, pos 1..n, href)``.

    ``links`` holds ``(label, pos, href)``, one search page per label. Repeats
    are dropped keeping the first position; the cut to ``n`` comes last.
    """
    first = first_occurrence(link_filter(links, literal), ["label", "href"], "pos")
    return first_n_per_group(first, "label", "pos", n, out="rank").select(
        "label", F.col("rank").alias("pos"), "href")


def carry_forward_image(df: DataFrame, key: str = "label", order: str = "pos") -> DataFrame:
    """A row without an image section takes the image of the nearest earlier row with one.

    The literal mode of the card job; rows are one label's links, so the
    window is small.
    """
    return carry_forward(df, key, order, "image", "has_section")


def cards_from_candidates(detailed: DataFrame, literal: bool = False, n: int = 5) -> DataFrame:
    """Number complete cards 1.. in link order and keep the first ``n``.

    ``detailed`` holds ``(label, pos, href, title, has_section, image)`` for
    candidate links that have a page. A card needs a title and, unless
    ``literal``, the image section (its image may be NULL).
    """
    if literal:
        detailed = carry_forward_image(detailed)
        complete = detailed.filter(F.col("title").isNotNull())
    else:
        complete = detailed.filter(F.col("title").isNotNull() & F.col("has_section"))
    return first_n_per_group(complete, "label", "pos", n, out="rank").select(
        "label", F.col("rank").cast("int").alias("rank"), "title", F.col("href").alias("url"), "image")
