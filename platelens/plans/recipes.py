"""Recipe jobs: from a table of crawled pages to up to five recipe cards per label.

Flow: parse every successful fetch once (narrow, Arrow batches) -> keep each
URL's latest page -> find each label's search page -> take its grid links ->
filter, de-duplicate and cut to ten -> join the linked pages' facts -> keep
complete cards -> rank and cut to five. Everything after the parse works on
small fact and link rows; label-keyed sides are bounded by the vocabulary
(ten candidates per label) and broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.operators.pages import (
    candidate_links, cards_from_candidates, grid_links, label_search_urls, latest_page_ids,
    latest_pages_summary, link_checks, page_facts, parse_pages, successful_fetches,
)
from platelens.operators.aggregate import first_value_per_group
from platelens.plans.common import load_vocabulary
from platelens.session import arrow_batch_rows, broadcast_bounded, materialize, new_run_dir
from platelens.sources.tables import read_table

CANDIDATES_PER_LABEL = 10
CARDS_PER_LABEL = 5


def crawl_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of every URL's latest successful fetch, parsed once and written.

    This parses the whole crawl; it serves jobs whose answer covers every page
    (reachability). Card jobs parse only the pages they need
    (:func:`wanted_page_facts`).
    """
    crawled = read_table(spark, tables_dir, "crawled_pages")
    with arrow_batch_rows(spark):
        return materialize(latest_page_ids(page_facts(crawled)), new_run_dir(spark, "crawl_index"))


def wanted_page_facts(crawled: DataFrame, urls: DataFrame, bound: int, name: str) -> DataFrame:
    """Facts of the latest successful fetch of each URL in ``urls`` (at most ``bound`` URLs).

    The latest fetch of each URL is found first, without the pages themselves. Its few
    ids are then broadcast to a second scan, so pages are parsed where they are read and
    never shuffled: the card jobs parse about eleven pages per label, not the whole crawl.
    """
    spark = crawled.sparkSession
    fetches = successful_fetches(crawled)
    wanted = fetches.select("page_id", "url", "fetched_at").join(broadcast_bounded(urls.select("url").distinct(), bound), "url")
    newest = materialize(latest_page_ids(wanted).select("page_id"), new_run_dir(spark, f"{name}_ids"))
    pages = fetches.select("page_id", "url", "fetched_at", "html").join(broadcast_bounded(newest, bound), "page_id", "left_semi")
    with arrow_batch_rows(spark):
        return materialize(parse_pages(pages), new_run_dir(spark, name))


def search_pages(vocab: DataFrame, latest: DataFrame, n_labels: int) -> DataFrame:
    """``(label, page_id, fetched_at, grid_links)`` for labels whose search URL has a page."""
    urls = broadcast_bounded(label_search_urls(vocab), n_labels)
    return latest.join(urls, "url").select("label", "page_id", "fetched_at", "grid_links")


def crawled_search_pages(crawled: DataFrame, vocab: DataFrame, n_labels: int) -> DataFrame:
    """Each label's search page, parsing only the search pages of the vocabulary."""
    facts = wanted_page_facts(crawled, label_search_urls(vocab), n_labels, "search_facts")
    return search_pages(vocab, facts, n_labels)


def search_page_links(search: DataFrame) -> DataFrame:
    """``(label, pos, href)``: the grid links of each label's search page."""
    return search.select("label", F.posexplode("grid_links").alias("pos", "href")) \
        .select("label", F.col("pos").cast("int").alias("pos"), "href")


def with_pages(cands: DataFrame, facts: DataFrame, bound: int, keep_uncrawled: bool = False) -> DataFrame:
    """Candidate links with the facts of their pages.

    The candidates (at most ``bound``) are broadcast into an inner join, so the
    page facts are streamed, never shuffled. With ``keep_uncrawled`` the
    matches (as bounded as the candidates) are broadcast back into the
    candidates, so uncrawled links stay with NULL facts.
    """
    pages = facts.select(F.col("url").alias("href"), "page_id", "title", "has_section", "image")
    matched = pages.join(broadcast_bounded(cands, bound), "href")
    if not keep_uncrawled:
        return matched
    return cands.join(broadcast_bounded(matched, bound), ["label", "pos", "href"], "left")


def candidates_with_pages(links: DataFrame, latest: DataFrame, n_labels: int, literal: bool,
                          keep_uncrawled: bool = False) -> DataFrame:
    """Candidate links of ``links`` joined to the facts in ``latest`` (see :func:`with_pages`)."""
    cands = candidate_links(links, literal, CANDIDATES_PER_LABEL)
    return with_pages(cands, latest, n_labels * CANDIDATES_PER_LABEL, keep_uncrawled)


def recipe_cards(vocab: DataFrame, latest: DataFrame, n_labels: int, literal: bool = False) -> DataFrame:
    """Up to five ``(label, rank, title, url, image)`` cards per label, from parsed page facts."""
    links = search_page_links(search_pages(vocab, latest, n_labels))
    return cards_from_candidates(candidates_with_pages(links, latest, n_labels, literal), literal, CARDS_PER_LABEL)


def crawled_candidates(crawled: DataFrame, vocab: DataFrame, n_labels: int,
                       literal: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search pages, candidate links and the facts of the candidates' pages, from the raw crawl.

    Two targeted passes: the vocabulary's search pages first, then the pages
    their candidate links point to. Each result is written once.
    """
    spark = crawled.sparkSession
    search = crawled_search_pages(crawled, vocab, n_labels)
    cands = materialize(candidate_links(search_page_links(search), literal, CANDIDATES_PER_LABEL),
                        new_run_dir(spark, "candidates"))
    facts = wanted_page_facts(crawled, cands.select(F.col("href").alias("url")),
                              n_labels * CANDIDATES_PER_LABEL, "candidate_facts")
    return search, cands, facts


def recipe_cards_from_crawl(crawled: DataFrame, vocab: DataFrame, n_labels: int, literal: bool = False) -> DataFrame:
    """Up to five cards per label, parsing only the pages the cards can come from."""
    _, cands, facts = crawled_candidates(crawled, vocab, n_labels, literal)
    detailed = with_pages(cands, facts, n_labels * CANDIDATES_PER_LABEL)
    return cards_from_candidates(detailed, literal, CARDS_PER_LABEL)


# --- jobs over a folder of tables ----------------------------------------

def _cards_job(spark: SparkSession, tables_dir: str, literal: bool) -> DataFrame:
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    crawled = read_table(spark, tables_dir, "crawled_pages")
    cards = recipe_cards_from_crawl(crawled, vocab_df, len(vocab), literal)
    return materialize(cards, new_run_dir(spark, "cards_literal" if literal else "cards"))


def build_recipe_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five recipe cards per vocabulary label, written as the cards table."""
    return _cards_job(spark, tables_dir, literal=False)


def build_recipe_cards_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal-mode cards: the label as typed in links, and a carried-forward image."""
    return _cards_job(spark, tables_dir, literal=True)


def build_label_search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vocabulary label's search-results URL."""
    vocab_df, _ = load_vocabulary(spark, tables_dir)
    return label_search_urls(vocab_df)


def build_crawl_latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable page per URL (latest successful fetch), written for reuse."""
    crawled = read_table(spark, tables_dir, "crawled_pages")
    return materialize(latest_pages_summary(crawled), new_run_dir(spark, "latest_pages"))


def build_search_page_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each label, the latest successfully crawled search-results page."""
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    crawled = read_table(spark, tables_dir, "crawled_pages")
    return crawled_search_pages(crawled, vocab_df, len(vocab)).select("label", "page_id", "fetched_at")


def all_page_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of every successful fetch, parsed once with bounded Arrow batches and written."""
    crawled = read_table(spark, tables_dir, "crawled_pages")
    with arrow_batch_rows(spark):
        return materialize(page_facts(crawled), new_run_dir(spark, "page_facts"))


def build_search_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered grid links of every successfully crawled page."""
    return grid_links(all_page_facts(spark, tables_dir))


def build_detail_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, image-section flag and image of every successfully crawled page."""
    return all_page_facts(spark, tables_dir).select("page_id", "title", "has_section", "image")


def build_candidate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the first ten usable links of its search page, with their pages."""
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    crawled = read_table(spark, tables_dir, "crawled_pages")
    _, cands, facts = crawled_candidates(crawled, vocab_df, len(vocab), literal=False)
    return with_pages(cands, facts, len(vocab) * CANDIDATES_PER_LABEL, keep_uncrawled=True) \
        .select("label", "pos", "href", "page_id")


def build_crawl_queue(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the pages to fetch as a table for the crawler, at ``path`` if given."""
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    queue = crawl_queue(read_table(spark, tables_dir, "crawled_pages"), vocab_df, len(vocab))
    return materialize(queue, path or new_run_dir(spark, "crawl_queue"))


def build_first_card_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL of each label's first recipe card."""
    return first_value_per_group(build_recipe_cards(spark, tables_dir), "label", "rank", "url")


def build_card_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels with fewer than five cards, and whether they have a search page."""
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    crawled = read_table(spark, tables_dir, "crawled_pages")
    search, cands, facts = crawled_candidates(crawled, vocab_df, len(vocab), literal=False)
    detailed = with_pages(cands, facts, len(vocab) * CANDIDATES_PER_LABEL)
    counts = cards_from_candidates(detailed, False, CARDS_PER_LABEL).groupBy("label") \
        .agg(F.count(F.lit(1)).alias("n_cards"))
    has_page = search.select("label", F.lit(True).alias("has_search_page"))
    return (vocab_df.select("label").join(counts, "label", "left").join(has_page, "label", "left")
            .select("label", F.coalesce("n_cards", F.lit(0)).alias("n_cards"),
                    F.coalesce("has_search_page", F.lit(False)).alias("has_search_page"))
            .filter(F.col("n_cards") < CARDS_PER_LABEL))


def build_link_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label with a search page: why its links did or did not become cards.

    Each link counts once, in the first rule it fails: too short, excluded
    word, no label, repeat of an earlier passing link, beyond the first ten,
    no crawled page; the rest were fetched.
    """
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    crawled = read_table(spark, tables_dir, "crawled_pages")
    search, cands, facts = crawled_candidates(crawled, vocab_df, len(vocab), literal=False)
    bound = len(vocab) * CANDIDATES_PER_LABEL
    links = link_checks(search_page_links(search))
    passing = ~F.col("_short") & ~F.col("_excluded") & ~F.col("_no_label")
    first = links.filter(passing).groupBy("label", "href").agg(F.min("pos").alias("first_pos"))
    ranked = first.withColumn("_rank", F.row_number().over(Window.partitionBy("label").orderBy("first_pos")))
    crawled_hrefs = facts.select(F.col("url").alias("href"), F.lit(True).alias("_crawled"))
    ranked = ranked.join(broadcast_bounded(crawled_hrefs, bound), "href", "left")
    classified = links.join(ranked, ["label", "href"], "left").select(
        "label",
        F.when(F.col("_short"), "short").when(F.col("_excluded"), "video")
        .when(F.col("_no_label"), "no_label").when(F.col("pos") > F.col("first_pos"), "repeat")
        .when(F.col("_rank") > CANDIDATES_PER_LABEL, "beyond_10")
        .when(F.col("_crawled").isNull(), "uncrawled").otherwise("fetched").alias("rule"))
    rules = ["short", "video", "no_label", "repeat", "beyond_10", "uncrawled", "fetched"]
    counts = classified.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_links"),
        *[F.count_if(F.col("rule") == r).alias(f"n_{r}") for r in rules])
    n_cards = cards_from_candidates(with_pages(cands, facts, bound), False, CARDS_PER_LABEL) \
        .groupBy("label").agg(F.count(F.lit(1)).alias("n_cards"))
    return (search.select("label").join(counts, "label", "left").join(n_cards, "label", "left")
            .select("label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                               ["n_links"] + [f"n_{r}" for r in rules] + ["n_cards"]]))


def crawl_queue(crawled: DataFrame, vocab: DataFrame, n_labels: int) -> DataFrame:
    """The pages that labels need and the crawl lacks: ``url, reason, n_labels, last_fetched_at``.

    Needed are each label's search page and the pages of its candidate links. A page is queued
    if it was ``never fetched``, if all its fetches ``failed``, or if a search page has
    ``no results`` grid. Only fetches of needed URLs are looked at, at most eleven URLs per label.
    """
    search = label_search_urls(vocab)
    facts = wanted_page_facts(crawled, search, n_labels, "search_facts")
    links = candidate_links(search_page_links(search_pages(vocab, facts, n_labels)), n=CANDIDATES_PER_LABEL)
    needed = search.unionByName(links.select("label", F.col("href").alias("url"))) \
        .groupBy("url").agg(F.count_distinct("label").alias("n_labels"))
    needed = needed.join(facts.where("not has_grid").select("url", F.lit(True).alias("_empty")), "url", "left")
    bound = n_labels * (CANDIDATES_PER_LABEL + 1)
    usable = (F.col("status") == 200) & F.col("html").isNotNull()
    fetched = crawled.select("url", "fetched_at", usable.alias("_usable")) \
        .join(broadcast_bounded(needed.select("url"), bound), "url") \
        .groupBy("url").agg(F.max("fetched_at").alias("last_fetched_at"), F.max("_usable").alias("_usable"))
    reason = F.when(F.col("_usable").isNull(), "never fetched").when(~F.col("_usable"), "failed") \
        .when(F.col("_empty"), "no results")
    return needed.join(fetched, "url", "left").select("url", reason.alias("reason"), "n_labels", "last_fetched_at") \
        .where("reason is not null")


def reachable_pages(starts: DataFrame, latest: DataFrame, work_dir: str) -> DataFrame:
    """Breadth-first search over links between crawled pages, with no depth limit.

    ``starts`` holds the start URLs; ``latest`` the facts (with ``links``) of each
    URL's page. Each round joins the newest frontier to the link table and
    keeps URLs not reached before; the frontier is written out, so lineage
    stays one round deep and a lost executor recomputes one round at most.
    The reached set is the union of the written frontiers. The loop ends when
    a round reaches no new URL.
    """
    pages = latest.select("url", "page_id")
    edges = latest.select(F.col("url").alias("src"), F.explode("links").alias("url")).distinct() \
        .join(pages.select("url"), "url")
    edges = materialize(edges, f"{work_dir}/edges")
    frontier = materialize(starts.select("url").distinct().withColumn("hops", F.lit(0)), f"{work_dir}/hops_0")
    rounds = [frontier]
    hop = 0
    while True:
        hop += 1
        seen = reduce(DataFrame.unionByName, rounds).select("url")
        reached = (frontier.select(F.col("url").alias("src")).join(edges, "src").select("url").distinct()
                   .join(seen, "url", "left_anti").withColumn("hops", F.lit(hop)))
        frontier = materialize(reached, f"{work_dir}/hops_{hop}")
        if frontier.isEmpty():
            break
        rounds.append(frontier)
    visited = reduce(DataFrame.unionByName, rounds)
    return visited.join(pages, "url").select("url", "page_id", F.col("hops").cast("int").alias("hops"))


def build_crawl_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page reachable from the labels' search pages, with its least hops."""
    vocab_df, vocab = load_vocabulary(spark, tables_dir)
    latest = crawl_index(spark, tables_dir)
    starts = latest.join(broadcast_bounded(label_search_urls(vocab_df), len(vocab)), "url").select("url")
    return reachable_pages(starts, latest, new_run_dir(spark, "reachability"))


# --- the results stated in SQL (DuckDB), for checks ------------------------

CRAWL_LATEST_PAGES_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) AS page_id,
  max(fetched_at) FILTER (WHERE status = 200 AND html IS NOT NULL) AS fetched_at,
  count(*) AS n_fetches
FROM crawled_pages GROUP BY url
HAVING count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) > 0
"""
