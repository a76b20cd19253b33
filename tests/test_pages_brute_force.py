"""Page-based jobs against a brute-force, single-process version over the same tables."""

from collections import deque
from urllib.parse import quote_plus

import pandas as pd
import pytest

from platelens.functions.html import extract_fields
from platelens.plans import recipes

SEARCH = "https://recipes.example.com/search/results/?wt={}&sort=re"


def vocabulary(tables):
    labels = pd.read_parquet(f"{tables}/food_labels.parquet").sort_values("line_no")
    seen, out = set(), []
    for label in labels.label:
        v = label.strip().lower()
        if v and v not in seen:
            seen.add(v)
            out.append(v)
    return out


def latest_pages(tables):
    pages = pd.read_parquet(f"{tables}/crawled_pages.parquet")
    ok = pages[(pages.status == 200) & pages.html.notna()]
    ok = ok.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    return {r.url: (r.page_id, extract_fields(r.html)) for r in ok.itertuples()}


def enc(label):
    return quote_plus(label, safe="-_.")


def brute_cards(tables, literal):
    latest = latest_pages(tables)
    out = []
    for label in vocabulary(tables):
        page = latest.get(SEARCH.format(enc(label)))
        if page is None:
            continue
        kept, seen = [], set()
        for href in page[1].grid_links:
            named = label in href or (not literal and label.replace(" ", "-") in href)
            if len(href) > 50 and "video" not in href and named and href not in seen:
                seen.add(href)
                kept.append(href)
        kept = kept[:10]
        image_before, rank = None, 0
        for href in kept:
            if href not in latest:
                continue
            f = latest[href][1]
            image = f.image if f.has_section else image_before
            if f.has_section:
                image_before = f.image
            complete = f.title is not None and (literal or f.has_section)
            if complete and rank < 5:
                rank += 1
                out.append((label, rank, f.title, href, image if literal else f.image))
    return sorted(out)


@pytest.mark.parametrize("literal", [False, True])
def test_recipe_cards_match_brute_force(spark, data_root, literal):
    tables = f"{data_root}/sf0.01"
    job = recipes.build_recipe_cards_literal if literal else recipes.build_recipe_cards
    got = sorted(tuple(r) for r in job(spark, tables).collect())
    assert got == brute_cards(tables, literal)


def test_reachability_matches_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    latest = latest_pages(tables)
    hops = {}
    queue = deque()
    for label in vocabulary(tables):
        url = SEARCH.format(enc(label))
        if url in latest and url not in hops:
            hops[url] = 0
            queue.append(url)
    while queue:
        url = queue.popleft()
        for href in latest[url][1].links:
            if href in latest and href not in hops:
                hops[href] = hops[url] + 1
                queue.append(href)
    got = {r.url: (r.page_id, r.hops) for r in recipes.build_crawl_reachability(spark, tables).collect()}
    assert got == {u: (latest[u][0], h) for u, h in hops.items()}


def test_detail_fields_cover_every_successful_fetch(spark, data_root):
    tables = f"{data_root}/odd"
    pages = pd.read_parquet(f"{tables}/crawled_pages.parquet")
    ok = pages[(pages.status == 200) & pages.html.notna()]
    expected = {r.page_id: extract_fields(r.html) for r in ok.itertuples()}
    got = {r.page_id: r for r in recipes.build_detail_page_fields(spark, tables).collect()}
    assert set(got) == set(expected)
    for pid, f in expected.items():
        assert (got[pid].title, got[pid].has_section, got[pid].image) == (f.title, f.has_section, f.image)
    links = recipes.build_search_links(spark, tables).toPandas()
    assert len(links) == sum(len(f.grid_links) for f in expected.values())


def brute_links(tables):
    """Per label with a search page: candidate rows and the rejection counts."""
    latest = latest_pages(tables)
    cards = {}
    for label, *_ in brute_cards(tables, literal=False):
        cards[label] = cards.get(label, 0) + 1
    candidates, counts = [], {}
    for label in vocabulary(tables):
        page = latest.get(SEARCH.format(enc(label)))
        if page is None:
            continue
        c = dict.fromkeys(["short", "video", "no_label", "repeat", "beyond_10", "uncrawled", "fetched"], 0)
        seen = []
        for href in page[1].grid_links:
            if len(href) <= 50:
                c["short"] += 1
            elif "video" in href:
                c["video"] += 1
            elif label not in href and label.replace(" ", "-") not in href:
                c["no_label"] += 1
            elif href in seen:
                c["repeat"] += 1
            else:
                seen.append(href)
                if len(seen) > 10:
                    c["beyond_10"] += 1
                elif href in latest:
                    c["fetched"] += 1
                    candidates.append((label, len(seen), href, latest[href][0]))
                else:
                    c["uncrawled"] += 1
                    candidates.append((label, len(seen), href, None))
        counts[label] = (len(page[1].grid_links), *c.values(), cards.get(label, 0))
    return sorted(candidates, key=repr), counts


def test_candidates_and_rejections_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    candidates, counts = brute_links(tables)
    got = sorted((tuple(r) for r in recipes.build_candidate_links(spark, tables).collect()), key=repr)
    assert got == candidates
    rows = recipes.build_link_rejection_counts(spark, tables).collect()
    assert {r.label: tuple(r)[1:] for r in rows} == counts
