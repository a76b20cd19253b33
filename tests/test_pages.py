"""Page parsing and the recipe-card pipeline on small hand-built crawls."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platelens.functions.html import extract_fields
from platelens.operators.pages import latest_page_ids, page_facts, search_url
from platelens.plans.recipes import recipe_cards, recipe_cards_from_crawl
from platelens.sources.tables import CRAWLED_PAGES

SITE = "https://recipes.example.com/recipe/"
T0 = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)


def detail(title_html=None, image_section=None):
    """A recipe page: optional heading content and optional image section content."""
    h1 = f'<h1 class="recipe-summary__h1 big">{title_html}</h1>' if title_html is not None else ""
    sec = f'<section class="ar_recipe_index">{image_section}</section>' if image_section is not None else ""
    return f"<html><body><nav><a href='/'>Home</a></nav>{h1}{sec}<p>text</p></body></html>"


def search_page(links, outside=()):
    grid = "".join(f'<article><a href="{SITE}{h}"><span>x</span></a></article>' for h in links)
    extra = "".join(f'<a href="{SITE}{h}">x</a>' for h in outside)
    return f'<html><body>{extra}<section id="fixedGridSection">{grid}<a>no href</a></section></body></html>'


def crawl_frame(spark, pages):
    rows = [(i + 1, url, T0 + datetime.timedelta(minutes=i), status, html)
            for i, (url, status, html) in enumerate(pages)]
    return spark.createDataFrame(rows, CRAWLED_PAGES)


def vocab_frame(spark, labels):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(labels)], "priority int, label string")


def cards_of(spark, pages, labels, literal):
    """Cards from fully parsed facts; the targeted crawl path must give the same cards."""
    crawled = crawl_frame(spark, pages)
    latest = latest_page_ids(page_facts(crawled))
    rows = recipe_cards(vocab_frame(spark, labels), latest, len(labels), literal).orderBy("label", "rank").collect()
    targeted = recipe_cards_from_crawl(crawled, vocab_frame(spark, labels), len(labels), literal)
    assert [tuple(r) for r in targeted.orderBy("label", "rank").collect()] == [tuple(r) for r in rows]
    return [(r.rank, r.title, r.image) for r in rows]


LINKS = ["1001/thin-crust-pizza/", "1001/thin-crust-pizza/", "1002/pizza-video-guide/", "1003/hot-pizza/",
         "1004/garlic-bread-knots/", "1005/deep-dish-pizza/", "1006/white-pizza-pie/", "1007/grilled-pizza/",
         "1008/breakfast-pizza/", "1009/sheet-pan-pizza/"]


def fixture_pages(spark):
    url = search_url_text(spark, "pizza")
    return [
        (url, 200, search_page(LINKS, outside=["1010/outside-pizza-link/"])),
        (SITE + "1001/thin-crust-pizza/", 200, detail("Thin Crust", '<img src="a.jpg">')),
        (SITE + "1002/pizza-video-guide/", 200, detail("Video", '<img src="v.jpg">')),
        (SITE + "1004/garlic-bread-knots/", 200, detail("Knots", '<img src="k.jpg">')),
        (SITE + "1005/deep-dish-pizza/", 200, detail("Deep &amp; Dish")),
        (SITE + "1006/white-pizza-pie/", 200, detail(None, '<img src="c.jpg">')),
        (SITE + "1007/grilled-pizza/", 200, detail("Grilled <b>Pizza</b>")),
        (SITE + "1008/breakfast-pizza/", 200, detail("Breakfast", "<img alt='no source'>")),
        (SITE + "1009/sheet-pan-pizza/", 200, detail("Sheet Pan")),
        (SITE + "1010/outside-pizza-link/", 200, detail("Outside", '<img src="o.jpg">')),
    ]


def test_cards_default_mode(spark):
    assert cards_of(spark, fixture_pages(spark), ["pizza"], literal=False) == [
        (1, "Thin Crust", "a.jpg"), (2, "Breakfast", None)]


def test_cards_literal_mode_carries_the_previous_image(spark):
    assert cards_of(spark, fixture_pages(spark), ["pizza"], literal=True) == [
        (1, "Thin Crust", "a.jpg"), (2, "Deep & Dish", "a.jpg"), (3, "Grilled ", "c.jpg"),
        (4, "Breakfast", None), (5, "Sheet Pan", None)]


def test_cut_to_ten_comes_before_completeness(spark):
    links = [f"{2000 + i}/pizza-number-{i:02d}/" for i in range(12)]
    pages = [(search_url_text(spark, "pizza"), 200, search_page(links))]
    for i, h in enumerate(links):
        pages.append((SITE + h, 200, detail(None if i < 7 else f"Card {i}", '<img src="x.jpg">')))
    got = cards_of(spark, pages, ["pizza"], literal=False)
    assert [t for _, t, _ in got] == ["Card 7", "Card 8", "Card 9"]


def search_url_text(spark, label):
    from pyspark.sql import functions as F
    return spark.range(1).select(search_url(F.lit(label))).first()[0]


def test_latest_successful_fetch_wins(spark):
    url = SITE + "3000/pizza-fetched-twice-over/"
    pages = [(url, 200, detail("Old", "<img src='1.jpg'>")), (url, 200, detail("New", "<img src='2.jpg'>")),
             (url, 503, None)]
    latest = latest_page_ids(page_facts(crawl_frame(spark, pages))).collect()
    assert [(r.title, r.image) for r in latest] == [("New", "2.jpg")]


def test_search_url_encoding(spark):
    assert search_url_text(spark, "ice cream").endswith("?wt=ice+cream&sort=re")
    assert search_url_text(spark, "shepherd's pie").endswith("?wt=shepherd%27s+pie&sort=re")
    assert search_url_text(spark, "crème").endswith("?wt=cr%C3%A8me&sort=re")
    assert search_url_text(spark, "a*b~c").endswith("?wt=a%2Ab%7Ec&sort=re")


@pytest.mark.parametrize("html,title", [
    ('<h1 class="recipe-summary__h1">  Spaced  </h1>', "  Spaced  "),
    ('<h1 class="x recipe-summary__h1"><span>New!</span> Title</h1>', "New!"),
    ('<h1 class="recipe-summary__h1"></h1>', None),
    ('<h1 class="recipe-summary__h1"><br>after</h1>', None),
    ('<h1 class="recipe-summary">Wrong class</h1>', None),
    ('<h1 class="Recipe-Summary__h1">Case</h1>', None),
    ('<h1 class="recipe-summary__h1">Fish &amp; Chips &#233;</h1>', "Fish & Chips é"),
    ('<h1>Plain</h1><h1 class="recipe-summary__h1">Second</h1>', "Second"),
    ('<h1 class="recipe-summary__h1"><span>a<span>b</span>c</span>d</h1>', "abc"),
])
def test_title_is_first_child(html, title):
    assert extract_fields(f"<html><body>{html}</body></html>").title == title


def test_image_section_rules():
    assert extract_fields('<section class="ar_recipe_index"><img src="a&amp;b.jpg"><img src="2.jpg"></section>'
                          ).image == "a&b.jpg"
    f = extract_fields('<section class="ar_recipe_index"><p>none</p></section><img src="out.jpg">')
    assert (f.has_section, f.image) == (True, None)
    f = extract_fields('<section class="ar_recipe_index"><img alt="x"><img src="2.jpg"></section>')
    assert (f.has_section, f.image) == (True, None)
    f = extract_fields('<section class="other"><img src="1.jpg"></section>')
    assert (f.has_section, f.image) == (False, None)


def test_grid_links_rules():
    html = ('<a href="before">0</a><section id="fixedGridSection"><div><a href="one?a=1&amp;b=2">1</a>'
            '<section><a href="nested">n</a></section><a>none</a><a href="">empty</a></div></section>'
            '<a href="after">x</a><section id="fixedGridSection"><a href="second-grid">2</a></section>')
    f = extract_fields(html)
    assert f.grid_links == ["one?a=1&b=2", "nested", ""]
    assert f.links == ["before", "one?a=1&b=2", "nested", "", "after", "second-grid"]
    assert extract_fields("<p>no grid</p>").grid_links == []
    assert extract_fields(None).title is None


fragments = st.sampled_from([
    '<section id="fixedGridSection">', "</section>", '<a href="x/1">', '<a href="y&amp;2">', "<a>", "</a>",
    '<h1 class="recipe-summary__h1">', "</h1>", '<section class="ar_recipe_index">', '<img src="i.jpg">',
    "<img>", "<b>", "</b>", "text", "&amp;", "<br>", "<!-- c -->", "<p", '"', "<", ">", "<script>a<b</script>",
])


@settings(max_examples=200, deadline=None)
@given(st.lists(fragments, max_size=30).map("".join))
def test_extractor_never_fails_and_keeps_invariants(html):
    f = extract_fields(html)
    it = iter(f.links)
    assert all(any(link == other for other in it) for link in f.grid_links)
    assert f.image is None or f.has_section
    assert f.title is None or f.title != ""
