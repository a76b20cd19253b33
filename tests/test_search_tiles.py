"""Recipe search and map tiles against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from platelens.functions.html import extract_fields
from platelens.plans import map_tiles, recipe_search
from platelens.sources.tables import CRAWLED_PAGES

RECIPE = "<title>pie</title><style>pie</style><h1 class='recipe-summary__h1'>{}</h1><section class='ar_recipe_index'>" \
         "<img src='{}.jpg'></section><p>{}</p><script>pie</script>"


def test_text_that_a_page_shows():
    text = extract_fields("<title>no</title><p>Cr&egrave;me<b>br&#251;l&eacute;e</b> a < b<br/>x<!-- no -->y<script>no</script>z").page_text
    assert text.split() == ["Crème", "brûlée", "a", "<", "b", "xy", "z"]


def test_search_finds_pages_with_all_words(spark, scratch):
    texts = {"a": "Apple PIE, apple_pie", "b": "pie with apple and much more text than that", "c": "only pie", "d": "apple-pie", "e": "apple-pie",
             "f": "Crème 2 go"}
    day = lambda n: dt.datetime(2026, 3, n)
    pages = [(i, u, day(2), 200, RECIPE.format(u, u, t)) for i, (u, t) in enumerate(texts.items())]
    pages += [(10, "c", day(1), 200, RECIPE.format("c", "c", "apple pie")), (11, "g", day(1), 200, "<p>apple pie</p>"),
              (12, "a", day(3), 500, None), (13, "h", day(3), 404, RECIPE.format("h", "h", "apple pie"))]
    recipe_search.build_recipe_index(spark.createDataFrame(pages, CRAWLED_PAGES), f"{scratch}/index")
    labels = ["apple pie", "PIE apple pie", "crème", "tart", "--", "pie"]
    repeated = [*labels, "pie"]
    found = recipe_search.search_recipes(spark, f"{scratch}/index", repeated, 3)

    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    docs = {u: Counter(split(f"{u} {t}")) for u, t in texts.items()}
    mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
    expected = []
    for label in labels:
        asked, scores = set(split(label)), []
        for u, d in docs.items():
            if asked and all(w in d for w in asked):
                n = {w: sum(w in other for other in docs.values()) for w in asked}
                scores.append((-round(sum(math.log(1 + (len(docs) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * d[w]
                                          / (d[w] + 0.3 + 0.9 * sum(d.values()) / mean) for w in asked), 6), u))
        expected += [(label, k, u, u, f"{u}.jpg", pytest.approx(-s, abs=2e-6)) for k, (s, u) in enumerate(sorted(scores)[:3], 1)]
    assert len(expected) == 10
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda row: row[:2])
    assert recipe_search.search_recipes(spark, f"{scratch}/index", []).count() == 0


def test_tiles_hold_every_place_once_per_zoom(spark, scratch):
    places = [("pie", "a", 40.0, -75.0), ("pie", "b", 40.0, -75.0), ("pie", "c", 40.001, -75.2), ("pie", "d", -33.9, 151.2), ("ice", "e", 85.0, -180.0),
              ("ice", "f", -85.0, math.nextafter(180, 0)), ("ice", "g", 0.0, 10.0)]
    hidden = [("ice", "h", 0.0, 0.0), ("ice", "i", None, 1.0), ("ice", "j", 86.0, 1.0), ("ice", "k", 1.0, 180.0), ("tea", "l", 1.0, float("nan"))]
    table = spark.createDataFrame(places + hidden, "food_item string, restaurant_name string, latitude double, longitude double")
    stored = map_tiles.write_tiles(map_tiles.map_tiles(table), f"{scratch}/tiles")

    tiles = defaultdict(list)
    for label, name, lat, long in places:
        for zoom in range(15):
            x = min(math.floor(2 ** zoom * (long + 180) / 360), 2 ** zoom - 1)
            y = math.floor(2 ** zoom * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2)
            tiles[label, zoom, x, y].append((name, lat, long))
    expected = [(*tile, len(own), pytest.approx(sum(p[1] for p in own) / len(own)), pytest.approx(sum(p[2] for p in own) / len(own)),
                 own[0][0] if len(own) == 1 else None) for tile, own in sorted(tiles.items())]
    assert sorted(map(tuple, stored.collect()), key=lambda row: row[:4]) == expected
    assert [r.n_places for r in map_tiles.tiles_in_view(stored, "Pie", 1, 0, 0, 0, 1).collect()] == [3]
