"""Releases, lookups from source files, and jobs over devices and requests, on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from platelens.operators.pages import search_url
from platelens.operators.vocabulary import VOCABULARY_SCHEMA
from platelens.plans import devices, exports, recipes, releases, requests
from platelens.sources.tables import BUSINESS_LINES, CRAWLED_PAGES


def place(name, categories, stars=4.0, latitude=1.0):
    return (name, name, "a street", "town", "st", None, latitude, None, stars, 3, 1, categories, None)


def at(minutes, seconds=0):
    return dt.datetime(2026, 3, 1, 12) + dt.timedelta(minutes=minutes, seconds=seconds)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_releases_replace_the_table_or_leave_it(spark, scratch):
    table = lambda *rows: spark.createDataFrame([*rows], BUSINESS_LINES)
    labels = ["pizza", "taco"]
    assert releases.read_release(spark, scratch) is None
    assert releases.release_places(table(place("a", "Pizza"), place("b", "Taco")), labels, scratch) == 1
    assert releases.release_places(table(place("a", "Pizza"), place("c", "Pizza")), labels, scratch) is None  # taco would be lost
    assert releases.release_places(table(), labels, scratch) is None
    assert rows_of(releases.read_release(spark, scratch).select("restaurant_name")) == [("a",), ("b",)]
    fourth = releases.release_places(table(place("a", "Pizza"), place("c", "Taco", latitude=None)), labels, scratch)
    assert rows_of(releases.places_changes(spark, scratch, 1, fourth)) == [("pizza", 0, 0, 1), ("taco", 1, 1, 0)]
    assert rows_of(releases.places_changes(spark, scratch, fourth, fourth)) == [("pizza", 0, 0, 1), ("taco", 0, 0, 1)]
    log = releases.release_log(spark, scratch).orderBy("release").collect()
    assert [r.published for r in log] == [True, False, False, True]
    assert log[1].reason == "1 labels would lose all their places: taco" and "2 labels" in log[2].reason and log[3].reason is None


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_lookups_need_the_stored_tables_only(spark, scratch, format):
    with open(f"{scratch}/foods.csv", "w") as f:
        measures = "calories,protein (g),fat (g),carbohydrate (g),sugars (g),water (g),monounsat (g),polyunsat (g),calcium (g)," \
                   "sodium (g),fiber (g),vitaminc (g)"
        f.write(f"id,name,{measures},serving_size\n")
        f.write("1,\"Pizza, \"\"hot\"\"\",100,2,,x,1,1,1,1,1,1,1,1,\n2,pizza,,4,1,3,1,1,1,1,1,1,1,1,\n")
    with open(f"{scratch}/places.json", "w") as f:
        f.write('{"name":"a","categories":"Pizza","stars":4.5}\n{"name":"b","categories":"PIZZA","stars":4.5}\nbroken\n')
    with open(f"{scratch}/labels.txt", "w") as f:
        f.write("Pizza\n\ntaco \npizza\n")
    files = (f"{scratch}/foods.csv", f"{scratch}/places.json", f"{scratch}/labels.txt")
    exports.serve_from_files(spark, *files, f"{scratch}/served", format)
    expected = [("pizza", 50.0, 100.0, 0.0, 3.0, 0.5, 3.0, 2), ("taco", None, None, None, None, None, None, 0)]
    assert rows_of(exports.answer_labels(spark, f"{scratch}/served", format)) == expected
    with pytest.raises(AnalysisException):
        exports.serve_from_files(spark, *files, f"{scratch}/served", format)
    assert rows_of(exports.answer_labels(spark, f"{scratch}/served", format)) == expected


def test_meals_end_after_a_long_gap(spark):
    photos = [("d", at(0), "pie", 10.0), ("d", at(60), "ice", None), ("d", at(120, 1), "ice", None), ("d", at(125), "ice", None),
              ("d", at(170), "pie", 10.0), ("d", at(229), "cake", 5.0), ("e", at(1), "ice", None)]
    df = spark.createDataFrame(photos[::-1], "device_id string, ts timestamp, food_item string, avg_calorie double")
    assert rows_of(devices.meals(df, 60)) == sorted([
        ("d", at(0), at(60), 2, ["ice", "pie"], 10.0), ("d", at(120, 1), at(229), 4, ["cake", "ice", "pie"], 15.0),
        ("e", at(1), at(1), 1, ["ice"], None)], key=repr)


def test_dishes_photographed_together(spark):
    rows = [("a", "pie"), ("a", "ice"), ("a", "pie"), ("b", "pie"), ("b", "ice"), ("c", "pie"), ("d", "cake")]
    found = rows_of(devices.dishes_together(spark.createDataFrame(rows, "device_id string, label string")))
    assert found == [("ice", "pie", 2, 1.0, pytest.approx(4 / 3)), ("pie", "ice", 2, pytest.approx(2 / 3), pytest.approx(4 / 3))]


def test_share_answered_in_time(spark):
    asked = spark.createDataFrame([(1, at(0)), (1, at(0)), (2, at(1)), (3, at(2)), (4, at(60)), (5, at(3))], "request_id long, received_at timestamp")
    answered = spark.createDataFrame([(1, at(0, 30)), (1, at(50)), (2, at(1, 31)), (3, None), (9, at(5)), (4, at(59)), (5, at(9)), (5, at(3, 2))],
                                     "request_id long, answered_at timestamp")
    assert rows_of(requests.answer_latency_hourly(asked, answered, 30)) == [(at(0), 4, 3, 2, 0.5), (at(60), 1, 1, 1, 1.0)]


def test_aliases_that_count(spark):
    vocab = spark.createDataFrame([(1, "taco"), (2, "ice cream")], VOCABULARY_SCHEMA)
    lines = [(1, " Gelato", "Ice Cream "), (2, "gelato", "taco"), (3, "taco", "ice cream"), (4, " ", "taco"), (5, "sub", "hoagie"),
             (6, "tacos", None), (7, "Tacos", "TACO")]
    found = requests.alias_table(spark.createDataFrame(lines, "line_no long, alias string, label string"), vocab)
    assert rows_of(found) == [("gelato", "ice cream"), ("tacos", "taco")]


def test_pages_that_the_crawler_must_fetch(spark):
    vocab = spark.createDataFrame([(1, "pie"), (2, "taco"), (3, "cake"), (4, "ice")], VOCABULARY_SCHEMA)
    url = {r.label: r.url for r in vocab.select("label", search_url(F.col("label")).alias("url")).collect()}
    link = "https://recipes.example.com/recipe/{}/a-long-name-of-a-pie-recipe/"
    grid = "<section id='fixedGridSection'>" + "".join(f"<a href='{link.format(i)}'>x</a>" for i in (1, 2, 3)) + "</section>"
    pages = [(1, url["pie"], at(0), 200, grid), (2, url["pie"], at(5), 404, None), (3, url["taco"], at(1), 200, "<p>blocked</p>"),
             (4, url["cake"], at(2), 503, None), (5, link.format(1), at(3), 200, "<h1>x</h1>"), (6, link.format(2), at(4), 404, None),
             (7, "https://recipes.example.com/other", at(4), 404, None)]
    queue = recipes.crawl_queue(spark.createDataFrame(pages, CRAWLED_PAGES), vocab, 4)
    assert rows_of(queue) == sorted([
        (url["taco"], "no results", 1, at(1)), (url["cake"], "failed", 1, at(2)), (url["ice"], "never fetched", 1, None),
        (link.format(2), "failed", 1, at(4)), (link.format(3), "never fetched", 1, None)], key=repr)
