"""Generic operators on small hand-built frames, and invariance under repartitioning."""

from pyspark.sql import functions as F

from frames import assert_same_rows
from platelens.operators.aggregate import (
    carry_forward, collect_per_group, first_n_per_group, first_occurrence, first_value_per_group, group_max,
    lookup, preview, surrogate_id,
)
from platelens.operators.pages import link_filter
from platelens.operators.tagging import fold_case
from platelens.plans.common import load_vocabulary
from platelens.plans.nutrients import nutrient_profile
from platelens.plans.places import top_rated
from platelens.sources.tables import read_table


def test_group_max_and_lookup(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), ("it's", 3.0)], "k string, s double")
    assert {r.k: r.max_score for r in group_max(df, "k", "s").collect()} == {"a": 1.0, "b": None, "it's": 3.0}
    assert [r.s for r in lookup(df, "k", "it's").collect()] == [3.0]


def test_carry_forward(spark):
    rows = [("x", 1, "a", True), ("x", 2, None, False), ("x", 3, None, True), ("x", 4, "z", False),
            ("y", 1, "q", False)]
    df = spark.createDataFrame(rows, "k string, pos int, v string, present boolean")
    got = [(r.k, r.pos, r.v) for r in carry_forward(df, "k", "pos", "v", "present").orderBy("k", "pos").collect()]
    assert got == [("x", 1, "a"), ("x", 2, "a"), ("x", 3, None), ("x", 4, None), ("y", 1, None)]


def test_first_helpers(spark):
    df = spark.createDataFrame([("a", 3, "u3"), ("a", 1, "u1"), ("a", 1, "u1"), ("b", 2, "u2"), ("a", 2, "u2")],
                               "k string, pos int, url string")
    firsts = first_occurrence(df, ["k", "url"], "pos")
    assert sorted(tuple(r) for r in firsts.collect()) == [("a", "u1", 1), ("a", "u2", 2), ("a", "u3", 3),
                                                         ("b", "u2", 2)]
    top2 = first_n_per_group(firsts, "k", "pos", 2, out="rank")
    assert sorted((r.k, r.rank, r.url) for r in top2.collect()) == [("a", 1, "u1"), ("a", 2, "u2"), ("b", 1, "u2")]
    assert {r.k: r.url for r in first_value_per_group(df, "k", "pos", "url").collect()} == {"a": "u1", "b": "u2"}
    lists = {r.k: [e.url for e in r.urls] for r in collect_per_group(firsts, "k", ["pos"], ["url"], "urls").collect()}
    assert lists == {"a": ["u1", "u2", "u3"], "b": ["u2"]}
    assert [r.pos for r in preview(df, ["pos", "url"], 2).collect()] == [1, 1]


def test_fold_case_and_ids(spark):
    df = spark.createDataFrame([("CRÈME Brûlée", 1)], "t string, n int")
    assert fold_case(df, "t", "low").first().low == "crème brûlée"
    ids = surrogate_id(df.union(df), ["t", "n"]).select("id").distinct().count()
    assert ids == 1


def test_link_filter_rules(spark):
    site = "https://recipes.example.com/recipe/"
    rows = [("ice cream", 0, site + "1/best-ice-cream-sundae-ever/"),
            ("ice cream", 1, site + "2/best-ice cream-sundae-ever-x/"),
            ("ice cream", 2, site + "3/ice-cream/"),
            ("ice cream", 3, site + "4/ice-cream-video-lesson-here/"),
            ("ice cream", 4, site + "5/Ice-Cream-upper-case-variant/")]
    df = spark.createDataFrame(rows, "label string, pos int, href string")
    assert [r.pos for r in link_filter(df).orderBy("pos").collect()] == [0, 1]
    assert [r.pos for r in link_filter(df, literal=True).orderBy("pos").collect()] == [1]


def test_results_survive_repartitioning(spark, sf01):
    _, vocab = load_vocabulary(spark, sf01)
    rows = read_table(spark, sf01, "nutrient_rows")
    assert_same_rows(nutrient_profile(rows, vocab.labels).toPandas(),
                     nutrient_profile(rows.repartition(7, "id"), vocab.labels).toPandas(), rtol=1e-9)
    b = read_table(spark, sf01, "business_lines")
    assert_same_rows(top_rated(b, vocab.labels).toPandas(),
                     top_rated(b.repartition(5).orderBy(F.rand(7)), vocab.labels).toPandas())
