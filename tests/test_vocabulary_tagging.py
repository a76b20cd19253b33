"""Vocabulary cleaning and leftmost-then-earliest tagging."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from platelens.operators.tagging import escape_literal, keyword_filter, keyword_tag, winning_labels
from platelens.operators.vocabulary import EmptyVocabularyError, Vocabulary, clean_vocabulary, label_shadowing
from platelens.plans.vocab import tag_changes

BASE = ["pizza", "cake", "cheesecake", "pie", "ice", "ice cream"]


def labels_frame(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, label string")


def py_tag(text, labels):
    """Brute force: the label starting earliest, earlier labels winning at one position."""
    if text is None:
        return ""
    best = None
    for priority, label in enumerate(labels):
        pos = text.find(label)
        if pos >= 0 and (best is None or (pos, priority) < best[:2]):
            best = (pos, priority, label)
    return best[2] if best else ""


def test_clean_vocabulary_trims_folds_and_drops(spark):
    lines = ["pizza", "  ", "", "Cake", "cheesecake", "pie", "cake", "ice", "taco ", "CRÈME Brûlée",
             "ice cream", "mac & cheese (hot)", "shepherd's pie"]
    rows = clean_vocabulary(labels_frame(spark, lines)).orderBy("priority").collect()
    assert [r.label for r in rows] == ["pizza", "cake", "cheesecake", "pie", "ice", "taco", "crème brûlée",
                                       "ice cream", "mac & cheese (hot)", "shepherd's pie"]
    assert [r.priority for r in rows] == list(range(1, 11))


def test_empty_vocabulary_is_rejected(spark):
    with pytest.raises(EmptyVocabularyError):
        Vocabulary.collect(clean_vocabulary(labels_frame(spark, ["", "   "])))


@pytest.mark.parametrize("text,expected", [
    ("Cheesecake, plain", "cheesecake"),
    ("Ice cream cake", "ice"),
    ("Rice, white", "ice"),
    ("Pie, pizza style", "pie"),
    ("Broccoli", ""),
    (None, ""),
])
def test_tag_examples(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert keyword_tag(df, "t", BASE, "tag").first().tag == expected


def test_special_characters_are_literal(spark):
    labels = ["mac & cheese (hot)", "shepherd's pie", "a.c", "x|y", "crème brûlée"]
    df = spark.createDataFrame([("Mac & Cheese (hot) bowl",), ("abc",), ("a.c",), ("x|y z",),
                                ("CRÈME BRÛLÉE",), ("shepherd's pie",)], "t string")
    got = [r.tag for r in keyword_tag(df, "t", labels, "tag").collect()]
    assert got == ["mac & cheese (hot)", "", "a.c", "x|y", "crème brûlée", "shepherd's pie"]
    assert escape_literal("a(b)") == r"a\(b\)"


def test_filter_keeps_exactly_the_tagged_rows(spark):
    texts = ["pizza night", "tattoo, piercing", "rice", None, "salad", "CAKE"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = {r.t for r in keyword_filter(df, "t", BASE).collect()}
    tagged = {r.t for r in keyword_tag(df, "t", BASE, "tag").filter("tag != ''").collect()}
    assert kept == tagged == {"pizza night", "tattoo, piercing", "rice", "CAKE"}


def test_literal_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("Pizza, Bars",), ("pizza",)], "t string")
    assert [r.t for r in keyword_filter(df, "t", ["pizza"], lower=False).collect()] == ["pizza"]
    assert [r.t for r in keyword_filter(df, "t", ["Pizza"], lower=False).collect()] == ["Pizza, Bars"]


words = st.sampled_from(["ice", "rice", "cream", "pie", "apple", "cake", "cheese", "x", "é", " ", ","])
texts = st.lists(words, max_size=6).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=8),
       st.lists(st.sampled_from(["ice", "ice cream", "cream", "pie", "apple pie", "cake", "cheesecake", "e"]),
                min_size=1, max_size=6, unique=True))
def test_tags_agree_with_brute_force(spark, rows, labels):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    tags = [r.tag for r in keyword_tag(df, "t", labels, "tag", lower=False).orderBy("i").collect()]
    assert tags == [py_tag(t, labels) for t in rows]


def test_label_shadowing(spark):
    vocab = clean_vocabulary(labels_frame(spark, BASE + ["apple pie", "piece", "cakes"]))
    rows = {r.label: (r.shadowed_by, r.label_priority, r.shadow_priority)
            for r in label_shadowing(vocab).collect()}
    assert rows == {"ice cream": ("ice", 6, 5), "piece": ("pie", 8, 4), "cakes": ("cake", 9, 2)}


def test_thousands_of_labels_agree_with_brute_force(spark):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abc .(é") for _ in range(n))
    labels = [label for label in (word(rng.randrange(6, 8)) for _ in range(9000)) if label.strip()]
    assert len(winning_labels(labels)) > 5000
    texts = [word(rng.randrange(0, 30)) for _ in range(300)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    expected = [py_tag(t, labels) for t in texts]
    assert [r.tag for r in keyword_tag(df, "t", labels, "tag").orderBy("i").collect()] == expected
    assert [r.i for r in keyword_filter(df, "t", labels).orderBy("i").collect()] == [i for i, tag in enumerate(expected) if tag]


def test_vocabulary_change(spark):
    df = spark.createDataFrame([("Rice pie",), ("RICE",), ("cake",), (None,), ("none",)], "t string")
    found = tag_changes(df, "t", ["pie", "cake"], ["rice", "pie", "cake"]).collect()
    assert sorted(map(tuple, found)) == [("", "rice", 1), ("pie", "rice", 1)]
    assert tag_changes(df, "t", BASE, BASE).count() == 0
