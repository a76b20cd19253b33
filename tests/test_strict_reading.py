"""Odd values, replies and pages, and late requests; all input is made up for the tests."""

import datetime

import pytest

from platelens.functions.annotations import top_label
from platelens.functions.html import extract_fields
from platelens.functions.text import plain_float, strip_whitespace


def test_numbers_and_white_space(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",), ("12g",), (" pie ",)], "t string") \
        .select(plain_float("t").alias("n"), strip_whitespace("t").alias("s")).collect()
    assert [r.n for r in rows] == [None, 12.0, None, None]
    assert [r.s for r in rows] == ["12", "12", "12g", "pie"]


@pytest.mark.parametrize("reply,label", [
    ('{"responses":[{"webDetection":{"webEntities":[{"description":"Pie"}]}}]}', "Pie"),
    ("{'responses':[{'webDetection':{'webEntities':[{'description':'Pie'}]}}]}", None),
    ('{"responses":[{"webDetection":{"webEntities":[{"description":"Pie"}]}}]} tail', None),
    ('{"responses":[]}', None), ("", None), (None, None)])
def test_replies_must_be_one_json_value(spark, reply, label):
    assert spark.createDataFrame([(reply,)], "r string").select(top_label("r")).first()[0] == label


@pytest.mark.parametrize("html,title", [
    ("Salt < Pepper</h1>", "Salt < Pepper"), ("A<!-- x -->B</h1>", "A"), ("<b>C</b>D</h1>", "C"), ("</h1>", None)])
def test_titles(html, title):
    assert extract_fields(f'<h1 class="recipe-summary__h1">{html}').title == title


def test_unknown_declaration_is_a_comment():
    assert extract_fields('<![foo[bar]]><a href="/x">x</a>').links == ["/x"]
