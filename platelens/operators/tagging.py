"""Keyword filtering and tagging of free text by an ordered label vocabulary.

Semantics: the tag of a text is the label occurring earliest in it as a plain
substring (no word boundaries, so ``rice`` is tagged ``ice``); when several
labels start at the same position the earlier label in the vocabulary wins;
a text with no label, or a NULL text, gets the empty tag ``''``.

One regular expression finds it, whatever the size of the vocabulary. Labels that an
earlier label begins can never win and are left out. Of the labels left that start at
one position, the longest is the earliest, so the labels are written as a prefix tree
that takes the longest branch: a character of text is compared once with each way to
go on, not once with each label. The expression is built in, so the work stays inside
whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape_literal(label: str) -> str:
    """Escape a label for a Java regular expression so it matches itself only."""
    out = []
    for ch in label:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def winning_labels(labels: Sequence[str]) -> list[str]:
    """The labels that can become a tag: those that neither repeat nor extend an earlier one."""
    kept: set[str] = set()
    for label in labels:
        if not any(label[:n] in kept for n in range(1, len(label) + 1)):
            kept.add(label)
    return sorted(kept)


def prefix_tree(labels: Sequence[str]) -> str:
    """A pattern for the longest of the sorted, distinct ``labels`` that the text goes on with."""
    branches = []
    for _, group in groupby((label for label in labels if label), key=lambda label: label[0]):
        own = list(group)
        shared = commonprefix([own[0], own[-1]])
        rest = [label[len(shared):] for label in own]
        branches.append(escape_literal(shared) + (prefix_tree(rest) if len(rest) > 1 else ""))
    tree = "(?:" + "|".join(branches) + ")"
    return tree + "?" if labels[0] == "" else tree


def first_label(text: Column, labels: Sequence[str]) -> Column:
    """The leftmost label in ``text``, earlier labels winning ties; ``''`` if none."""
    winning = winning_labels(labels)
    if not winning:
        raise ValueError("at least one label is needed")
    return F.coalesce(F.regexp_extract(text, prefix_tree(winning), 0), F.lit(""))


def contains_any(text: Column, labels: Sequence[str]) -> Column:
    """True when ``text`` contains at least one label; NULL text gives false."""
    return first_label(text, labels) != ""


def keyword_tag(df: DataFrame, text_col: str | Column, labels: Sequence[str], out: str = "food_item",
                lower: bool = True) -> DataFrame:
    """Add column ``out``: the first label of the (lower-cased) text, or ``''``.

    ``labels`` is the ordered vocabulary. With ``lower=False`` the text is
    matched as given.
    """
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    if lower:
        text = F.lower(text)
    return df.withColumn(out, first_label(text, labels))


def keyword_filter(df: DataFrame, text_col: str, labels: Sequence[str], lower: bool = True) -> DataFrame:
    """Keep rows whose text (lower-cased unless ``lower=False``) contains any label.

    With ``lower=False`` this is the case-sensitive test of the literal mode.
    NULL texts never match.
    """
    text = F.col(text_col)
    if lower:
        text = F.lower(text)
    return df.filter(contains_any(text, labels))


def keyword_filter_raw(df: DataFrame, text_col: str, labels: Sequence[str]) -> DataFrame:
    """Keep rows whose text, in its original case, contains a label as typed (case-sensitive)."""
    return keyword_filter(df, text_col, labels, lower=False)


def fold_case(df: DataFrame, text_col: str, out: str | None = None) -> DataFrame:
    """Lower-case a text column, in place or into ``out`` beside the other columns."""
    return df.withColumn(out or text_col, F.lower(F.col(text_col)))
