"""The label vocabulary: cleaning the hand-written label file into an ordered list.

The vocabulary is configuration, not data: a few dozen to a few thousand
labels, typed by hand. Tagging needs it on the driver to build its match expression,
so :class:`Vocabulary` collects it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.functions.text import strip_whitespace

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("label", T.StringType()),
])


class EmptyVocabularyError(ValueError):
    """Raised when no usable label remains after cleaning."""


def clean_vocabulary(labels: DataFrame, label_col: str = "label", order_col: str = "line_no") -> DataFrame:
    """Trim and lower-case labels, drop empty ones and later repeats, and rank them.

    Returns ``(priority int, label string)``; priority 1 is the earliest line.
    Labels stay literal text: quotes, ``&`` and brackets mean nothing special.
    """
    cleaned = labels.select(
        F.col(order_col).alias("line_no"),
        F.lower(strip_whitespace(label_col)).alias("label"),
    ).filter(F.col("label") != "")
    first = cleaned.groupBy("label").agg(F.min("line_no").alias("line_no"))
    # A vocabulary is a file typed by hand, so a global order over it is cheap.
    return first.select(
        F.row_number().over(Window.orderBy("line_no")).cast("int").alias("priority"),
        "label",
    )


def raw_labels(labels: DataFrame, label_col: str = "label", order_col: str = "line_no",
               drop_repeats: bool = True) -> DataFrame:
    """Labels exactly as typed, in file order, without lines that are blank after trimming.

    This is the literal-mode vocabulary: no case folding and no trimming of
    the kept labels. With ``drop_repeats`` later exact repeats are removed.
    """
    kept = labels.filter(strip_whitespace(label_col) != "").select(
        F.col(order_col).alias("line_no"), F.col(label_col).alias("label"))
    if drop_repeats:
        kept = kept.groupBy("label").agg(F.min("line_no").alias("line_no"))
    return kept.select(
        F.row_number().over(Window.orderBy("line_no")).cast("int").alias("priority"),
        "label",
    )


@dataclass(frozen=True)
class Vocabulary:
    """An ordered list of labels held on the driver; index 0 has priority 1."""

    labels: tuple[str, ...]

    @classmethod
    def collect(cls, vocab: DataFrame) -> "Vocabulary":
        """Bring a ``(priority, label)`` frame to the driver."""
        rows = vocab.orderBy("priority").collect()
        if not rows:
            raise EmptyVocabularyError("the vocabulary has no usable label")
        return cls(tuple(r["label"] for r in rows))

    def __len__(self) -> int:
        return len(self.labels)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as a small ``(priority, label)`` DataFrame."""
        return spark.createDataFrame(
            [(i + 1, label) for i, label in enumerate(self.labels)], VOCABULARY_SCHEMA)


def label_shadowing(vocab: DataFrame) -> DataFrame:
    """Labels that can never become a tag because an earlier label is their prefix.

    Under leftmost-then-earliest tagging, an earlier label B that is a prefix of
    A matches wherever A does, at the same start. Each label is expanded into its
    proper prefixes and equi-joined to the vocabulary, so no pairs are enumerated.
    Returns ``(label, shadowed_by, label_priority, shadow_priority)``.
    """
    prefixes = vocab.select(
        F.col("label"), F.col("priority").alias("label_priority"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("label") - 1, F.lit(1)))).alias("n"),
    ).filter(F.col("n") < F.length("label")).select(
        "label", "label_priority", F.col("label").substr(F.lit(1), F.col("n")).alias("prefix"))
    shadows = vocab.select(F.col("label").alias("prefix"), F.col("priority").alias("shadow_priority"))
    return (
        prefixes.join(shadows, "prefix")
        .filter(F.col("shadow_priority") < F.col("label_priority"))
        .groupBy("label", "label_priority")
        .agg(F.min_by("prefix", "shadow_priority").alias("shadowed_by"),
             F.min("shadow_priority").alias("shadow_priority"))
        .select("label", "shadowed_by", "label_priority", "shadow_priority")
    )
