"""Vocabulary jobs: the cleaned label list, labels that can never win, and tag coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.tagging import first_label, keyword_tag
from platelens.operators.vocabulary import label_shadowing
from platelens.plans.common import VOCABULARY_CTE, load_vocabulary, tag_cte
from platelens.sources.tables import read_table


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered, cleaned vocabulary; fails when no label remains."""
    vocab_df, _ = load_vocabulary(spark, tables_dir)
    return vocab_df


def build_label_shadowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that an earlier label shadows by being their prefix."""
    vocab_df, _ = load_vocabulary(spark, tables_dir)
    return label_shadowing(vocab_df)


def tagged_share(df: DataFrame, text_col: str, labels, source: str) -> DataFrame:
    """One row: how many rows of a source the vocabulary tags at all."""
    tagged = keyword_tag(df.select(text_col), text_col, labels, "_tag")
    return tagged.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_tag") != "").alias("n_tagged")) \
        .select(F.lit(source).alias("source"), "n_rows", "n_tagged",
                F.try_divide("n_tagged", "n_rows").alias("tagged_share"))


def build_untagged_rows_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of nutrient rows and business records that get a tag."""
    _, vocab = load_vocabulary(spark, tables_dir)
    foods = tagged_share(read_table(spark, tables_dir, "nutrient_rows"), "name", vocab.labels, "nutrient_rows")
    places = tagged_share(read_table(spark, tables_dir, "business_lines"), "categories", vocab.labels,
                          "business_lines")
    return foods.unionByName(places)


def tag_changes(df: DataFrame, text_col: str, old: Sequence[str], new: Sequence[str]) -> DataFrame:
    """How many rows change their tag from one vocabulary to another: ``old_tag, new_tag, n_rows``.

    Both tags come from one scan, and rows are counted before the shuffle.
    """
    text = F.lower(text_col)
    counts = df.select(first_label(text, old).alias("old_tag"), first_label(text, new).alias("new_tag")) \
        .groupBy("old_tag", "new_tag").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("old_tag") != F.col("new_tag"))


def vocabulary_change_impact(spark: SparkSession, tables_dir: str, new: Sequence[str]) -> DataFrame:
    """What a new ordered vocabulary would change: rows per source, old tag and new tag."""
    _, old = load_vocabulary(spark, tables_dir)
    parts = [tag_changes(read_table(spark, tables_dir, table), text, old.labels, new)
             .select(F.lit(source).alias("source"), "old_tag", "new_tag", "n_rows")
             for source, table, text in (("nutrients", "nutrient_rows", "name"), ("businesses", "business_lines", "categories"))]
    return parts[0].unionByName(parts[1])


# --- the results stated in SQL (DuckDB), for checks ------------------------

VOCABULARY_CLEAN_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT priority, label FROM vocab
"""

LABEL_SHADOWING_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT a.label, arg_min(b.label, b.priority) AS shadowed_by, a.priority AS label_priority,
  min(b.priority) AS shadow_priority
FROM vocab a JOIN vocab b ON b.priority < a.priority AND starts_with(a.label, b.label)
GROUP BY a.label, a.priority
"""

UNTAGGED_ROWS_SHARE_SQL = f"""
WITH {VOCABULARY_CTE},
{tag_cte('name_tags', 'nutrient_rows', 'name')},
{tag_cte('cat_tags', 'business_lines', 'categories')}
SELECT 'nutrient_rows' AS source, count(*) AS n_rows, count(t.tag) AS n_tagged, count(t.tag) / count(*) AS tagged_share
FROM nutrient_rows n LEFT JOIN name_tags t ON lower(n.name) = t.x
UNION ALL
SELECT 'business_lines', count(*), count(t.tag), count(t.tag) / count(*)
FROM business_lines b LEFT JOIN cat_tags t ON lower(b.categories) = t.x
"""
