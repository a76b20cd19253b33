"""Search the crawled recipes by the words of their own text.

The index is two stored tables: the recipe pages with their length in words, and
how often each word stands on each page, sorted by word so that a search for a few
words reads only the parts with them. Matches are ranked by BM25. Searches need the index only, not the crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.aggregate import first_n_per_group
from platelens.operators.pages import latest_page_ids, parse_pages, successful_fetches
from platelens.plans.common import load_vocabulary
from platelens.session import arrow_batch_rows, broadcast_bounded, materialize, new_run_dir
from platelens.sources.tables import read_table

#: BM25: how soon repeats of a word stop counting, and how much a long page is held back.
REPEATS, LENGTH = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of letters and digits in a text, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def build_recipe_index(crawled: DataFrame, path: str) -> None:
    """Index the latest successful fetch of every URL that is a recipe: it has a title and an image section.

    Pages are parsed where they are read; only their words are shuffled.
    """
    spark = crawled.sparkSession
    pages = successful_fetches(crawled).select("page_id", "url", "fetched_at", "html")
    with arrow_batch_rows(spark):
        parsed = materialize(
            parse_pages(pages, with_text=True)
            .select("page_id", "url", "fetched_at", "title", "has_section", "image", words(F.col("text")).alias("words")),
            f"{path}/parsed")
    latest = latest_page_ids(parsed.select("page_id", "url", "fetched_at", "title", "has_section", "image",
                                           F.size("words").alias("n_words")))
    recipes = materialize(latest.where("title is not null and has_section")
                          .select("page_id", "url", "title", "image", "n_words"), f"{path}/pages")
    found = parsed.select("page_id", "words").join(recipes.select("page_id"), "page_id", "left_semi")
    counts = found.select("page_id", F.explode("words").alias("word")).groupBy("word", "page_id").agg(F.count("*").alias("n"))
    counts.repartitionByRange("word", "page_id").sortWithinPartitions("word", "page_id").write.parquet(f"{path}/words")


def search_recipes(spark: SparkSession, path: str, labels: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` best recipes for each label: those that hold all its words, by BM25, then by URL.

    A label without letters and digits finds nothing.
    """
    asked = spark.createDataFrame([(label,) for label in dict.fromkeys(labels)], "label string") \
        .select("label", F.array_distinct(words(F.col("label"))).alias("_words")) \
        .select("label", F.size("_words").alias("n_asked"), F.explode("_words").alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]  # no more than the labels have
    pages, index = spark.read.parquet(f"{path}/pages"), spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    n_pages, mean_words = pages.agg(F.count("*"), F.avg("n_words")).first()
    frequency = index.groupBy("word").agg(F.count("*").alias("n_with"))
    rarity = F.log1p((n_pages - F.col("n_with") + 0.5) / (F.col("n_with") + 0.5))
    weighted = asked.join(broadcast_bounded(frequency, len(wanted)), "word").select("label", "word", "n_asked", rarity.alias("rarity"))
    matches = index.join(broadcast_bounded(weighted, sum(map(len, labels))), "word").groupBy("label", "page_id", "n_asked") \
        .agg(F.collect_list(F.struct("rarity", "n")).alias("hits")).where(F.size("hits") == F.col("n_asked"))
    held_back = REPEATS * (1 - LENGTH + LENGTH * F.col("n_words") / F.lit(mean_words))
    score = F.aggregate(F.array_sort("hits"), F.lit(0.0),
                        lambda total, hit: total + hit["rarity"] * (REPEATS + 1) * hit["n"] / (hit["n"] + held_back))
    scored = matches.join(pages, "page_id").withColumn("score", F.round(score, 6))
    return first_n_per_group(scored.select("label", "title", "url", "image", "score"), "label", [F.desc("score"), "url"], n, out="rank") \
        .select("label", F.col("rank").cast("int").alias("rank"), "title", "url", "image", "score")


def recipe_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the crawl, then find up to five recipes for every vocabulary label by their text."""
    _, vocab = load_vocabulary(spark, tables_dir)
    path = new_run_dir(spark, "recipe_index")
    build_recipe_index(read_table(spark, tables_dir, "crawled_pages"), path)
    return search_recipes(spark, path, vocab.labels)
