"""Serving: write the result tables with an explicit save mode, and SQL over named results."""

from __future__ import annotations

from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.plans.common import load_vocabulary
from platelens.plans.nutrients import NUTRIENT_PROFILE_SQL, PROFILE_SCHEMA, nutrient_profile, tag_foods
from platelens.plans.places import PLACES_SCHEMA, TOP_RATED_PLACES_SQL, top_rated
from platelens.operators.tagging import keyword_tag
from platelens.operators.vocabulary import VOCABULARY_SCHEMA
from platelens.session import new_run_dir, table_exists
from platelens.sources.sinks import table_sink
from platelens.sources.tables import read_table


SERVED = {"nutrients": PROFILE_SCHEMA, "restaurant": PLACES_SCHEMA, "labels": VOCABULARY_SCHEMA}


def read_served(spark: SparkSession, root: str, name: str, format: str = "parquet") -> DataFrame:
    """One of the stored serving tables, with its declared columns."""
    schema = SERVED[name]
    return spark.read.schema(schema).format(format).load(f"{root}/{name}").select(*schema.names)


def write_serving_tables(profile: DataFrame, places: DataFrame, root: str, mode: str = "errorifexists",
                         format: str = "parquet", labels: DataFrame | None = None) -> DataFrame:
    """Write ``nutrients`` and ``restaurant`` under ``root``, read both back and count them.

    ``restaurant`` is stored one folder per label, so reads by ``food_item``
    touch only that label. By default an existing table fails the job and is
    left unchanged; ``'overwrite'`` replaces and ``'append'`` adds. With ``labels``, the
    vocabulary is stored beside them.
    """
    spark = profile.sparkSession
    frames = {"nutrients": profile, "restaurant": places.filter(F.col("food_item") != "").hint("rebalance", "food_item")}
    if labels is not None:
        frames["labels"] = labels.coalesce(1)
    if mode in ("error", "errorifexists"):  # look at all first, so that a failure leaves nothing behind
        for name in frames:
            if table_exists(spark, f"{root}/{name}", format):
                raise AnalysisException(f"{root}/{name} exists; choose another save mode to change it")
    for name, frame in frames.items():
        table_sink(frame, f"{root}/{name}", format, mode, ["food_item"] if name == "restaurant" else None)
    counts = [read_served(spark, root, name, format).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name in ("nutrients", "restaurant")]
    return counts[0].unionByName(counts[1])


def sql_over_views(spark: SparkSession, sql: str, args: dict[str, Any] | None = None,
                   **frames: DataFrame) -> DataFrame:
    """Run SQL text over named DataFrames (``{name}`` in the text) with bound parameters.

    Values enter as parameters (``:name``), never as query text, so labels with
    quotes or other SQL characters are harmless.
    """
    return spark.sql(sql, args=args, **frames)


# --- jobs over a folder of tables ----------------------------------------

def build_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile and places results as serving tables and report their sizes."""
    _, vocab = load_vocabulary(spark, tables_dir)
    profile = nutrient_profile(read_table(spark, tables_dir, "nutrient_rows"), vocab.labels)
    places = top_rated(read_table(spark, tables_dir, "business_lines"), vocab.labels)
    return write_serving_tables(profile, places, new_run_dir(spark, "serving"))


LABEL_SUMMARY_SQL = """
SELECT coalesce(f.food_item, b.food_item) AS label, coalesce(f.n_foods, 0) AS n_foods, f.avg_calorie,
       coalesce(b.n_businesses, 0) AS n_businesses, b.best_stars
FROM (SELECT food_item, count(*) AS n_foods, avg(calories) AS avg_calorie
      FROM {foods} WHERE food_item <> '' GROUP BY food_item) f
FULL OUTER JOIN (SELECT food_item, count(*) AS n_businesses, max(stars) AS best_stars
      FROM {businesses} WHERE food_item <> '' GROUP BY food_item) b
ON f.food_item = b.food_item
WHERE coalesce(f.n_foods, 0) + coalesce(b.n_businesses, 0) >= :min_rows
"""


def build_label_sql_view(spark: SparkSession, tables_dir: str, min_rows: int = 1) -> DataFrame:
    """Per-label summary written as SQL text over the named tagged foods and businesses."""
    _, vocab = load_vocabulary(spark, tables_dir)
    foods = tag_foods(read_table(spark, tables_dir, "nutrient_rows"), vocab.labels)
    businesses = keyword_tag(read_table(spark, tables_dir, "business_lines").select("stars", "categories"),
                             "categories", vocab.labels, "food_item")
    return sql_over_views(spark, LABEL_SUMMARY_SQL, {"min_rows": min_rows}, foods=foods, businesses=businesses)


# --- the results stated in SQL (DuckDB), for checks ------------------------

SERVING_TABLES_WRITE_SQL = f"""
SELECT 'nutrients' AS table_name, count(*) AS n_rows FROM ({NUTRIENT_PROFILE_SQL})
UNION ALL SELECT 'restaurant', count(*) FROM ({TOP_RATED_PLACES_SQL})
"""
