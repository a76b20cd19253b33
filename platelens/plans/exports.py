"""From source files to lasting lookup tables: the nutrient export, the business directory and the label file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.vocabulary import Vocabulary
from platelens.plans.nutrients import nutrient_profile
from platelens.plans.places import top_rated
from platelens.plans.serving import read_served, write_serving_tables
from platelens.sources.files import csv_scan, json_scan, vocabulary_scan
from platelens.sources.tables import BUSINESS_LINES

ANSWER_COLUMNS = ["avg_calorie", "max_calorie", "min_calorie", "avg_proteins", "avg_fat", "avg_carbs"]


def serve_from_files(spark: SparkSession, nutrient_csv: str, business_json: str, label_file: str, root: str,
                     format: str = "parquet", mode: str = "errorifexists") -> None:
    """Build the profile and places tables from source files and store them with the vocabulary.

    ``nutrient_csv`` is a headed CSV file or a folder of them, ``business_json`` JSON lines, and
    ``label_file`` has one label per line. The tables ``nutrients``, ``restaurant`` and ``labels`` are
    written below ``root`` in ``format``, any file format of Spark that keeps column types. By default
    nothing is changed if one of them exists.
    """
    vocab = Vocabulary.collect(vocabulary_scan(spark, label_file))
    profile = nutrient_profile(csv_scan(spark, nutrient_csv), vocab.labels)
    places = top_rated(json_scan(spark, business_json, BUSINESS_LINES), vocab.labels)
    write_serving_tables(profile, places, root, mode, format, labels=vocab.frame(spark))


def answer_labels(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Every stored label with its profile values and its number of places, from the stored tables only."""
    labels = read_served(spark, root, "labels", format).select("label")
    profile = read_served(spark, root, "nutrients", format).select(F.col("food_item").alias("label"), *ANSWER_COLUMNS)
    places = read_served(spark, root, "restaurant", format).groupBy(F.col("food_item").alias("label")) \
        .agg(F.count(F.lit(1)).alias("n_places"))
    return labels.join(profile, "label", "left").join(places, "label", "left") \
        .withColumn("n_places", F.coalesce("n_places", F.lit(0)))
