"""Recognising dishes on photos: train a classifier on labelled photos, store it and use it.

Spark extracts the features where the photos are read, so only 48 numbers a photo go
into the training, which runs on the cluster as well. The stored model is a small table
with one row per dish.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.images import photo_features
from platelens.functions.text import strip_whitespace
from platelens.plans.common import load_vocabulary
from platelens.plans.nutrients import nutrient_profile
from platelens.plans.photos import batch_label, content_key, content_kind
from platelens.plans.places import top_rated
from platelens.plans.recipes import build_recipe_cards
from platelens.session import arrow_batch_rows, materialize, new_run_dir, table_exists
from platelens.sources.tables import read_table


class DishModel(NamedTuple):
    """One row of weights per dish; the dish with the largest sum is the one on the photo."""
    dishes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table; fails if ``path`` exists."""
        rows = [(d, w.tolist(), float(b)) for d, w, b in zip(self.dishes, self.weights, self.bias)]
        spark.createDataFrame(rows, "dish string, weights array<double>, bias double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DishModel:
        rows = spark.read.parquet(path).orderBy("dish").collect()  # a row per dish
        return cls([r["dish"] for r in rows], np.array([r["weights"] for r in rows]), np.array([r["bias"] for r in rows]))

    def predict(self, contents: pd.Series) -> pd.DataFrame:
        """Dish and its probability for each photo, both null where the file can't be read."""
        features = photo_features(contents)
        out = pd.DataFrame({"label": None, "score": np.nan}, index=contents.index, dtype=object)
        readable = features.notna().to_numpy()
        if readable.any():
            sums = np.stack(features[readable].to_list()) @ self.weights.T + self.bias
            best = sums.argmax(axis=1)
            out.loc[readable, "label"] = [self.dishes[i] for i in best]
            out.loc[readable, "score"] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return out


def clean_dish(dish: str = "dish") -> Column:
    """The dish that a photo was labelled with: trimmed and lower-cased, null if blank."""
    return F.nullif(F.lower(strip_whitespace(dish)), F.lit(""))


def train_dish_model(photos: DataFrame, regularization: float = 0.01) -> DishModel:
    """Fit a multinomial logistic regression on the photos that are readable and labelled.

    ``photos`` has ``content`` and ``dish``. Some wrong labels do no harm: the regularization
    keeps single photos from having much weight.
    """
    spark = photos.sparkSession
    features = F.pandas_udf(photo_features, "array<double>")
    with arrow_batch_rows(spark):
        rows = materialize(photos.select(clean_dish().alias("dish"), "content").where("dish is not null")
                           .select("dish", features("content").alias("features")).where("features is not null"),
                           new_run_dir(spark, "photo_features"))
    dishes = [r["dish"] for r in rows.select("dish").distinct().orderBy("dish").collect()]  # labels of a vocabulary
    if not dishes:
        raise ValueError("no photo is both readable and labelled")
    if len(dishes) == 1:
        return DishModel(dishes, np.zeros((1, len(rows.first()["features"]))), np.zeros(1))
    number = F.array_position(F.array(*map(F.lit, dishes)), F.col("dish")) - 1
    fitted = LogisticRegression(family="multinomial", regParam=regularization, maxIter=100).fit(
        rows.select(number.cast("double").alias("label"), array_to_vector("features").alias("features")))
    return DishModel(dishes, fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray())


def label_photos(files: DataFrame, model: DishModel, key: str) -> DataFrame:
    """``path``, ``label`` and ``score`` of every photo, in batches; ``key`` names the model in the workers."""
    return batch_label(files, lambda: model.predict, key)


def right_share_per_dish(labelled: DataFrame) -> DataFrame:
    """How many photos of each dish were recognised, from ``dish`` and ``predicted``."""
    compared = labelled.where("dish is not null and predicted is not null")
    return compared.groupBy("dish").agg(F.count("*").alias("n_photos"), F.avg((F.col("dish") == F.col("predicted")).cast("int"))
                                        .alias("right_share"))


def held_out() -> Column:
    """Whether a photo is kept from the training; copies of a photo always agree."""
    return F.substring(content_key(), 1, 1).isin("0", "1", "2")


# --- jobs over a folder of tables ----------------------------------------

def stored_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> tuple[DishModel, str]:
    """The dish model stored at ``path``; trained on the labelled photos and stored first where there is none."""
    path = path or new_run_dir(spark, "dish_model")
    if not table_exists(spark, path):
        train_dish_model(read_table(spark, tables_dir, "labelled_photos").where(~held_out())).save(spark, path)
    return DishModel.load(spark, path), path


def build_photo_label_holdout(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Label the photos that the model has never seen, beside the dish that they were labelled with.

    Below ``root``, ``model`` holds the trained model, ``labels`` the result and ``report`` the share of right labels
    per dish.
    """
    root = root or new_run_dir(spark, "photo_label_holdout")
    model, path = stored_model(spark, tables_dir, f"{root}/model")
    photos = read_table(spark, tables_dir, "labelled_photos").where(held_out())
    found = label_photos(photos, model, path).select("path", F.col("label").alias("predicted"))
    with arrow_batch_rows(spark):
        labels = materialize(photos.select("path", clean_dish().alias("dish")).join(found, "path"), f"{root}/labels")
    materialize(right_share_per_dish(labels), f"{root}/report")
    return labels


def build_photo_labels(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every uploaded photo with the stored dish model; ``kind`` tells what a file without a label is."""
    files = read_table(spark, tables_dir, "photo_files")
    model, path = stored_model(spark, tables_dir, model_path)
    with arrow_batch_rows(spark):
        labels = materialize(label_photos(files, model, path), new_run_dir(spark, "photo_labels"))
    return labels.join(files.select("path", content_kind().alias("kind")), "path")


def build_photo_answers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Answer new photos: the dish on each, with its calories, number of places and first recipe.

    Below ``root``, ``model`` holds the trained model and ``answers`` the answers. Called again with the same
    ``root``, it answers only photos without an answer.
    """
    root = root or new_run_dir(spark, "photo_answers")
    model, path = stored_model(spark, tables_dir, f"{root}/model")
    photos = read_table(spark, tables_dir, "labelled_photos").where(held_out()).select("path", "content")
    if table_exists(spark, f"{root}/answers"):
        photos = photos.join(spark.read.parquet(f"{root}/answers").select("path"), "path", "left_anti")
    _, vocab = load_vocabulary(spark, tables_dir)
    profile = nutrient_profile(read_table(spark, tables_dir, "nutrient_rows"), vocab.labels) \
        .select(F.col("food_item").alias("label"), "avg_calorie", "max_calorie", "min_calorie")
    places = top_rated(read_table(spark, tables_dir, "business_lines"), vocab.labels) \
        .groupBy(F.col("food_item").alias("label")).agg(F.count("*").alias("n_places"))
    recipe = build_recipe_cards(spark, tables_dir).where("rank = 1").select("label", F.col("url").alias("recipe_url"))
    answers = label_photos(photos, model, path).select("path", "label")
    for looked_up in (profile, places, recipe):  # at most a row per label of the vocabulary
        answers = answers.join(F.broadcast(looked_up), "label", "left")
    with arrow_batch_rows(spark):
        answers.select("path", "label", "avg_calorie", "max_calorie", "min_calorie",
                       F.coalesce("n_places", F.lit(0)).alias("n_places"), "recipe_url").write.mode("append").parquet(f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")
