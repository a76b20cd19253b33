"""What each device photographed: a diary of meals, and dishes that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.functions.annotations import top_label
from platelens.plans.common import load_vocabulary
from platelens.plans.nutrients import nutrient_profile
from platelens.plans.requests import distinct_requests
from platelens.sources.tables import read_table


def meals(photos: DataFrame, gap_minutes: int) -> DataFrame:
    """Group each device's photos into meals: one ends where more than ``gap_minutes`` follow without a photo.

    ``photos`` has ``device_id, ts, food_item, avg_calorie``, one row per photo. Photos of one
    stretch as long as the gap always belong to one meal, so each stretch is first reduced to a
    single row. Only these rows are put in order per device, which keeps a device with very many
    photos small.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("ts")
    stretches = photos.groupBy("device_id", F.floor(at / gap).alias("_stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"),
        F.collect_set(F.struct("food_item", "avg_calorie")).alias("foods"))
    in_order = Window.partitionBy("device_id").orderBy("_stretch")
    starts = F.coalesce((F.col("first") - F.lag("last").over(in_order) > gap).cast("int"), F.lit(0))
    numbered = stretches.withColumn("_starts", starts).withColumn("_meal", F.sum("_starts").over(in_order))
    foods = F.array_sort(F.array_distinct(F.flatten(F.collect_list("foods"))))
    found = numbered.groupBy("device_id", "_meal").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                       F.sum("n").alias("n_photos"), foods.alias("foods"))
    known = F.filter(F.col("foods")["avg_calorie"], lambda c: c.isNotNull())
    return found.select("device_id", F.timestamp_micros("first").alias("meal_start"), F.timestamp_micros("last").alias("meal_end"),
                        "n_photos", F.col("foods")["food_item"].alias("foods"),
                        F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, c: total + c)).alias("calories"))


def dishes_together(device_labels: DataFrame) -> DataFrame:
    """For each ordered pair of labels that a device has both of: how many devices, their share, and the lift.

    ``device_labels`` has ``device_id, label``, repeats allowed. Devices with the same
    labels are counted first, so pairs are formed once per set of labels, not per device.
    """
    sets = device_labels.groupBy("device_id").agg(F.array_sort(F.collect_set("label")).alias("labels")) \
        .groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select("labels", "n", F.explode("labels").alias("label"))
    devices = one.groupBy("label").agg(F.sum("n").alias("of_label"))  # a row per label
    pairs = one.select("n", "label", F.explode("labels").alias("other")).where("label <> other") \
        .groupBy("label", "other").agg(F.sum("n").alias("n_devices"))
    total = sets.agg(F.sum("n").alias("total"))
    share = F.col("n_devices") / F.col("of_label")
    return pairs.join(F.broadcast(devices), "label") \
        .join(F.broadcast(devices.select(F.col("label").alias("other"), F.col("of_label").alias("of_other"))), "other") \
        .join(F.broadcast(total)) \
        .select("label", "other", "n_devices", share.alias("share"),
                (F.col("n_devices") * F.col("total") / (F.col("of_label") * F.col("of_other"))).alias("lift"))


# --- jobs over a folder of tables ----------------------------------------

def meal_diary(spark: SparkSession, tables_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Each device's meals with their foods and estimated calories."""
    _, vocab = load_vocabulary(spark, tables_dir)
    profile = nutrient_profile(read_table(spark, tables_dir, "nutrient_rows"), vocab.labels).select("food_item", "avg_calorie")
    photos = distinct_requests(spark, tables_dir, "ts", "device_id").withColumn("food_item", F.lower("label"))
    return meals(photos.join(F.broadcast(profile), "food_item"), gap_minutes)  # a profile row per label at most


def also_photographed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each dish, the other dishes that the same devices photographed."""
    vocab, _ = load_vocabulary(spark, tables_dir)
    labels = read_table(spark, tables_dir, "photo_requests").select("device_id", F.lower(top_label("response")).alias("label"))
    return dishes_together(labels.join(F.broadcast(vocab.select("label")), "label"))
