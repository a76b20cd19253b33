"""Incremental maintenance of the served tables: merge a new batch without a rebuild.

Both tables are stored one folder per label, and a merge rewrites only the
labels a batch touches, with Spark's dynamic partition overwrite; an empty
batch rewrites nothing. Beside each table sits the small state a later merge
needs:

* profile: per label, the sum and count of every measure and the calorie
  range, so averages and ranges combine exactly across batches;
* places: per label, the best rating, so a batch can tell whether its rows
  tie the best, replace it, or fall below it.

Merged rows are staged in a fresh folder before they overwrite a label, so a
table is never read and overwritten by the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.operators.aggregate import content_id, group_profile
from platelens.operators.tagging import keyword_tag
from platelens.plans.nutrients import PROFILE_COLUMNS, tag_foods
from platelens.plans.places import PLACE_COLUMNS, PLACE_KEY, PLACES_SCHEMA
from platelens.session import broadcast_bounded, materialize, new_run_dir

MEASURES = ["calories", "proteins", "fat", "carbs", "sugars", "water", "monounsat", "polyunsat",
            "calcium", "sodium", "fiber", "vitaminc"]
_AVG_NAMES = {"calories": "avg_calorie", "proteins": "avg_proteins", "fat": "avg_fat", "carbs": "avg_carbs",
              "sugars": "avg_sugars", "water": "avg_water", "monounsat": "avg_monounsat",
              "polyunsat": "avg_polyunsat", "calcium": "avg_calcium", "sodium": "avg_sodium",
              "fiber": "avg_fiber", "vitaminc": "avg_vitc"}


def _overwrite_labels(df: DataFrame, path: str, rebalance: bool = False) -> None:
    """Replace the label folders present in ``df``; other labels stay as they are.

    With ``rebalance`` (for tables that can be large, such as the places) rows
    are first rebalanced by label so each label folder gets few files; tables
    with at most one row per label are written as they are.
    """
    if rebalance:
        df = df.hint("rebalance", "food_item")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("food_item").parquet(path))


# --- profile ---------------------------------------------------------------

def profile_state(raw: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per label: sum and count of each measure, and the calorie range."""
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"s_{m}"), F.count(m).alias(f"n_{m}")]
    aggs += [F.max("calories").alias("max_calorie"), F.min("calories").alias("min_calorie")]
    return group_profile(tag_foods(raw, labels), "food_item", aggs)


def batch_fingerprint(raw: DataFrame) -> str:
    """A name for a batch that depends only on its rows, in any order."""
    rows = raw.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{rows['n']}:{rows['h']}"


def combine_profile_states(states: DataFrame) -> DataFrame:
    """Combine several state rows of a label into one."""
    aggs = [F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches")]
    for m in MEASURES:
        aggs += [F.sum(f"s_{m}").alias(f"s_{m}"), F.sum(f"n_{m}").alias(f"n_{m}")]
    aggs += [F.max("max_calorie").alias("max_calorie"), F.min("min_calorie").alias("min_calorie")]
    return states.groupBy("food_item").agg(*aggs)


def profile_from_state(state: DataFrame) -> DataFrame:
    """The profile columns from the state: averages are sums over counts."""
    cols = {_AVG_NAMES[m]: F.when(F.col(f"n_{m}") > 0, F.col(f"s_{m}") / F.col(f"n_{m}")) for m in MEASURES}
    cols["max_calorie"] = F.col("max_calorie").cast("float")
    cols["min_calorie"] = F.col("min_calorie").cast("float")
    return state.select("food_item", *[cols[c].alias(c) for c in PROFILE_COLUMNS[1:]])


# Label folders are read with declared schemas: partition values are never
# type-inferred, so a label such as "007" stays the text "007".
STATE_SCHEMA = T.StructType(
    [T.StructField("food_item", T.StringType())]
    + [f for m in MEASURES for f in (T.StructField(f"s_{m}", T.DoubleType()), T.StructField(f"n_{m}", T.LongType()))]
    + [T.StructField("max_calorie", T.FloatType()), T.StructField("min_calorie", T.FloatType()),
       T.StructField("batches", T.ArrayType(T.StringType()))])


def read_state(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state")


def build_profile_store(raw: DataFrame, labels: Sequence[str], root: str, batch_id: str | None = None) -> DataFrame:
    """Create the profile table and its state from a first batch; fails if ``root`` has a store."""
    spark = raw.sparkSession
    state = profile_state(raw, labels).withColumn("batches", F.array(F.lit(batch_id or batch_fingerprint(raw))))
    state.write.partitionBy("food_item").parquet(f"{root}/state")
    profile_from_state(read_state(spark, root)).write.partitionBy("food_item").parquet(f"{root}/profile")
    return read_profile(spark, root)


def merge_profile_batch(raw: DataFrame, labels: Sequence[str], root: str, batch_id: str | None = None) -> DataFrame:
    """Merge a batch into the profile table; only labels in the batch are rewritten.

    Each label's state lists the batches in it, so a merge that is repeated, also after
    a crash halfway, counts no row twice. Without ``batch_id``, a batch is known by its
    rows: give ids where two batches may rightly be equal.
    """
    spark = raw.sparkSession
    name = batch_id or batch_fingerprint(raw)
    batch = materialize(profile_state(raw, labels).withColumn("batches", F.array(F.lit(name))), new_run_dir(spark, "profile_batch"))
    old = read_state(spark, root).join(broadcast_bounded(batch.select("food_item"), len(labels)), "food_item")
    counted = old.filter(F.array_contains("batches", name)).select("food_item")
    new = batch.join(broadcast_bounded(counted, len(labels)), "food_item", "left_anti")
    merged = materialize(combine_profile_states(old.unionByName(new)), new_run_dir(spark, "profile_merge"))
    _overwrite_labels(merged, f"{root}/state")
    _overwrite_labels(profile_from_state(merged), f"{root}/profile")
    return read_profile(spark, root)


PROFILE_SCHEMA = T.StructType(
    [T.StructField("food_item", T.StringType())]
    + [T.StructField(c, T.FloatType() if c in ("max_calorie", "min_calorie") else T.DoubleType())
       for c in PROFILE_COLUMNS[1:]])


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{root}/profile").select(*PROFILE_COLUMNS)


# --- places ----------------------------------------------------------------

_BEST_SCHEMA = T.StructType([T.StructField("food_item", T.StringType()), T.StructField("best", T.DoubleType())])


def _tagged_rated(businesses: DataFrame, labels: Sequence[str]) -> DataFrame:
    b = businesses.select("name", "address", "latitude", "longitude", "stars", "categories")
    # Untagged rows are dropped by the inner joins with the per-label best
    # ratings, which never hold the empty tag; a filter on the tag here would
    # evaluate it a second time.
    return keyword_tag(b, "categories", labels, "food_item").filter(F.col("stars").isNotNull()) \
        .withColumnRenamed("name", "restaurant_name")


def _best_per_label(rated: DataFrame, out: str) -> DataFrame:
    return group_profile(rated, "food_item", [F.max("stars").alias(out)])


def _with_ids(rows: DataFrame) -> DataFrame:
    return rows.select(*PLACE_KEY).distinct().withColumn("id", content_id(PLACE_KEY)).select(*PLACE_COLUMNS)


def build_places_store(businesses: DataFrame, labels: Sequence[str], root: str) -> DataFrame:
    """Create the places table and the best rating per label from a first batch."""
    spark = businesses.sparkSession
    rated = _tagged_rated(businesses, labels)
    best = materialize(_best_per_label(rated, "best"), f"{root}/staging/best")
    rows = rated.join(broadcast_bounded(best, len(labels)), "food_item").filter(F.col("stars") == F.col("best"))
    _overwrite_labels(best, f"{root}/best")
    _overwrite_labels(_with_ids(rows), f"{root}/places", rebalance=True)
    return read_places(spark, root)


def merge_places_batch(businesses: DataFrame, labels: Sequence[str], root: str) -> DataFrame:
    """Merge a batch into the places table, rewriting only labels whose best rows change.

    Per label: a batch below the stored best changes nothing; one that ties it
    adds its tied rows; one above it replaces the label's rows.
    """
    spark = businesses.sparkSession
    rated = _tagged_rated(businesses, labels)
    batch_best = _best_per_label(rated, "batch_best")
    old_best = spark.read.schema(_BEST_SCHEMA).parquet(f"{root}/best")
    plan = (batch_best.join(old_best, "food_item", "left")
            .filter(F.col("best").isNull() | (F.col("batch_best") >= F.col("best")))
            .select("food_item", F.greatest("batch_best", "best").alias("new_best"),
                    F.coalesce(F.col("best") == F.col("batch_best"), F.lit(False)).alias("keep_old")))
    plan = materialize(plan, new_run_dir(spark, "places_plan"))
    bounded = broadcast_bounded(plan, len(labels))
    new_rows = rated.join(bounded, "food_item").filter(F.col("stars") == F.col("new_best")).select(*PLACE_KEY)
    kept = read_places(spark, root).join(bounded.filter("keep_old"), "food_item").select(*PLACE_KEY)
    merged = materialize(_with_ids(new_rows.unionByName(kept)), new_run_dir(spark, "places_merge"))
    _overwrite_labels(merged, f"{root}/places", rebalance=True)
    _overwrite_labels(plan.select("food_item", F.col("new_best").alias("best")), f"{root}/best")
    return read_places(spark, root)


def read_places(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PLACES_SCHEMA).parquet(f"{root}/places").select(*PLACE_COLUMNS)
