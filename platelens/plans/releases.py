"""Publishing a served table in releases: whole, checked, or not at all.

A release is first written to a folder of its own. Only then one line in the release log
makes it the published one, so readers find the old table or the new one and never a mix.
A release that fails its check is logged with the reason, and the last one stays. One
job at a time may publish to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.plans.places import PLACE_KEY, top_rated
from platelens.session import table_exists

LOG = "release int, released_at timestamp, published boolean, table string, reason string"

#: Labels that a refusal names; it always says how many there are.
NAMED = 20

Check = Callable[[DataFrame | None, DataFrame], str | None]


def release_log(spark: SparkSession, root: str) -> DataFrame:
    """All releases below ``root``, refused ones too: number, time, whether published, table folder, reason."""
    return spark.read.schema(LOG).parquet(f"{root}/log") if table_exists(spark, f"{root}/log") else spark.createDataFrame([], LOG)


def read_release(spark: SparkSession, root: str, release: int | None = None) -> DataFrame | None:
    """The published table, or that of an earlier published ``release``; ``None`` before the first."""
    log = release_log(spark, root).where("published")
    last = (log if release is None else log.where(F.col("release") == release)).orderBy(F.desc("release")).first()
    return spark.read.parquet(f"{root}/{last['table']}") if last else None


def publish(table: DataFrame, root: str, check: Check) -> int | None:
    """Write ``table`` as the next release and publish it if ``check`` has no objection.

    ``check`` gets the published table (``None`` before the first release) and the new one, and
    returns why the new one must not be published, or ``None``. Returns the release's number,
    or ``None`` if it was refused.
    """
    spark = table.sparkSession
    published = read_release(spark, root)
    folder = f"tables/{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/{folder}")
    reason = check(published, spark.read.schema(table.schema).parquet(f"{root}/{folder}"))
    number = (release_log(spark, root).agg(F.max("release")).first()[0] or 0) + 1
    spark.range(1).select(F.lit(number).alias("release"), F.current_timestamp().alias("released_at"),
                          F.lit(reason is None).alias("published"), F.lit(folder).alias("table"),
                          F.lit(reason).cast("string").alias("reason")).write.mode("append").parquet(f"{root}/log")
    return number if reason is None else None


def keeps_every_label(published: DataFrame | None, new: DataFrame) -> str | None:
    """Object to a places table in which a label that is served now has no place any more."""
    if published is None:
        return None
    lost = published.select("food_item").distinct().join(new.select("food_item").distinct(), "food_item", "left_anti")
    n = lost.count()
    if n:
        named = [r["food_item"] for r in lost.orderBy("food_item").limit(NAMED).collect()]
        return f"{n} labels would lose all their places: {', '.join(named)}{', ...' if n > NAMED else ''}"
    return None


def release_places(businesses: DataFrame, labels: Sequence[str], root: str) -> int | None:
    """Rebuild the places table from ``businesses`` and publish it unless a label would lose all its places."""
    return publish(top_rated(businesses, labels), root, keeps_every_label)


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str], group: str) -> DataFrame:
    """Rows per ``group`` that only ``new`` has, only ``old`` has, or both have; null equals null.

    The tables are put one below the other and grouped by the whole key, so neither a hot
    group nor a null needs a join.
    """
    sides = old.select(*key, F.lit(0).alias("_new")).unionByName(new.select(*key, F.lit(1).alias("_new")))
    rows = sides.groupBy(*key).agg(F.min("_new").alias("_low"), F.max("_new").alias("_high"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    return rows.groupBy(group).agg(count(F.col("_low") == 1, "n_added"), count(F.col("_high") == 0, "n_removed"),
                                   count(F.col("_low") < F.col("_high"), "n_kept"))


def places_changes(spark: SparkSession, root: str, old: int, new: int) -> DataFrame:
    """What changed per label between two published releases of the places table."""
    return table_changes(read_release(spark, root, old), read_release(spark, root, new), PLACE_KEY, "food_item")
