"""Place jobs: tag business records by the vocabulary and keep the best-rated places.

The best rating per label is a partial aggregate with at most one row per
label, broadcast back to the tagged records, so the records are never
shuffled by label; the only wide shuffle is the de-duplication, keyed by all
five output columns, which spreads even a very large label over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.functions.text import strip_whitespace
from platelens.operators.aggregate import (
    best_per_group, collect_per_group, distinct_rows, group_profile, lookup, surrogate_id,
)
from platelens.operators.tagging import contains_any, first_label, keyword_filter_raw, keyword_tag
from platelens.plans.common import VOCABULARY_CTE, load_raw_labels, load_vocabulary, tag_cte
from platelens.session import materialize, new_run_dir
from platelens.sources.tables import read_table

PLACE_KEY = ["food_item", "restaurant_name", "address", "latitude", "longitude"]
PLACE_COLUMNS = PLACE_KEY + ["id"]
PLACE_FIELDS = ["restaurant_name", "address", "latitude", "longitude"]

PLACES_SCHEMA = T.StructType([
    T.StructField("food_item", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("id", T.StringType()),
])

# Vocabularies up to this size are served as one folder per label, so a
# lookup reads only its label's files; larger ones are range-sorted by label
# within files, and lookups skip row groups by their min/max statistics.
PARTITION_BY_LABEL_LIMIT = 1000

_BUSINESS_COLUMNS = ["name", "address", "latitude", "longitude", "stars", "categories"]


def top_rated(businesses: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Distinct best-rated places per label (ties kept) with a stable content id.

    Categories are matched lower-cased against the cleaned vocabulary.
    """
    tagged = keyword_tag(businesses.select(*_BUSINESS_COLUMNS), "categories", labels, "food_item")
    best = best_per_group(tagged, ["food_item"], "stars", max_groups=len(labels) + 1, skip_empty="food_item")
    places = distinct_rows(best.withColumnRenamed("name", "restaurant_name"), PLACE_KEY)
    return surrogate_id(places, PLACE_KEY, "id", "content")


def top_rated_literal(businesses: DataFrame, raw: Sequence[str]) -> DataFrame:
    """The literal mode: filter original-case categories on labels as typed.

    Rows pass on a case-sensitive match of the labels as typed, but are tagged
    on lower-cased categories, so a passing row may get the tag ``''``, which
    forms a group like any other. Ids are unique 64-bit integers.
    """
    passing = businesses.select(*_BUSINESS_COLUMNS).filter(contains_any(F.col("categories"), raw))
    tagged = passing.withColumn("food_item", first_label(F.lower(F.col("categories")), raw))
    best = best_per_group(tagged, ["food_item"], "stars", max_groups=len(raw) + 1)
    places = distinct_rows(best.withColumnRenamed("name", "restaurant_name"), PLACE_KEY)
    return surrogate_id(places, PLACE_KEY, "id", "monotonic")


def write_places(places: DataFrame, path: str, n_labels: int, mode: str = "errorifexists") -> DataFrame:
    """Serve the places table so that reads by ``food_item`` touch only that label.

    Rows are rebalanced by label before the write: each label's rows go to few
    tasks, so a label folder gets few files, while adaptive execution splits a
    hot label over several tasks and merges small ones.
    """
    balanced = places.hint("rebalance", "food_item").sortWithinPartitions("food_item")
    if n_labels <= PARTITION_BY_LABEL_LIMIT:
        balanced.write.mode(mode).partitionBy("food_item").parquet(path)
    else:
        balanced.write.mode(mode).parquet(path)
    spark = places.sparkSession
    return spark.read.schema(PLACES_SCHEMA).parquet(path).select(*PLACE_COLUMNS)


def read_label_places(spark: SparkSession, path: str, label: str) -> DataFrame:
    """The served places of one label; the label is a bound value, never query text."""
    return lookup(spark.read.schema(PLACES_SCHEMA).parquet(path).select(*PLACE_COLUMNS), "food_item", label.lower())


# --- jobs over a folder of tables ----------------------------------------

def build_top_rated_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated places per label, written as the served places table."""
    _, vocab = load_vocabulary(spark, tables_dir)
    businesses = read_table(spark, tables_dir, "business_lines")
    path = new_run_dir(spark, "restaurant")
    return write_places(top_rated(businesses, vocab.labels), path, len(vocab))


def build_top_rated_places_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal-mode places table. Never partitioned by label: ``''`` is a label here."""
    raw = load_raw_labels(spark, tables_dir)
    businesses = read_table(spark, tables_dir, "business_lines")
    return materialize(top_rated_literal(businesses, raw.labels), new_run_dir(spark, "restaurant_literal"))


def lookup_places(spark: SparkSession, tables_dir: str, label: str = "Pizza", served: str | None = None) -> DataFrame:
    """All served places of one requested label, reading only that label's part.

    Only the places table at ``served`` is read; without it, the table is built first.
    """
    if served:
        return read_label_places(spark, served, label)
    _, vocab = load_vocabulary(spark, tables_dir)
    businesses = read_table(spark, tables_dir, "business_lines")
    path = new_run_dir(spark, "restaurant")
    write_places(top_rated(businesses, vocab.labels), path, len(vocab))
    return read_label_places(spark, path, label)


def filter_categories_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business records whose original-case categories contain a label as typed."""
    raw = load_raw_labels(spark, tables_dir, drop_repeats=False)
    return keyword_filter_raw(read_table(spark, tables_dir, "business_lines"), "categories", raw.labels)


def tag_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business records with a non-empty tag of their lower-cased categories."""
    _, vocab = load_vocabulary(spark, tables_dir)
    b = read_table(spark, tables_dir, "business_lines").select("business_id", "name", "stars", "categories")
    return keyword_tag(b, "categories", vocab.labels, "food_item") \
        .filter(F.col("food_item") != "").drop("categories")


def _tagged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, vocab = load_vocabulary(spark, tables_dir)
    b = read_table(spark, tables_dir, "business_lines").select("stars", "categories")
    return keyword_tag(b, "categories", vocab.labels, "food_item")


def label_max_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: highest rating, tagged records and rated records."""
    return group_profile(_tagged_ratings(spark, tables_dir), "food_item", [
        F.max("stars").alias("max_stars"), F.count(F.lit(1)).alias("n_rows"), F.count("stars").alias("n_rated")])


def stars_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged records per label and star rating."""
    rated = _tagged_ratings(spark, tables_dir).filter(F.col("stars").isNotNull())
    return (rated.groupBy("food_item", "stars")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("food_item") != "").alias("_kept"))
            .filter(F.col("_kept") > 0).drop("_kept"))


def best_places_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated places per label, state and normalised city, ties kept."""
    _, vocab = load_vocabulary(spark, tables_dir)
    b = read_table(spark, tables_dir, "business_lines").select(
        "name", "address", "latitude", "longitude", "stars", "categories", "state",
        F.lower(strip_whitespace("city")).alias("city_key"))
    tagged = keyword_tag(b, "categories", vocab.labels, "food_item")
    best = best_per_group(tagged, ["food_item", "state", "city_key"], "stars", skip_empty="food_item")
    return distinct_rows(best.withColumnRenamed("name", "restaurant_name"),
                         ["food_item", "state", "city_key", "restaurant_name", "address",
                          "latitude", "longitude"])


def chain_share(places: DataFrame) -> DataFrame:
    """Per label: places, the most frequent name (ties: smallest) and its share."""
    by_name = places.groupBy("food_item", "restaurant_name").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("restaurant_name").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("restaurant_name").alias("name"))))
    out = by_name.groupBy("food_item").agg(F.sum("n").alias("n_places"), top.alias("_top"))
    return out.select(
        "food_item", "n_places", F.col("_top.name").alias("top_name"),
        (-F.col("_top.neg")).alias("top_name_places"),
        (-F.col("_top.neg") / F.col("n_places")).alias("top_name_share"))


def chain_share_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each label's top-rated list one business name takes."""
    return chain_share(build_top_rated_places(spark, tables_dir))


def map_markers(places: DataFrame) -> DataFrame:
    """Places as map markers ``(label, lat, long, name)``; rows are not merged."""
    return places.select(F.col("food_item").alias("label"), F.col("latitude").alias("lat"),
                         F.col("longitude").alias("long"), F.col("restaurant_name").alias("name"))


def build_map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map markers for the top-rated places of every label."""
    return map_markers(build_top_rated_places(spark, tables_dir))


def serialize_rows(df: DataFrame, key: str, cols: Sequence[str], out: str = "record") -> DataFrame:
    """One JSON object text per row, beside its key."""
    return df.select(key, F.to_json(F.struct(*cols)).alias(out))


def build_places_serialized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-rated place as a JSON text for the web lookup reply."""
    return serialize_rows(build_top_rated_places(spark, tables_dir), "id", PLACE_COLUMNS)


def places_lists(places: DataFrame) -> DataFrame:
    """Each label's places gathered into one list sorted by name, address and position."""
    counted = places.groupBy("food_item").agg(F.count(F.lit(1)).alias("n_places"))
    lists = collect_per_group(places, "food_item", PLACE_FIELDS, PLACE_FIELDS, "places")
    return counted.join(lists, "food_item").select(
        F.col("food_item").alias("label"), "n_places", "places")


def build_places_per_label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-rated places per label as one sorted list, for serving a label in one read."""
    return places_lists(build_top_rated_places(spark, tables_dir))


def audit_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing each data-quality check (all eight checks, zeros included).

    One scan and one shuffle: records are first counted per distinct full row
    (exact repeats collapse map-side), then per id; every check is a count
    weighted by those row counts, so repeats are counted as often as they occur.
    """
    b = read_table(spark, tables_dir, "business_lines")
    lat, lon, stars = F.col("latitude"), F.col("longitude"), F.col("stars")
    checks = {
        "null_categories": F.col("categories").isNull(),
        "null_stars": stars.isNull(),
        "bad_stars": stars.isNotNull() & ((stars < 1) | (stars > 5) | (stars * 2 != F.floor(stars * 2))),
        "null_coordinates": lat.isNull() | lon.isNull(),
        "zero_coordinates": (lat == 0) & (lon == 0),
        "out_of_range": (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
    }
    per_row = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("n"))
    flagged = per_row.select("business_id", "n", *[F.coalesce(c, F.lit(False)).alias(k) for k, c in checks.items()])
    per_id = flagged.groupBy("business_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"),
        *[F.sum(F.when(F.col(k), F.col("n")).otherwise(0)).alias(k) for k in checks])
    totals = per_id.agg(
        *[F.sum(k).alias(k) for k in checks],
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_id"),
        F.sum("repeats").alias("repeated_row"))
    names = list(checks) + ["repeated_id", "repeated_row"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check_name"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("n_rows"))
        for k in names])).alias("r")).select("r.*")


def business_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids on two or more records, with the number of distinct versions."""
    b = read_table(spark, tables_dir, "business_lines")
    per_row = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("business_id").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions")) \
        .filter(F.col("n_lines") > 1)


# --- the results stated in SQL (DuckDB), for checks ------------------------

_TAGGED_BUSINESSES = f"""{VOCABULARY_CTE},
{tag_cte('cat_tags', 'business_lines', 'categories')},
tagged AS (
  SELECT b.*, t.tag AS food_item FROM business_lines b JOIN cat_tags t ON lower(b.categories) = t.x)"""

TOP_RATED_PLACES_SQL = f"""
WITH {_TAGGED_BUSINESSES},
best AS (SELECT food_item, max(stars) AS best FROM tagged GROUP BY food_item)
SELECT DISTINCT t.food_item, t.name AS restaurant_name, t.address, t.latitude, t.longitude
FROM tagged t JOIN best b ON t.food_item = b.food_item AND t.stars = b.best
"""

TAGGED_BUSINESSES_SQL = f"""
WITH {_TAGGED_BUSINESSES}
SELECT business_id, name, stars, food_item FROM tagged
"""

LABEL_MAX_STARS_SQL = f"""
WITH {_TAGGED_BUSINESSES}
SELECT food_item, max(stars) AS max_stars, count(*) AS n_rows, count(stars) AS n_rated
FROM tagged GROUP BY food_item
"""

STARS_HISTOGRAM_SQL = f"""
WITH {_TAGGED_BUSINESSES}
SELECT food_item, stars, count(*) AS n_rows FROM tagged WHERE stars IS NOT NULL GROUP BY ALL
"""

BEST_PLACES_PER_CITY_SQL = f"""
WITH {_TAGGED_BUSINESSES},
k AS (SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key FROM tagged),
best AS (SELECT food_item, state, city_key, max(stars) AS best FROM k GROUP BY ALL)
SELECT DISTINCT k.food_item, k.state, k.city_key, k.name AS restaurant_name, k.address,
  k.latitude, k.longitude
FROM k JOIN best b ON k.food_item = b.food_item AND k.state IS NOT DISTINCT FROM b.state
  AND k.city_key IS NOT DISTINCT FROM b.city_key AND k.stars = b.best
"""

KEYWORD_FILTER_CATEGORIES_RAW_SQL = r"""
WITH r AS (SELECT label FROM food_labels WHERE regexp_replace(label, '^\s+|\s+$', '', 'g') <> '')
SELECT * FROM business_lines b
WHERE EXISTS (SELECT 1 FROM r WHERE instr(b.categories, r.label) > 0)
"""

MAP_MARKERS_SQL = f"""
SELECT food_item AS label, latitude AS lat, longitude AS long, restaurant_name AS name
FROM ({TOP_RATED_PLACES_SQL})
"""

CHAIN_SHARE_SQL = f"""
WITH p AS ({TOP_RATED_PLACES_SQL}),
n AS (SELECT food_item, count(*) AS n_places FROM p GROUP BY food_item),
c AS (SELECT food_item, restaurant_name, count(*) AS cnt FROM p WHERE restaurant_name IS NOT NULL
      GROUP BY ALL),
top AS (SELECT food_item, arg_min(restaurant_name, (-cnt, restaurant_name)) AS top_name,
               max(cnt) AS top_name_places FROM c GROUP BY food_item)
SELECT n.food_item, n.n_places, top.top_name, top.top_name_places,
  top.top_name_places / n.n_places AS top_name_share
FROM n LEFT JOIN top USING (food_item)
"""

BUSINESS_LINES_AUDIT_SQL = """
WITH b AS (SELECT * FROM business_lines)
SELECT 'null_categories' AS check_name, count(*) FILTER (WHERE categories IS NULL) AS n_rows FROM b
UNION ALL SELECT 'null_stars', count(*) FILTER (WHERE stars IS NULL) FROM b
UNION ALL SELECT 'bad_stars', count(*) FILTER (WHERE stars IS NOT NULL AND
  (stars < 1 OR stars > 5 OR stars * 2 <> floor(stars * 2))) FROM b
UNION ALL SELECT 'null_coordinates', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM b
UNION ALL SELECT 'zero_coordinates', count(*) FILTER (WHERE latitude = 0 AND longitude = 0) FROM b
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE latitude < -90 OR latitude > 90
  OR longitude < -180 OR longitude > 180) FROM b
UNION ALL SELECT 'repeated_id', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM b GROUP BY business_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM b) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b))
"""

BUSINESS_DUPLICATE_LINES_SQL = """
SELECT business_id, count(*) AS n_lines, count(DISTINCT b) AS n_versions
FROM business_lines b GROUP BY business_id HAVING count(*) > 1
"""


# --- additional jobs -------------------------------------------------------

def build_open_top_rated_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated places per label among businesses marked open, ties kept.

    The same job as the top-rated places, restricted to ``is_open = 1`` before
    the best rating is taken, so a label's answer never points to a closed place.
    """
    _, vocab = load_vocabulary(spark, tables_dir)
    businesses = read_table(spark, tables_dir, "business_lines").filter(F.col("is_open") == 1)
    return top_rated(businesses, vocab.labels)


def label_price_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged business records per label and price range (NULL range kept as its own row)."""
    _, vocab = load_vocabulary(spark, tables_dir)
    b = read_table(spark, tables_dir, "business_lines").select(
        "categories", F.col("attributes.price_range").alias("price_range"))
    tagged = keyword_tag(b, "categories", vocab.labels, "food_item")
    return (tagged.groupBy("food_item", "price_range")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("food_item") != "").alias("_kept"))
            .filter(F.col("_kept") > 0).drop("_kept"))


OPEN_TOP_RATED_PLACES_SQL = f"""
WITH {_TAGGED_BUSINESSES.replace('FROM business_lines b JOIN', 'FROM (SELECT * FROM business_lines WHERE is_open = 1) b JOIN')},
best AS (SELECT food_item, max(stars) AS best FROM tagged GROUP BY food_item)
SELECT DISTINCT t.food_item, t.name AS restaurant_name, t.address, t.latitude, t.longitude
FROM tagged t JOIN best b ON t.food_item = b.food_item AND t.stars = b.best
"""

LABEL_PRICE_MIX_SQL = f"""
WITH {_TAGGED_BUSINESSES}
SELECT food_item, attributes.price_range AS price_range, count(*) AS n_rows FROM tagged GROUP BY ALL
"""
