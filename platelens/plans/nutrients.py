"""Nutrient jobs: clean and tag the nutrient export, and build one profile per label.

The profile job is a single pass over the export: parse, tag and aggregate run
in one stage before the only shuffle (on the label, after partial
aggregation), so its shuffle volume is bounded by partitions x labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.functions.text import plain_float
from platelens.operators.aggregate import group_profile, lookup, preview
from platelens.operators.clean import NUTRIENT_PROJECTION, clean_nutrients, measure_audit, reject_reason
from platelens.operators.tagging import keyword_filter, keyword_tag
from platelens.plans.common import VOCABULARY_CTE, load_vocabulary, num_sql, tag_cte
from platelens.session import materialize, new_run_dir
from platelens.sources.tables import NUTRIENT_MEASURES, read_table

PROFILE_VALUE_COLUMNS = [
    "avg_calorie", "max_calorie", "min_calorie", "avg_proteins", "avg_fat", "avg_carbs",
    "avg_sugars", "avg_water", "avg_monounsat", "avg_polyunsat", "avg_calcium", "avg_sodium",
    "avg_fiber", "avg_vitc",
]
PROFILE_COLUMNS = ["food_item"] + PROFILE_VALUE_COLUMNS
PROFILE_SCHEMA = T.StructType(
    [T.StructField("food_item", T.StringType())]
    + [T.StructField(c, T.FloatType() if c in ("max_calorie", "min_calorie") else T.DoubleType()) for c in PROFILE_VALUE_COLUMNS])

# Clean measure -> profile average column (calories also get a range).
_AVERAGES = [
    ("proteins", "avg_proteins"), ("fat", "avg_fat"), ("carbs", "avg_carbs"),
    ("sugars", "avg_sugars"), ("water", "avg_water"), ("monounsat", "avg_monounsat"),
    ("polyunsat", "avg_polyunsat"), ("calcium", "avg_calcium"), ("sodium", "avg_sodium"),
    ("fiber", "avg_fiber"), ("vitaminc", "avg_vitc"),
]


def tag_foods(raw: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Cleaned nutrient rows with their tag ``food_item`` (``''`` when untagged)."""
    return keyword_tag(clean_nutrients(raw), "food_name", labels, "food_item", lower=False)


def nutrient_profile(raw: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One profile row per label: mean measures and the calorie range.

    Untagged rows are dropped; repeats count. NULL measures (unparsable text)
    are skipped by the aggregates; missing values already count as zero.
    """
    aggs = [F.avg("calories").alias("avg_calorie"), F.max("calories").alias("max_calorie"),
            F.min("calories").alias("min_calorie")]
    aggs += [F.avg(c).alias(o) for c, o in _AVERAGES]
    return group_profile(tag_foods(raw, labels), "food_item", aggs).select(*PROFILE_COLUMNS)


def write_profile(profile: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the profile table sorted by ``food_item`` within each file and read it back.

    The table holds at most one row per label, so it is small; sorted files
    let lookups skip row groups by their min/max statistics. No global sort
    (and so no sampling job) is needed for that.
    """
    return materialize(profile.sortWithinPartitions("food_item"), path, mode)


# --- jobs over a folder of tables ----------------------------------------

def build_nutrient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the export and vocabulary, build the profile and serve it as a table."""
    _, vocab = load_vocabulary(spark, tables_dir)
    raw = read_table(spark, tables_dir, "nutrient_rows")
    return write_profile(nutrient_profile(raw, vocab.labels), new_run_dir(spark, "nutrients"))


def clean_nutrient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed nutrient rows: id, lower-cased name and twelve float measures."""
    return clean_nutrients(read_table(spark, tables_dir, "nutrient_rows"))


def filter_foods_by_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw nutrient rows whose lower-cased name contains a vocabulary label."""
    _, vocab = load_vocabulary(spark, tables_dir)
    return keyword_filter(read_table(spark, tables_dir, "nutrient_rows"), "name", vocab.labels)


def tag_food_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nutrient row with the first vocabulary label of its name, or ``''``."""
    _, vocab = load_vocabulary(spark, tables_dir)
    raw = read_table(spark, tables_dir, "nutrient_rows").select("id", "name")
    return keyword_tag(raw, "name", vocab.labels, "food_item")


def lookup_profile(spark: SparkSession, tables_dir: str, label: str = "Pizza", served: str | None = None) -> DataFrame:
    """The served profile row of one requested label (lower-cased, bound as a value).

    Only the profile table at ``served`` is read; without it, the table is built first.
    """
    profile = spark.read.parquet(served) if served else build_nutrient_profile(spark, tables_dir)
    return lookup(profile, "food_item", label.lower())


def preview_profile(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` profile rows in label order."""
    return preview(build_nutrient_profile(spark, tables_dir), "food_item", n)


def audit_nutrient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure column: missing, blank, unparsable and negative value counts."""
    return measure_audit(read_table(spark, tables_dir, "nutrient_rows"), NUTRIENT_MEASURES)


def reject_nutrient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a missing name or a measure that is not a number, written to a quarantine."""
    raw = read_table(spark, tables_dir, "nutrient_rows")
    rejects = raw.select("id", "name", reject_reason("name", NUTRIENT_MEASURES).alias("reason")) \
        .filter(F.col("reason").isNotNull())
    return materialize(rejects, new_run_dir(spark, "nutrient_rejects"))


def calorie_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged foods with their parsed calories (missing counts as 0; unparsable dropped)."""
    _, vocab = load_vocabulary(spark, tables_dir)
    raw = read_table(spark, tables_dir, "nutrient_rows").select("name", "calories")
    tagged = keyword_tag(raw, "name", vocab.labels, "food_item").filter(F.col("food_item") != "")
    return tagged.select("food_item", plain_float(F.coalesce(F.col("calories"), F.lit("0.0"))).alias("c")) \
        .filter(F.col("c").isNotNull())


def calorie_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foods per label in 100-calorie bands."""
    _, vocab = load_vocabulary(spark, tables_dir)
    raw = read_table(spark, tables_dir, "nutrient_rows").select("name", "calories")
    tagged = keyword_tag(raw, "name", vocab.labels, "food_item")
    values = tagged.select("food_item", plain_float(F.coalesce(F.col("calories"), F.lit("0.0"))).alias("c")) \
        .filter(F.col("c").isNotNull())
    band = (F.floor(F.col("c") / 100) * 100).cast("double").alias("band_start")
    return (values.groupBy("food_item", band)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("food_item") != "").alias("_kept"))
            .filter(F.col("_kept") > 0).drop("_kept"))


def calorie_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of calories per label, in one aggregate.

    ``percentile_approx`` keeps a bounded sketch per label (relative rank error
    about ``1/accuracy``), merged across partitions, so a hot label costs no
    more memory than a rare one.
    """
    values = calorie_values(spark, tables_dir)
    return values.groupBy("food_item").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("c", 0.5, accuracy).cast("float").alias("p50"),
        F.percentile_approx("c", 0.9, accuracy).cast("float").alias("p90"),
    )


# --- the results stated in SQL (DuckDB), for checks ------------------------

_CLEAN_SELECT = ", ".join(
    [f"{num_sql(f'coalesce({src}, ' + repr('0.0') + ')')} AS {dst}" for src, dst in NUTRIENT_PROJECTION])

CLEAN_NUTRIENTS_SQL = f"""
SELECT coalesce(id, '0.0') AS food_id, lower(coalesce(name, '0.0')) AS food_name, {_CLEAN_SELECT}
FROM nutrient_rows
"""

NUTRIENT_PROFILE_SQL = f"""
WITH {VOCABULARY_CTE},
{tag_cte('name_tags', 'nutrient_rows', 'name')},
clean AS ({CLEAN_NUTRIENTS_SQL})
SELECT t.tag AS food_item,
  avg(calories) AS avg_calorie, max(calories) AS max_calorie, min(calories) AS min_calorie,
  avg(proteins) AS avg_proteins, avg(fat) AS avg_fat, avg(carbs) AS avg_carbs,
  avg(sugars) AS avg_sugars, avg(water) AS avg_water, avg(monounsat) AS avg_monounsat,
  avg(polyunsat) AS avg_polyunsat, avg(calcium) AS avg_calcium, avg(sodium) AS avg_sodium,
  avg(fiber) AS avg_fiber, avg(vitaminc) AS avg_vitc
FROM clean JOIN name_tags t ON clean.food_name = t.x
GROUP BY t.tag
"""

KEYWORD_TAG_FOODS_SQL = f"""
WITH {VOCABULARY_CTE},
{tag_cte('name_tags', 'nutrient_rows', 'name')}
SELECT n.id, n.name, coalesce(t.tag, '') AS food_item
FROM nutrient_rows n LEFT JOIN name_tags t ON lower(n.name) = t.x
"""

KEYWORD_FILTER_FOODS_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT * FROM nutrient_rows n
WHERE EXISTS (SELECT 1 FROM vocab v WHERE instr(lower(n.name), v.label) > 0)
"""

PROFILE_LOOKUP_SQL = f"SELECT * FROM ({NUTRIENT_PROFILE_SQL}) WHERE food_item = 'pizza'"

PROFILE_PREVIEW_SQL = f"SELECT * FROM ({NUTRIENT_PROFILE_SQL}) ORDER BY food_item LIMIT 20"

_AUDIT_PARTS = [
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS n_blank,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '' AND {num_sql(c)} IS NULL) AS n_unparsable,
  count(*) FILTER (WHERE {num_sql(c)} < 0) AS n_negative
FROM nutrient_rows""" for c in NUTRIENT_MEASURES]

NUTRIENT_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(_AUDIT_PARTS)

_REJECT_CASES = "\n".join(
    f"  WHEN {c} IS NOT NULL AND trim({c}) <> '' AND {num_sql(c)} IS NULL THEN 'bad {c}'"
    for c in NUTRIENT_MEASURES)

NUTRIENT_ROWS_REJECTS_SQL = f"""
SELECT id, name, reason FROM (
  SELECT id, name, CASE
    WHEN name IS NULL OR trim(name) = '' THEN 'missing name'
{_REJECT_CASES}
  END AS reason
  FROM nutrient_rows)
WHERE reason IS NOT NULL
"""

CALORIE_BANDS_SQL = f"""
WITH {VOCABULARY_CTE},
{tag_cte('name_tags', 'nutrient_rows', 'name')},
vals AS (
  SELECT t.tag AS food_item, {num_sql("coalesce(n.calories, '0.0')")} AS c
  FROM nutrient_rows n JOIN name_tags t ON lower(n.name) = t.x)
SELECT food_item, CAST(floor(c / 100) * 100 AS DOUBLE) AS band_start, count(*) AS n_rows
FROM vals WHERE c IS NOT NULL GROUP BY ALL
"""

CALORIE_QUANTILE_VALUES_SQL = f"""
WITH {VOCABULARY_CTE},
{tag_cte('name_tags', 'nutrient_rows', 'name')}
SELECT t.tag AS food_item, {num_sql("coalesce(n.calories, '0.0')")} AS c
FROM nutrient_rows n JOIN name_tags t ON lower(n.name) = t.x
"""


# --- additional jobs -------------------------------------------------------

def nutrient_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food ids on two or more export rows: row count and distinct versions of the row.

    Two aggregations keyed first by the whole row (collapsing exact repeats
    map-side), then by id; no row is ever compared with another directly.
    """
    raw = read_table(spark, tables_dir, "nutrient_rows")
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("id").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_lines") > 1))


NUTRIENT_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_lines, count(DISTINCT r) AS n_versions
FROM nutrient_rows r GROUP BY id HAVING count(*) > 1
"""
