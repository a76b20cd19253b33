"""Nutrient profile and best-rated places: hand-worked fixtures, laws and SQL checks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_frame
from platelens.functions.text import plain_float
from platelens.operators.aggregate import best_per_group
from platelens.plans import nutrients, places
from platelens.sources.tables import NUTRIENT_ROWS

LABELS = ["pizza", "cake", "cheesecake", "pie", "ice", "ice cream"]


def nutrient_frame(spark, rows):
    """Rows of (id, name, calories, protein); the other ten measures are 1..10."""
    full = [(i, n, c, p, *[str(k) for k in range(1, 11)], None) for i, n, c, p in rows]
    return spark.createDataFrame(full, NUTRIENT_ROWS)


FOODS = [
    ("1", "Pizza, cheese", "266", "11"),
    ("2", "PIZZA, pepperoni", "298", "13"),
    ("3", "Pizza crust", None, "6"),
    ("4", "Pizza sauce", "n/a", "2"),
    ("5", "Cheesecake, plain", "321", "5.5"),
    ("6", "Pie, pizza style", "240", "4"),
    ("7", "Ice cream cake", "207", "3.5"),
    ("8", "Rice, white", "130", "2.5"),
    ("9", None, "50", "1"),
    ("10", "Broccoli", "34", "3"),
]


def test_profile_fixture(spark):
    rows = {r.food_item: r for r in nutrients.nutrient_profile(nutrient_frame(spark, FOODS), LABELS).collect()}
    assert set(rows) == {"cheesecake", "ice", "pie", "pizza"}
    expect = {"cheesecake": (321, 321, 321, 5.5), "ice": (168.5, 207, 130, 3.0),
              "pie": (240, 240, 240, 4.0), "pizza": (188, 298, 0, 8.0)}
    for label, (avg, mx, mn, prot) in expect.items():
        r = rows[label]
        assert (r.avg_calorie, r.max_calorie, r.min_calorie, r.avg_proteins) == pytest.approx((avg, mx, mn, prot))
        # each other measure k is the constant k, so swapped columns show up
        assert [r.avg_fat, r.avg_carbs, r.avg_sugars, r.avg_water, r.avg_monounsat, r.avg_polyunsat,
                r.avg_calcium, r.avg_sodium, r.avg_fiber, r.avg_vitc] == pytest.approx(list(range(1, 11)))


@pytest.mark.parametrize("text,value", [
    (" 12 ", 12.0), ("-3.5", -3.5), ("+7", 7.0), ("12g", None), ("1,034", None), ("n/a", None),
    ("", None), (None, None), (".5", None), ("5.", None), ("0.1", 0.1),
])
def test_plain_float(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(plain_float("s").alias("v")).first().v
    assert got == (pytest.approx(value, rel=1e-6) if value is not None else None)


def test_profile_laws_and_sql(spark, sf01):
    profile = nutrients.build_nutrient_profile(spark, sf01)
    bad = profile.filter((F.col("min_calorie") > F.col("avg_calorie") + 1e-6)
                         | (F.col("avg_calorie") > F.col("max_calorie") + 1e-6))
    assert bad.count() == 0
    assert_same_rows(profile.toPandas(), duckdb_frame(nutrients.NUTRIENT_PROFILE_SQL, sf01))


def test_profile_ignores_name_case(spark):
    upper = [(i, n.upper() if n else n, c, p) for i, n, c, p in FOODS]
    a = nutrients.nutrient_profile(nutrient_frame(spark, FOODS), LABELS).toPandas()
    b = nutrients.nutrient_profile(nutrient_frame(spark, upper), LABELS).toPandas()
    assert_same_rows(a, b)


BUSINESSES = [
    ("Alpha", "1 Main", 1.0, -1.0, 5.0, "pizza, bars"),
    ("Alpha", "1 Main", 1.0, -1.0, 5.0, "pizza"),
    ("Beta", "2 Main", 2.0, -2.0, 5.0, "pizza"),
    ("Gamma", "3 Main", 3.0, -3.0, 4.0, "pizza"),
    ("Delta", "4 Main", 4.0, -4.0, 5.0, "Pizza"),
    ("Echo", "5 Main", 5.0, -5.0, 5.0, "Pizza, Cupcakes"),
    ("Foxtrot", "6 Main", 6.0, -6.0, None, "pie"),
    ("Golf", "7 Main", 7.0, -7.0, 3.5, "Cupcakes"),
    ("Hotel", "8 Main", 8.0, -8.0, 5.0, None),
]
BUSINESS_SCHEMA = "name string, address string, latitude double, longitude double, stars double, categories string"


def names_by_label(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.food_item, set()).add(r.restaurant_name)
    return out


def test_top_rated_fixture_both_modes(spark):
    b = spark.createDataFrame(BUSINESSES, BUSINESS_SCHEMA)
    default = places.top_rated(b, ["pizza", "cake", "pie"])
    assert names_by_label(default) == {"pizza": {"Alpha", "Beta", "Delta", "Echo"}, "cake": {"Golf"}}
    literal = places.top_rated_literal(b, ["pizza", "cake", "pie"])
    assert names_by_label(literal) == {"pizza": {"Alpha", "Beta", "Echo"}, "cake": {"Golf"}}
    ids = [r.id for r in literal.collect()]
    assert len(ids) == len(set(ids))


def test_place_ids_are_stable_and_distinct(spark):
    b = spark.createDataFrame(BUSINESSES, BUSINESS_SCHEMA)
    first = {tuple(r[:5]): r.id for r in places.top_rated(b, ["pizza", "cake"]).collect()}
    again = {tuple(r[:5]): r.id for r in places.top_rated(b.repartition(3), ["pizza", "cake"]).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)


def test_best_per_group_equals_rank_form(spark, sf01):
    b = spark.read.parquet(f"{sf01}/business_lines.parquet").select("state", "city", "name", "stars")
    ours = best_per_group(b, ["state", "city"], "stars")
    w = Window.partitionBy("state", "city").orderBy(F.desc("stars"))
    ranked = b.filter(F.col("stars").isNotNull()).withColumn("r", F.rank().over(w)).filter("r = 1").drop("r")
    assert_same_rows(ours.toPandas(), ranked.toPandas())


@pytest.mark.parametrize("job,sql", [
    (places.build_top_rated_places, places.TOP_RATED_PLACES_SQL),
    (places.tag_businesses, places.TAGGED_BUSINESSES_SQL),
    (places.label_max_stars, places.LABEL_MAX_STARS_SQL),
    (places.stars_histogram, places.STARS_HISTOGRAM_SQL),
    (places.best_places_per_city, places.BEST_PLACES_PER_CITY_SQL),
    (places.filter_categories_literal, places.KEYWORD_FILTER_CATEGORIES_RAW_SQL),
    (places.chain_share_per_label, places.CHAIN_SHARE_SQL),
    (places.audit_business_lines, places.BUSINESS_LINES_AUDIT_SQL),
    (places.business_duplicates, places.BUSINESS_DUPLICATE_LINES_SQL),
    (nutrients.clean_nutrient_rows, nutrients.CLEAN_NUTRIENTS_SQL),
    (nutrients.tag_food_names, nutrients.KEYWORD_TAG_FOODS_SQL),
    (nutrients.filter_foods_by_vocabulary, nutrients.KEYWORD_FILTER_FOODS_SQL),
    (nutrients.audit_nutrient_rows, nutrients.NUTRIENT_ROWS_AUDIT_SQL),
    (nutrients.reject_nutrient_rows, nutrients.NUTRIENT_ROWS_REJECTS_SQL),
    (nutrients.calorie_bands, nutrients.CALORIE_BANDS_SQL),
    (nutrients.lookup_profile, nutrients.PROFILE_LOOKUP_SQL),
    (nutrients.preview_profile, nutrients.PROFILE_PREVIEW_SQL),
    (nutrients.nutrient_duplicate_ids, nutrients.NUTRIENT_DUPLICATE_IDS_SQL),
    (places.build_open_top_rated_places, places.OPEN_TOP_RATED_PLACES_SQL),
    (places.label_price_mix, places.LABEL_PRICE_MIX_SQL),
])
def test_jobs_match_sql(spark, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same_rows(job(spark, tables).toPandas(), duckdb_frame(sql, tables))


def test_places_lookup_reads_one_label(spark, sf01):
    df = places.lookup_places(spark, sf01, "Pizza")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(food_item" in plan and "pizza" in plan
    assert {r.food_item for r in df.collect()} == {"pizza"}


def test_profile_and_places_plans_have_no_python(spark, sf01):
    from platelens.plans.common import load_vocabulary
    from platelens.sources.tables import read_table
    _, vocab = load_vocabulary(spark, sf01)
    for df in (nutrients.nutrient_profile(read_table(spark, sf01, "nutrient_rows"), vocab.labels),
               places.top_rated(read_table(spark, sf01, "business_lines"), vocab.labels)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    profile_plan = nutrients.nutrient_profile(read_table(spark, sf01, "nutrient_rows"), vocab.labels)
    assert profile_plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    top_plan = places.top_rated(read_table(spark, sf01, "business_lines"), vocab.labels)
    assert "BroadcastHashJoin" in top_plan._jdf.queryExecution().executedPlan().toString()
