"""Physical-plan properties that matter at scale."""

from pyspark.sql import functions as F
from platelens.plans import recipes
from platelens.plans.common import load_vocabulary
from platelens.plans.nutrients import nutrient_profile
from platelens.plans.photos import possible_rows
from platelens.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_are_not_shuffled_for_cards(spark, sf01, monkeypatch):
    plans = []
    write = recipes.materialize
    monkeypatch.setattr(recipes, "materialize", lambda df, path: plans.append(plan_of(df)) or write(df, path))
    recipes.build_recipe_cards(spark, sf01)
    shuffles = [i for plan in plans for i in plan.splitlines() if "Exchange" in i]
    assert len(plans) == 6 and shuffles
    for plan in plans:
        lines = plan.splitlines()
        if "MapInPandas" in plan:  # the pages are read and parsed in one stage
            above = [i for i, line in enumerate(lines) if "html" in line]
            shuffled = [i for i, line in enumerate(lines) if "Exchange hash" in line or "Exchange range" in line]
            assert above and not shuffled


def test_stored_photos_are_dropped_before_the_shuffle(spark):
    files = spark.range(5000).select(F.concat(F.lit("p"), "id").alias("path"))
    wanted = files.where("path like 'p%77'")
    assert possible_rows(files, wanted, "path").count() == wanted.count()
    assert "Exchange hashpartitioning(path" not in plan_of(possible_rows(files, wanted, "path"))


def test_vocabulary_load_is_one_job(spark, sf01):
    sc = spark.sparkContext
    sc.setJobGroup("vocabulary-load", "vocabulary-load")
    try:
        load_vocabulary(spark, sf01)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("vocabulary-load")) == 1


def test_profile_reads_only_needed_columns(spark, sf01):
    _, vocab = load_vocabulary(spark, sf01)
    plan = plan_of(nutrient_profile(read_table(spark, sf01, "nutrient_rows"), vocab.labels))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "serving_size" not in scan and "id," not in scan
