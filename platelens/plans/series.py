"""Chart-ready series: each label's profile as ordered metric rows, and shares of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.plans.nutrients import NUTRIENT_PROFILE_SQL, build_nutrient_profile

# Chart series and their metrics in display order. ``potassium`` and
# ``saturated_fat`` are charted but not profiled, so their values are NULL.
CHART_SERIES = [
    ("calorie", ["max_calorie", "min_calorie", "avg_calorie"]),
    ("nutrient", ["avg_proteins", "avg_calcium", "avg_sodium", "avg_fiber", "avg_vitc", "potassium",
                  "avg_carbs", "avg_sugars", "avg_water"]),
    ("fat", ["avg_fat", "saturated_fat", "avg_monounsat", "avg_polyunsat"]),
]
UNPROFILED_METRICS = {"potassium", "saturated_fat"}


def metric_series(profile: DataFrame, key: str = "food_item") -> DataFrame:
    """Unpivot each profile row into ``(label, series, ord, metric, value)`` rows."""
    entries = []
    for series, metrics in CHART_SERIES:
        for i, metric in enumerate(metrics, start=1):
            value = F.lit(None).cast("double") if metric in UNPROFILED_METRICS else F.col(metric).cast("double")
            entries.append(F.struct(F.lit(series).alias("series"), F.lit(i).alias("ord"),
                                    F.lit(metric).alias("metric"), value.alias("value")))
    return profile.select(F.col(key).alias("label"), F.explode(F.array(*entries)).alias("m")) \
        .select("label", "m.series", "m.ord", "m.metric", "m.value")


def share_of_total(series: DataFrame, keys: tuple[str, ...] = ("label", "series")) -> DataFrame:
    """Each value's percentage of its series total, to one decimal, with a caption.

    The total is the sum of non-NULL values; a NULL value or a zero total gives
    a NULL percentage. Rounding is half away from zero.
    """
    total = F.sum("value").over(Window.partitionBy(*keys))
    pct = F.round(F.try_divide(F.col("value") * 100, F.when(total != 0, total)), 1)
    caption = F.concat(F.col("value").cast("string"), F.lit(" ("), F.col("pct").cast("string"), F.lit("%)"))
    return series.withColumn("pct", pct).withColumn("caption", caption)


# --- jobs over a folder of tables ----------------------------------------

def build_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label's profile as three ordered chart series."""
    return metric_series(build_nutrient_profile(spark, tables_dir))


def build_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart value's share of its series total, with a caption."""
    return share_of_total(build_metric_series(spark, tables_dir))


# --- the results stated in SQL (DuckDB), for checks ------------------------

def _series_sql() -> str:
    parts = []
    for series, metrics in CHART_SERIES:
        for i, metric in enumerate(metrics, start=1):
            value = "CAST(NULL AS DOUBLE)" if metric in UNPROFILED_METRICS else f"CAST({metric} AS DOUBLE)"
            parts.append(f"SELECT food_item AS label, '{series}' AS series, {i} AS ord, "
                         f"'{metric}' AS metric, {value} AS value FROM p")
    return "\nUNION ALL ".join(parts)


METRIC_SERIES_SQL = f"""
WITH p AS ({NUTRIENT_PROFILE_SQL})
{_series_sql()}
"""
