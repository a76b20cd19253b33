"""Declared schemas of the raw inputs, and a reader that applies them.

Reading with a declared schema avoids an inference pass over the data and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Measure columns of the nutrient export, in export order.
NUTRIENT_MEASURES = [
    "calories", "protein_g", "fat_g", "carbohydrate_g", "sugars_g", "water_g",
    "monounsat_g", "polyunsat_g", "calcium_g", "sodium_g", "fiber_g", "vitaminc_g",
]

FOOD_LABELS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

NUTRIENT_ROWS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in NUTRIENT_MEASURES]
    + [T.StructField("serving_size", T.StringType())]
)

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.StringType()),
    T.StructField("takeout", T.StringType()),
    T.StructField("delivery", T.StringType()),
])

BUSINESS_LINES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", ATTRIBUTES),
])

CRAWLED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PHOTO_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("image_uri", T.StringType()),
    T.StructField("response", T.StringType()),
])

PHOTO_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LABEL_ALIASES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("alias", T.StringType()),
    T.StructField("label", T.StringType()),
])

ANSWER_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("answered_at", T.TimestampType()),
])

LABELLED_PHOTOS = T.StructType([*PHOTO_FILES.fields, T.StructField("dish", T.StringType())])

SCHEMAS = {
    "food_labels": FOOD_LABELS,
    "nutrient_rows": NUTRIENT_ROWS,
    "business_lines": BUSINESS_LINES,
    "crawled_pages": CRAWLED_PAGES,
    "photo_requests": PHOTO_REQUESTS,
    "photo_files": PHOTO_FILES,
    "label_aliases": LABEL_ALIASES,
    "answer_log": ANSWER_LOG,
    "labelled_photos": LABELLED_PHOTOS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
