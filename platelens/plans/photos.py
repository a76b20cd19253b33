"""Photo-file jobs: content-addressed ingest, byte-level audit, duplicates, batch labelling.

Content is hashed where it is read (a narrow step); groupings then carry only
the key, path and length, so photo bytes cross a shuffle only once, when each
new distinct content is stored.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.session import materialize, new_run_dir, table_exists
from platelens.sources.files import read_photo_files
from platelens.sources.tables import read_table


# Bits of the filter that drops unwanted photos: 16 MB.
FILTER_BITS = 1 << 27


def content_key(content: str = "content"):
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(F.col(content), 256)


def possible_rows(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``df`` whose ``key`` is surely not in ``wanted``, without a shuffle of ``df``.

    Each wanted key sets one of ``FILTER_BITS`` bits, whatever their number; the bits are broadcast.
    """
    number = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(number).alias("_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "_bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits")


def ingest_photos(files: DataFrame, store_path: str) -> DataFrame:
    """Store each distinct content once under its key and describe every content.

    The store is a Parquet table ``(photo_key, length, content)``. Keys already
    stored (from an earlier run) are skipped, so a rerun adds nothing. Returns
    ``(photo_key, length, n_files, first_path)``.

    Keys and the per-key summary are computed without moving any bytes. The
    content of each new key's first path is then picked by a join on
    ``(photo_key, path)``, after a bit filter has dropped the photos that aren't
    wanted, so that of stored photos and copies hardly any byte crosses a shuffle.
    """
    spark = files.sparkSession
    keyed = files.select("path", "content", content_key().alias("photo_key"),
                         F.octet_length("content").cast("long").alias("length"))
    summary = materialize(
        keyed.groupBy("photo_key").agg(F.max("length").alias("length"), F.count(F.lit(1)).alias("n_files"),
                                       F.min("path").alias("first_path")),
        new_run_dir(spark, "photo_summary"))
    wanted = summary.select("photo_key", F.col("first_path").alias("path"))
    if table_exists(spark, store_path):
        wanted = wanted.join(spark.read.parquet(store_path).select("photo_key"), "photo_key", "left_anti")
    new = possible_rows(keyed, wanted, "path").join(wanted, ["photo_key", "path"])
    new.select("photo_key", "length", "content").write.mode("append").parquet(store_path)
    return summary


def content_kind(content: str = "content"):
    """``'empty'``, ``'jpeg'``, ``'png'`` or ``'other'`` from a file's leading and trailing bytes."""
    head = F.hex(F.substring(F.col(content), 1, 8))
    tail = F.hex(F.substring(F.col(content), -2, 2))
    return (F.when(F.octet_length(content) == 0, "empty")
            .when(head.startswith("FFD8FF") & (tail == "FFD9"), "jpeg")
            .when(head == "89504E470D0A1A0A", "png")
            .otherwise("other"))


# --- batch labelling with a caller-supplied model --------------------------

Predictor = Callable[[pd.Series], pd.DataFrame]

LABEL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _worker_models() -> dict:
    """A model cache that lives as long as the Python worker process."""
    name = "platelens_worker_models"
    mod = sys.modules.get(name)
    if mod is None:
        mod = types.ModuleType(name)
        mod.models = {}
        sys.modules[name] = mod
    return mod.models


def batch_label(files: DataFrame, make_predictor: Callable[[], Predictor], model_key: str,
                input_col: str = "content", id_col: str = "path") -> DataFrame:
    """Label rows in Arrow batches with a model built by ``make_predictor``.

    The model is built at most once per Python worker (workers are reused
    across tasks) and cached under ``model_key``. The predictor maps a batch
    of inputs to a frame with ``label`` and ``score`` columns, row for row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = _worker_models()
        if model_key not in models:
            models[model_key] = make_predictor()
        predict = models[model_key]
        for pdf in batches:
            out = predict(pdf[input_col])
            yield pd.DataFrame({"path": pdf[id_col].values, "label": out["label"].values,
                                "score": out["score"].astype("float64").values})

    return files.select(id_col, input_col).mapInPandas(run, LABEL_SCHEMA)


# --- jobs over a folder of tables ----------------------------------------

def build_photo_ingest(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Ingest the uploaded files into a content-addressed store; one row per distinct content.

    Name the same ``store_path`` in each run to keep one store; without it, a new one is made.
    """
    files = read_table(spark, tables_dir, "photo_files")
    return ingest_photos(files, store_path or new_run_dir(spark, "photo_store"))


def ingest_photo_folder(spark: SparkSession, folder: str, store_path: str, glob: str | None = None) -> DataFrame:
    """Ingest image files from a folder (read with the ``binaryFile`` source) into the store."""
    return ingest_photos(read_photo_files(spark, folder, glob), store_path)


def build_photo_content_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file's kind by its bytes, and whether its recorded length is right."""
    files = read_table(spark, tables_dir, "photo_files")
    return files.select("path", content_kind().alias("kind"),
                        (F.col("length") == F.octet_length("content")).alias("length_ok"))


def build_photo_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty contents uploaded as two or more files, with all their paths."""
    files = read_table(spark, tables_dir, "photo_files").filter(F.octet_length("content") > 0)
    keyed = files.select("path", content_key().alias("photo_key"))
    return keyed.groupBy("photo_key").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("path").alias("first_path"),
        F.sort_array(F.collect_list("path")).alias("paths")).filter(F.col("n_files") >= 2)


# --- the results stated in SQL (DuckDB), for checks ------------------------

PHOTO_INGEST_SQL = """
SELECT lower(sha256(content)) AS photo_key, max(octet_length(content)) AS length,
  count(*) AS n_files, min(path) AS first_path
FROM photo_files GROUP BY 1
"""

PHOTO_CONTENT_AUDIT_SQL = r"""
SELECT path,
  CASE WHEN octet_length(content) = 0 THEN 'empty'
       WHEN hex(content) LIKE 'FFD8FF%' AND hex(content) LIKE '%FFD9' THEN 'jpeg'
       WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
       ELSE 'other' END AS kind,
  length = octet_length(content) AS length_ok
FROM photo_files
"""
