"""File sources: headed CSV exports, JSON lines with a quarantine, and photo files."""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.operators.vocabulary import clean_vocabulary


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of a headed CSV file (read from one partition)."""
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"{path} is empty")
    return next(csv.reader([first[0]]))


def snake_unit(name: str) -> str:
    """Header name to column name: a unit suffix ``' (g)'`` becomes ``'_g'``."""
    return re.sub(r" \((\w+)\)$", r"_\1", name)


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None,
             rename=snake_unit, multiline: bool | None = None) -> DataFrame:
    """Read a headed CSV with every column as text and no inference pass.

    The schema is declared: all ``StringType``, named from the header (or
    ``columns``) through ``rename``. Fields follow RFC 4180: quotes are doubled
    inside quoted fields, which may span lines. Where some do (``multiline``; unless told, a
    scan for lines with an odd number of quotes finds out), one task reads each whole file;
    otherwise Spark splits large files among tasks.
    An empty unquoted field reads as NULL; surrounding spaces are kept.
    """
    names = columns if columns is not None else [rename(n) for n in header_names(spark, path)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    if multiline is None:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        multiline = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every line of JSON-lines files as ``line``, and as ``row`` the record it holds.

    ``row`` is NULL unless the line is one JSON object and nothing else: read as the
    elements of an array, it must give exactly one. Missing fields are NULL and unknown
    fields ignored.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    one_object = F.ltrim("value").startswith("{") & (F.size(listed) == 1)
    return spark.read.text(path).select(F.col("value").alias("line"), F.when(one_object, F.get(listed, 0)).alias("row"))


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the valid records of JSON lines with a declared schema: no inference pass over the data."""
    return json_lines(spark, path, schema).filter(F.col("row").isNotNull()).select("row.*")


def json_scan_with_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                              out_path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines with a declared schema, splitting off lines that are not one valid record.

    One scan and one write: records land in ``out_path/valid=true`` and all other
    lines, blank ones too, with their text in ``out_path/valid=false`` (the
    quarantine). Returns ``(rows, quarantine)``, which together hold every line
    once; the quarantine has a single ``line`` column.
    """
    valid = F.col("row").isNotNull()
    json_lines(spark, path, schema).select("row", F.when(~valid, F.col("line")).alias("line"), valid.alias("valid")) \
        .write.partitionBy("valid").parquet(out_path)
    # Both sides are read from the table root and picked by partition pruning,
    # so a side with no rows (no folder) reads as empty.
    stored = T.StructType([T.StructField("row", schema), T.StructField("line", T.StringType()), T.StructField("valid", T.BooleanType())])
    table = spark.read.schema(stored).parquet(out_path)
    return table.filter("valid").select("row.*"), table.filter("not valid").select("line")


def read_photo_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Photo files as rows ``(path, modificationTime, length, content)`` via ``binaryFile``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", True).load(path)


def vocabulary_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a label file, one label per line, into the ordered ``(priority, label)`` vocabulary.

    The file is read whole so line order is kept (a label file is small);
    lines are then cleaned as :func:`clean_vocabulary` describes.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "label"))
    return clean_vocabulary(lines.select((F.col("pos") + 1).alias("line_no"), "label"))
