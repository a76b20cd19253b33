"""Cleaning raw text rows into typed rows, and data-quality checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.text import plain_float

# Raw measure column -> clean column, in output order.
NUTRIENT_PROJECTION = [
    ("calories", "calories"),
    ("protein_g", "proteins"),
    ("fat_g", "fat"),
    ("carbohydrate_g", "carbs"),
    ("sugars_g", "sugars"),
    ("water_g", "water"),
    ("monounsat_g", "monounsat"),
    ("polyunsat_g", "polyunsat"),
    ("calcium_g", "calcium"),
    ("sodium_g", "sodium"),
    ("fiber_g", "fiber"),
    ("vitaminc_g", "vitaminc"),
]


def fill_missing(df: DataFrame, value: str = "0.0", cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL in string columns with ``value`` (all string columns by default)."""
    return df.fillna(value, subset=list(cols) if cols is not None else None)


def typed_projection(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and type columns: ``spec`` is ``(source, target, kind)``.

    ``kind`` is ``'text'`` (kept), ``'lower'`` (lower-cased text) or ``'float'``
    (a plain decimal read as a 32-bit float; anything else gives NULL).
    """
    cols = []
    for src, dst, kind in spec:
        if kind == "text":
            cols.append(F.col(src).alias(dst))
        elif kind == "lower":
            cols.append(F.lower(F.col(src)).alias(dst))
        elif kind == "float":
            cols.append(plain_float(src).alias(dst))
        else:
            raise ValueError(f"unknown kind {kind!r}")
    return df.select(*cols)


NUTRIENT_SPEC = [("id", "food_id", "text"), ("name", "food_name", "lower")] + [
    (src, dst, "float") for src, dst in NUTRIENT_PROJECTION]


def clean_nutrients(raw: DataFrame) -> DataFrame:
    """Raw nutrient text rows to ``food_id, food_name`` and 12 float measures.

    A NULL first becomes the text ``'0.0'`` (so a missing measure counts as
    zero), then measures are parsed; text that is not a plain decimal gives NULL.
    """
    cols = ["id", "name"] + [src for src, _ in NUTRIENT_PROJECTION]
    return typed_projection(fill_missing(raw.select(*cols), "0.0", cols), NUTRIENT_SPEC)


def measure_audit(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per measure column: rows, NULLs, blanks, unparsable and negative values.

    One pass: every count is a conditional sum in a single aggregate, and the
    one-row result is unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in measures:
        v = F.col(c)
        t = F.trim(v)
        num = plain_float(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v.isNotNull() & (t == "")).alias(f"{c}__blank"),
            F.count_if(v.isNotNull() & (t != "") & num.isNull()).alias(f"{c}__unparsable"),
            F.count_if(num < 0).alias(f"{c}__negative"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__blank").alias("n_blank"),
                 F.col(f"{c}__unparsable").alias("n_unparsable"),
                 F.col(f"{c}__negative").alias("n_negative"))
        for c in measures
    ]
    return wide.select("n_rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_blank", "r.n_unparsable", "r.n_negative")


def reject_reason(name_col: str, measures: Sequence[str]) -> Column:
    """Why a raw row is rejected, or NULL: a missing name, else the first bad measure."""
    reason = F.when(F.col(name_col).isNull() | (F.trim(F.col(name_col)) == ""), F.lit("missing name"))
    for c in measures:
        t = F.trim(F.col(c))
        bad = F.col(c).isNotNull() & (t != "") & plain_float(c).isNull()
        reason = reason.when(bad, F.lit(f"bad {c}"))
    return reason

