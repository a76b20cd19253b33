"""Grouping, ranking and id operators shared by the jobs.

All groupings here rely on Spark's partial (map-side) aggregation, so a hot
key is pre-aggregated on every partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.session import BROADCAST_ROW_LIMIT, broadcast_bounded


def group_profile(df: DataFrame, key: str, aggs: Sequence[Column], skip_empty: bool = True) -> DataFrame:
    """Aggregate per ``key``; with ``skip_empty`` the ``''`` group is dropped.

    The empty group is dropped by a count after aggregation, not by a filter
    on the key: Catalyst would push a key filter into the scan and evaluate an
    expensive key expression (a tag) twice per row.
    """
    if not skip_empty:
        return df.groupBy(key).agg(*aggs)
    return (df.groupBy(key).agg(*aggs, F.count_if(F.col(key) != "").alias("_kept"))
            .filter(F.col("_kept") > 0).drop("_kept"))


def best_per_group(df: DataFrame, keys: Sequence[str], score: str, max_groups: int | None = None,
                   skip_empty: str | None = None) -> DataFrame:
    """Rows whose ``score`` equals the maximum of their group, every tie kept.

    Rows with a NULL score never qualify, so a group whose scores are all NULL
    disappears; NULL keys form their own group. The maxima are a partial
    aggregate joined back on the keys and the score, so the large side is
    never shuffled by group and a hot group cannot overload one task.

    When ``max_groups`` proves the maxima small, they are collected (at most
    ``max_groups`` rows) and broadcast as a local table, and the rows are first
    filtered to scores that are some group's best. That filter sits below any
    expensive key expression (a tag), which is then evaluated only for rows
    that can qualify. Otherwise adaptive execution chooses the join (a
    broadcast from runtime size, or a skew-split shuffle join).

    ``skip_empty`` names a key column whose ``''`` group is dropped. It is
    dropped from the maxima by a count rather than by a filter on the key, so
    an expensive key expression is not evaluated a second time by a filter
    pushed into the scan; the inner join then drops those rows.
    """
    keys = list(keys)
    rated = df.filter(F.col(score).isNotNull())
    aggs = [F.max(score).alias("_best")]
    if skip_empty:
        aggs.append(F.count_if(F.col(skip_empty) != "").alias("_kept"))
    maxima = rated.groupBy(*keys).agg(*aggs)
    if skip_empty:
        maxima = maxima.filter(F.col("_kept") > 0)
    maxima = maxima.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_best")
    if max_groups is not None and max_groups <= BROADCAST_ROW_LIMIT:
        rows = maxima.limit(max_groups + 1).collect()
        if len(rows) <= max_groups:
            spark = df.sparkSession
            maxima = F.broadcast(spark.createDataFrame(rows, maxima.schema)) if rows else \
                spark.createDataFrame([], maxima.schema)
            rated = rated.filter(F.col(score).isin(sorted({r["_best"] for r in rows})))
        else:
            maxima = broadcast_bounded(maxima, max_groups)
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col(score) == F.col("_best")]
    return rated.join(maxima, cond).drop("_best", *[f"_key{i}" for i in range(len(keys))])


def group_max(df: DataFrame, key: str, score: str, out: str = "max_score") -> DataFrame:
    """Highest ``score`` per ``key`` (a partial aggregate: one row per key and partition is shuffled)."""
    return df.groupBy(key).agg(F.max(score).alias(out))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULLs compare equal."""
    return df.select(*cols).distinct()


def content_id(cols: Sequence[str]) -> Column:
    """A stable string id of a row's values: SHA-256 of the row as JSON.

    Equal rows get equal ids and different rows different ids (up to hash
    collisions), whatever the partitioning, so reruns and merges agree.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def surrogate_id(df: DataFrame, keys: Sequence[str], out: str = "id", method: str = "content") -> DataFrame:
    """Add a unique id column: ``'content'`` (stable hash text) or ``'monotonic'`` (64-bit)."""
    if method == "content":
        return df.withColumn(out, content_id(keys))
    if method == "monotonic":
        return df.withColumn(out, F.monotonically_increasing_id())
    raise ValueError(f"unknown id method {method!r}")


def first_occurrence(df: DataFrame, keys: Sequence[str], pos: str) -> DataFrame:
    """Drop repeats of ``keys``, keeping each one's first position."""
    return df.groupBy(*keys).agg(F.min(pos).alias(pos))


def first_n_per_group(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str | Column], n: int,
                      out: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ``out`` names an optional rank column.

    Spark plans the rank filter with a partial ``WindowGroupLimit`` before the
    shuffle, so each partition sends at most ``n`` rows per group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*orders)
    rank_col = out or "_rn"
    ranked = df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
    return ranked if out else ranked.drop(rank_col)


def first_value_per_group(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """Per group, the value of ``col`` on the row with the smallest ``order``."""
    return df.groupBy(key).agg(F.min_by(col, order).alias(col))


def collect_per_group(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                      out: str) -> DataFrame:
    """Gather each group's rows into one array of ``cols``, sorted by ``order``.

    Sorting uses the whole struct, with ``order`` fields first, ascending and
    NULLs first; the order fields are dropped from the result when they are
    not among ``cols``.
    """
    order = list(order)
    cols = list(cols)
    lead = order + [c for c in cols if c not in order]
    gathered = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*lead))).alias(out))
    if lead == cols:
        return gathered
    return gathered.withColumn(out, F.transform(out, lambda s: F.struct(*[s[c].alias(c) for c in cols])))


def preview(df: DataFrame, order: Sequence[str] | str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, planned as TakeOrderedAndProject)."""
    orders = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*orders).limit(n)


def carry_forward(df: DataFrame, key: str, order: str, value: str, present: str) -> DataFrame:
    """Rows where ``present`` is false take ``value`` from the nearest earlier row where it is true.

    Rows are ordered by ``order`` within ``key``; a row with ``present`` keeps
    its own value (even NULL); with no earlier such row the value is NULL.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.when(F.col(present), F.struct(F.col(value).alias("v"))), True).over(w)
    return df.withColumn(value, F.when(F.col(present), F.col(value)).otherwise(earlier.getField("v")))


def lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``key`` equals ``value``; the value is bound as a literal, never query text.

    On a table partitioned or sorted by ``key`` this reads only the matching part.
    """
    return df.filter(F.col(key) == F.lit(value))
