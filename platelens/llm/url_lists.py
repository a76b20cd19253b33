"""Filter captured URLs by lists that change over time.

A list is a history of dated entries: at some time a host or a path below it was added
to a category, later perhaps removed. Each entry becomes an interval of validity, up to
the next change of the same pattern. A capture is judged by the entries in force when
it was fetched, so a page is not blamed for what its host became later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``pattern, category, listed, since, until`` from dated changes.

    ``entries`` has ``pattern`` (a host, or a host with a path), ``category``, ``changed_at``
    and ``listed``, false for a removal. An interval ends with the next change of the same
    pattern and category, or never (null). Of changes at one time the removal counts, and
    entries without pattern or time are left out.
    """
    known = entries.where("pattern is not null and changed_at is not null").groupBy(
        F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "").alias("pattern"), "category", F.col("changed_at").alias("since")) \
        .agg(F.min(F.coalesce("listed", F.lit(True))).alias("listed"))
    history = Window.partitionBy("pattern", "category").orderBy("since")
    return known.withColumn("until", F.lead("since").over(history))


def url_patterns(url: Column, depth: int) -> Column:
    """The patterns that cover a URL: its host, the hosts above it, and up to ``depth`` leading folders of its path."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda p: p != "")
    paths = F.when(F.size(folders) > 0, F.transform(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(depth))),
                                                    lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(hosts, F.coalesce(paths, F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Return each capture's id and time with ``blocked``, ``categories`` and ``pattern``, its longest entry in force.

    An entry is in force from ``since`` up to, but not at, ``until``. Captures without a
    usable URL or time are not blocked. Every capture gets a row of its own, also where an id
    is repeated or null. Of a host with very many captures, adaptive
    execution splits the captures over several tasks, each with the host's few entries.
    """
    # A path needs no more folders than the deepest entry has.
    depth = entries.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    numbered = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(time_col).alias("at"),
                               F.col(url_col).alias("url"))
    probes = numbered.select("row", "id", "at", F.explode_outer(url_patterns(F.col("url"), max(1, depth - 1))).alias("pattern"))
    spans = validity_intervals(entries).where("listed")
    hits = probes.join(spans, (probes["pattern"] == spans["pattern"]) & (F.col("at") >= F.col("since"))
                       & (F.col("until").isNull() | (F.col("at") < F.col("until"))), "left") \
        .select("row", "id", "at", spans["pattern"].alias("listed_as"), "category")
    best = F.max(F.when(F.col("listed_as").isNotNull(), F.struct(F.length("listed_as").alias("n"), "listed_as")))
    return hits.groupBy("row", "id", "at").agg(best.alias("best"), F.array_sort(F.collect_set("category")).alias("categories")).select(
        F.col("id").alias(id_col), F.col("at").alias(time_col), F.col("best").isNotNull().alias("blocked"), "categories", F.col("best.listed_as").alias("pattern"))
