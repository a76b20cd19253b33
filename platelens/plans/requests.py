"""Batch analytics over the photo-request feed: replays, failures, devices, demand.

Requests are de-duplicated by ``request_id`` wherever a count is "per
request"; replays are identical rows, so any copy stands for the request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.functions.annotations import top_label
from platelens.functions.text import strip_whitespace, utc_date, utc_hour
from platelens.plans.common import VOCABULARY_CTE, load_vocabulary
from platelens.sources.tables import read_table


def distinct_requests(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per ``request_id`` with ``cols`` and the reply's ``label``.

    Rows sharing a ``request_id`` are copies, so a hash distinct over the
    derived columns de-duplicates; the reply text never enters the shuffle.
    """
    keep = [c for c in dict.fromkeys(cols) if c not in ("request_id", "label")]
    requests = read_table(spark, tables_dir, "photo_requests")
    return requests.select("request_id", *keep, top_label("response").alias("label")).distinct()


def request_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids delivered more than once, and whether all copies are identical."""
    requests = read_table(spark, tables_dir, "photo_requests")
    per_row = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("request_id").agg(
        F.sum("n").alias("n_rows"), (F.count(F.lit(1)) == 1).alias("identical")) \
        .filter(F.col("n_rows") > 1)


def failed_annotation_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: requests, requests without a usable label, and their share."""
    r = distinct_requests(spark, tables_dir, "ts")
    return r.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("label").isNull()).alias("n_failed")) \
        .withColumn("failed_share", F.col("n_failed") / F.col("n_requests"))


def device_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: requests, labelled requests, first and last request time."""
    r = distinct_requests(spark, tables_dir, "ts", "device_id")
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("label").alias("n_labelled"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def top_labels_daily(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each UTC day's most requested labels (lower-cased), ties at the cut kept.

    Counting comes first (partial aggregation), so the ranking window sees one
    row per (day, label); a day's window holds its distinct labels only.
    """
    r = distinct_requests(spark, tables_dir, "ts").filter(F.col("label").isNotNull())
    counts = r.groupBy(utc_date("ts").alias("day"), F.lower("label").alias("label")) \
        .agg(F.count(F.lit(1)).alias("n_requests"))
    w = Window.partitionBy("day").orderBy(F.col("n_requests").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= n)


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of ``ts``: rows, rows arriving late, and the worst delay in seconds."""
    r = read_table(spark, tables_dir, "photo_requests").select("ts", "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    return r.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(delay > late_after_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"))


def approx_distinct_devices_per_label(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per lower-cased label (HyperLogLog++, ~1% error)."""
    r = read_table(spark, tables_dir, "photo_requests").select(
        "device_id", F.lower(top_label("response")).alias("label")).filter(F.col("label").isNotNull())
    return r.groupBy("label").agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices"))


def approx_top_labels(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Labels holding at least ``share`` of labelled requests, with their counts.

    Counts are exact: one partially aggregated pass yields per-label counts,
    far smaller than the requests; the total is the sum of those counts.
    """
    r = distinct_requests(spark, tables_dir).filter(F.col("label").isNotNull())
    counts = r.groupBy(F.lower("label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The one-row total joins on a constant key: an equi-join with a one-row build side.
    total = counts.agg(F.sum("n").alias("total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .filter(F.col("n") >= F.col("total") * share)
            .select("label", F.col("n").cast("double").alias("est_count")))


def answer_latency_hourly(requests: DataFrame, answers: DataFrame, target_seconds: float) -> DataFrame:
    """Per UTC hour of arrival: requests, answered ones, those answered in time, and their share.

    A request counts by its first answer; later ones and answers to unknown requests
    change nothing. Both logs are put one below the other and grouped by request in a single shuffle.
    """
    rows = requests.select("request_id", "received_at", F.lit(None).cast("timestamp").alias("answered_at")) \
        .unionByName(answers.select("request_id", F.lit(None).cast("timestamp").alias("received_at"), "answered_at"))
    first = rows.groupBy("request_id").agg(F.min("received_at").alias("received_at"), F.min("answered_at").alias("answered_at")) \
        .where("received_at is not null")
    delay = F.unix_micros("answered_at") - F.unix_micros("received_at")
    return first.groupBy(utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("answered_at").alias("n_answered"),
        F.count_if(delay <= round(target_seconds * 1_000_000)).alias("n_in_time")) \
        .withColumn("in_time_share", F.col("n_in_time") / F.col("n_requests"))


def request_latency_sla(spark: SparkSession, tables_dir: str, target_seconds: float = 30) -> DataFrame:
    """How many photo requests of each hour the stream answered within the target delay."""
    return answer_latency_hourly(read_table(spark, tables_dir, "photo_requests"), read_table(spark, tables_dir, "answer_log"),
                                 target_seconds)


def alias_table(aliases: DataFrame, vocab: DataFrame) -> DataFrame:
    """``alias, food_item``: the aliases that count, one row each.

    An alias must name a label of the vocabulary and must not be one itself. Of several rows
    for an alias, the earliest line counts.
    """
    clean = lambda c: F.lower(strip_whitespace(c))
    usable = aliases.select("line_no", clean("alias").alias("alias"), clean("label").alias("label")) \
        .where("alias <> ''").join(vocab.select("label"), "label")
    first = usable.groupBy("alias").agg(F.min_by("label", "line_no").alias("food_item"))
    return first.join(vocab.select(F.col("label").alias("alias")), "alias", "left_anti")


def label_alias_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's vocabulary label, taken from its own label or from the alias file.

    The vocabulary and the alias file are typed by hand, so the names that can match are
    broadcast to the requests.
    """
    vocab, _ = load_vocabulary(spark, tables_dir)
    aliases = alias_table(read_table(spark, tables_dir, "label_aliases"), vocab)
    names = vocab.select(F.col("label").alias("_name"), F.col("label").alias("food_item"), F.lit("vocabulary").alias("matched_by")) \
        .unionByName(aliases.select(F.col("alias").alias("_name"), "food_item", F.lit("alias").alias("matched_by")))
    r = distinct_requests(spark, tables_dir, "ts").withColumn("_name", F.lower(strip_whitespace("label")))
    return r.join(F.broadcast(names), "_name", "left").select("request_id", "ts", "label", "food_item", "matched_by")


# --- the results stated in SQL (DuckDB), for checks ------------------------

_LABEL_SQL = "json_extract_string(response, '$.responses[0].webDetection.webEntities[0].description')"

_DISTINCT_SQL = f"""d AS (
  SELECT request_id, any_value(ts) AS ts, any_value(device_id) AS device_id,
    any_value(CASE WHEN json_valid(response) THEN {_LABEL_SQL} END) AS label
  FROM photo_requests GROUP BY request_id)"""

FAILED_ANNOTATION_HOURLY_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT date_trunc('hour', ts) AS hour, count(*) AS n_requests,
  count(*) FILTER (WHERE label IS NULL) AS n_failed,
  count(*) FILTER (WHERE label IS NULL) / count(*) AS failed_share
FROM d GROUP BY 1
"""

DEVICE_REQUEST_COUNTS_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT device_id, count(*) AS n_requests, count(label) AS n_labelled, min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY device_id
"""

TOP_LABELS_DAILY_SQL = f"""
WITH {_DISTINCT_SQL},
c AS (SELECT CAST(ts AS DATE) AS day, lower(label) AS label, count(*) AS n_requests
      FROM d WHERE label IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY n_requests DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM photo_requests GROUP BY 1
"""

REQUEST_REPLAYS_SQL = """
SELECT request_id, count(*) AS n_rows, count(DISTINCT p) = 1 AS identical
FROM photo_requests p GROUP BY request_id HAVING count(*) > 1
"""

ANNOTATION_TOP_LABEL_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT request_id, ts, label FROM d
"""

ENTITY_VOCABULARY_MISSES_SQL = f"""
WITH {_DISTINCT_SQL},
{VOCABULARY_CTE}
SELECT lower(label) AS label, count(*) AS n_requests, count(DISTINCT device_id) AS n_devices
FROM d WHERE label IS NOT NULL AND lower(label) NOT IN (SELECT label FROM vocab)
GROUP BY 1
"""

ANNOTATION_ENTITIES_SQL = """WITH d AS (SELECT DISTINCT request_id, response FROM photo_requests WHERE json_valid(response)),
e AS (SELECT request_id, from_json(json_extract(response, '$.responses[0].webDetection.webEntities'), '["JSON"]') AS ents
      FROM d WHERE json_type(json_extract(response, '$.responses[0].webDetection.webEntities')) = 'ARRAY')
SELECT request_id, CAST(i - 1 AS INTEGER) AS pos,
  json_extract_string(ents[i], '$.entityId') AS entity_id,
  json_extract_string(ents[i], '$.description') AS description,
  TRY_CAST(json_extract(ents[i], '$.score') AS DOUBLE) AS score
FROM e, range(1, len(ents) + 1) AS r(i)
"""
