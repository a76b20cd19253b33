"""Annotation replies, photo insights, chart series and shares."""

import datetime
import json

import pytest

from frames import assert_same_rows, duckdb_frame
from platelens.functions.annotations import annotation_request, top_label
from platelens.plans import nutrients, requests, series
from platelens.plans.series import metric_series, share_of_total

T0 = datetime.datetime(2026, 5, 1, 12, 0, tzinfo=datetime.timezone.utc)

# Made-up annotation replies for the test, including broken ones.
REPLIES = [
    (1, '{"responses":[{"webDetection":{"webEntities":[{"description":"Pizza"},{"description":"Cheese"}]}}]}'),
    (2, '{"responses":[{"webDetection":{"webEntities":[{"description":"sushi"}]}}]}'),
    (3, '{"responses":[{"webDetection":{"webEntities":[]}}]}'),
    (4, "not json"),
    (5, None),
    (6, '{"responses":[{"error":{"code":3,"message":"Bad image data."}}]}'),
    (7, '{"responses":[]}'),
    (8, '{"responses":[{"webDetection":{"webEntities":[{"entityId":"/g/1","score":0.5,"description":"Piz'),
    (9, '{"responses":[{"webDetection":{"webEntities":[{"entityId":"/g/2","score":0.7}]}}]}'),
]


def requests_frame(spark, replies=REPLIES, replay=True):
    rows = [(rid, T0, T0, "dev-1", f"https://photos.example.org/{rid}", r) for rid, r in replies]
    if replay:
        rows.append(rows[0])
    return spark.createDataFrame(rows, "request_id long, ts timestamp, received_at timestamp, device_id string, "
                                       "image_uri string, response string")


def test_top_label_is_null_for_unusable_replies(spark):
    got = {r.request_id: r.label for r in requests_frame(spark).select(
        "request_id", top_label("response").alias("label")).collect()}
    assert got == {1: "Pizza", 2: "sushi", 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}


def test_request_body_shape(spark):
    body = requests_frame(spark, replay=False).select(annotation_request("image_uri").alias("b")).first().b
    assert json.loads(body) == {"requests": [{"features": [{"type": "WEB_DETECTION", "maxResults": 1}],
                                              "image": {"source": {"imageUri": "https://photos.example.org/1"}}}]}


def served(spark):
    profile = spark.createDataFrame(
        [("pizza", *[1.0, 2.0, 0.5] + [float(k) for k in range(11)])],
        "food_item string, avg_calorie double, max_calorie float, min_calorie float, avg_proteins double, "
        "avg_fat double, avg_carbs double, avg_sugars double, avg_water double, avg_monounsat double, "
        "avg_polyunsat double, avg_calcium double, avg_sodium double, avg_fiber double, avg_vitc double")
    places = spark.createDataFrame(
        [("pizza", "Beta", "2 Main", 2.0, -2.0, "b"), ("pizza", "Alpha", None, 1.0, -1.0, "a"),
         ("pizza", "Alpha", "1 Main", 1.0, -1.0, "c")],
        "food_item string, restaurant_name string, address string, latitude double, longitude double, id string")
    cards = spark.createDataFrame([("pizza", 2, "Second", "u2", None), ("pizza", 1, "First", "u1", "i1")],
                                  "label string, rank int, title string, url string, image string")
    return profile, places, cards


@pytest.mark.parametrize("job,sql", [
    (requests.failed_annotation_hourly, requests.FAILED_ANNOTATION_HOURLY_SQL),
    (requests.device_request_counts, requests.DEVICE_REQUEST_COUNTS_SQL),
    (requests.top_labels_daily, requests.TOP_LABELS_DAILY_SQL),
    (requests.late_arrival_report, requests.LATE_ARRIVAL_REPORT_SQL),
    (requests.request_replays, requests.REQUEST_REPLAYS_SQL),
    (series.build_metric_series, series.METRIC_SERIES_SQL),
])
def test_jobs_match_sql(spark, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same_rows(job(spark, tables).toPandas(), duckdb_frame(sql, tables))


def test_approximate_jobs_within_bounds(spark, sf01):
    devices = requests.approx_distinct_devices_per_label(spark, sf01).toPandas().set_index("label")
    truth = duckdb_frame("""
        SELECT lower(json_extract_string(response, '$.responses[0].webDetection.webEntities[0].description')) AS label,
               count(DISTINCT device_id) AS n
        FROM photo_requests WHERE json_valid(response) GROUP BY 1 HAVING label IS NOT NULL""", sf01).set_index("label")
    joined = truth.join(devices)
    assert ((joined.approx_devices - joined.n).abs() <= 0.05 * joined.n).all()
    top = requests.approx_top_labels(spark, sf01).toPandas().set_index("label")
    counts = duckdb_frame(f"""
        WITH {requests._DISTINCT_SQL}
        SELECT lower(label) AS label, count(*) AS n FROM d WHERE label IS NOT NULL GROUP BY 1""", sf01).set_index("label")
    total = counts.n.sum()
    assert set(counts[counts.n >= 0.01 * total].index) <= set(top.index)
    assert not set(counts[counts.n < 0.009 * total].index) & set(top.index)
    assert ((top.est_count - counts.n.reindex(top.index)).abs() <= 0.001 * total).all()


def test_share_of_total_chart_example(spark):
    values = [19.9, 0.285, 0.385, 0.4, 0.0769, 0.947, 66.2, 65.8, 7.4]
    df = spark.createDataFrame([("x", "nutrient", i + 1, f"m{i}", v) for i, v in enumerate(values)]
                               + [("x", "fat", 1, "a", 0.0), ("x", "fat", 2, "b", None)],
                               "label string, series string, ord int, metric string, value double")
    rows = share_of_total(df).orderBy("series", "ord").collect()
    fat = [r.pct for r in rows if r.series == "fat"]
    nutrient = [r.pct for r in rows if r.series == "nutrient"]
    assert fat == [None, None]
    assert nutrient == [12.3, 0.2, 0.2, 0.2, 0.0, 0.6, 41.0, 40.8, 4.6]
    assert rows[2].caption == "19.9 (12.3%)"


def test_metric_series_layout(spark):
    profile = spark.createDataFrame([("pizza", 1.5, 3.0, 0.5) + tuple(float(k) for k in range(11))],
                                    "food_item string, avg_calorie double, max_calorie float, min_calorie float, "
                                    "avg_proteins double, avg_fat double, avg_carbs double, avg_sugars double, "
                                    "avg_water double, avg_monounsat double, avg_polyunsat double, "
                                    "avg_calcium double, avg_sodium double, avg_fiber double, avg_vitc double")
    rows = metric_series(profile).collect()
    assert len(rows) == 16
    calorie = [(r.ord, r.metric, r.value) for r in rows if r.series == "calorie"]
    assert calorie == [(1, "max_calorie", 3.0), (2, "min_calorie", 0.5), (3, "avg_calorie", 1.5)]
    assert [r.value for r in rows if r.metric in ("potassium", "saturated_fat")] == [None, None]


def test_calorie_quantiles_within_rank_tolerance(spark, sf01):
    import math
    values = duckdb_frame(nutrients.CALORIE_QUANTILE_VALUES_SQL, sf01).dropna()
    got = nutrients.calorie_quantiles(spark, sf01).toPandas().set_index("food_item")
    assert set(got.index) == set(values.food_item)
    for label, group in values.groupby("food_item"):
        ordered = sorted(group.c)
        n = len(ordered)
        assert got.loc[label, "n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got.loc[label, col]
            ranks = [i + 1 for i, x in enumerate(ordered) if abs(x - v) <= 1e-4 * max(1.0, abs(x))]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (label, q, v)
