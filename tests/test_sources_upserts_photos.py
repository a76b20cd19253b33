"""File sources and sinks, incremental merges, and photo-file jobs."""

import hashlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_frame
from platelens.plans import dishes, nutrients, photos, places
from platelens.plans.common import load_vocabulary
from platelens.plans.serving import build_label_sql_view, sql_over_views, write_serving_tables
from platelens.plans.upserts import build_places_store, build_profile_store, merge_places_batch, merge_profile_batch
from platelens.sources.files import (
    csv_scan, json_scan, json_scan_with_quarantine, read_photo_files, vocabulary_scan,
)
from platelens.sources.sinks import table_sink
from platelens.sources.tables import BUSINESS_LINES, NUTRIENT_ROWS, read_table


def test_csv_scan_reads_text_with_quotes_and_line_breaks(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,name,calories,protein (g)\n')
        f.write('001,"Pizza, cheese", 266 ,11\n')
        f.write('002,"Say ""cheese""\nplease",,n/a\n')
        f.write('003,Crème brûlée,12g,\n')
    rows = csv_scan(spark, path).orderBy("id").collect()
    assert csv_scan(spark, path).columns == ["id", "name", "calories", "protein_g"]
    assert [tuple(r) for r in rows] == [("001", "Pizza, cheese", " 266 ", "11"),
                                        ("002", 'Say "cheese"\nplease', None, "n/a"),
                                        ("003", "Crème brûlée", "12g", None)]


def test_json_quarantine(spark, scratch):
    path = f"{scratch}/lines.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"business_id":"a","name":"Alpha","stars":4.5,"extra":1}\n')
        f.write('{"business_id":"b","na\n')  # made-up truncated line for the test
        f.write('{"business_id":"c","name":"Gamma","attributes":{"takeout":"True"}}\n')
    good, quarantine = json_scan_with_quarantine(spark, path, BUSINESS_LINES, f"{scratch}/parsed")
    assert good.columns == [f.name for f in BUSINESS_LINES.fields]
    assert sorted((r.business_id, r.stars) for r in good.collect()) == [("a", 4.5), ("c", None)]
    assert [r.line for r in quarantine.collect()] == ['{"business_id":"b","na']


def test_each_json_line_is_a_record_or_in_the_quarantine(spark, scratch):
    bad = ["{'business_id':'b'}", '{"business_id":"c"} trailing', '{"business_id":"d"},{"business_id":"e"}', "", "null", "7",
           '["f"]', "plain"]  # made up for the test
    path = f"{scratch}/lines.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(['{"business_id":"a"}', *bad, ' {"business_id":"g"}']) + "\n")
    good, quarantine = json_scan_with_quarantine(spark, path, BUSINESS_LINES, f"{scratch}/parsed")
    assert sorted(r.business_id for r in good.collect()) == ["a", "g"]
    assert sorted(r.line for r in quarantine.collect()) == sorted(bad)


def test_json_scan_uses_the_declared_schema(spark, scratch):
    path = f"{scratch}/lines.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"business_id":"a","stars":4,"review_count":7,"latitude":1}\n{"business_id":"b"}\n')
    df = json_scan(spark, path, BUSINESS_LINES)
    assert df.schema == BUSINESS_LINES
    assert sorted((r.business_id, r.stars, r.review_count) for r in df.collect()) == [("a", 4.0, 7), ("b", None, None)]


def test_vocabulary_scan_keeps_line_order(spark, scratch):
    path = f"{scratch}/labels.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("pizza\n\nCake\r\ncheesecake\ncake\n")
    assert [(r.priority, r.label) for r in vocabulary_scan(spark, path).orderBy("priority").collect()] == [
        (1, "pizza"), (2, "cake"), (3, "cheesecake")]


def test_table_sink_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    target = f"{scratch}/t"
    table_sink(df, target)
    with pytest.raises(AnalysisException):
        table_sink(df, target)
    table_sink(df, target, mode="append")
    assert spark.read.parquet(target).count() == 2
    table_sink(df, target, mode="overwrite")
    assert spark.read.parquet(target).count() == 1


def test_serving_tables_round_trip(spark, sf01, scratch):
    _, vocab = load_vocabulary(spark, sf01)
    profile = nutrients.nutrient_profile(read_table(spark, sf01, "nutrient_rows"), vocab.labels)
    top = places.top_rated(read_table(spark, sf01, "business_lines"), vocab.labels)
    counts = {r.table_name: r.n_rows for r in write_serving_tables(profile, top, scratch).collect()}
    assert counts == {"nutrients": profile.count(), "restaurant": top.count()}
    back = spark.read.schema(places.PLACES_SCHEMA).parquet(f"{scratch}/restaurant").select(*places.PLACE_COLUMNS)
    assert back.exceptAll(top).count() == 0 and top.exceptAll(back).count() == 0
    with pytest.raises(AnalysisException):
        write_serving_tables(profile, top, scratch)


def test_sql_over_views_binds_values(spark):
    df = spark.createDataFrame([("shepherd's pie", 1), ("pizza", 2)], "label string, n int")
    got = sql_over_views(spark, "SELECT n FROM {t} WHERE label = :label", {"label": "shepherd's pie"}, t=df)
    assert [r.n for r in got.collect()] == [1]


def test_label_sql_view_runs(spark, sf01):
    rows = build_label_sql_view(spark, sf01).collect()
    assert rows and all(r.n_foods + r.n_businesses >= 1 for r in rows)


def test_profile_merge_equals_rebuild(spark, sf01, scratch):
    _, vocab = load_vocabulary(spark, sf01)
    rows = read_table(spark, sf01, "nutrient_rows")
    even = F.substring("id", -1, 1).isin("0", "2", "4", "6", "8")
    build_profile_store(rows.filter(even), vocab.labels, scratch)
    before = spark.read.parquet(f"{scratch}/profile").toPandas()
    merge_profile_batch(rows.limit(0), vocab.labels, scratch)
    assert_same_rows(spark.read.parquet(f"{scratch}/profile").toPandas(), before)
    merged = merge_profile_batch(rows.filter(~even), vocab.labels, scratch)
    assert_same_rows(merged.toPandas(), nutrients.nutrient_profile(rows, vocab.labels).toPandas(), rtol=1e-9)
    again = merge_profile_batch(rows.filter(~even), vocab.labels, scratch)  # a retry counts nothing twice
    assert_same_rows(again.toPandas(), nutrients.nutrient_profile(rows, vocab.labels).toPandas(), rtol=1e-9)
    with pytest.raises(AnalysisException):
        build_profile_store(rows, vocab.labels, scratch)


def test_lookups_read_only_the_served_tables(spark, sf01, scratch):
    nutrients.build_nutrient_profile(spark, sf01).write.parquet(f"{scratch}/nutrients")
    places.build_top_rated_places(spark, sf01).write.partitionBy("food_item").parquet(f"{scratch}/restaurant")
    nowhere = f"{scratch}/no-tables-here"
    profile = nutrients.lookup_profile(spark, nowhere, "PIZZA", served=f"{scratch}/nutrients").toPandas()
    assert_same_rows(profile, nutrients.lookup_profile(spark, sf01).toPandas())
    found = places.lookup_places(spark, nowhere, "PIZZA", served=f"{scratch}/restaurant").toPandas()
    assert_same_rows(found, places.lookup_places(spark, sf01).toPandas())


def test_photo_job_keeps_one_store(spark, sf01, scratch):
    first = photos.build_photo_ingest(spark, sf01, f"{scratch}/photos").count()
    photos.build_photo_ingest(spark, sf01, f"{scratch}/photos")
    assert spark.read.parquet(f"{scratch}/photos").count() == first


def test_places_merge_equals_rebuild(spark, sf01, scratch):
    _, vocab = load_vocabulary(spark, sf01)
    rows = read_table(spark, sf01, "business_lines")
    first = F.substring("business_id", 1, 1) < F.lit("V")
    build_places_store(rows.filter(first), vocab.labels, scratch)
    merged = merge_places_batch(rows.filter(~first), vocab.labels, scratch)
    assert_same_rows(merged.toPandas(), places.top_rated(rows, vocab.labels).toPandas())


def test_places_merge_when_best_rises(spark, scratch):
    schema = BUSINESS_LINES
    def row(bid, name, stars):
        return (bid, name, "addr", None, None, None, 1.0, 1.0, stars, 1, 1, "pizza", None)
    build_places_store(spark.createDataFrame([row("a", "Old", 4.0), row("b", "Tie", 4.0)], schema),
                       ["pizza", "cake"], scratch)
    merged = merge_places_batch(spark.createDataFrame([row("c", "New", 4.5)], schema), ["pizza", "cake"], scratch)
    assert [r.restaurant_name for r in merged.collect()] == ["New"]
    merged = merge_places_batch(spark.createDataFrame([row("d", "Low", 3.0), row("e", "Tie2", 4.5)], schema),
                                ["pizza", "cake"], scratch)
    assert sorted(r.restaurant_name for r in merged.collect()) == ["New", "Tie2"]


def test_photo_jobs(spark, sf01, scratch):
    ingest = photos.ingest_photos(read_table(spark, sf01, "photo_files"), f"{scratch}/store")
    assert_same_rows(ingest.toPandas(), duckdb_frame(photos.PHOTO_INGEST_SQL, sf01))
    stored = spark.read.parquet(f"{scratch}/store")
    assert stored.count() == ingest.count()
    photos.ingest_photos(read_table(spark, sf01, "photo_files"), f"{scratch}/store").count()
    assert spark.read.parquet(f"{scratch}/store").count() == stored.count()
    for r in stored.collect():
        assert hashlib.sha256(bytes(r.content)).hexdigest() == r.photo_key
    audit = photos.build_photo_content_audit(spark, sf01)
    assert_same_rows(audit.toPandas(), duckdb_frame(photos.PHOTO_CONTENT_AUDIT_SQL, sf01))
    dups = photos.build_photo_duplicates(spark, sf01).collect()
    assert all(r.n_files == len(r.paths) >= 2 and r.first_path == r.paths[0] for r in dups)
    labels = dishes.build_photo_labels(spark, sf01)
    assert {r.path: r.kind for r in labels.collect()} == {r.path: r.kind for r in audit.collect()}


def test_read_photo_files(spark, scratch):
    with open(f"{scratch}/a.jpg", "wb") as f:
        f.write(b"\xff\xd8\xff\xe0data\xff\xd9")  # made-up bytes with a JPEG signature, for the test
    df = read_photo_files(spark, scratch, "*.jpg")
    assert df.columns == ["path", "modificationTime", "length", "content"]
    assert photos.ingest_photos(df, f"{scratch}/store").first().length == 10
    again = photos.ingest_photo_folder(spark, scratch, f"{scratch}/store", "*.jpg")
    assert again.first().n_files == 1
    assert spark.read.parquet(f"{scratch}/store").count() == 1


def test_numeric_looking_labels_survive_merges(spark, scratch):
    rows = [("1", "007 special", "100", "1"), ("2", "plain 007", "300", "3")]
    full = [(i, n, c, p, *["1"] * 10, None) for i, n, c, p in rows]
    df = spark.createDataFrame(full, NUTRIENT_ROWS)
    build_profile_store(df.limit(1), ["007"], scratch)
    merged = merge_profile_batch(df.filter("id = '2'"), ["007"], scratch).collect()
    assert [(r.food_item, r.avg_calorie) for r in merged] == [("007", 200.0)]
