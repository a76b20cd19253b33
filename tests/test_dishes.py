"""The dish classifier: bitmap reading, training, the stored model, and jobs that use it."""

import struct

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from platelens.functions.images import bitmap_pixels
from platelens.plans import dishes
from platelens.sources.tables import LABELLED_PHOTOS, read_table


def bitmap(pixels, top_down=False):
    """A 24-bit BMP file of (row, column, red-green-blue) pixels, made for the test."""
    height, width, _ = pixels.shape
    rows = np.zeros((height, (3 * width + 3) // 4 * 4), np.uint8)
    rows[:, :3 * width] = (pixels if top_down else pixels[::-1])[..., ::-1].reshape(height, -1)
    head = struct.pack("<2sIIIIiiHHIIiiII", b"BM", 54 + rows.size, 0, 54, 40, width, -height if top_down else height, 1, 24, 0,
                       rows.size, 0, 0, 0, 0)
    return head + rows.tobytes()


def test_bitmaps_are_read_back():
    pixels = np.random.default_rng(1).integers(0, 256, (5, 3, 3), np.uint8)
    for top_down in (False, True):
        assert (bitmap_pixels(bitmap(pixels, top_down)) == pixels).all()
    whole = bitmap(pixels)
    for broken in (None, b"", whole[:-1], whole[:40], b"PNG" + whole[3:], whole[:28] + b"\x08" + whole[29:]):
        assert bitmap_pixels(broken) is None


@pytest.fixture(scope="module")
def photos(spark):
    rng = np.random.default_rng(0)
    colours = {"Pizza ": (200, 80, 40), "salad": (60, 180, 60)}
    rows = []
    for i in range(80):
        dish = [*colours][i % 2]
        pixels = np.clip(np.array(colours[dish]) * rng.uniform(0.6, 1.2) + rng.normal(0, 12, (24, 24, 3)), 0, 255).astype(np.uint8)
        rows.append((f"p{i}", None, None, bytearray(bitmap(pixels)), dish))
    rows += [("empty", None, None, bytearray(), "salad"), ("blank", None, None, rows[0][3], " "), ("none", None, None, rows[1][3], None)]
    return spark.createDataFrame(rows, LABELLED_PHOTOS)


def test_model_learns_and_survives_storing(spark, photos, scratch):
    model = dishes.train_dish_model(photos.where("path < 'p5'"))
    assert model.dishes == ["pizza", "salad"]
    model.save(spark, f"{scratch}/model")
    loaded = dishes.DishModel.load(spark, f"{scratch}/model")
    found = {r.path: r for r in dishes.label_photos(photos, loaded, f"{scratch}/model").collect()}
    truth = {r.path: r.dish for r in photos.select("path", dishes.clean_dish().alias("dish")).collect()}
    assert all(found[p].label == d and 0.5 < found[p].score <= 1 for p, d in truth.items() if p.startswith("p"))
    assert found["empty"].label is None and found["blank"].label == "pizza" and found["none"].label == "salad"
    with pytest.raises(ValueError):
        dishes.train_dish_model(photos.where("path in ('empty', 'blank', 'none')"))
    only = dishes.train_dish_model(photos.where("dish = 'salad'"))
    assert only.predict(pd.Series([bytes(r.content) for r in photos.limit(2).collect()])).label.tolist() == ["salad"] * 2


def test_held_out_photos_are_recognised(spark, sf01, scratch):
    found = dishes.build_photo_label_holdout(spark, sf01, scratch)
    table = read_table(spark, sf01, "labelled_photos")
    assert found.columns == ["path", "dish", "predicted"]
    assert found.count() == table.where(F.substring(F.sha2("content", 256), 1, 1) < "3").count()
    report = spark.read.parquet(f"{scratch}/report")
    right, n = report.agg(F.sum(F.col("right_share") * F.col("n_photos")), F.sum("n_photos")).first()
    assert right / n >= 0.8


def test_answers_are_added_for_new_photos_only(spark, sf01, scratch):
    first = dishes.build_photo_answers(spark, sf01, scratch)
    files = set(first.inputFiles())
    again = dishes.build_photo_answers(spark, sf01, scratch)
    assert again.count() == first.count() == again.select("path").distinct().count()
    assert files <= set(again.inputFiles())
    per_label = again.groupBy("label").agg(F.count_distinct("avg_calorie", "n_places").alias("n"))
    assert per_label.where("n > 1").count() == 0
