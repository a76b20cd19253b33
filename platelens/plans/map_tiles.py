"""Grouped map markers: the places of each label per Web Mercator tile and zoom level.

A map then loads one marker per tile in view instead of every place. Places are counted
once, in the tiles of the deepest zoom level; all other levels add up those tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.plans.places import build_top_rated_places
from platelens.session import new_run_dir

DEEPEST = 14
TILE = ["food_item", "zoom", "tile_x", "tile_y"]


def map_tiles(places: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Number and mean position of the places per label, zoom level 0 to ``deepest`` and tile.

    A tile with a single place also has its name. Places without a position on the map are
    left out: null, both coordinates 0, or nearer than 5 degrees to a pole.
    """
    lat, long = F.col("latitude"), F.col("longitude")
    shown = places.where(lat.between(-85, 85) & (long >= -180) & (long < 180) & ((lat != 0) | (long != 0)))
    side = 2 ** deepest
    at = lambda position: F.least(F.floor(position), F.lit(side - 1))
    finest = shown.groupBy(
        "food_item", at(side * (long + 180) / 360).alias("x"),
        at(side * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2).alias("y"),
    ).agg(F.count("*").alias("n"), F.sum(lat).alias("lat"), F.sum(long).alias("long"), F.min("restaurant_name").alias("name"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    above = lambda c: F.expr(f"shiftright({c}, {deepest} - zoom)")
    return levels.groupBy("food_item", "zoom", above("x").alias("tile_x"), above("y").alias("tile_y")) \
        .agg(F.sum("n").alias("n_places"), F.sum("lat").alias("lat"), F.sum("long").alias("long"), F.min("name").alias("name")) \
        .select(*TILE, "n_places", (F.col("lat") / F.col("n_places")).alias("latitude"),
                (F.col("long") / F.col("n_places")).alias("longitude"),
                F.when(F.col("n_places") == 1, F.col("name")).alias("restaurant_name"))


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Store tiles sorted by zoom, label and tile, so that a lookup reads only a few row groups."""
    order = ["zoom", "food_item", "tile_x", "tile_y"]
    tiles.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(path)


def tiles_in_view(stored: DataFrame, label: str, zoom: int, west: int, east: int, north: int, south: int) -> DataFrame:
    """The stored tiles of a label with ``tile_x`` from ``west`` to ``east`` and ``tile_y`` from ``north`` to ``south``."""
    return stored.where((F.col("food_item") == label.lower()) & (F.col("zoom") == zoom)
                        & F.col("tile_x").between(west, east) & F.col("tile_y").between(north, south))


def place_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tile table of the top-rated places of every label."""
    return write_tiles(map_tiles(build_top_rated_places(spark, tables_dir)), new_run_dir(spark, "map_tiles"))
