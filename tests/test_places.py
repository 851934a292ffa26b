"""The grid finds every pair of places within reach, wherever on the globe."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pluvio.functions.places import Grid, distance_km


def km(a: tuple, b: tuple) -> float:
    la, oa, lb, ob = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def places_around(reach: float) -> list[tuple[float, float]]:
    """Clusters as wide as the reach at the equator, the poles, the date line and between."""
    rng = random.Random(4)
    out = []
    for lat, lon in [(0, 0), (14.6, 121), (-33, 179.99), (51, -180), (89.7, 10), (-90, 0), (90, 77), (65, -20)]:
        for _ in range(25):
            there = lat + rng.uniform(-1.2, 1.2) * reach / 111
            aside = rng.uniform(-1.2, 1.2) * reach / 111 / max(math.cos(math.radians(lat)), 0.01)
            out.append((max(-90.0, min(90.0, there)), (lon + aside + 180) % 360 - 180))
    return out


@pytest.mark.parametrize("reach", [5.0, 25.0, 50.0, 700.0])
def test_all_pairs_within_reach(spark, reach):
    grid, places = Grid(reach), places_around(reach)
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "id int, lat double, lon double")
    a = rows.select(F.col("id").alias("a"), F.col("lat").alias("la"), F.col("lon").alias("oa"), F.explode(grid.cells_within_reach("lat", "lon")).alias("cell"))
    b = rows.select(F.col("id").alias("b"), F.col("lat").alias("lb"), F.col("lon").alias("ob"), grid.cell("lat", "lon").alias("cell"))
    met = a.join(b, "cell").select("a", "b", distance_km("la", "oa", "lb", "ob").alias("km")).collect()
    assert sorted((r.a, r.b) for r in met if r.km <= reach) == [
        (i, j) for i in range(len(places)) for j in range(len(places)) if km(places[i], places[j]) <= reach]


def test_one_cell_lies_within_reach_of_itself(spark):
    rng = random.Random(9)
    grid = Grid(50)
    rows = spark.createDataFrame([(rng.uniform(0, 3), rng.uniform(0, 3)) for _ in range(1500)], "lat double, lon double")
    cells: dict = {}
    for r in rows.withColumn("cell", grid.cell("lat", "lon")).collect():
        cells.setdefault(r.cell, []).append((r.lat, r.lon))
    assert max(km(a, b) for found in cells.values() for a in found for b in found) <= 50 and len(cells) < 200


def test_reach_must_make_sense():
    with pytest.raises(ValueError):
        Grid(0)
