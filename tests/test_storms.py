"""Storms and connected components on made-up readings."""

from __future__ import annotations

import datetime as dt
import random

from pluvio.operators.components import connected_components
from pluvio.plans.storms import storm_catalog
from tests.test_places import km

SCHEMA = "id long, station_id string, latitude double, longitude double, obs_time_utc timestamp, precipitation_rate double"
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def storms_of(rows: list[tuple]) -> set[tuple]:
    """Every pair of readings compared, and storms by search."""
    rainy = {r[0]: r for r in rows if None not in r and r[5] >= 2.5}
    left, out = set(rainy), set()
    while left:
        storm, open_ = set(), {min(left)}
        while open_:
            a = rainy[open_.pop()]
            storm.add(a[0])
            open_ |= {b for b in left - storm if abs(a[4] - rainy[b][4]) <= dt.timedelta(hours=1) and km(a[2:4], rainy[b][2:4]) <= 50}
        left -= storm
        members = [rainy[k] for k in storm]
        peak = min(members, key=lambda r: (-r[5], r[4], r[0]))
        times = [r[4].replace(tzinfo=None) for r in members]
        out.add((min(storm), min(times), max(times), len({r[1] for r in members}), len(members), peak[5], peak[1]))
    return out


def found(spark, rows: list[tuple]) -> set[tuple]:
    return {tuple(r) for r in storm_catalog(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_comparing_all_readings(spark):
    rng = random.Random(8)
    rows = []
    for k in range(400):
        minute = rng.choice([rng.uniform(0, 4000), 60 * rng.randrange(60)])
        place = (14 + rng.uniform(0, 2.5), 121 + rng.uniform(0, 2.5))
        rows.append((k * 7 % 401, f"S{k % 23}", *place, NOON + dt.timedelta(minutes=minute), rng.choice([0.0, 2.4, 2.5, 3.0, 9.5])))
    rows += [(900, "S1", None, 121.0, NOON, 5.0), (901, "S1", 14.0, 121.0, None, 5.0), (902, "S1", 14.0, 121.0, NOON, None)]
    rows += [(903, *rows[5][1:]), (904, *rows[5][1:])]
    assert found(spark, rows) == storms_of(rows) and len(storms_of(rows)) > 5


def test_a_storm_that_moves_over_many_stations(spark):
    rows = [(k * 12 + j, f"S{k}", 14.0, 121 + k * 0.3, NOON + dt.timedelta(minutes=40 * k + 5 * j), 3.0) for k in range(60) for j in range(12)]
    assert [r[3:5] for r in found(spark, rows)] == [(60, 720)]
    assert found(spark, [r for r in rows if r[1] not in ("S30", "S31")]) == storms_of([r for r in rows if r[1] not in ("S30", "S31")])


def test_exactly_an_hour_and_no_rain(spark):
    rows = [(1, "A", 14.0, 121.0, NOON, 3.0), (2, "A", 14.0, 121.0, NOON + dt.timedelta(hours=1), 3.0),
            (3, "A", 14.0, 121.0, NOON + dt.timedelta(hours=2, microseconds=1), 3.0)]
    assert sorted(r[0] for r in found(spark, rows)) == [1, 3]
    assert found(spark, [(1, "A", 14.0, 121.0, NOON, 0.0)]) == set()


def test_components(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(300)] + [(500, 500), (600, 601), (601, 600)] + [(1000, rng.randrange(1001, 2000)) for _ in range(50)]
    rng.shuffle(links)
    components = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert components == {**{k: 0 for k in range(301)}, 500: 500, 600: 600, 601: 600, **{k: 1000 for link in links if link[0] == 1000 for k in link}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
