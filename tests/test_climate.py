"""Extreme rain and neighboring stations on made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pluvio.plans.climate import peak_rainfall_by_duration
from pluvio.plans.quality import neighbor_temperature_check

RAIN = "station_id string, obs_time_local timestamp_ntz, precipitation_total double"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def peaks(spark, rows: list[tuple]) -> dict:
    found = peak_rainfall_by_duration(spark.createDataFrame([("A", at(t), r) for t, r in rows], RAIN)).collect()
    return {(r.year, r.duration_hours): (r.rainfall, r.period_end) for r in found}


def test_rain_over_new_year(spark):
    rows = [("2023-12-31 22:00", 1.0), ("2023-12-31 23:30", 4.0), ("2023-12-31 23:50", 9.0), ("2024-01-01 00:10", 0.0), ("2024-01-01 00:40", 6.0), ("2024-01-01 05:00", 6.5)]
    found = peaks(spark, rows)
    assert found[2023, 1] == (5.0, at("2023-12-31 23:50")) and found[2023, 3] == (8.0, at("2023-12-31 23:50"))
    assert found[2024, 1] == (6.0, at("2024-01-01 00:40")) and found[2024, 3] == (14.0, at("2024-01-01 00:40"))
    assert found[2024, 24] == (14.5, at("2024-01-01 05:00"))


def test_rain_during_an_outage_does_not_count(spark):
    found = peaks(spark, [("2024-05-01 10:00", 0.0), ("2024-05-01 14:00", 30.0), ("2024-05-01 14:05", 31.0), ("2024-05-04 09:00", 50.0)])
    assert found[2024, 1] == (1.0, at("2024-05-01 14:05")) and found[2024, 6] == found[2024, 24] == (31.0, at("2024-05-01 14:05"))


def test_dry_year_repeats_and_nulls(spark):
    rows = [("2024-02-01 08:00", 0.0), ("2024-02-01 08:00", 0.0), ("2024-02-01 07:00", None), ("2024-02-01 09:00", 0.0)]
    assert set(peaks(spark, rows).values()) == {(0.0, at("2024-02-01 08:00"))}
    with pytest.raises(ValueError):
        peak_rainfall_by_duration(spark.createDataFrame([], RAIN), hours=[48])


def test_equals_every_pair_of_readings(spark):
    rng = random.Random(6)
    rows, t, total = [], at("2023-12-25 00:02"), 0.0
    for _ in range(900):
        later = t + dt.timedelta(minutes=rng.choice([5, 5, 5, 20, 60, 700]))
        total = (0.0 if later.date() != t.date() else total) + rng.choice([0, 0, 0, 0.25, 1.5])
        t = later
        rows.append((t.isoformat(sep=" "), total if rng.random() > 0.05 else max(0.0, total - 1)))
    fallen, base, so_far, day = [], 0.0, 0.0, None
    for text, total in rows:
        if at(text).date() != day:
            base, so_far, day = base + so_far, 0.0, at(text).date()
        so_far = max(so_far, total)
        fallen.append((at(text), base + so_far))
    want = {}
    for end, high in fallen:
        for hours in (1, 3, 6, 12, 24):
            rise = max(round(high - low, 2) for start, low in fallen if dt.timedelta(0) <= end - start <= dt.timedelta(hours=hours))
            if rise > want.get((end.year, hours), (-1.0, None))[0]:
                want[end.year, hours] = (rise, end)
    assert peaks(spark, rows) == want


def test_neighbors_across_cells_and_medians(spark):
    hour = dt.datetime(2024, 3, 31, 23, 10, tzinfo=dt.timezone.utc)
    places = {"A": (14.0, 121.0), "B": (14.2, 121.0), "C": (13.8, 121.0), "D": (14.0, 121.2), "far": (14.0, 122.0), "none": (None, 121.0)}
    heat = {"A": [20.0, 22.0], "B": [25.0], "C": [31.0], "D": [27.0], "far": [0.0], "none": [9.0]}
    rows = [(k, s, hour.replace(tzinfo=None), hour, *places[s], 1, v) for k, (s, v) in enumerate((s, v) for s in heat for v in heat[s])]
    rows += [(90, "A", hour.replace(tzinfo=None), hour, None, None, -1, 99.0), (91, "A", hour.replace(tzinfo=None), None, None, None, 1, 99.0)]
    schema = "id long, station_id string, obs_time_local timestamp_ntz, obs_time_utc timestamp, latitude double, longitude double, qc_status int, temperature_avg double"
    found = {r.station_id: tuple(r)[1:] for r in neighbor_temperature_check(spark.createDataFrame(rows, schema)).collect()}
    assert found["A"] == (dt.date(2024, 3, 1), 1, -6.0, 6.0)  # 21 against 25, 27 and 31
    assert found["B"] == (dt.date(2024, 3, 1), 1, 25.0 - 21.0, 4.0) and set(found) == {"A", "B", "C", "D"}
