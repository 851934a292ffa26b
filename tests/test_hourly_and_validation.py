"""The hourly series and the validation on made-up readings."""

from __future__ import annotations

import datetime as dt

from pluvio.plans.hourly import hourly_station_series
from pluvio.plans.validation import split_measurements
from pluvio.schema import MEASUREMENTS_SCHEMA


def readings(spark, rows: list[dict]):
    names = MEASUREMENTS_SCHEMA.fieldNames()
    full = [{"id": n, "station_id": "A", "qc_status": 1} | r for n, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], MEASUREMENTS_SCHEMA)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_gaps_are_filled_across_midnight_up_to_four_hours(spark):
    rows = [("2024-01-01 22:10", 10.0), ("2024-01-02 02:10", 18.0), ("2024-01-02 07:00", 20.0)]
    table = readings(spark, [{"obs_time_local": at(t), "temperature_avg": v} for t, v in rows])
    found = {r.hour_start: (r.temperature, r.is_filled) for r in hourly_station_series(table).collect()}
    assert len(found) == 48
    assert [found[at(f"2024-01-0{t}:00")] for t in ("1 23", "2 00", "2 01", "2 02")] == [(12.0, True), (14.0, True), (16.0, True), (18.0, False)]
    assert found[at("2024-01-02 04:00")] == (None, False)  # five hours apart


def test_every_reading_is_clean_or_in_quarantine(spark, scratch):
    rows = [
        {"obs_time_local": at("2024-01-01 10:00"), "precipitation_total": 5.0},
        {"obs_time_local": at("2024-01-01 10:00"), "precipitation_total": 3.0},  # same time, so not later
        {"obs_time_local": at("2024-01-01 11:00"), "precipitation_total": 4.0, "temperature_low": 9.0, "temperature_high": 8.0},
        {"obs_time_local": at("2024-01-02 00:00"), "precipitation_total": 0.0},
    ]
    clean, quarantined = split_measurements(readings(spark, rows), f"{scratch}/split")
    assert sorted(r.id for r in clean.collect()) == [0, 1, 3]
    assert {r.id: set(r.failed_checks) for r in quarantined.collect()} == {2: {"temperature", "rain_total"}}
