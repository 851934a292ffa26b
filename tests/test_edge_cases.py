"""Hand-worked cases for the semantics the reports must keep.

All station ids, readings and payload bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pluvio import schema as S
from pluvio.functions.wind import compass_point, direction_bin
from pluvio.plans import extremes, temperature, wind
from pluvio.sources import payloads as P
from pluvio.sources.requests import current_requests, history_requests

MEAS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.MEASUREMENTS_SCHEMA.fields)
COLS = [f.name for f in S.MEASUREMENTS_SCHEMA.fields]


def rows(spark, records):
    """Measurements from dicts; unspecified readings are null."""
    out = []
    for i, r in enumerate(records):
        row = {c: None for c in COLS}
        row["id"] = i + 1
        row["station_id"] = "ISTATION1"
        row["qc_status"] = 1
        row.update(r)
        if isinstance(row["obs_time_local"], str):
            row["obs_time_local"] = dt.datetime.fromisoformat(row["obs_time_local"])
        out.append(tuple(row[c] for c in COLS))
    return spark.createDataFrame(out, MEAS_DDL)


def lookups(spark):
    stations = spark.createDataFrame(
        [("ISTATION1", "Somewhere", "PH", 14.5, 121.0)], "station_id STRING, neighborhood STRING, country STRING, latitude DOUBLE, longitude DOUBLE"
    )
    labels_df = spark.createDataFrame([("ISTATION1", "Label One")], "station_id STRING, cleaned_neighborhood STRING")
    normals = spark.createDataFrame(
        [(m, 20.0 + m, 30.0 + m, 25.0 + m) for m in range(1, 13)],
        "month INT, normal_min_temp DOUBLE, normal_max_temp DOUBLE, normal_avg_temp DOUBLE",
    )
    return stations, labels_df, normals


def test_trailing_window_anchor_counts_failed_rows(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-08-31 12:00:00", "temperature_avg": 25.0},
        {"obs_time_local": "2023-09-01 12:00:00", "temperature_avg": 26.0},
        {"obs_time_local": "2023-09-29 12:00:00", "temperature_avg": 27.0, "qc_status": -1},
    ])
    out = temperature.daily_temperature_report(m, *lookups(spark), days=28).collect()
    assert [r.obs_date for r in out] == [dt.date(2023, 9, 1)]


def test_minimum_time_may_come_from_a_failed_row(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 05:00:00", "temperature_avg": 24.0, "qc_status": -1},
        {"obs_time_local": "2023-09-28 05:05:00", "temperature_avg": 24.0},
        {"obs_time_local": "2023-09-28 05:10:00", "temperature_avg": 24.0},
        {"obs_time_local": "2023-09-28 13:00:00", "temperature_avg": 33.0},
        {"obs_time_local": "2023-09-28 14:00:00", "temperature_avg": 40.0, "qc_status": -1},
    ])
    (r,) = temperature.daily_temperature_report(m, *lookups(spark), days=None).collect()
    assert r.min_temp == 24.0 and r.max_temp == 33.0 and r.avg_temp == pytest.approx(27.0)
    assert r.min_temp_obs_time == dt.datetime(2023, 9, 28, 5, 0)
    assert (r.normal_min_temp, r.normal_max_temp, r.normal_avg_temp) == (29.0, 39.0, 34.0)
    assert r.cleaned_neighborhood == "Label One" and r.country == "PH"


def test_mean_direction_is_arithmetic(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 01:00:00", "wind_direction_avg": 350.0},
        {"obs_time_local": "2023-09-28 02:00:00", "wind_direction_avg": 10.0},
    ])
    (r,) = temperature.daily_station_stats(m).collect()
    assert r.avg_wind_dir == 180.0 and r.qc_rows == 2


def test_duplicate_and_unregistered_stations(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 01:00:00", "temperature_avg": 25.0},
        {"obs_time_local": "2023-09-28 01:00:00", "temperature_avg": 25.0, "station_id": "IOTHER9"},
    ])
    stations, labels_df, normals = lookups(spark)
    stations = stations.unionByName(stations)
    out = {r.station_id: r for r in temperature.daily_temperature_report(m, stations, labels_df, normals, None).collect()}
    assert len(out) == 2
    assert out["IOTHER9"].neighborhood is None and out["IOTHER9"].cleaned_neighborhood is None


def test_wind_rose_bins_and_frequencies(spark):
    base = "2023-09-28 0{}:00:00"
    dirs = [0.0, 9.0, 19.0, 359.0, 360.0, None]
    recs = [{"obs_time_local": base.format(i), "wind_direction_avg": d, "wind_gust_avg": 3.0} for i, d in enumerate(dirs)]
    recs.append({"obs_time_local": base.format(7), "wind_direction_avg": 90.0, "wind_gust_avg": 0.0})
    m = rows(spark, recs)
    _, labels_df, _ = lookups(spark)
    out = {r.avg_wind_dir_bin: r for r in wind.wind_rose(m, labels_df, days=56).collect()}
    assert set(out) == {0, 10, 350, 360, None}
    assert all(r.total == 6 for r in out.values())
    assert out[0].occurrence == 2 and out[0].frequency == 33.33
    assert all(out[b].frequency == 16.67 for b in (10, 350, 360, None))


def test_wind_rose_pools_by_label(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 01:00:00", "wind_direction_avg": 45.0, "wind_gust_avg": 2.0, "station_id": "IA1"},
        {"obs_time_local": "2023-09-28 01:00:00", "wind_direction_avg": 47.0, "wind_gust_avg": 2.0, "station_id": "IB2"},
    ])
    labels_df = spark.createDataFrame([("IA1", "Shared"), ("IB2", "Shared")], "station_id STRING, cleaned_neighborhood STRING")
    per_station = wind.wind_rose(m, labels_df).collect()
    pooled = wind.wind_rose_by_neighborhood(m, labels_df).collect()
    assert sorted(r.occurrence for r in per_station) == [1, 1]
    assert [(r.cleaned_neighborhood, r.occurrence, r.total, r.frequency) for r in pooled] == [("Shared", 2, 2, 100.0)]


def test_rainfall_time_is_the_last_observation(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 10:00:00", "precipitation_total": 0.0},
        {"obs_time_local": "2023-09-28 12:00:00", "precipitation_total": 12.5},
        {"obs_time_local": "2023-09-28 23:55:00", "precipitation_total": 3.0},
    ])
    (r,) = extremes.daily_rainfall_totals(m).collect()
    assert r.daily_rainfall == 12.5 and r.last_obs_time == dt.datetime(2023, 9, 28, 23, 55)


def test_extremes_ties_and_all_null_days(spark):
    m = rows(spark, [
        {"obs_time_local": "2023-09-28 12:00:00", "temperature_avg": 33.0, "pressure_min": 1001.0},
        {"obs_time_local": "2023-09-28 13:00:00", "temperature_avg": 33.0, "pressure_min": 1008.0},
        {"obs_time_local": "2023-09-28 14:00:00", "temperature_avg": None},
    ])
    out = {r.parameter: r for r in extremes.daily_extremes(m).collect()}
    assert out["Maximum Temperature"].recorded_data == 33.0
    assert out["Maximum Temperature"].obs_time_local == dt.datetime(2023, 9, 28, 12, 0)
    assert "Maximum Solar Radiation" not in out
    assert out["Total Rainfall"].recorded_data is None
    assert out["Minimum Pressure"].recorded_data == 1001.0
    variant = {r.parameter: r for r in extremes.daily_extremes(m, pressure_direction="max").collect()}
    assert variant["Minimum Pressure"].recorded_data == 1008.0
    assert variant["Minimum Pressure"].obs_time_local == dt.datetime(2023, 9, 28, 13, 0)


def test_compass_points(spark):
    df = spark.createDataFrame([(d,) for d in (0.0, 22.0, 23.0, 337.0, 338.0, 360.0, None)], "d DOUBLE")
    got = [r.p for r in df.select(compass_point("d").alias("p")).collect()]
    assert got == ["N", "N", "NE", "NW", "N", "N", None]
    bins = [r.b for r in df.select(direction_bin("d").alias("b")).collect()]
    assert bins == [0, 20, 20, 330, 330, 360, None]


def test_history_requests_ranges(spark):
    plans = spark.createDataFrame(
        [(1, "IA1", dt.date(2023, 7, 31), dt.date(2023, 8, 1)), (2, "IA1", dt.date(2023, 8, 3), dt.date(2023, 8, 1)),
         (3, "IA1", dt.date(2023, 8, 3), None)],
        "plan_id BIGINT, station_id STRING, start_date DATE, end_date DATE",
    )
    got = [(r.plan_id, r.date_text) for r in history_requests(plans).orderBy("plan_id", "request_date").collect()]
    assert got == [(1, "20230731"), (1, "20230801")]


def test_current_requests_keep_pieces_verbatim(spark):
    lists = spark.createDataFrame(
        [(1, "IA1, IB2,IC3, ,  ID4, "), (2, ""), (3, None)], "list_id BIGINT, station_list STRING"
    )
    got = [(r.list_id, r.position, r.station_id) for r in current_requests(lists).orderBy("list_id", "position").collect()]
    assert got == [(1, 0, "IA1"), (1, 1, "IB2,IC3"), (1, 2, ""), (1, 3, " ID4"), (1, 4, ""), (2, 0, "")]


def test_payload_rejects(spark):
    good = '{"observations":[{"stationID":"IA1","obsTimeUtc":"2023-09-27T21:05:00Z","obsTimeLocal":"2023-09-28 05:05:00","qcStatus":1,"winddirAvg":215,"metric":{"tempAvg":24,"precipTotal":0.5}}]}'
    bodies = ["", "  \n", "<html><body>503</body></html>", '{"errors":[1]}', '{"observations":null}',
              '{"observations":[]}', '{"observations":[{"stationID":"IA1"}', good, '[1, 2]', good + " trailing"]
    df = spark.createDataFrame(
        [(f"landing/history/IA1/2023092{i}.json", dt.datetime(2023, 9, 28, 0, i), b) for i, b in enumerate(bodies)],
        "source STRING, fetched_at TIMESTAMP, body STRING",
    )
    reasons = [r.reason for r in P.rejected_history_payloads(df).orderBy("source").collect()]
    assert reasons == ["empty", "empty", "not_json", "no_observations", "no_observations", "not_json",
                       "no_observations", "not_json"]
    flat = P.flatten_history(df).collect()
    assert len(flat) == 1
    (r,) = flat
    assert (r.station_id, r.qc_status, r.temperature_avg, r.wind_direction_avg, r.item_index) == ("IA1", 1, 24.0, 215.0, 0)
    assert r.obs_time_local == dt.datetime(2023, 9, 28, 5, 5)
    assert r.obs_time_utc == dt.datetime(2023, 9, 27, 21, 5)


def test_landing_paths(spark):
    df = spark.createDataFrame(
        [("landing/history/IA1/20230928.json",), ("landing/history/IA1/2023-09-28.json",), ("x/IA1/20231340.json",)],
        "source STRING",
    )
    parts = P.history_path_parts()
    got = [(r.s, r.d) for r in df.select(parts["station_id"].alias("s"), parts["request_date"].alias("d")).collect()]
    assert got == [("IA1", dt.date(2023, 9, 28)), (None, None), (None, None)]
    cur = spark.createDataFrame([("landing/current/IA1/20230928_051623.json",)], "source STRING")
    cp = P.current_path_parts()
    (r,) = cur.select(cp["station_id"].alias("s"), cp["fetch_time_local"].alias("t")).collect()
    assert r.s == "IA1" and r.t == dt.datetime(2023, 9, 28, 5, 16, 23)


def test_flatten_keeps_extra_fields(spark):
    # Made-up current-conditions body with one field beyond the fixed schema.
    body = '{"observations":[{"stationID":"IA1","lat":14.4,"lon":121.0,"realtimeFrequency":5,"metric":{"precipTotal":12.5}}]}'
    df = spark.createDataFrame([("landing/current/IA1/20230928_051623.json", dt.datetime(2023, 9, 28), body)],
                               "source STRING, fetched_at TIMESTAMP, body STRING")
    (r,) = P.flatten_current(df, extra_fields=["realtimeFrequency"]).collect()
    assert r.realtimeFrequency == "5" and r.precipitation_total == 12.5 and r.latitude == 14.4
