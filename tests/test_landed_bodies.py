"""How landed bodies are judged and read, on bodies made up for the test."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from pluvio.operators.aggregates import latest_dates
from pluvio.operators.filters import in_trailing_window
from pluvio.sources.payloads import flatten_history, rejected_history_payloads

SCHEMA = "source string, fetched_at timestamp, body string"


def landings(spark, *bodies):
    rows = [(f"landing/history/S{n}/20240101.json", None, b) for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("body", [
    '{"observations":[]}{"observations":[]}', '{"observations":[{}]} x]', '{"observations":[]},{}', '{"observations":[]}],["x"',
    '{"observations":[{"lat":1}', "<html></html>", '{"observations":[]} "end-of-body"',
])
def test_incomplete_or_trailing_text_is_no_json(spark, body):
    assert [r.reason for r in rejected_history_payloads(landings(spark, body)).collect()] == ["not_json"]


def test_one_odd_item_loses_nothing_else(spark):
    rows = flatten_history(landings(spark, '{"observations":[{"stationID":"A"},"x",{"stationID":"B"}]}')).orderBy("item_index").collect()
    assert [(r.item_index, r.station_id) for r in rows] == [(0, "A"), (1, None), (2, "B")]


def test_numbers_written_as_text_and_unreadable_ones(spark):
    body = '{"observations":[{"lat":"14.5","lon":"NaN","qcStatus":"1","metric":{"tempAvg":"x","tempLow":3}},{"qcStatus":1.0,"lat":[1]}]}'
    a, b = flatten_history(landings(spark, body)).orderBy("item_index").collect()
    assert (a.latitude, a.longitude, a.qc_status, a.temperature_avg, a.temperature_low) == (14.5, None, 1, None, 3.0)
    assert (b.qc_status, b.latitude) == (1, None)


def test_trailing_window_joins_on_station_and_date(spark, sf0001):
    from pluvio.sources.tables import read_measurements

    rows = read_measurements(spark, sf0001).withColumn("obs_date", F.to_date("obs_time_local"))
    plan = in_trailing_window(rows, latest_dates(rows).hint("merge"), 28)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(station_id" in line and "obs_date" not in line]
    assert len(exchanges) == plan.count("HashAggregate(keys=[station_id") // 2
