"""Physical plans keep the shape the reports are designed for: no Python
UDFs or nested-loop joins, filters and columns reach the scan, aggregates
combine before shuffling, and ordered work never sorts a whole station."""

from __future__ import annotations

import re

import pytest

from pluvio.plans import extremes, observations, quality, temperature, wind


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_storm_window_reaches_the_scan(spark, sf0001):
    plan = plan_of(extremes.run_storm_extremes(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "GreaterThanOrEqual(obs_time_local" in pushed and "LessThanOrEqual(obs_time_local" in pushed


def test_single_extreme_reads_three_columns(spark, sf0001):
    plan = plan_of(extremes.run_daily_max_temperature(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["obs_time_local", "station_id", "temperature_avg"]


def test_qc_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(wind.run_wind_rose(spark, sf0001))
    assert "EqualTo(qc_status,1)" in plan and "GreaterThan(wind_gust_avg,0.0)" in plan


def test_extremes_use_one_grouping(spark, sf0001):
    plan = plan_of(extremes.run_daily_extremes_full_history(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan


def test_latest_row_combines_before_shuffle(spark, sf0001):
    plan = plan_of(observations.run_latest_station_observation(spark, sf0001))
    assert "partial_max" in plan and plan.count("Exchange hashpartitioning") == 1


def _window_partitions(plan: str) -> list[list[str]]:
    specs = []
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[([^\]]*)\], \[", line)
        if m:
            specs.append([re.sub(r"#\d+L?", "", c).strip() for c in m.group(1).split(",")])
    return specs
