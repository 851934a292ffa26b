"""Small operators: renaming, ordering, previews, unions and stacking."""

from __future__ import annotations

import datetime as dt

from pluvio.operators import ordering, setops
from pluvio.schema import canonical_columns


def test_canonical_columns_rename_cast_and_pass_through(spark):
    # Made-up flattened history items with payload field names.
    df = spark.createDataFrame(
        [("IA1", "2023-09-28 05:05:00", "2023-09-27T21:05:00Z", 1, 24, "x")],
        "stationID STRING, obsTimeLocal STRING, obsTimeUtc STRING, qcStatus BIGINT, `metric.tempAvg` BIGINT, other STRING",
    )
    out = canonical_columns(df)
    assert out.columns == ["station_id", "obs_time_local", "obs_time_utc", "qc_status", "temperature_avg", "other"]
    r = out.first()
    assert r.obs_time_local == dt.datetime(2023, 9, 28, 5, 5) and r.temperature_avg == 24.0 and r.qc_status == 1
    assert dict(out.dtypes)["temperature_avg"] == "double" and dict(out.dtypes)["obs_time_local"] == "timestamp_ntz"


def test_preview_first_and_last(spark):
    df = spark.createDataFrame([(i, f"s{i % 3}") for i in range(25)], "id BIGINT, station_id STRING")
    assert [r.id for r in ordering.preview(df, ["id"], 3).collect()] == [0, 1, 2]
    assert [r.id for r in ordering.preview(df, ["id"], 3, last=True).collect()] == [24, 23, 22]


def test_append_batches_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id BIGINT, a STRING")
    b = spark.createDataFrame([(1, 2.0)], "id BIGINT, b DOUBLE")
    out = setops.append_batches(a, a, b).orderBy("a").collect()
    assert len(out) == 3 and out[0].a is None and out[0].b == 2.0


def test_stack_columns(spark):
    df = spark.createDataFrame([("IA1", 1.0, 2.0)], "station_id STRING, t DOUBLE, h DOUBLE")
    out = setops.stack_columns(df, ["station_id"], {"Temp": "t", "Heat": "h"}, "parameter", "value")
    assert sorted((r.parameter, r.value) for r in out.collect()) == [("Heat", 2.0), ("Temp", 1.0)]
    tagged = setops.tag(df, "point_size", 5).first()
    assert tagged.point_size == 5
    assert setops.project(df, {"temp": "t"}).columns == ["temp"]


def test_keep_returns_the_same_rows(spark):
    from pluvio.session import keep

    df = spark.range(50).selectExpr("id", "id % 7 AS k")
    kept = keep(df)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in df.collect())
    assert "LogicalRDD" in kept._jdf.queryExecution().optimizedPlan().toString() or not spark.sparkContext.getCheckpointDir()
