"""Streaming jobs end where the batch reports are, survive a stop and restart,
and give the same state when a micro-batch is replayed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pluvio import schema as S
from pluvio.plans import current, extremes, temperature, wind
from pluvio.sources import tables
from pluvio.sources.payloads import flatten_history
from pluvio.streaming import jobs
from tests.helpers import assert_same_rows, spark_frame


def land(df, folder, parts: int, order_col: str | None = None):
    """Write ``df`` as ``parts`` files one after another (by ``order_col`` ranges when given)."""
    if order_col:
        bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
        edges = [None, *bounds, None]
        chunks = []
        for i in range(parts):
            c = df
            if edges[i] is not None:
                c = c.where(F.col(order_col) > edges[i])
            if edges[i + 1] is not None:
                c = c.where(F.col(order_col) <= edges[i + 1])
            chunks.append(c)
    else:
        tagged = df.withColumn("__f", F.floor(F.rand(3) * parts))
        chunks = [tagged.where(F.col("__f") == i).drop("__f") for i in range(parts)]
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)
    return chunks


def same(a, b):
    assert_same_rows(spark_frame(a), spark_frame(b))


def run(job, stream):
    job.start(stream, available_now=True).awaitTermination()


def test_wind_rose_stream_restart(spark, sf0001, scratch):
    m = tables.read_measurements(spark, sf0001)
    lab = tables.read_station_labels(spark, sf0001)
    bounds = m.approxQuantile("id", [0.5], 0.0)
    first, second = m.where(F.col("id") <= bounds[0]), m.where(F.col("id") > bounds[0])
    landing = os.path.join(scratch, "landing")
    land(first, landing, 2, "id")
    run(jobs.WindRoseStream(spark, f"{scratch}/job", lab, compact_every=3), jobs.measurement_stream(spark, landing, files_per_batch=1))
    same(jobs.WindRoseStream(spark, f"{scratch}/job", lab).result(), wind.wind_rose(first, lab))
    land(second, landing, 2, "id")
    restarted = jobs.WindRoseStream(spark, f"{scratch}/job", lab, compact_every=3)
    run(restarted, jobs.measurement_stream(spark, landing, files_per_batch=1))
    same(restarted.result(), wind.wind_rose(m, lab))


def test_replayed_batch_gives_same_state(spark, sf0001, scratch):
    m = tables.read_measurements(spark, sf0001)
    job = jobs.DailyExtremesStream(spark, f"{scratch}/job", compact_every=2)
    (mid,) = m.approxQuantile("id", [0.5], 0.0)
    half = m.where(F.col("id") <= mid)
    rest = m.where(F.col("id") > mid)
    job.process(half, 0)
    job.process(rest, 1)
    job.process(rest, 1)
    same(job.result(), extremes.daily_extremes(m))
    job.process(rest, 2)
    job.process(rest, 2)
    same(job.result(), extremes.daily_extremes(m.unionByName(rest)))


def test_temperature_stream_drops_old_days(spark, sf0001, scratch):
    m = tables.read_measurements(spark, sf0001)
    st, lab, nor = (tables.read_stations(spark, sf0001), tables.read_station_labels(spark, sf0001),
                    tables.read_monthly_normals(spark, sf0001))
    landing = os.path.join(scratch, "landing")
    land(m, landing, 3, "id")
    job = jobs.DailyTemperatureStream(spark, f"{scratch}/job", st, lab, nor, days=28, compact_every=2)
    run(job, jobs.measurement_stream(spark, landing, files_per_batch=1))
    same(job.result(), temperature.daily_temperature_report(m, st, lab, nor, days=28))
    base = job.rows.base.latest()
    assert base.count() > 0
    kept = base.select(F.to_date("obs_time_local").alias("d"), "station_id")
    anchors = base.groupBy("station_id").agg(F.to_date(F.max("obs_time_local")).alias("a"))
    assert kept.join(anchors, "station_id").where(F.col("d") < F.date_sub("a", 28)).count() == 0


def test_snapshot_stream_keeps_newest(spark, sf001, scratch):
    p = tables.read_current_payloads(spark, sf001)
    landing = os.path.join(scratch, "landing")
    newest_first = p.orderBy(F.col("fetched_at").desc())
    land(newest_first, landing, 3, None)
    job = jobs.CurrentSnapshotStream(spark, f"{scratch}/job", compact_every=2)
    run(job, jobs.payload_stream(spark, landing, files_per_batch=1))
    same(job.result(), current.rainfall_map_points(p))


def test_history_ingest_stream_exactly_once(spark, sf001, scratch):
    p = tables.read_history_payloads(spark, sf001)
    landing = os.path.join(scratch, "landing")
    land(p, landing, 2, None)
    run(jobs.HistoryIngestStream(spark, f"{scratch}/job"), jobs.payload_stream(spark, landing, files_per_batch=1))
    again = jobs.HistoryIngestStream(spark, f"{scratch}/job")
    run(again, jobs.payload_stream(spark, landing, files_per_batch=1))
    same(again.result(), flatten_history(p))
    assert again.rejects().count() == p.count() - p.join(flatten_history(p).select("source", "fetched_at").distinct(),
                                                          ["source", "fetched_at"], "left_semi").count() - _empty_arrays(p)


def test_bodies_of_one_landed_file_are_parsed_in_several_tasks(spark, scratch):
    # Made-up bodies, all in one file.
    rows = [(f"landing/history/S/202401{d:02d}.json", '{"observations": [{"stationID": "S"}]}') for d in range(1, 29)]
    landed = spark.createDataFrame(rows, "source STRING, body STRING").select("source", F.timestamp_seconds(F.lit(0)).alias("fetched_at"), "body")
    landed.coalesce(1).write.parquet(f"{scratch}/landing")
    job = jobs.HistoryIngestStream(spark, f"{scratch}/job")
    run(job, jobs.payload_stream(spark, f"{scratch}/landing"))
    assert job.result().count() == 28
    assert len(job.result().inputFiles()) > 1


def _empty_arrays(p):
    return p.where(F.regexp_replace("body", r"\s", "") == '{"observations":[]}').count()
