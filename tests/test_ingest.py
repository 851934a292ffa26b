"""Ingest writes: resumable landing ingest, idempotent upsert, CSV exports
that read back to the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pluvio.plans import extremes, ingest, temperature, wind
from pluvio.sources import tables
from pluvio.sources.payloads import flatten_history
from tests.helpers import assert_same_rows, spark_frame


def same(a, b):
    assert_same_rows(spark_frame(a), spark_frame(b))


def test_ingest_resumes_without_repeats(spark, sf001, scratch):
    p = tables.read_history_payloads(spark, sf001)
    obs, quarantine = os.path.join(scratch, "obs"), os.path.join(scratch, "quarantine")
    (cut,) = p.select(F.min("fetched_at")).first()
    early = p.where(F.col("fetched_at") <= F.lit(cut))
    ingest.ingest_landings(spark, early, obs, quarantine)
    ingest.ingest_landings(spark, p, obs, quarantine)
    ingest.ingest_landings(spark, p, obs, quarantine, exports_path=os.path.join(scratch, "exports"))
    same(spark.read.parquet(obs).select(*ingest.OBSERVATION_COLUMNS), flatten_history(p))
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == rejects.select("source", "fetched_at").distinct().count()
    exported = spark.read.option("header", True).csv(os.path.join(scratch, "exports"))
    assert exported.count() == flatten_history(p).count()


def bodies(rows: list[tuple[str, str, float]]) -> str:
    """A made-up response with one item per (station, UTC time, temperature)."""
    items = [{"stationID": s, "obsTimeUtc": t, "obsTimeLocal": t[:19].replace("T", " "), "metric": {"tempAvg": v}} for s, t, v in rows]
    return json.dumps({"observations": items})


def landings(spark, rows: list[tuple[str, int, str]]):
    return spark.createDataFrame(
        [(f"landing/history/{s}/202405{d:02}.json", dt.datetime(2024, 6, d), body) for s, d, body in rows], "source string, fetched_at timestamp, body string"
    )


def test_ledger_holds_empty_landings_and_exports_only_changed_stations(spark, scratch):
    obs, quarantine, exports = (os.path.join(scratch, x) for x in ("obs", "quarantine", "exports"))
    first = [("A", 1, bodies([("A", "2024-05-01T01:00:00Z", 1.0)])), ("B", 1, bodies([("B", "2024-05-01T01:00:00Z", 2.0)])),
             ("A", 2, bodies([])), ("B", 2, "<html>")]
    assert ingest.ingest_landings(spark, landings(spark, first), obs, quarantine, exports) == 4
    assert ingest.ingest_landings(spark, landings(spark, first), obs, quarantine, exports) == 0
    assert sorted(os.listdir(exports)) == ["batch=0"]
    later = [*first, ("A", 3, bodies([("A", "2024-05-03T01:00:00Z", 3.0)]))]
    assert ingest.ingest_landings(spark, landings(spark, later), obs, quarantine, exports) == 1
    assert [x for x in os.listdir(f"{exports}/batch=1") if x.startswith("export")] == ["export_name=A_2024-05-01_2024-05-03_observations_data.csv"]
    assert spark.read.parquet(obs).count() == 3 and spark.read.parquet(quarantine).count() == 1


def test_a_run_stopped_before_its_ledger_is_done_anew(spark, scratch):
    obs, quarantine = os.path.join(scratch, "obs"), os.path.join(scratch, "quarantine")
    rows = landings(spark, [("A", 1, bodies([("A", "2024-05-01T01:00:00Z", 1.0)]))])
    ingest.BatchLog(spark, obs, "").write(flatten_history(rows), 0)  # as if stopped after the rows were written
    assert ingest.ingest_landings(spark, rows, obs, quarantine) == 1
    assert spark.read.parquet(obs).count() == 1


def test_upsert_is_idempotent(spark, sf001):
    m = tables.read_measurements(spark, sf001)
    p = tables.read_history_payloads(spark, sf001)
    once = ingest.upsert_measurements(m, p).persist()
    twice = ingest.upsert_measurements(once, p)
    same(twice, once)
    assert once.select("id").distinct().count() == once.count() - (m.count() - m.select("id").distinct().count())
    incoming = flatten_history(p).where(F.col("station_id").isNotNull() & F.col("obs_time_utc").isNotNull())
    keys = incoming.select("station_id", "obs_time_utc").distinct()
    assert once.join(keys, ["station_id", "obs_time_utc"]).count() == keys.count()


def test_plan_exports_index_per_plan(spark, sf001, scratch):
    exports = ingest.plan_history_exports(tables.read_fetch_plans(spark, sf001), tables.read_history_payloads(spark, sf001))
    per_plan = exports.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"), F.max("row_index").alias("top"),
                                              F.countDistinct("row_index").alias("k"))
    assert per_plan.where((F.col("top") != F.col("n") - 1) | (F.col("k") != F.col("n"))).count() == 0
    ingest.write_plan_exports(exports, os.path.join(scratch, "plans"))
    back = spark.read.option("header", True).csv(os.path.join(scratch, "plans"))
    assert back.count() == exports.count()
    assert set(back.select("export_name").distinct().toPandas().export_name) == set(
        exports.select("export_name").distinct().toPandas().export_name
    )


def test_csv_exports_round_trip(spark, sf001, scratch):
    m = tables.read_measurements(spark, sf001)
    report = temperature.run_daily_temperature_report(spark, sf001)
    path = os.path.join(scratch, "report")
    temperature.export_daily_temperature_report(report, path)
    schema = report.schema
    back = (spark.read.schema(schema).option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    same(back, report)
    rose = wind.wind_rose(m, tables.read_station_labels(spark, sf001))
    wind.export_wind_rose(rose, os.path.join(scratch, "rose"))
    back = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(scratch, "rose"))
    assert back.columns[0] == "row_index"
    assert sorted(r.row_index for r in back.select("row_index").collect()) == list(range(rose.count()))
    storm = extremes.storm_extremes(m)
    extremes.export_storm_extremes(storm, os.path.join(scratch, "storm"), [p for p in extremes.ALL_PARAMETERS if p != "Minimum Pressure"])
    back = spark.read.option("header", True).csv(os.path.join(scratch, "storm"))
    assert back.where(F.col("parameter") == "Minimum Pressure").count() == 0
    assert back.count() == storm.where(F.col("parameter") != "Minimum Pressure").count()


def test_merge_into_stored_table_is_stable(spark, sf001, scratch):
    m = tables.read_measurements(spark, sf001)
    p = tables.read_history_payloads(spark, sf001)
    root = os.path.join(scratch, "measurements")
    assert ingest.merge_into_measurements(spark, root, p, initial=m) == 0
    first = ingest.read_measurements_version(spark, root)
    assert ingest.merge_into_measurements(spark, root, p) == 1
    same(ingest.read_measurements_version(spark, root), first)
    same(first, ingest.upsert_measurements(m, p))


def day_files(root: str) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for folder, _, names in os.walk(os.path.join(root, "data")):
        if "day=" in folder:
            found.setdefault(os.path.basename(folder), set()).update(n for n in names if n.startswith("part"))
    return found


def test_merge_rewrites_only_dates_that_change(spark, scratch):
    root = os.path.join(scratch, "measurements")
    times = ["2024-05-01T23:59:00Z", "2024-05-02T00:00:00Z", "2024-05-03T10:00:00Z"]
    ingest.merge_into_measurements(spark, root, landings(spark, [("A", 1, bodies([("A", t, 1.0) for t in times]))]))
    before = day_files(root)
    again = landings(spark, [("A", 4, bodies([("A", times[1], 1.0), ("A", times[2], 9.0), ("B", times[2], 5.0)]))])
    assert ingest.merge_into_measurements(spark, root, again) == 1
    after = day_files(root)
    assert {d for d in after if after[d] != before.get(d)} == {"day=2024-05-03"}
    rows = {(r.station_id, str(r.obs_time_local)): (r.id, r.temperature_avg) for r in ingest.read_measurements_version(spark, root).collect()}
    assert [rows["A", t[:19].replace("T", " ")][1] for t in times] == [1.0, 1.0, 9.0]
    assert len(rows) == 4 and len({i for i, _ in rows.values()}) == 4 and rows["B", "2024-05-03 10:00:00"][0] == 4
    assert ingest.merge_into_measurements(spark, root, again) == 2 and day_files(root) == after
    table = ingest.measurements_table(spark, root)
    assert table.read(first=dt.date(2024, 5, 2), last=dt.date(2024, 5, 2)).count() == 1
    assert [os.path.basename(p) for p in table.replaced()] == ["day=2024-05-03"]


def test_a_stopped_merge_leaves_the_table_readable(spark, scratch):
    root = os.path.join(scratch, "measurements")
    first = landings(spark, [("A", 1, bodies([("A", "2024-05-01T10:00:00Z", 1.0)]))])
    second = landings(spark, [("A", 2, bodies([("A", "2024-05-01T10:00:00Z", 2.0)]))])
    ingest.merge_into_measurements(spark, root, first)
    table = ingest.measurements_table(spark, root)
    table.read().withColumn("day", F.lit("2024-05-01")).write.partitionBy("day").parquet(f"{root}/data/stopped")
    os.makedirs(f"{root}/versions/batch=1")  # a version that was never committed
    assert [r.temperature_avg for r in table.read().collect()] == [1.0]
    assert ingest.merge_into_measurements(spark, root, second) == 1
    assert [r.temperature_avg for r in table.read().collect()] == [2.0]


def test_replaced_dates_go_while_one_object_writes(spark, scratch):
    table = ingest.measurements_table(spark, os.path.join(scratch, "measurements"))
    rows = ingest.upsert_measurements(spark.createDataFrame([], ingest.S.MEASUREMENTS_SCHEMA), landings(spark, [("A", 1, bodies([("A", "2024-05-01T10:00:00Z", 1.0)]))]))
    for _ in range(4):
        table.replace(rows, [dt.date(2024, 5, 1)])
    assert len(day_files(table.root)["day=2024-05-01"]) == 2 and table.replaced() == [] and table.read().count() == 1


def test_landed_files_round_trip(spark, sf001, scratch):
    from pluvio.sources.landing import read_landed_files
    from pluvio.sources.payloads import rejected_history_payloads

    p = tables.read_history_payloads(spark, sf001).where(F.length("body") > 0)
    rows = p.select("source", "body").toPandas().drop_duplicates("source", keep="last")
    folder = os.path.join(scratch, "landing")
    for source, body in zip(rows.source, rows.body):
        path = os.path.join(folder, source)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    written = spark.createDataFrame(rows).withColumn("fetched_at", F.current_timestamp())
    landed = read_landed_files(spark, folder)
    assert sorted(r.source for r in landed.select("source").collect()) == sorted(rows.source)
    same(flatten_history(landed).drop("fetched_at"), flatten_history(written).drop("fetched_at"))
    same(rejected_history_payloads(landed).select("source", "reason"),
         rejected_history_payloads(written).select("source", "reason"))
