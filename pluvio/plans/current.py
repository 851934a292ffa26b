"""Current-conditions snapshots: flattening and rainfall map points.

A snapshot is one observation item of an accepted current-conditions landing,
stamped with the landing's fetch time. The map shows, per station, the rainfall
total of its latest snapshot by fetch time (ties: later observation time, then
greater source path). Nothing is summed or filled in from other snapshots, and
stale snapshots are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources import tables
from pluvio.sources.payloads import flatten_current
from pluvio.sources.requests import current_requests

POINT_SIZE = 5
MAP_COLUMNS = ["station_id", "latitude", "longitude", "precipitation_total", "point_size"]


SNAPSHOT_ORDER = ["fetched_at", "obs_time_utc", "source", "item_index"]
SNAPSHOT_VALUES = ["latitude", "longitude", "precipitation_total"]


def snapshot_candidates(snapshots: DataFrame) -> DataFrame:
    """``(station_id, snapshot)`` rows, where ``snapshot`` is a struct whose
    ordering is the snapshot ordering: fetch time, then observation time,
    source and item position. Null and empty station ids are dropped."""
    keyed = snapshots.where(F.col("station_id").isNotNull() & (F.col("station_id") != ""))
    return keyed.select("station_id", F.struct(*SNAPSHOT_ORDER, *SNAPSHOT_VALUES).alias("snapshot"))


def best_snapshots(candidates: DataFrame) -> DataFrame:
    """The latest candidate per station. A ``max`` over the ordering struct
    keeps one partial row per station and task, so a chatty station is no hot
    spot, and merging a candidate twice changes nothing."""
    return candidates.groupBy("station_id").agg(F.max("snapshot").alias("snapshot"))


def snapshot_points(best: DataFrame) -> DataFrame:
    return best.select(
        "station_id", *[F.col(f"snapshot.{c}").alias(c) for c in SNAPSHOT_VALUES]
    ).withColumn("point_size", F.lit(POINT_SIZE))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per station id (exactly as sent): its latest snapshot's
    position and rainfall total."""
    return snapshot_points(best_snapshots(snapshot_candidates(snapshots))).drop("point_size")


def rainfall_map_points(payloads: DataFrame) -> DataFrame:
    """Latest rainfall total and position of every station, as map points."""
    return snapshot_points(best_snapshots(snapshot_candidates(flatten_current(payloads)))).select(*MAP_COLUMNS)


def watchlist_rainfall_map(watchlists: DataFrame, payloads: DataFrame) -> DataFrame:
    """Map points of every watchlist entry, in list order. An entry whose id
    matches no snapshot exactly (unknown, lower case, padded) keeps its row
    with null values."""
    entries = current_requests(watchlists)
    points = latest_snapshots(flatten_current(payloads))
    out = entries.join(points, "station_id", "left").withColumn("point_size", F.lit(POINT_SIZE))
    return out.select("list_id", "position", *MAP_COLUMNS)


def run_flatten_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_current(tables.read_current_payloads(spark, tables_dir))


def run_rainfall_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall_map_points(tables.read_current_payloads(spark, tables_dir))


def run_watchlist_rainfall_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_rainfall_map(tables.read_watchlists(spark, tables_dir), tables.read_current_payloads(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests: items are read with DuckDB's JSON functions and the
# latest snapshot is a NOT EXISTS over later snapshots.
_SNAPSHOTS_SQL = """
acc AS (
  SELECT source, fetched_at, body FROM current_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'
), items AS (
  SELECT a.source, a.fetched_at, CAST(g.i AS INTEGER) AS item_index,
         json_extract(a.body, '$.observations[' || g.i || ']') AS it
  FROM acc a, generate_series(0, CAST(json_array_length(a.body, '$.observations') AS BIGINT) - 1) AS g(i)
), snaps AS (
  SELECT source, fetched_at, item_index,
    json_extract_string(it, '$.stationID') AS station_id,
    TRY_CAST(json_extract_string(it, '$.obsTimeUtc') AS TIMESTAMPTZ) AS obs_time_utc,
    TRY_CAST(json_extract(it, '$.lat') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(it, '$.lon') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract(it, '$.metric.precipTotal') AS DOUBLE) AS precipitation_total
  FROM items
), latest AS (
  SELECT s.* FROM snaps s
  WHERE s.station_id IS NOT NULL AND s.station_id <> '' AND NOT EXISTS (
    SELECT 1 FROM snaps x WHERE x.station_id = s.station_id AND (
      x.fetched_at > s.fetched_at
      OR (x.fetched_at = s.fetched_at AND coalesce(x.obs_time_utc > s.obs_time_utc, x.obs_time_utc IS NOT NULL AND s.obs_time_utc IS NULL))
      OR (x.fetched_at = s.fetched_at AND x.obs_time_utc IS NOT DISTINCT FROM s.obs_time_utc AND x.source > s.source)
      OR (x.fetched_at = s.fetched_at AND x.obs_time_utc IS NOT DISTINCT FROM s.obs_time_utc AND x.source = s.source
          AND x.item_index > s.item_index)))
)
"""

RAINFALL_MAP_POINTS_SQL = "WITH " + _SNAPSHOTS_SQL + """
SELECT DISTINCT station_id, latitude, longitude, precipitation_total, 5 AS point_size FROM latest
"""

WATCHLIST_RAINFALL_MAP_SQL = "WITH " + _SNAPSHOTS_SQL + """
, pts AS (SELECT DISTINCT station_id, latitude, longitude, precipitation_total FROM latest),
entries AS (
  SELECT list_id, CAST(p.pos - 1 AS INTEGER) AS position, p.piece AS station_id
  FROM watchlists, LATERAL (SELECT unnest(string_split(station_list, ', ')) AS piece,
                                   generate_subscripts(string_split(station_list, ', '), 1) AS pos) p
  WHERE station_list IS NOT NULL
)
SELECT e.list_id, e.position, e.station_id, p.latitude, p.longitude, p.precipitation_total, 5 AS point_size
FROM entries e LEFT JOIN pts p ON p.station_id = e.station_id
"""
