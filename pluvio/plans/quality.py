"""Data-quality reports on the observations and the station registry.

- ``observation_gaps``: outages, i.e. gaps between a station's consecutive
  readings longer than a threshold, from the same time order the rain labels
  use.
- ``duplicate_readings``: station times loaded more than once, separating
  identical copies from reloads whose values changed.
- ``neighbor_temperature_check``: how far each station's temperature strays from
  that of the stations around it, to find sensors that quality flags miss.
- ``station_registry_audit``: per station, how it is registered and whether
  it reports, to find unregistered, conflicting and silent stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schema as S
from pluvio.functions.places import Grid, distance_km
from pluvio.functions.time import OBS_TIME, time_gap_seconds
from pluvio.operators.joins import STATION_METADATA
from pluvio.plans.labels import station_neighbors
from pluvio.session import keep
from pluvio.sources import tables

GAP_MINUTES = 15.0
NEIGHBOR_KM = 25.0


def observation_gaps(measurements: DataFrame, min_minutes: float = GAP_MINUTES) -> DataFrame:
    """Every gap longer than ``min_minutes`` between a station's consecutive
    readings (ordered by local time, then id), with its start, end and length."""
    rows = measurements.select("id", "station_id", OBS_TIME)
    rows = station_neighbors(rows, lags={"gap_start": (OBS_TIME, 1)})
    out = rows.withColumn("gap_minutes", (time_gap_seconds(OBS_TIME, "gap_start") / 60).cast("double"))
    out = out.where(F.col("gap_minutes") > min_minutes)
    return out.select("station_id", "gap_start", F.col(OBS_TIME).alias("gap_end"), "gap_minutes",
                      F.col("id").alias("resumed_id"))


def duplicate_readings(measurements: DataFrame) -> DataFrame:
    """Station times with more than one row: how many rows, how many distinct
    versions of the readings (1 means identical copies), and the id range.

    Versions are counted by grouping on every reading column first, so each
    level of the count is a combining aggregate and a heavily repeated reading
    costs one partial row per task.
    """
    readings = [c for c in S.CANONICAL_COLUMNS if c not in ("station_id", OBS_TIME)]
    versions = measurements.groupBy("station_id", OBS_TIME, *readings).agg(
        F.count(F.lit(1)).alias("__n"), F.min("id").alias("__lo"), F.max("id").alias("__hi")
    )
    per_time = versions.groupBy("station_id", OBS_TIME).agg(
        F.sum("__n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("__lo").alias("first_id"),
        F.max("__hi").alias("last_id"),
    )
    return per_time.where(F.col("row_count") > 1)


def station_positions(measurements: DataFrame) -> DataFrame:
    """Each station's position as its latest reading that has one reports it, whatever its QC status."""
    placed = measurements.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    latest = F.max(F.struct(OBS_TIME, "id", "latitude", "longitude")).alias("latest")
    return placed.groupBy("station_id").agg(latest).select("station_id", "latest.latitude", "latest.longitude")


def station_neighbors_within(positions: DataFrame, reach_km: float) -> DataFrame:
    """``station_id`` and ``neighbor_id`` for all other stations within ``reach_km``."""
    grid = Grid(reach_km)
    asking = positions.withColumn("cell", F.explode(grid.cells_within_reach("latitude", "longitude")))
    there = positions.select(F.col("station_id").alias("neighbor_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                             grid.cell("latitude", "longitude").alias("cell"))
    near = distance_km("latitude", "longitude", "lat", "lon") <= reach_km
    return asking.join(there, "cell").where(near & (F.col("station_id") != F.col("neighbor_id"))).select("station_id", "neighbor_id")


def neighbor_temperature_check(measurements: DataFrame, reach_km: float = NEIGHBOR_KM) -> DataFrame:
    """Per station and UTC month: in how many hours it could be compared with other
    stations within ``reach_km``, and by how much its hourly mean temperature was above
    the median of theirs, on average and in absolute terms.

    Hourly means are taken over QC-passed readings. They shrink the readings about
    twelvefold before each is sent to the station's neighbors, whose number the
    ground covered by ``reach_km`` bounds.
    """
    hour = F.floor(F.unix_micros("obs_time_utc") / 3_600_000_000)
    used = (F.col("qc_status") == 1) & F.col("temperature_avg").isNotNull() & F.col("obs_time_utc").isNotNull()
    hourly = keep(measurements.where(used).groupBy("station_id", hour.alias("hour")).agg(F.avg("temperature_avg").alias("value")))
    pairs = station_neighbors_within(station_positions(measurements), reach_km)
    around = hourly.withColumnRenamed("station_id", "neighbor_id").join(pairs, "neighbor_id")
    around = around.groupBy("station_id", "hour").agg(F.median("value").alias("around"))
    deviation = F.col("value") - F.col("around")
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")), "month")
    return hourly.join(around, ["station_id", "hour"]).groupBy("station_id", month.alias("month")).agg(
        F.count("*").alias("compared_hours"), F.round(F.avg(deviation), 6).alias("mean_deviation"),
        F.round(F.avg(F.abs(deviation)), 6).alias("mean_abs_deviation"),
    )


def station_registry_audit(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station id found in the registry or the observations.

    ``registrations``: distinct registry rows; ``observation_count``, first and
    last local time of its readings; ``status``: ``unregistered`` (reports but
    has no registry row), ``conflicting`` (several differing registry rows),
    ``silent`` (registered, never reports) or ``ok``.
    """
    registry = stations.select(*STATION_METADATA).distinct().groupBy("station_id").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    seen = measurements.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.min(OBS_TIME).alias("first_obs_time"),
        F.max(OBS_TIME).alias("last_obs_time"),
    )
    out = registry.join(seen, "station_id", "full_outer")
    out = out.withColumn("registrations", F.coalesce("registrations", F.lit(0)).cast("long")).withColumn(
        "observation_count", F.coalesce("observation_count", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("registrations") == 0, "unregistered")
        .when(F.col("registrations") > 1, "conflicting")
        .when(F.col("observation_count") == 0, "silent")
        .otherwise("ok")
    )
    return out.select("station_id", "registrations", "observation_count", "first_obs_time", "last_obs_time",
                      status.alias("status"))


def run_observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_gaps(tables.read_measurements(spark, tables_dir))


def run_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_readings(tables.read_measurements(spark, tables_dir))


def run_neighbor_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbor_temperature_check(tables.read_measurements(spark, tables_dir))


def run_station_registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_registry_audit(tables.read_measurements(spark, tables_dir), tables.read_stations(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests.
OBSERVATION_GAPS_SQL = """
WITH o AS (
  SELECT id, station_id, obs_time_local,
         LAG(obs_time_local) OVER (PARTITION BY station_id ORDER BY obs_time_local, id) AS gap_start
  FROM measurements
)
SELECT station_id, gap_start, obs_time_local AS gap_end,
       CAST(epoch_us(obs_time_local) - epoch_us(gap_start) AS DOUBLE) / 60000000 AS gap_minutes, id AS resumed_id
FROM o WHERE (epoch_us(obs_time_local) - epoch_us(gap_start)) / 60000000.0 > 15
"""

_READING_LIST = ", ".join(c for c in S.CANONICAL_COLUMNS if c not in ("station_id", "obs_time_local"))

DUPLICATE_READINGS_SQL = f"""
SELECT station_id, obs_time_local, COUNT(*) AS row_count,
       COUNT(DISTINCT hash(ROW({_READING_LIST}))) AS distinct_versions,
       MIN(id) AS first_id, MAX(id) AS last_id
FROM measurements GROUP BY station_id, obs_time_local HAVING COUNT(*) > 1
"""

NEIGHBOR_TEMPERATURE_CHECK_SQL = """
WITH hourly AS (
  SELECT station_id, date_trunc('hour', obs_time_utc AT TIME ZONE 'UTC') AS hour, AVG(temperature_avg) AS value
  FROM measurements WHERE qc_status = 1 AND temperature_avg IS NOT NULL AND obs_time_utc IS NOT NULL GROUP BY 1, 2
), places AS (
  SELECT station_id, radians(FIRST(latitude ORDER BY obs_time_local DESC, id DESC)) AS lat,
         radians(FIRST(longitude ORDER BY obs_time_local DESC, id DESC)) AS lon
  FROM measurements WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT a.station_id, b.station_id AS neighbor_id FROM places a JOIN places b ON a.station_id <> b.station_id
  WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 25
), around AS (
  SELECT p.station_id, hour, MEDIAN(value) AS around FROM pairs p JOIN hourly h ON h.station_id = p.neighbor_id GROUP BY 1, 2
)
SELECT station_id, CAST(date_trunc('month', hour) AS DATE) AS month, COUNT(*) AS compared_hours,
       round(AVG(value - around), 6) AS mean_deviation, round(AVG(abs(value - around)), 6) AS mean_abs_deviation
FROM hourly JOIN around USING (station_id, hour) GROUP BY 1, 2
"""

STATION_REGISTRY_AUDIT_SQL = """
WITH reg AS (
  SELECT station_id, COUNT(*) AS registrations
  FROM (SELECT DISTINCT station_id, neighborhood, country, latitude, longitude FROM stations) GROUP BY 1
), seen AS (
  SELECT station_id, COUNT(*) AS observation_count, MIN(obs_time_local) AS first_obs_time,
         MAX(obs_time_local) AS last_obs_time
  FROM measurements GROUP BY 1
), ids AS (SELECT station_id FROM reg UNION SELECT station_id FROM seen)
SELECT i.station_id, COALESCE(r.registrations, 0) AS registrations, COALESCE(s.observation_count, 0) AS observation_count,
       s.first_obs_time, s.last_obs_time,
       CASE WHEN COALESCE(r.registrations, 0) = 0 THEN 'unregistered'
            WHEN r.registrations > 1 THEN 'conflicting'
            WHEN COALESCE(s.observation_count, 0) = 0 THEN 'silent' ELSE 'ok' END AS status
FROM ids i LEFT JOIN reg r ON r.station_id IS NOT DISTINCT FROM i.station_id
LEFT JOIN seen s ON s.station_id IS NOT DISTINCT FROM i.station_id
"""
