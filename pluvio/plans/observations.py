"""Quick looks at the freshest observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME
from pluvio.sources import tables

LATEST_COLUMNS = [
    "station_id", "id", "obs_time_local", "qc_status", "latitude", "longitude",
    "temperature_avg", "precipitation_rate", "precipitation_total",
]
PREVIEW_COLUMNS = ["id", "station_id", "obs_time_local", "temperature_avg", "precipitation_total"]


def latest_station_observation(measurements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each station's row with the greatest local time, ties broken by the
    greatest id (the latest load), whatever its QC status.

    A ``max`` over ``struct(time, id, ...)`` keeps one partial row per station
    and map task, so a dominant station costs no more than any other.
    """
    columns = columns or LATEST_COLUMNS
    carried = [c for c in columns if c not in ("station_id", OBS_TIME, "id")]
    best = F.max(F.struct(F.col(OBS_TIME), F.col("id"), *[F.col(c) for c in carried])).alias("__r")
    out = measurements.groupBy("station_id").agg(best)
    return out.select("station_id", *[F.col(f"__r.{c}").alias(c) for c in [OBS_TIME, "id", *carried]]).select(*columns)


def latest_observations_preview(measurements: DataFrame, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` most recent observations over all stations, ties broken by
    the greatest id. Spark keeps the top ``n`` per task before merging, so the
    limit never gathers more than ``n`` rows per task."""
    columns = columns or PREVIEW_COLUMNS
    return measurements.orderBy(F.col(OBS_TIME).desc(), F.col("id").desc()).limit(n).select(*columns)


def run_latest_station_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_station_observation(tables.read_measurements(spark, tables_dir))


def run_latest_observations_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observations_preview(tables.read_measurements(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests.
LATEST_STATION_OBSERVATION_SQL = """
SELECT station_id, id, obs_time_local, qc_status, latitude, longitude, temperature_avg,
       precipitation_rate, precipitation_total
FROM measurements m
WHERE NOT EXISTS (
  SELECT 1 FROM measurements x WHERE x.station_id = m.station_id
    AND (x.obs_time_local > m.obs_time_local OR (x.obs_time_local = m.obs_time_local AND x.id > m.id))
)
"""

LATEST_OBSERVATIONS_PREVIEW_SQL = """
SELECT id, station_id, obs_time_local, temperature_avg, precipitation_total
FROM measurements ORDER BY obs_time_local DESC, id DESC LIMIT 10
"""
