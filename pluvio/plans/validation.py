"""Readings that cannot be right because they contradict each other.

Quality flags come from the network and miss, for example, a lowest temperature
above the highest, or a running rain total that falls during the day.
``split_measurements`` parts such rows from the clean ones.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.session import checkpoint_root
from pluvio.sources import tables

# Parameters with a lowest, average and highest reading each.
SPANS = ("humidity", "temperature", "wind_speed", "wind_gust", "dew_point", "wind_chill", "heat_index")
NEVER_NEGATIVE = (
    "wind_speed_low", "wind_speed_avg", "wind_speed_high", "wind_gust_low", "wind_gust_avg", "wind_gust_high",
    "solar_radiation_high", "uv_high", "precipitation_rate", "precipitation_total",
)


def _checks() -> dict[str, Column]:
    """Each check's name and the condition under which a row fails it, apart from the rain total."""
    any_of = lambda conditions: reduce(or_, [F.coalesce(c, F.lit(False)) for c in conditions])
    low, avg, high = (lambda p, end=end: F.col(f"{p}_{end}") for end in ("low", "avg", "high"))
    found = {p: any_of([low(p) > avg(p), low(p) > high(p), avg(p) > high(p)]) for p in SPANS}
    found["pressure"] = any_of([F.col("pressure_min") > F.col("pressure_max"), F.col("pressure_min") <= 0, F.col("pressure_max") <= 0])
    found["saturation"] = any_of([F.col("dew_point_avg") > F.col("temperature_avg")])
    found["gust"] = any_of([F.col("wind_gust_avg") < F.col("wind_speed_avg")])
    found["range"] = any_of(
        [~F.col(f"humidity_{end}").between(0, 100) for end in ("low", "avg", "high")]
        + [~F.col("wind_direction_avg").between(0, 360)]
        + [F.col(c) < 0 for c in NEVER_NEGATIVE]
    )
    return found


def with_failed_checks(measurements: DataFrame) -> DataFrame:
    """``measurements`` with ``failed_checks``, the names of the checks that each row fails.

    Nulls never fail a check. ``rain_total`` compares a row with the earlier ones of its
    station and local date, so one station-day is the most that a task has to sort.
    """
    time = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), OBS_TIME)
    earlier = Window.partitionBy("station_id", local_date()).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    checks = _checks() | {"rain_total": F.col("precipitation_total") < F.max("precipitation_total").over(earlier)}
    return measurements.withColumn("failed_checks", F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()])))


def split_measurements(measurements: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every row to one of two tables below ``folder`` and return both: the clean rows
    (``is_clean=true``) and those in quarantine (``is_clean=false``), with all columns and
    ``failed_checks``. One pass over the readings writes both."""
    checked = with_failed_checks(measurements)
    checked.withColumn("is_clean", F.size("failed_checks") == 0).write.partitionBy("is_clean").parquet(folder)
    stored = measurements.sparkSession.read.schema(checked.schema.add("is_clean", "boolean")).parquet(folder)
    return stored.where("is_clean").drop("is_clean"), stored.where("not is_clean").drop("is_clean")


def run_validate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading and failed check; both tables are written to the shared folder."""
    folder = f"{checkpoint_root(spark)}/validated-measurements-{uuid.uuid4().hex}"
    _, quarantined = split_measurements(tables.read_measurements(spark, tables_dir), folder)
    return quarantined.select("id", "station_id", OBS_TIME, "qc_status", F.explode("failed_checks").alias("failed_check"))


# The same result stated in SQL (DuckDB), for the tests.
_SPAN_CHECKS = "\n".join(
    f"UNION ALL SELECT id, '{p}' FROM measurements WHERE {p}_low > {p}_avg OR {p}_low > {p}_high OR {p}_avg > {p}_high" for p in SPANS
)

VALIDATE_MEASUREMENTS_SQL = f"""
WITH failed(id, failed_check) AS (
  SELECT id, 'pressure' FROM measurements WHERE pressure_min > pressure_max OR least(pressure_min, pressure_max) <= 0
  {_SPAN_CHECKS}
  UNION ALL SELECT id, 'saturation' FROM measurements WHERE dew_point_avg > temperature_avg
  UNION ALL SELECT id, 'gust' FROM measurements WHERE wind_gust_avg < wind_speed_avg
  UNION ALL SELECT id, 'range' FROM measurements
    WHERE least(humidity_low, humidity_avg, humidity_high) < 0 OR greatest(humidity_low, humidity_avg, humidity_high) > 100
       OR wind_direction_avg < 0 OR wind_direction_avg > 360 OR least({", ".join(NEVER_NEGATIVE)}) < 0
  UNION ALL SELECT DISTINCT a.id, 'rain_total' FROM measurements a JOIN measurements b
    ON a.station_id IS NOT DISTINCT FROM b.station_id AND CAST(a.obs_time_local AS DATE) = CAST(b.obs_time_local AS DATE)
    AND b.obs_time_local < a.obs_time_local AND a.precipitation_total < b.precipitation_total
)
SELECT id, station_id, obs_time_local, qc_status, failed_check FROM failed JOIN measurements USING (id)
"""
