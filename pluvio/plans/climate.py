"""Monthly climate and extreme rain.

- ``monthly_climate_report``: each station's months against the climate normals.
- ``peak_rainfall_by_duration``: the most rain within 1 to 24 hours of each year, the
  figure that drains and flood barriers are sized by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.sources import tables

DURATION_HOURS = (1, 3, 6, 12, 24)
_HOUR = 3_600_000_000  # microseconds


def monthly_climate_report(measurements: DataFrame, normals: DataFrame) -> DataFrame:
    """One row per station and calendar month with any reading.

    Temperatures are means over days of the daily minimum, maximum and mean of QC-passed
    readings, so that a day with few readings weighs as much as any. Anomalies are their
    differences from the month's normals. Rainfall adds up the days' running totals at
    their highest, whatever the QC status.
    """
    passed = F.when(F.col("qc_status") == 1, F.col("temperature_avg"))
    days = measurements.groupBy("station_id", local_date().alias("obs_date")).agg(
        F.min(passed).alias("min_temp"), F.max(passed).alias("max_temp"), F.avg(passed).alias("avg_temp"),
        F.max("precipitation_total").alias("rainfall"),
    )
    months = days.groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("*").alias("observed_days"), F.count("min_temp").alias("temp_days"),
        *[F.avg(c).alias(c) for c in ("min_temp", "max_temp", "avg_temp")],
        F.sum("rainfall").alias("total_rainfall"),
    )
    of_year = normals.select(F.col("month").alias("month_of_year"), "normal_min_temp", "normal_max_temp", "normal_avg_temp")
    joined = months.join(F.broadcast(of_year), F.month("month") == F.col("month_of_year"), "left")
    anomalies = [F.round(F.col(c) - F.col(f"normal_{c}"), 6).alias(f"{c}_anomaly") for c in ("min_temp", "max_temp", "avg_temp")]
    return joined.select("station_id", "month", "observed_days", "temp_days", "min_temp", "max_temp", "avg_temp", *anomalies, "total_rainfall")


def peak_rainfall_by_duration(measurements: DataFrame, hours: Sequence[int] = DURATION_HOURS) -> DataFrame:
    """One row per station, year and duration of at most 24 hours: the greatest rise of the
    accumulated rain between two readings no further apart, and when it was first reached.

    The running total restarts at midnight, so a rise from one day into the next is what
    was still to fall on the first day plus the second day's total so far. No sum over
    the history is needed: each day is judged with the day before it alone, whose readings
    are sent along. Before that, readings amid unchanging totals are left out, since a
    rise is never greatest from or to them.
    """
    if not hours or min(hours) <= 0 or max(hours) > 24:
        raise ValueError("hours must lie between 1 and 24")
    readings = measurements.where(F.col("precipitation_total").isNotNull()).select(
        "station_id", OBS_TIME, local_date().alias("day"), "precipitation_total"
    )
    of_day = Window.partitionBy("station_id", "day")
    in_order = of_day.orderBy(OBS_TIME)
    so_far = F.max("precipitation_total").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    readings = readings.withColumn("so_far", so_far).withColumn("whole_day", F.max("precipitation_total").over(of_day))
    before, after = F.lag("so_far").over(in_order), F.lead("so_far").over(in_order)
    turns = before.isNull() | after.isNull() | (F.col("so_far") > before) | (after > F.col("so_far"))
    readings = readings.withColumn("turns", turns).where("turns")

    time = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), OBS_TIME)
    own = F.struct(F.col("day"), F.lit(True).alias("own"), F.col("so_far").alias("rain"))
    day_after = F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("own"), (F.col("so_far") - F.col("whole_day")).alias("rain"))
    spread = readings.select("station_id", OBS_TIME, time.alias("time"), F.inline(F.array(own, day_after)))
    by_time = Window.partitionBy("station_id", "day").orderBy("time")
    rises = [F.round(F.col("rain") - F.min("rain").over(by_time.rangeBetween(-h * _HOUR, 0)), 2).alias(f"within_{h}") for h in hours]
    risen = spread.select("station_id", OBS_TIME, "own", *rises).where("own")
    best = risen.groupBy("station_id", F.year(OBS_TIME).alias("year")).agg(
        *[F.min(F.struct((-F.col(f"within_{h}")).alias("rain"), OBS_TIME)).alias(f"best_{h}") for h in hours]
    )
    listed = F.array(*[F.struct(F.lit(h).alias("duration_hours"), F.col(f"best_{h}").alias("best")) for h in hours])
    return best.select("station_id", "year", F.inline(listed)).select(
        "station_id", "year", "duration_hours", F.abs("best.rain").alias("rainfall"), F.col(f"best.{OBS_TIME}").alias("period_end")
    )


def run_monthly_climate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_climate_report(tables.read_measurements(spark, tables_dir), tables.read_monthly_normals(spark, tables_dir))


def run_peak_rainfall_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_rainfall_by_duration(tables.read_measurements(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests.
MONTHLY_CLIMATE_REPORT_SQL = """
WITH days AS (
  SELECT station_id, CAST(obs_time_local AS DATE) AS d,
         MIN(temperature_avg) FILTER (qc_status = 1) AS lo, MAX(temperature_avg) FILTER (qc_status = 1) AS hi,
         AVG(temperature_avg) FILTER (qc_status = 1) AS mid, MAX(precipitation_total) AS rain
  FROM measurements GROUP BY 1, 2
), months AS (
  SELECT station_id, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS observed_days, COUNT(lo) AS temp_days,
         AVG(lo) AS min_temp, AVG(hi) AS max_temp, AVG(mid) AS avg_temp, SUM(rain) AS total_rainfall
  FROM days GROUP BY 1, 2
)
SELECT station_id, m.month, observed_days, temp_days, min_temp, max_temp, avg_temp,
       round(min_temp - normal_min_temp, 6) AS min_temp_anomaly, round(max_temp - normal_max_temp, 6) AS max_temp_anomaly,
       round(avg_temp - normal_avg_temp, 6) AS avg_temp_anomaly, total_rainfall
FROM months m LEFT JOIN monthly_normals n ON n.month = month(m.month)
"""

PEAK_RAINFALL_BY_DURATION_SQL = """
WITH t AS (
  SELECT station_id, obs_time_local AS t, MAX(precipitation_total) AS total FROM measurements
  WHERE precipitation_total IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT station_id, CAST(t AS DATE) AS d, MAX(total) AS total FROM t GROUP BY 1, 2
), earlier AS (
  SELECT station_id, d, COALESCE(SUM(total) OVER (PARTITION BY station_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM days
), a AS (
  SELECT t.station_id, t, base + MAX(t.total) OVER (PARTITION BY t.station_id, d ORDER BY t) AS fallen
  FROM t JOIN earlier e ON t.station_id = e.station_id AND CAST(t AS DATE) = d
), h AS (SELECT UNNEST([1, 3, 6, 12, 24]) AS hours), w AS (
  SELECT station_id, year(t) AS year, hours, t,
         round(fallen - MIN(fallen) OVER (PARTITION BY station_id, hours ORDER BY t RANGE BETWEEN to_hours(hours) PRECEDING AND CURRENT ROW), 2) AS rise
  FROM a CROSS JOIN h
)
SELECT station_id, CAST(year AS INTEGER) AS year, CAST(hours AS INTEGER) AS duration_hours, MAX(rise) AS rainfall,
       FIRST(t ORDER BY rise DESC, t) AS period_end
FROM w GROUP BY 1, 2, 3
"""
