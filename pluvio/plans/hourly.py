"""One even hourly series per station from uneven, repeated and patchy readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.sources import tables

# Hourly means and the readings that they are taken over.
MEANS = {"temperature": "temperature_avg", "humidity": "humidity_avg", "wind_speed": "wind_speed_avg"}
FILL_HOURS = 4


def hourly_station_series(measurements: DataFrame, fill_hours: int = FILL_HOURS) -> DataFrame:
    """One row for each of the 24 hours of every station and local date with readings.

    Of repeated readings the one with the greatest id counts. Means are taken over
    QC-passed readings; a missing one lies on the straight line between the hours around
    it that have one, if these are at most ``fill_hours`` apart. ``rainfall`` is the rise
    of the day's running total, whatever the QC status.

    Each day is filled by itself, with the last hours of the day before and the first of
    the day after sent along, so no station's whole history is sorted in one task.
    """
    if not 2 <= fill_hours <= 24:
        raise ValueError("fill_hours must lie between 2 and 24")
    columns = ["qc_status", "precipitation_total", *MEANS.values()]
    counted = measurements.groupBy("station_id", OBS_TIME).agg(F.max(F.struct("id", *columns)).alias("reading"))
    passed = lambda c: F.when(F.col("reading.qc_status") == 1, F.col(f"reading.{c}"))
    hours = counted.groupBy("station_id", local_date().alias("day"), F.hour(OBS_TIME).alias("hour")).agg(
        F.count("*").alias("reading_count"), *[F.avg(passed(c)).alias(name) for name, c in MEANS.items()],
        F.max("reading.precipitation_total").alias("total"),
    )

    edge = fill_hours - 1  # hours of a neighboring day that can help to fill one of this day
    values = [F.col(c) for c in ("reading_count", *MEANS, "total")]
    own = F.struct(F.col("day"), F.col("hour"), F.lit(True).alias("own"), *values)
    to_next = F.struct(F.date_add("day", 1).alias("day"), (F.col("hour") - 24).alias("hour"), F.lit(False).alias("own"), *values)
    to_last = F.struct(F.date_sub("day", 1).alias("day"), (F.col("hour") + 24).alias("hour"), F.lit(False).alias("own"), *values)
    sent = F.array_compact(F.array(own, F.when(F.col("hour") >= 24 - edge, to_next), F.when(F.col("hour") < edge, to_last)))
    days = (
        hours.select("station_id", F.inline(sent))
        .groupBy("station_id", "day")
        .agg(F.max("own").alias("has_readings"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*values)))).alias("known"))
        .where("has_readings")
    )
    series = days.select("station_id", "day", "known", F.explode(F.sequence(F.lit(-edge), F.lit(23 + edge))).alias("hour")).select(
        "station_id", "day", "hour", F.col("known")[F.col("hour")].alias("at")
    ).select("station_id", "day", "hour", "at.*")

    in_order = Window.partitionBy("station_id", "day").orderBy("hour")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    of_day = F.when(F.col("hour") >= 0, F.col("total"))
    series = series.withColumn("total_before", F.coalesce(F.max(of_day).over(before), F.lit(0.0)))
    for name in MEANS:
        there = F.when(F.col(name).isNotNull(), F.struct(F.col("hour"), F.col(name).alias("value")))
        series = series.withColumn(f"{name}_before", F.last(there, ignorenulls=True).over(before))
        series = series.withColumn(f"{name}_after", F.first(there, ignorenulls=True).over(after))

    def filled(name: str):
        start, end = F.col(f"{name}_before"), F.col(f"{name}_after")
        apart = end["hour"] - start["hour"]
        line = start["value"] + (end["value"] - start["value"]) * (F.col("hour") - start["hour"]) / apart
        return F.when(F.col(name).isNull() & (apart <= fill_hours), line)

    return series.where("hour between 0 and 23").select(
        "station_id",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        F.coalesce("reading_count", F.lit(0)).cast("long").alias("reading_count"),
        *[F.coalesce(name, filled(name)).alias(name) for name in MEANS],
        F.coalesce(*[filled(name) for name in MEANS]).isNotNull().alias("is_filled"),
        F.when(F.col("total").isNotNull(), F.round(F.greatest("total", "total_before") - F.col("total_before"), 2)).alias("rainfall"),
    )


def run_hourly_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_station_series(tables.read_measurements(spark, tables_dir))


# The same result stated in SQL (DuckDB), for the tests.
_AROUND = ",\n".join(
    f"""LAST_VALUE({c} IGNORE NULLS) OVER before AS {c}_0, LAST_VALUE(CASE WHEN {c} IS NOT NULL THEN h END IGNORE NULLS) OVER before AS {c}_h0,
  FIRST_VALUE({c} IGNORE NULLS) OVER after AS {c}_1, FIRST_VALUE(CASE WHEN {c} IS NOT NULL THEN h END IGNORE NULLS) OVER after AS {c}_h1"""
    for c in MEANS
)
_FILLED = ", ".join(
    f"CASE WHEN {c} IS NULL AND {c}_h1 - {c}_h0 <= INTERVAL 4 HOUR "
    f"THEN {c}_0 + ({c}_1 - {c}_0) * epoch(h - {c}_h0) / epoch({c}_h1 - {c}_h0) END AS {c}_filled"
    for c in MEANS
)

HOURLY_STATION_SERIES_SQL = f"""
WITH counted AS (
  SELECT * FROM measurements QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, obs_time_local ORDER BY id DESC) = 1
), hourly AS (
  SELECT station_id, date_trunc('hour', obs_time_local) AS h, COUNT(*) AS reading_count,
         {", ".join(f"AVG({c}) FILTER (qc_status = 1) AS {name}" for name, c in MEANS.items())}, MAX(precipitation_total) AS total
  FROM counted GROUP BY 1, 2
), grid AS (
  SELECT station_id, d, CAST(d AS TIMESTAMP) + to_hours(k) AS h
  FROM (SELECT DISTINCT station_id, CAST(obs_time_local AS DATE) AS d FROM measurements), (SELECT UNNEST(range(24)) AS k)
), series AS (
  SELECT g.station_id, d, g.h, reading_count, {", ".join(MEANS)}, total FROM grid g
  LEFT JOIN hourly o ON g.station_id IS NOT DISTINCT FROM o.station_id AND g.h = o.h
), around AS (
  SELECT *, COALESCE(MAX(total) OVER (PARTITION BY station_id, d ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier,
  {_AROUND}
  FROM series
  WINDOW before AS (PARTITION BY station_id ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY station_id ORDER BY h ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), filled AS (SELECT *, {_FILLED} FROM around)
SELECT station_id, h AS hour_start, COALESCE(reading_count, 0) AS reading_count,
       {", ".join(f"COALESCE({c}, {c}_filled) AS {c}" for c in MEANS)},
       COALESCE({", ".join(f"{c}_filled" for c in MEANS)}) IS NOT NULL AS is_filled,
       CASE WHEN total IS NOT NULL THEN round(greatest(total, earlier) - earlier, 2) END AS rainfall
FROM filled
"""
