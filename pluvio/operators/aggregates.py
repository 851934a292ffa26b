"""Aggregates over observations.

Every aggregate here is algebraic (count, sum, min, max, or min/max of a
struct), so Spark combines rows inside each map task before the shuffle and a
station or day holding a large share of the rows costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date


def latest_dates(df: DataFrame) -> DataFrame:
    """Date of each station's latest observation, whatever its QC status."""
    return df.groupBy("station_id").agg(F.to_date(F.max(OBS_TIME)).alias("latest_date"))


def extreme_of(value: str | Column, direction: str = "max", time: str | Column = OBS_TIME) -> Column:
    """Aggregate giving ``struct(value, time)`` of the extreme value and the
    earliest time holding it. Null values are skipped; an all-null group gives
    null. ``direction`` is ``"max"`` or ``"min"``.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(time) if isinstance(time, str) else time
    if direction not in ("max", "min"):
        raise ValueError(f"direction must be 'max' or 'min', got {direction!r}")
    key = -v if direction == "max" else v
    best = F.min(F.when(v.isNotNull(), F.struct(key.alias("k"), t.alias("t"))))
    value_out = -best.getField("k") if direction == "max" else best.getField("k")
    return F.struct(value_out.alias("value"), best.getField("t").alias("time"))


def daily_rainfall_agg(time: str = OBS_TIME) -> list[Column]:
    """Daily rainfall from the running daily total: its maximum (not a sum),
    beside the day's latest observation time."""
    return [F.max(time).alias("last_obs_time"), F.max("precipitation_total").alias("daily_rainfall")]


def qc_daily_summary(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Per station and day, statistics over QC-passed rows only.

    Minimum, maximum and mean of temperature and heat index, minimum and
    maximum of wind chill, and the arithmetic mean of wind direction (350 and
    10 degrees average to 180; this is not a circular mean). Days without a
    passed row have no output row.
    """
    passed = df.where(F.col("qc_status") == 1)
    return passed.groupBy("station_id", date_col).agg(
        F.count(F.lit(1)).alias("qc_rows"),
        F.min("temperature_avg").alias("min_temp"),
        F.max("temperature_avg").alias("max_temp"),
        F.avg("temperature_avg").alias("avg_temp"),
        F.min("heat_index_avg").alias("min_heat_index"),
        F.max("heat_index_avg").alias("max_heat_index"),
        F.avg("heat_index_avg").alias("avg_heat_index"),
        F.min("wind_chill_avg").alias("min_wind_chill"),
        F.max("wind_chill_avg").alias("max_wind_chill"),
        F.avg("wind_direction_avg").alias("avg_wind_dir"),
    )


# Minimum column of the daily summary -> source reading.
MINIMUM_SOURCES = {
    "min_temp": "temperature_avg",
    "min_heat_index": "heat_index_avg",
    "min_wind_chill": "wind_chill_avg",
}


def with_minimum_times(rows: DataFrame, summary: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add ``<min>_obs_time`` to a daily summary: the earliest time among the
    day's rows of any QC status whose reading equals the QC-passed minimum.

    A failed reading equal to the minimum can therefore supply an earlier time.
    One equi-join on station and day brings each day's minima to its rows and
    one grouping on the same keys picks the times, so ties never multiply rows.
    """
    cols = ["station_id", date_col, OBS_TIME, *MINIMUM_SOURCES.values()]
    mins = summary.select("station_id", date_col, *MINIMUM_SOURCES.keys())
    joined = rows.select(*cols).join(mins, ["station_id", date_col], "inner")
    times = joined.groupBy("station_id", date_col).agg(
        *[
            F.min(F.when(F.col(src) == F.col(m), F.col(OBS_TIME))).alias(f"{m}_obs_time")
            for m, src in MINIMUM_SOURCES.items()
        ]
    )
    return summary.join(times, ["station_id", date_col], "left")


def direction_counts(rows: DataFrame, keys: Sequence[str], date_col: str, bin_col: str) -> DataFrame:
    """Rows per key, day and direction bin as ``occurrence``; a null bin counts."""
    return rows.groupBy(*keys, date_col, bin_col).agg(F.count(F.lit(1)).alias("occurrence"))


def with_day(df: DataFrame, name: str = "obs_date") -> DataFrame:
    return df.withColumn(name, local_date())
