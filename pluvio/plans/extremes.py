"""Daily extremes with their times, per station, in wide or long form.

All seven parameters come from a single grouping on (station, day): each
extreme is a min/max over ``struct(value, time)``, which Spark combines inside
each map task before the one shuffle, then ``unpivot`` turns the wide row into
one row per parameter. No QC filter applies: storm summaries keep every
reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.operators.aggregates import daily_rainfall_agg, extreme_of
from pluvio.operators.filters import between_times
from pluvio.sources import tables
from pluvio.sources.sinks import write_csv

# Parameter name -> (source column, direction), in output order. Rainfall is
# the maximum of the running daily total with the day's last observation time.
RAINFALL = "Total Rainfall"
PARAMETERS: dict[str, tuple[str, str]] = {
    "Maximum Temperature": ("temperature_avg", "max"),
    "Maximum Heat Index": ("heat_index_avg", "max"),
    "Maximum Wind Speed": ("wind_speed_avg", "max"),
    "Maximum Wind Gust": ("wind_gust_avg", "max"),
    "Maximum Solar Radiation": ("solar_radiation_high", "max"),
    "Minimum Pressure": ("pressure_min", "min"),
}
ALL_PARAMETERS = [RAINFALL, *PARAMETERS]

# The storm period of the July-August 2023 tropical cyclones.
STORM_START = "2023-07-22 00:00:00"
STORM_END = "2023-08-03 23:59:59"

LONG_COLUMNS = ["station_id", "obs_day", "obs_time_local", "recorded_data", "parameter"]


def daily_extreme(measurements: DataFrame, column: str, direction: str, name: str) -> DataFrame:
    """Per station and day: the extreme of ``column`` as ``<name>`` and the
    earliest time holding it as ``<name>_obs_time``. Days whose readings are all
    null have no row."""
    rows = measurements.select("station_id", OBS_TIME, column).withColumn("obs_day", local_date())
    out = rows.groupBy("station_id", "obs_day").agg(extreme_of(column, direction).alias("__e"))
    return out.where(F.col("__e.value").isNotNull()).select(
        "station_id", "obs_day", F.col("__e.value").alias(name), F.col("__e.time").alias(f"{name}_obs_time")
    )


def daily_rainfall_totals(measurements: DataFrame) -> DataFrame:
    """Per station and day: the maximum running total and the day's last time.
    The row exists even when every total is null."""
    rows = measurements.select("station_id", OBS_TIME, "precipitation_total").withColumn("obs_day", local_date())
    return rows.groupBy("station_id", "obs_day").agg(*daily_rainfall_agg()).select(
        "station_id", "obs_day", "last_obs_time", "daily_rainfall"
    )


def extreme_specs(parameters: Sequence[str] = ALL_PARAMETERS, pressure_direction: str = "min") -> list[tuple[str, str, str, str]]:
    """``(alias, parameter, source column, direction)`` per parameter;
    rainfall has the direction ``"rain"``."""
    specs = dict(PARAMETERS)
    specs["Minimum Pressure"] = ("pressure_min", pressure_direction)
    out = []
    for i, p in enumerate(parameters):
        if p == RAINFALL:
            out.append((f"p{i}", p, "precipitation_total", "rain"))
        else:
            col, direction = specs[p]
            out.append((f"p{i}", p, col, direction))
    return out


def daily_extremes_wide(rows: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """One row per station and ``obs_day`` with a ``struct(value, time)``
    column per parameter, from one grouping."""
    aggs = []
    for alias, _, col, direction in specs:
        if direction == "rain":
            aggs.append(F.struct(F.max(col).alias("value"), F.max(OBS_TIME).alias("time")).alias(alias))
        else:
            aggs.append(extreme_of(col, direction).alias(alias))
    return rows.groupBy("station_id", "obs_day").agg(*aggs)


def merge_daily_extremes_wide(wide: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Combine several wide rows of one station-day (say, an old state and a
    new batch) into one. Merging is idempotent: merging a row twice changes
    nothing."""
    aggs = []
    for alias, _, _, direction in specs:
        v, t = F.col(f"{alias}.value"), F.col(f"{alias}.time")
        if direction == "rain":
            aggs.append(F.struct(F.max(v).alias("value"), F.max(t).alias("time")).alias(alias))
        else:
            aggs.append(extreme_of(v, direction, t).alias(alias))
    return wide.groupBy("station_id", "obs_day").agg(*aggs)


def daily_extremes_long(wide: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot the wide rows into one row per parameter; a parameter with no
    value that day has no row, except rainfall."""
    stacked = wide.unpivot(["station_id", "obs_day"], [a for a, *_ in specs], "__param", "__e")
    param = F.create_map(*[x for a, p, *_ in specs for x in (F.lit(a), F.lit(p))])[F.col("__param")]
    long = stacked.select(
        "station_id",
        "obs_day",
        F.col("__e.time").alias("obs_time_local"),
        F.col("__e.value").alias("recorded_data"),
        param.alias("parameter"),
    )
    return long.where((F.col("parameter") == RAINFALL) | F.col("recorded_data").isNotNull())


def extreme_rows(measurements: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    sources = sorted({col for _, _, col, _ in specs})
    return measurements.select("station_id", OBS_TIME, *sources).withColumn("obs_day", local_date())


def daily_extremes(
    measurements: DataFrame,
    parameters: Sequence[str] = ALL_PARAMETERS,
    pressure_direction: str = "min",
) -> DataFrame:
    """Long-form daily extremes: one row per station, day and parameter.

    ``pressure_direction="max"`` gives the storm-summary variant whose
    "Minimum Pressure" row holds the day's highest minimum pressure.
    """
    specs = extreme_specs(parameters, pressure_direction)
    return daily_extremes_long(daily_extremes_wide(extreme_rows(measurements, specs), specs), specs)


def storm_extremes(measurements: DataFrame, start: str | dt.datetime = STORM_START, end: str | dt.datetime = STORM_END,
                   parameters: Sequence[str] = ALL_PARAMETERS, pressure_direction: str = "min") -> DataFrame:
    """Daily extremes of every station between two wall-clock times (both
    inclusive); the time filter reaches the Parquet scan."""
    return daily_extremes(between_times(measurements, start, end), parameters, pressure_direction)


def export_storm_extremes(extremes: DataFrame, path: str, parameters: Sequence[str] | None = None) -> None:
    """UTF-8 CSV with a header; optionally only some parameters."""
    if parameters is not None:
        extremes = extremes.where(F.col("parameter").isin(list(parameters)))
    write_csv(extremes, path)


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_measurements(spark, tables_dir)


def run_daily_rainfall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rainfall_totals(_measurements(spark, tables_dir))


def run_daily_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "temperature_avg", "max", "max_temp")


def run_daily_max_heat_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "heat_index_avg", "max", "max_heat_index")


def run_daily_max_wind_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "wind_speed_avg", "max", "max_wind_speed")


def run_daily_max_wind_gust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "wind_gust_avg", "max", "max_wind_gust")


def run_daily_max_solar_radiation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "solar_radiation_high", "max", "max_solar_radiation")


def run_daily_min_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extreme(_measurements(spark, tables_dir), "pressure_min", "min", "min_pressure")


def run_storm_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storm_extremes(_measurements(spark, tables_dir))


def run_storm_extremes_highest_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storm_extremes(_measurements(spark, tables_dir), pressure_direction="max")


def run_daily_extremes_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extremes(_measurements(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests: each extreme's time is a correlated lookup of the
# earliest row holding the extreme, rather than a struct aggregate.
def _extreme_sql(column: str, agg: str, value_name: str, source: str = "measurements") -> str:
    return f"""
WITH d AS (
  SELECT station_id, CAST(obs_time_local AS DATE) AS obs_day, {agg}({column}) AS v
  FROM {source} GROUP BY 1, 2 HAVING {agg}({column}) IS NOT NULL
)
SELECT d.station_id, d.obs_day, d.v AS {value_name},
  (SELECT MIN(x.obs_time_local) FROM {source} x WHERE x.station_id = d.station_id
     AND CAST(x.obs_time_local AS DATE) = d.obs_day AND x.{column} = d.v) AS {value_name}_obs_time
FROM d
"""


DAILY_MAX_TEMPERATURE_SQL = _extreme_sql("temperature_avg", "MAX", "max_temp")
DAILY_MAX_HEAT_INDEX_SQL = _extreme_sql("heat_index_avg", "MAX", "max_heat_index")
DAILY_MAX_WIND_SPEED_SQL = _extreme_sql("wind_speed_avg", "MAX", "max_wind_speed")
DAILY_MAX_WIND_GUST_SQL = _extreme_sql("wind_gust_avg", "MAX", "max_wind_gust")
DAILY_MAX_SOLAR_RADIATION_SQL = _extreme_sql("solar_radiation_high", "MAX", "max_solar_radiation")
DAILY_MIN_PRESSURE_SQL = _extreme_sql("pressure_min", "MIN", "min_pressure")

DAILY_RAINFALL_TOTALS_SQL = """
SELECT station_id, CAST(obs_time_local AS DATE) AS obs_day, MAX(obs_time_local) AS last_obs_time,
       MAX(precipitation_total) AS daily_rainfall
FROM measurements GROUP BY 1, 2
"""


def _long_sql(source: str, pressure_agg: str) -> str:
    parts = [
        f"""SELECT station_id, CAST(obs_time_local AS DATE) AS obs_day, MAX(obs_time_local) AS obs_time_local,
       MAX(precipitation_total) AS recorded_data, 'Total Rainfall' AS parameter FROM {source} GROUP BY 1, 2"""
    ]
    for name, (col, direction) in PARAMETERS.items():
        agg = pressure_agg if name == "Minimum Pressure" else direction.upper()
        parts.append(
            f"""SELECT station_id, obs_day, max_x_obs_time AS obs_time_local, max_x AS recorded_data,
       '{name}' AS parameter FROM ({_extreme_sql(col, agg, 'max_x', source)})"""
        )
    return "\nUNION ALL\n".join(parts)


_STORM_SOURCE = (
    "(SELECT * FROM measurements WHERE obs_time_local BETWEEN TIMESTAMP '2023-07-22 00:00:00' "
    "AND TIMESTAMP '2023-08-03 23:59:59')"
)
STORM_EXTREMES_SQL = _long_sql(_STORM_SOURCE, "MIN")
STORM_EXTREMES_HIGHEST_PRESSURE_SQL = _long_sql(_STORM_SOURCE, "MAX")
DAILY_EXTREMES_FULL_HISTORY_SQL = _long_sql("measurements", "MIN")
