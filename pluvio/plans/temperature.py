"""Daily temperature reports.

``daily_temperature_report`` puts each station's recent daily temperature, heat
index and wind chill summaries beside the station's registry entry, its display
label and the climate normals of the month. The other functions are its parts,
usable on their own.

Plan shape: the anchor dates come from a two-column aggregate with map-side
combining; the trailing-window filter joins that per-station table (broadcast
once sized); one aggregation over QC-passed rows gives the statistics; one
equi-join and one grouping on (station, day) find the times of the minima; the
remaining joins are with per-station and per-month lookups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.operators.aggregates import latest_dates, qc_daily_summary, with_minimum_times
from pluvio.operators.filters import for_stations, in_trailing_window
from pluvio.operators.joins import with_monthly_normals, with_neighborhood, with_station_metadata
from pluvio.sources import tables
from pluvio.sources.sinks import write_csv

REPORT_COLUMNS = [
    "station_id", "neighborhood", "country", "latitude", "longitude", "obs_date",
    "min_temp", "min_temp_obs_time", "min_heat_index", "min_heat_index_obs_time",
    "min_wind_chill", "min_wind_chill_obs_time", "avg_temp", "avg_heat_index", "avg_wind_dir",
    "max_temp", "max_heat_index", "max_wind_chill", "cleaned_neighborhood",
    "normal_min_temp", "normal_max_temp", "normal_avg_temp",
]

STATS_COLUMNS = [
    "station_id", "obs_date", "qc_rows", "min_temp", "max_temp", "avg_temp",
    "min_heat_index", "max_heat_index", "avg_heat_index", "min_wind_chill", "max_wind_chill", "avg_wind_dir",
]

MINIMUM_TIME_COLUMNS = [
    "station_id", "obs_date", "min_temp", "min_temp_obs_time", "min_heat_index",
    "min_heat_index_obs_time", "min_wind_chill", "min_wind_chill_obs_time",
]

_READINGS = ["qc_status", "temperature_avg", "heat_index_avg", "wind_chill_avg", "wind_direction_avg"]


def station_latest_dates(measurements: DataFrame) -> DataFrame:
    """Date of each station's most recent observation: the anchor of the
    trailing report windows. Every row counts, whatever its QC status."""
    return latest_dates(measurements)


def trailing_observations(measurements: DataFrame, days: int = 28) -> DataFrame:
    """Every observation inside its station's trailing window of ``days`` days
    (``days + 1`` dates), anchored on the station's latest date. No QC filter."""
    anchors = latest_dates(measurements)
    rows = measurements.select("id", "station_id", OBS_TIME, "qc_status").withColumn("obs_date", local_date())
    return in_trailing_window(rows, anchors, days).select(
        "id", "station_id", OBS_TIME, "qc_status", "obs_date", "latest_date"
    )


def daily_station_stats(measurements: DataFrame) -> DataFrame:
    """Per station and day, statistics of QC-passed readings (see
    ``qc_daily_summary``) with the number of rows counted."""
    rows = measurements.select("station_id", OBS_TIME, *_READINGS).withColumn("obs_date", local_date())
    return qc_daily_summary(rows).select(*STATS_COLUMNS)


def daily_minimum_times(measurements: DataFrame) -> DataFrame:
    """Per station and day, the QC-passed minima of temperature, heat index and
    wind chill, each with the earliest time any row recorded that value."""
    rows = measurements.select("station_id", OBS_TIME, *_READINGS).withColumn("obs_date", local_date())
    return with_minimum_times(rows, qc_daily_summary(rows)).select(*MINIMUM_TIME_COLUMNS)


def daily_temperature_report(
    measurements: DataFrame,
    stations: DataFrame,
    labels: DataFrame,
    normals: DataFrame,
    days: int | None = 28,
    ids: Iterable[str] | None = None,
) -> DataFrame:
    """Daily summaries for each station's last ``days`` days, enriched.

    ``days=None`` keeps every date. ``ids=None`` keeps every station. The
    anchor of a station's window is its latest date over all rows, taken
    before the QC filter. Statistics use QC-passed rows; minimum times look at
    rows of any status (see ``with_minimum_times``).
    """
    m = for_stations(measurements, ids)
    rows = m.select("station_id", OBS_TIME, *_READINGS).withColumn("obs_date", local_date())
    if days is not None:
        rows = in_trailing_window(rows, latest_dates(m), days).drop("latest_date")
    summary = with_minimum_times(rows, qc_daily_summary(rows))
    enriched = with_station_metadata(summary, stations)
    enriched = with_neighborhood(enriched, labels)
    enriched = with_monthly_normals(enriched, normals, "obs_date")
    return enriched.select(*REPORT_COLUMNS)


def export_daily_temperature_report(report: DataFrame, path: str) -> None:
    """Write the report as CSV with a header, ordered by date, then station."""
    write_csv(report.orderBy("obs_date", "station_id"), path)


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.read_measurements(spark, tables_dir),
        tables.read_stations(spark, tables_dir),
        tables.read_station_labels(spark, tables_dir),
        tables.read_monthly_normals(spark, tables_dir),
    )


def run_station_latest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_latest_dates(tables.read_measurements(spark, tables_dir))


def run_trailing_28_day_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_observations(tables.read_measurements(spark, tables_dir), 28)


def run_daily_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_station_stats(tables.read_measurements(spark, tables_dir))


def run_daily_minimum_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_minimum_times(tables.read_measurements(spark, tables_dir))


def run_daily_temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_temperature_report(*_inputs(spark, tables_dir), days=28)


def run_daily_temperature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_temperature_report(*_inputs(spark, tables_dir), days=None)


# The same results stated in SQL (DuckDB) over tables registered under their own
# names, for the tests. They are written as correlated lookups rather than the
# Spark plan's joins, so that the two are independent statements of one result.
STATION_LATEST_DATES_SQL = """
SELECT station_id, CAST(MAX(obs_time_local) AS DATE) AS latest_date
FROM measurements GROUP BY station_id
"""

TRAILING_28_DAY_OBSERVATIONS_SQL = """
SELECT m.id, m.station_id, m.obs_time_local, m.qc_status,
       CAST(m.obs_time_local AS DATE) AS obs_date,
       (SELECT CAST(MAX(x.obs_time_local) AS DATE) FROM measurements x WHERE x.station_id = m.station_id) AS latest_date
FROM measurements m
WHERE CAST(m.obs_time_local AS DATE) >=
      (SELECT CAST(MAX(x.obs_time_local) AS DATE) FROM measurements x WHERE x.station_id = m.station_id) - INTERVAL 28 DAY
"""

DAILY_STATION_STATS_SQL = """
SELECT station_id, CAST(obs_time_local AS DATE) AS obs_date, COUNT(*) AS qc_rows,
       MIN(temperature_avg) AS min_temp, MAX(temperature_avg) AS max_temp, AVG(temperature_avg) AS avg_temp,
       MIN(heat_index_avg) AS min_heat_index, MAX(heat_index_avg) AS max_heat_index,
       AVG(heat_index_avg) AS avg_heat_index,
       MIN(wind_chill_avg) AS min_wind_chill, MAX(wind_chill_avg) AS max_wind_chill,
       AVG(wind_direction_avg) AS avg_wind_dir
FROM measurements WHERE qc_status = 1
GROUP BY 1, 2
"""

_MIN_TIMES_SQL_BODY = """
WITH days AS (
  SELECT station_id, CAST(obs_time_local AS DATE) AS obs_date,
         MIN(temperature_avg) AS min_temp, MIN(heat_index_avg) AS min_heat_index,
         MIN(wind_chill_avg) AS min_wind_chill, MAX(temperature_avg) AS max_temp,
         MAX(heat_index_avg) AS max_heat_index, MAX(wind_chill_avg) AS max_wind_chill,
         AVG(temperature_avg) AS avg_temp, AVG(heat_index_avg) AS avg_heat_index,
         AVG(wind_direction_avg) AS avg_wind_dir
  FROM {source} WHERE qc_status = 1 GROUP BY 1, 2
), timed AS (
  SELECT d.*,
    (SELECT MIN(x.obs_time_local) FROM measurements x WHERE x.station_id = d.station_id
       AND CAST(x.obs_time_local AS DATE) = d.obs_date AND x.temperature_avg = d.min_temp) AS min_temp_obs_time,
    (SELECT MIN(x.obs_time_local) FROM measurements x WHERE x.station_id = d.station_id
       AND CAST(x.obs_time_local AS DATE) = d.obs_date AND x.heat_index_avg = d.min_heat_index) AS min_heat_index_obs_time,
    (SELECT MIN(x.obs_time_local) FROM measurements x WHERE x.station_id = d.station_id
       AND CAST(x.obs_time_local AS DATE) = d.obs_date AND x.wind_chill_avg = d.min_wind_chill) AS min_wind_chill_obs_time
  FROM days d
)
"""

DAILY_MINIMUM_TIMES_SQL = _MIN_TIMES_SQL_BODY.format(source="measurements") + """
SELECT station_id, obs_date, min_temp, min_temp_obs_time, min_heat_index, min_heat_index_obs_time,
       min_wind_chill, min_wind_chill_obs_time
FROM timed
"""

_REPORT_SELECT = """
SELECT t.station_id, s.neighborhood, s.country, s.latitude, s.longitude, t.obs_date,
       t.min_temp, t.min_temp_obs_time, t.min_heat_index, t.min_heat_index_obs_time,
       t.min_wind_chill, t.min_wind_chill_obs_time, t.avg_temp, t.avg_heat_index, t.avg_wind_dir,
       t.max_temp, t.max_heat_index, t.max_wind_chill,
       (SELECT l.cleaned_neighborhood FROM station_labels l WHERE l.station_id = t.station_id) AS cleaned_neighborhood,
       n.normal_min_temp, n.normal_max_temp, n.normal_avg_temp
FROM timed t
LEFT JOIN (SELECT DISTINCT station_id, neighborhood, country, latitude, longitude FROM stations) s
  ON s.station_id = t.station_id
LEFT JOIN monthly_normals n ON n.month = MONTH(t.obs_date)
"""

DAILY_TEMPERATURE_HISTORY_SQL = _MIN_TIMES_SQL_BODY.format(source="measurements") + _REPORT_SELECT

DAILY_TEMPERATURE_REPORT_SQL = (
    _MIN_TIMES_SQL_BODY.format(
        source="""(SELECT m.* FROM measurements m WHERE CAST(m.obs_time_local AS DATE) >=
            (SELECT CAST(MAX(x.obs_time_local) AS DATE) FROM measurements x WHERE x.station_id = m.station_id)
            - INTERVAL 28 DAY)"""
    )
    + _REPORT_SELECT
)
