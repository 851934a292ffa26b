"""Wind roses: how often the wind came from each direction, per day.

Rows pass the QC filter and must show a positive average gust (calm readings
carry no direction). Each station's window is anchored on its latest date over
all its rows, taken before those filters. Counts are aggregated per station,
day and bin first, so the later label join, pooling and per-day totals run on
at most a few dozen rows per station-day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME, local_date
from pluvio.functions.wind import compass_point, direction_bin
from pluvio.operators.aggregates import direction_counts, latest_dates
from pluvio.operators.filters import for_stations, in_trailing_window, non_calm, qc_passed
from pluvio.operators.joins import with_neighborhood
from pluvio.operators.windows import with_group_total, with_percentage
from pluvio.sources import tables
from pluvio.sources.sinks import write_indexed_csv
from pluvio.operators.windows import with_row_index

DATE_COL = "obs_date_local"


def _kept_rows(measurements: DataFrame) -> DataFrame:
    rows = measurements.select("station_id", OBS_TIME, "qc_status", "wind_direction_avg", "wind_gust_avg")
    return non_calm(qc_passed(rows)).withColumn(DATE_COL, local_date())


def direction_frequency(
    measurements: DataFrame,
    labels: DataFrame,
    bin_expr: Column,
    bin_col: str,
    days: int | None = 56,
    ids: Iterable[str] | None = None,
    by_label: bool = False,
) -> DataFrame:
    """Occurrence, daily total and percentage frequency of each direction bin.

    With ``by_label`` the stations sharing a cleaned label pool, and unlisted
    stations pool under a null label; otherwise each station stands alone and
    carries its label.
    """
    m = for_stations(measurements, ids)
    counts = direction_counts(_kept_rows(m).withColumn(bin_col, bin_expr), ["station_id"], DATE_COL, bin_col)
    if days is not None:  # the window applies to the counts, which are few
        counts = in_trailing_window(counts, latest_dates(m), days, DATE_COL).drop("latest_date")
    return frequency_from_counts(counts, labels, bin_col, by_label)


def frequency_from_counts(counts: DataFrame, labels: DataFrame, bin_col: str, by_label: bool = False) -> DataFrame:
    """Totals and percentages from per-station ``occurrence`` counts by
    ``obs_date_local`` and ``bin_col``, with labels attached or pooled."""
    counts = with_neighborhood(counts, labels)
    if by_label:
        keys = ["cleaned_neighborhood"]
        counts = counts.groupBy("cleaned_neighborhood", DATE_COL, bin_col).agg(
            F.sum("occurrence").cast("long").alias("occurrence")
        )
    else:
        keys = ["station_id", "cleaned_neighborhood"]
    counts = with_group_total(counts, [keys[0], DATE_COL], "occurrence", "total")
    counts = with_percentage(counts, "occurrence", "total", "frequency")
    return counts.select(*keys, DATE_COL, bin_col, "occurrence", "total", "frequency")


def wind_rose(measurements: DataFrame, labels: DataFrame, days: int | None = 56,
              ids: Iterable[str] | None = None) -> DataFrame:
    """Per station and day, frequency of each 10-degree bin (truncated, so 19
    falls in 10; 360 is a bin of its own; a null direction is a null bin)."""
    return direction_frequency(measurements, labels, direction_bin(), "avg_wind_dir_bin", days, ids)


def wind_rose_by_neighborhood(measurements: DataFrame, labels: DataFrame, days: int | None = 56,
                              ids: Iterable[str] | None = None) -> DataFrame:
    """As ``wind_rose`` but pooled per cleaned neighborhood label."""
    return direction_frequency(measurements, labels, direction_bin(), "avg_wind_dir_bin", days, ids, by_label=True)


def daily_compass_frequency(measurements: DataFrame, labels: DataFrame, days: int | None = 56,
                            ids: Iterable[str] | None = None) -> DataFrame:
    """Per station and day, frequency of each of the eight compass points."""
    return direction_frequency(measurements, labels, compass_point(), "compass_point", days, ids)


def wind_rose_by_neighborhood_compass(measurements: DataFrame, labels: DataFrame, days: int | None = 56,
                                      ids: Iterable[str] | None = None) -> DataFrame:
    """As ``daily_compass_frequency`` but pooled per cleaned neighborhood label."""
    return direction_frequency(measurements, labels, compass_point(), "compass_point", days, ids, by_label=True)


def export_wind_rose(rose: DataFrame, path: str) -> None:
    """Indexed CSV ordered by label, date and bin, nulls first.

    The index is a global 0-based position, numbered per station-day inside
    the label order so that no task sorts the whole table.
    """
    order = [F.col(c).asc_nulls_first() for c in ("cleaned_neighborhood", DATE_COL, "avg_wind_dir_bin")]
    order += [F.col(c).asc_nulls_first() for c in rose.columns if c not in ("cleaned_neighborhood", DATE_COL, "avg_wind_dir_bin")]
    indexed = with_row_index(rose, [], order, [["cleaned_neighborhood"], ["cleaned_neighborhood", DATE_COL]])
    write_indexed_csv(indexed, path)


def run_wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_rose(tables.read_measurements(spark, tables_dir), tables.read_station_labels(spark, tables_dir), 56)


def run_wind_rose_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_rose(tables.read_measurements(spark, tables_dir), tables.read_station_labels(spark, tables_dir), None)


def run_wind_rose_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_rose_by_neighborhood(
        tables.read_measurements(spark, tables_dir), tables.read_station_labels(spark, tables_dir), 56
    )


def run_daily_compass_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_compass_frequency(
        tables.read_measurements(spark, tables_dir), tables.read_station_labels(spark, tables_dir), 56
    )


def run_wind_rose_by_neighborhood_compass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_rose_by_neighborhood_compass(
        tables.read_measurements(spark, tables_dir), tables.read_station_labels(spark, tables_dir), 56
    )


# The same results stated in SQL (DuckDB), for the tests. Directions are whole degrees, so TRUNC matches the
# Spark floor; per-day totals are a correlated count instead of a window.
_KEPT_SQL = """
kept AS (
  SELECT m.station_id, CAST(m.obs_time_local AS DATE) AS obs_date_local, m.wind_direction_avg AS d
  FROM measurements m
  WHERE m.qc_status = 1 AND m.wind_gust_avg > 0 {window}
)
"""
_WINDOW_56 = """AND CAST(m.obs_time_local AS DATE) >=
      (SELECT CAST(MAX(x.obs_time_local) AS DATE) FROM measurements x WHERE x.station_id = m.station_id) - INTERVAL 56 DAY"""

_ROSE_SQL = """
WITH {kept}, c AS (
  SELECT station_id, obs_date_local, CAST(TRUNC(d / 10) * 10 AS BIGINT) AS avg_wind_dir_bin, COUNT(*) AS occurrence
  FROM kept GROUP BY ALL
), t AS (SELECT station_id, obs_date_local, COUNT(*) AS total FROM kept GROUP BY ALL)
SELECT c.station_id, l.cleaned_neighborhood, c.obs_date_local, c.avg_wind_dir_bin, c.occurrence, t.total,
       ROUND(c.occurrence / t.total * 100, 2) AS frequency
FROM c JOIN t USING (station_id, obs_date_local)
LEFT JOIN station_labels l ON l.station_id = c.station_id
"""

WIND_ROSE_SQL = _ROSE_SQL.format(kept=_KEPT_SQL.format(window=_WINDOW_56))
WIND_ROSE_FULL_HISTORY_SQL = _ROSE_SQL.format(kept=_KEPT_SQL.format(window=""))

WIND_ROSE_BY_NEIGHBORHOOD_SQL = """
WITH {kept}, lk AS (
  SELECT l.cleaned_neighborhood, k.obs_date_local, CAST(TRUNC(k.d / 10) * 10 AS BIGINT) AS b
  FROM kept k LEFT JOIN station_labels l ON l.station_id = k.station_id
), c AS (SELECT cleaned_neighborhood, obs_date_local, b AS avg_wind_dir_bin, COUNT(*) AS occurrence FROM lk GROUP BY ALL),
t AS (SELECT cleaned_neighborhood, obs_date_local, COUNT(*) AS total FROM lk GROUP BY ALL)
SELECT c.cleaned_neighborhood, c.obs_date_local, c.avg_wind_dir_bin, c.occurrence, t.total,
       ROUND(c.occurrence / t.total * 100, 2) AS frequency
FROM c JOIN t ON c.cleaned_neighborhood IS NOT DISTINCT FROM t.cleaned_neighborhood
             AND c.obs_date_local = t.obs_date_local
""".format(kept=_KEPT_SQL.format(window=_WINDOW_56))

DAILY_COMPASS_FREQUENCY_SQL = """
WITH {kept}, p AS (
  SELECT station_id, obs_date_local,
         CASE WHEN d IS NULL THEN NULL
              ELSE (['N','NE','E','SE','S','SW','W','NW'])[CAST(((FLOOR((d + 22.5) / 45) % 8) + 8) % 8 AS INTEGER) + 1]
         END AS compass_point
  FROM kept
), c AS (SELECT station_id, obs_date_local, compass_point, COUNT(*) AS occurrence FROM p GROUP BY ALL),
t AS (SELECT station_id, obs_date_local, COUNT(*) AS total FROM p GROUP BY ALL)
SELECT c.station_id, l.cleaned_neighborhood, c.obs_date_local, c.compass_point, c.occurrence, t.total,
       ROUND(c.occurrence / t.total * 100, 2) AS frequency
FROM c JOIN t USING (station_id, obs_date_local)
LEFT JOIN station_labels l ON l.station_id = c.station_id
""".format(kept=_KEPT_SQL.format(window=_WINDOW_56))

WIND_ROSE_BY_NEIGHBORHOOD_COMPASS_SQL = """
WITH {kept}, p AS (
  SELECT l.cleaned_neighborhood, k.obs_date_local,
         (['N','NE','E','SE','S','SW','W','NW'])[CAST(FLOOR((k.d + 22.5) / 45) AS INTEGER) % 8 + 1] AS compass_point
  FROM kept k LEFT JOIN station_labels l ON l.station_id = k.station_id
), c AS (SELECT cleaned_neighborhood, obs_date_local, compass_point, COUNT(*) AS occurrence FROM p GROUP BY ALL)
SELECT *, CAST(SUM(occurrence) OVER day AS BIGINT) AS total,
       ROUND(occurrence / SUM(occurrence) OVER day * 100, 2) AS frequency
FROM c WINDOW day AS (PARTITION BY cleaned_neighborhood, obs_date_local)
""".format(kept=_KEPT_SQL.format(window=_WINDOW_56))
