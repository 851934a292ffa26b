"""Row filters over observations. All are plain predicates, so Catalyst pushes
them into the Parquet scan where the columns allow."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import local_date


def for_stations(df: DataFrame, ids: Iterable[str] | None) -> DataFrame:
    """Keep the listed stations; ``None`` keeps every station."""
    if ids is None:
        return df
    return df.where(F.col("station_id").isin(list(ids)))


def qc_passed(df: DataFrame) -> DataFrame:
    """Keep readings whose quality check passed (``qc_status = 1``); null fails."""
    return df.where(F.col("qc_status") == 1)


def non_calm(df: DataFrame) -> DataFrame:
    """Keep readings with a positive average gust; a null gust is dropped."""
    return df.where(F.col("wind_gust_avg") > 0)


def _ntz(value: str | dt.datetime) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def between_times(df: DataFrame, start: str | dt.datetime, end: str | dt.datetime, column: str = "obs_time_local") -> DataFrame:
    """Keep wall-clock times from ``start`` through ``end``, both inclusive."""
    return df.where(F.col(column).between(_ntz(start), _ntz(end)))


def in_trailing_window(df: DataFrame, anchors: DataFrame, days: int, date_col: str = "obs_date") -> DataFrame:
    """Keep rows dated from their station's anchor minus ``days`` to the anchor.

    ``anchors`` holds one ``latest_date`` per ``station_id``, which joins the rows. A
    window of ``days`` spans ``days + 1`` dates. Each anchor is spelled out to those
    dates and joined on station and date, so a busy station's rows spread by day.
    """
    first = F.date_sub("latest_date", days)
    dates = anchors.select("station_id", "latest_date", F.explode(F.sequence(first, "latest_date")).alias(date_col))
    return df.join(dates, ["station_id", date_col]).select(*df.columns, "latest_date")


def labelled_on(df: DataFrame, day: str | dt.date, label: str = "rain_in_10_minutes", value: int = 1) -> DataFrame:
    """Rows of one local date whose label equals ``value``."""
    return df.where((local_date() == F.lit(str(day)).cast("date")) & (F.col(label) == value))
