"""Orderings for exports and previews.

Reports themselves are unordered DataFrames; these are applied at the sink or
for a quick look. ``preview`` keeps only the top rows per task before merging,
so it never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import OBS_TIME


def order_by_date(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Ascending date, then station."""
    return df.orderBy(F.col(date_col).asc(), F.col("station_id").asc())


def order_rose(df: DataFrame, bin_col: str = "avg_wind_dir_bin") -> DataFrame:
    """Ascending label, date and bin, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in ("cleaned_neighborhood", "obs_date_local", bin_col)])


def order_by_time(df: DataFrame) -> DataFrame:
    """Ascending local time, ties by id."""
    return df.orderBy(F.col(OBS_TIME).asc(), F.col("id").asc())


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 10, last: bool = False) -> DataFrame:
    """The first ``n`` rows in ``order_by``, or the last ``n`` with ``last``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if last:
        cols = [c.desc() for c in cols]
    return df.orderBy(*cols).limit(n)
