"""Enrichment joins with the station registry and lookup tables.

The registry and label tables hold at most one or a few rows per station, and
the normals one row per month. None is hinted except the normals, whose month
key bounds them to twelve rows; the others are broadcast by the planner only
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
are joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_METADATA = ["station_id", "neighborhood", "country", "latitude", "longitude"]


def with_station_metadata(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add neighborhood, country and position of each station.

    Identical registry rows collapse; a station registered twice with different
    values gets one output row per registration. An unregistered station keeps
    one row with null metadata.
    """
    registry = stations.select(*STATION_METADATA).distinct()
    return df.join(registry, "station_id", "left")


def with_neighborhood(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``cleaned_neighborhood`` by exact station id; null when unlisted."""
    return df.join(labels.select("station_id", "cleaned_neighborhood"), "station_id", "left")


def with_monthly_normals(df: DataFrame, normals: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add the three climate normals of the month of ``date_col``."""
    lookup = normals.select(
        F.col("month").cast("int").alias("__month"), "normal_min_temp", "normal_max_temp", "normal_avg_temp"
    )
    out = df.withColumn("__month", F.month(date_col))
    return out.join(F.broadcast(lookup), "__month", "left").drop("__month")
