"""Reading observations from the relational database the reports query.

Reads are split over ``num_partitions`` parallel JDBC connections by ranges
of the table's ``id`` column, and a local-time range becomes a ``WHERE`` clause
that Spark pushes to the database. Wall-clock times are read as
``TIMESTAMP_NTZ`` (``preferTimestampNTZ``) so no time zone shifts them; the UTC
column is then reinterpreted as an instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.filters import between_times


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def _utc_instants(df: DataFrame) -> DataFrame:
    if "obs_time_utc" in df.columns:
        text = F.concat(F.date_format("obs_time_utc", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
        return df.withColumn("obs_time_utc", F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    return df


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of one SQL query, read over a single connection."""
    return _utc_instants(_reader(spark, url, properties).option("query", query).load())


def read_measurements_table(
    spark: SparkSession,
    url: str,
    table: str = "measurements",
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    id_bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """All columns of the observations table, optionally only local times from
    ``start`` through ``end`` (both inclusive).

    With ``id_bounds`` (the smallest and largest id, e.g. from a catalog) the
    read is split into ``num_partitions`` id ranges; rows outside the bounds
    are still read, by the first and last partitions.
    """
    reader = _reader(spark, url, properties).option("dbtable", table)
    if id_bounds is not None:
        lo, hi = id_bounds
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if start is not None and end is not None:
        df = between_times(df, start, end)
    return _utc_instants(df)


def write_measurements_table(df: DataFrame, url: str, table: str = "measurements", mode: str = "append",
                             properties: dict[str, str] | None = None) -> None:
    """Write observations to a database table over parallel connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
