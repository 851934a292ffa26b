"""Loading the stored tables of a deployment from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Filters and projections applied later reach the Parquet scan, so callers
    select only what they need.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def read_station_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_labels")


def read_monthly_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_normals").withColumn("month", F.col("month").cast("int"))


def spread_for_parsing(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows out to ``tasks`` partitions before their bodies are parsed.

    Payload bodies are large, and parsing them costs far more than moving them, while
    a table's files may hold many of them in one piece. ``tasks`` is the session's
    ``spark.sql.shuffle.partitions`` unless given.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def read_history_payloads(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    return spread_for_parsing(read_table(spark, tables_dir, "history_payloads"), tasks)


def read_current_payloads(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    return spread_for_parsing(read_table(spark, tables_dir, "current_payloads"), tasks)


def read_fetch_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_plans")


def read_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlists")
