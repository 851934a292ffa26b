"""A catalog of storms found from the readings themselves.

Two rainy readings belong to the same storm if they are at most an hour and 50 km apart,
directly or through others. Comparing readings pairwise would cost the square of a storm's
size, so they are first gathered where the answer is certain:

1. Readings in one grid cell and one clock hour are all within reach of each other. One
   grouping, combined before the shuffle, leaves a row per place and hour.
2. In a cell, hours whose readings follow each other within an hour form a spell.
3. A spell is linked with one of another cell if any place of the first is in reach of any
   place of the second while it rains at both. Each place looks for one such partner (a
   semi-join), so no pairs are made, however many stations a storm covers.
4. Storms are the connected components of the spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.places import Grid, distance_km
from pluvio.operators.components import connected_components
from pluvio.session import keep
from pluvio.sources import tables

LEAST_RATE = 2.5  # mm/h, the rate from which rain counts
REACH_KM = 50.0
REACH_MINUTES = 60


def storm_catalog(measurements: DataFrame, least_rate: float = LEAST_RATE, reach_km: float = REACH_KM,
                  reach_minutes: int = REACH_MINUTES) -> DataFrame:
    """One row per storm: ``storm_id`` (the smallest reading id in it), its first and last
    time, how many stations and readings it has, and its greatest rate with the station of
    that reading (ties: the earliest, then the smallest id).

    Readings without a UTC time or position are left out; quality flags play no part.
    """
    grid, reach = Grid(reach_km), reach_minutes * 60_000_000
    rainy = measurements.where(
        (F.col("precipitation_rate") >= least_rate) & F.col("obs_time_utc").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", "station_id", "latitude", "longitude", "obs_time_utc", "precipitation_rate")
    time = F.unix_micros("obs_time_utc")
    places = keep(
        rainy.groupBy("station_id", "latitude", "longitude", F.floor(time / reach).alias("slot"))
        .agg(
            F.min("id").alias("first_id"), F.count("*").alias("readings"),
            F.min("obs_time_utc").alias("start_time"), F.max("obs_time_utc").alias("end_time"),
            F.min(F.struct((-F.col("precipitation_rate")).alias("rate"), "obs_time_utc", "id", "station_id")).alias("peak"),
        )
        .withColumn("cell", grid.cell("latitude", "longitude"))
    )
    spells = keep(_spells(places, reach))
    links = _links(places, spells, grid, reach)
    alone = spells.select(F.col("spell").alias("a"), F.col("spell").alias("b"))
    storms = connected_components(links.union(alone))
    of_spell = places.join(spells, ["cell", "slot"]).join(storms, F.col("spell") == F.col("node"))
    return of_spell.groupBy(F.col("component").alias("storm_id")).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count_distinct("station_id").alias("station_count"), F.sum("readings").alias("reading_count"),
        F.min("peak").alias("peak"),
    ).select(
        "storm_id", "start_time", "end_time", "station_count", "reading_count",
        (-F.col("peak.rate")).alias("peak_rate"), F.col("peak.station_id").alias("peak_station_id"),
    )


def _spells(places: DataFrame, reach: int) -> DataFrame:
    """``cell``, ``slot`` and ``spell``, the smallest reading id of the spell that the hour
    belongs to. A cell has one row per rainy hour, so its window stays small."""
    hours = places.groupBy("cell", "slot").agg(
        F.min("first_id").alias("first_id"), F.min(F.unix_micros("start_time")).alias("first"), F.max(F.unix_micros("end_time")).alias("last")
    )
    in_order = Window.partitionBy("cell").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > reach, F.lit(True))
    numbered = hours.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(in_order))
    return numbered.select("cell", "slot", F.min("first_id").over(Window.partitionBy("cell", "number")).alias("spell"))


def _links(places: DataFrame, spells: DataFrame, grid: Grid, reach: int) -> DataFrame:
    """Pairs (a, b) of spells in different cells with places in reach of each other."""
    near = places.join(spells, ["cell", "slot"]).select(
        F.col("spell").alias("a"), F.col("cell").alias("own_cell"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.unix_micros("end_time").alias("end"), F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"),
        grid.cells_within_reach("latitude", "longitude").alias("cells"),
    )
    near = near.withColumn("cell", F.explode("cells")).where("cell <> own_cell").drop("cells")
    asked = near.join(spells.withColumnRenamed("spell", "b"), ["cell", "slot"]).alias("asked")
    partners = places.select("cell", "slot", "latitude", "longitude", F.unix_micros("start_time").alias("start")).alias("partner")
    in_reach = (
        (F.col("asked.cell") == F.col("partner.cell")) & (F.col("asked.slot") == F.col("partner.slot"))
        & (F.col("start") - F.col("end") <= reach)
        & (distance_km("lat", "lon", "latitude", "longitude") <= grid.reach_km)
    )
    return asked.join(partners, in_reach, "left_semi").select("a", "b").distinct()


def run_storm_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storm_catalog(tables.read_measurements(spark, tables_dir))


# The same result stated in SQL (DuckDB) by comparing all readings, for the tests.
STORM_CATALOG_SQL = """
WITH RECURSIVE r AS (
  SELECT id, station_id, obs_time_utc, precipitation_rate AS rate, epoch_us(obs_time_utc) AS t,
         radians(latitude) AS lat, radians(longitude) AS lon
  FROM measurements
  WHERE precipitation_rate >= 2.5 AND obs_time_utc IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b
  FROM r a JOIN r b ON abs(a.t - b.t) <= 3600000000
  WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 50
), reached AS (
  SELECT a AS id, a AS other FROM links
  UNION
  SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
), storms AS (SELECT id, MIN(other) AS storm_id FROM reached GROUP BY id)
SELECT storm_id, MIN(obs_time_utc) AS start_time, MAX(obs_time_utc) AS end_time, COUNT(DISTINCT station_id) AS station_count,
       COUNT(*) AS reading_count, MAX(rate) AS peak_rate, FIRST(station_id ORDER BY rate DESC, obs_time_utc, id) AS peak_station_id
FROM r JOIN storms USING (id) GROUP BY storm_id
"""
