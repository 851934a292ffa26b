"""Default lookup tables: station display labels and monthly climate normals.

Reports take these as DataFrames, so a caller normally passes the
``station_labels`` and ``monthly_normals`` tables of their own deployment. The
defaults below are the labels and normals of the original Metro Manila station
set and serve when no table is at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Station id -> cleaned neighborhood label. Two stations share one label.
DEFAULT_STATION_LABELS: list[tuple[str, str]] = [
    ("IPARAAQU3", "Don Bosco Better Living, Paranaque City"),
    ("IPARAA10", "Merville-Sun Valley, Paranaque City"),
    ("IBULACAN2", "Pandi, Bulacan"),
    ("IMAKAT1", "Poblacion, Makati City"),
    ("IRIZBULA2", "Poblacion, Makati City"),
    ("IMETROMA22", "Alabang, Muntinlupa City"),
    ("IMUNTI6", "Tunasan, Muntinlupa City"),
]

# Monthly climate normals in degrees C, January to December: minimum, maximum
# and mean temperature. The mean is stored as published, not derived.
DEFAULT_NORMAL_MIN_TEMP = [23.9, 24.3, 25.3, 26.7, 27.0, 26.5, 25.9, 25.9, 25.7, 25.7, 25.3, 24.6]
DEFAULT_NORMAL_MAX_TEMP = [29.9, 30.7, 32.1, 33.8, 33.6, 32.8, 31.5, 31.0, 31.2, 31.4, 31.3, 30.3]
DEFAULT_NORMAL_AVG_TEMP = [26.9, 27.5, 28.7, 30.3, 30.3, 29.7, 28.7, 28.5, 28.4, 28.6, 28.3, 27.4]

STATION_LABELS_DDL = "station_id STRING, cleaned_neighborhood STRING"
MONTHLY_NORMALS_DDL = "month INT, normal_min_temp DOUBLE, normal_max_temp DOUBLE, normal_avg_temp DOUBLE"


def default_station_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_STATION_LABELS, STATION_LABELS_DDL)


def default_monthly_normals(spark: SparkSession) -> DataFrame:
    rows = [
        (month, lo, hi, avg)
        for month, lo, hi, avg in zip(
            range(1, 13), DEFAULT_NORMAL_MIN_TEMP, DEFAULT_NORMAL_MAX_TEMP, DEFAULT_NORMAL_AVG_TEMP
        )
    ]
    return spark.createDataFrame(rows, MONTHLY_NORMALS_DDL)
