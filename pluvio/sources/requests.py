"""Expansion of fetch plans and watchlists into individual API requests.

The fetching itself is outside Spark: these tables say what should be (or
should have been) fetched, and the payload reports compare them with what
landed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio import schema as S

LIST_SEPARATOR = ", "


def history_requests(plans: DataFrame) -> DataFrame:
    """One request per plan and day from ``start_date`` through ``end_date``.

    A reversed range or a null date requests nothing (``sequence`` alone would
    count down). Repeated or overlapping plans each keep their own rows.
    """
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    days = F.when(valid, F.sequence(F.col("start_date"), F.col("end_date"), F.expr("INTERVAL 1 DAY")))
    out = plans.select("plan_id", "station_id", F.explode(days).alias("request_date"))
    return out.withColumn("date_text", F.date_format("request_date", S.REQUEST_DATE_FORMAT))


def requested_days(plans: DataFrame) -> DataFrame:
    """Number of days each plan requests: 0 for a reversed or open range."""
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    n = F.when(valid, F.datediff("end_date", "start_date") + 1).otherwise(0)
    return plans.select("plan_id", "station_id", n.cast("long").alias("requested_days"))


def current_requests(watchlists: DataFrame, separator: str = LIST_SEPARATOR) -> DataFrame:
    """One request per watchlist entry, in list order (``position`` 0-based).

    Lists split on the exact separator text and pieces are kept verbatim: no
    trimming, case change or removal of repeats and empty pieces. A null list
    gives no rows; an empty list gives one empty piece.
    """
    pieces = F.split(F.col("station_list"), F.lit(re.escape(separator)), -1)
    return watchlists.select(
        "list_id", F.posexplode(pieces).alias("position", "station_id")
    ).withColumn("position", F.col("position").cast("int"))
