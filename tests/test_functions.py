"""Column expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt


from pluvio.functions import calendar_parts, date_text, local_date, shift_days, time_gap_seconds
from pluvio.lookups import default_monthly_normals, default_station_labels


def test_time_expressions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 9, 28, 23, 59, 59), dt.datetime(2023, 9, 28, 23, 55, 0)), (None, dt.datetime(2023, 1, 1))],
        "t TIMESTAMP_NTZ, u TIMESTAMP_NTZ",
    )
    parts = calendar_parts("t")
    r = df.select(
        local_date("t").alias("d"), shift_days(local_date("t"), -28).alias("back"), date_text("t").alias("txt"),
        time_gap_seconds("t", "u").alias("gap"), *[v.alias(k) for k, v in parts.items()],
    ).collect()
    assert r[0].d == dt.date(2023, 9, 28) and r[0].back == dt.date(2023, 8, 31) and r[0].txt == "20230928"
    assert r[0].gap == 299.0 and (r[0].month, r[0].day, r[0].hour, r[0].minute) == (9, 28, 23, 59)
    assert r[1].d is None and r[1].gap is None


def test_default_lookups(spark):
    normals = {r.month: r for r in default_monthly_normals(spark).collect()}
    assert len(normals) == 12
    assert (normals[8].normal_avg_temp, normals[9].normal_avg_temp) == (28.5, 28.4)
    labels = default_station_labels(spark)
    assert labels.count() == 7 and labels.select("cleaned_neighborhood").distinct().count() == 6
