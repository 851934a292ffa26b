"""The chunked window operators equal plain windows on generated series,
including chunks shorter than the look-ahead, repeated times and empty days."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pluvio.operators.windows import with_neighbors, with_row_index


def series(spark, seed: int, n: int = 600):
    """Made-up readings: a few stations, gaps from 0 s to several days."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        st = rnd.choice(["IA1", "IA1", "IA1", "IB2", "IC3"])
        rows.append((i, st, rnd.random()))
    t = {s: dt.datetime(2023, 1, 31, 22, 0) for s in ("IA1", "IB2", "IC3")}
    out = []
    for i, st, u in rows:
        step = 0 if u < 0.05 else (3 * 86400 if u > 0.97 else rnd.choice([239, 240, 300, 301, 3600]))
        t[st] = t[st] + dt.timedelta(seconds=step)
        rate = None if rnd.random() < 0.1 else round(rnd.random() * 5, 2)
        out.append((i, st, t[st], rate))
    rnd.shuffle(out)
    return spark.createDataFrame(out, "id BIGINT, station_id STRING, t TIMESTAMP_NTZ, rate DOUBLE")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("levels", [1, 2])
def test_neighbors_equal_plain_window(spark, seed, levels):
    df = series(spark, seed)
    chunks = [F.to_date("t"), F.trunc("t", "month")][:levels]
    lags = {"prev_t": ("t", 1), "prev2_rate": ("rate", 2)}
    leads = {f"r{k}": ("rate", k) for k in (1, 2, 4, 6)}
    got = with_neighbors(df, ["station_id"], ["t", "id"], chunks, lags=lags, leads=leads)
    w = Window.partitionBy("station_id").orderBy("t", "id")
    exp = df
    for name, (src, k) in lags.items():
        exp = exp.withColumn(name, F.lag(src, k).over(w))
    for name, (src, k) in leads.items():
        exp = exp.withColumn(name, F.lead(src, k).over(w))
    cols = ["id", *lags, *leads]
    assert got.select(cols).exceptAll(exp.select(cols)).count() == 0
    assert exp.select(cols).exceptAll(got.select(cols)).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_row_index_equals_row_number(spark, seed):
    df = series(spark, seed).withColumn("d", F.to_date("t"))
    order = [F.col("station_id"), F.col("t"), F.col("id")]
    got = with_row_index(df, [], order, [["station_id"], ["station_id", "d"]])
    exp = df.withColumn("row_index", F.row_number().over(Window.orderBy(*order)) - 1)
    assert got.select("id", "row_index").exceptAll(exp.select("id", "row_index")).count() == 0
    per = with_row_index(df, ["station_id"], ["t", "id"], [["station_id", "d"]], "pos")
    exp2 = df.withColumn("pos", F.row_number().over(Window.partitionBy("station_id").orderBy("t", "id")) - 1)
    assert per.select("id", "pos").exceptAll(exp2.select("id", "pos")).count() == 0


def test_row_index_with_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, "A", None), (3, "A", dt.date(2023, 1, 1)), (4, None, dt.date(2023, 1, 2)), (5, "B", None)],
        "id BIGINT, k STRING, d DATE",
    )
    got = with_row_index(df, [], [F.col("k").asc_nulls_first(), F.col("d").asc_nulls_first(), "id"], [["k"], ["k", "d"]])
    assert [r.id for r in got.orderBy("row_index").collect()] == [1, 4, 2, 3, 5]
    assert [r.row_index for r in got.orderBy("row_index").collect()] == [0, 1, 2, 3, 4]


def test_neighbors_across_quarter_day_chunks(spark):
    df = series(spark, 9, n=800)
    chunked = df.withColumn("c", F.unix_date(F.to_date("t")) * 4 + F.floor(F.hour("t") / 6))
    order = Window.partitionBy("station_id").orderBy("t", "id")
    leads = {f"r{k}": ("rate", k) for k in (2, 6)}
    got = with_neighbors(chunked, ["station_id"], ["t", "id"], [F.col("c")], lags={"p": ("t", 1)}, leads=leads)
    exp = df.withColumns({"p": F.lag("t", 1).over(order), **{n: F.lead(s, k).over(order) for n, (s, k) in leads.items()}})
    cols = ["id", "p", "r2", "r6"]
    assert got.select(cols).exceptAll(exp.select(cols)).count() == 0
    assert exp.select(cols).exceptAll(got.select(cols)).count() == 0
