"""Window operators that stay bounded per task when one station dominates.

A plain ``Window.partitionBy("station_id").orderBy(...)`` sends a station's
whole history to one task and sorts it there. When one station holds a large
share of all rows that task becomes the job. The operators here split each
partition into ordered chunks (a station-day, say), do the ordered work inside
chunks, and stitch chunk borders together from a small table of border rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sentinel(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("0001-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("0001-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _keyed(df: DataFrame, cols: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add never-null stand-ins for ``cols`` (value or a sentinel, plus a null
    flag), so that windows, groupings and joins can all use plain equality on
    the same columns. Then a join after a window on those columns needs no
    second shuffle, and null keys still match each other exactly once."""
    types = {f.name: f.dataType for f in df.schema.fields}
    added, names = {}, []
    for i, c in enumerate(cols):
        v, n = f"{prefix}k{i}", f"{prefix}n{i}"
        added[v] = F.coalesce(F.col(c), _sentinel(types[c]))
        added[n] = F.col(c).isNull()
        names += [v, n]
    return df.withColumns(added), names


def with_neighbors(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    chunks: Sequence[Column],
    lags: dict[str, tuple[str, int]] | None = None,
    leads: dict[str, tuple[str, int]] | None = None,
    _depth: int = 0,
) -> DataFrame:
    """Add lag and lead columns over each partition's full ordering.

    ``lags``/``leads`` map an output name to ``(source column, offset)``; the
    result equals ``F.lag(src, k)`` / ``F.lead(src, k)`` over
    ``Window.partitionBy(*partition_by).orderBy(*order_by)``. ``order_by`` names
    columns that form a total order within a partition.

    ``chunks`` are expressions, finest first, that never decrease along the
    ordering (for observations: the local date, then the month). Rows are
    sorted only within a partition and its finest chunk. The first and last
    rows of every chunk form a much smaller border table, whose own neighbors
    are found the same way with the next coarser chunk, or with a plain window
    once no chunk is left. Each chunk then learns the rows just before and just
    after it from one row of a per-chunk table.
    """
    lags = dict(lags or {})
    leads = dict(leads or {})
    if not chunks:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        cols = {name: F.lag(src, k).over(w) for name, (src, k) in lags.items()}
        cols.update({name: F.lead(src, k).over(w) for name, (src, k) in leads.items()})
        return df.withColumns(cols)

    p = f"__nb{_depth}_"
    chunk, rn, cnt = f"{p}chunk", f"{p}rn", f"{p}cnt"
    max_lead = max([k for _, k in leads.values()], default=0)
    max_lag = max([k for _, k in lags.values()], default=0)
    lead_srcs = sorted({src for src, _ in leads.values()})
    lag_srcs = sorted({src for src, _ in lags.values()})
    chunk_key = [*partition_by, chunk]

    d, keys = _keyed(df.withColumn(chunk, chunks[0]), chunk_key, p)
    w_chunk = Window.partitionBy(*keys).orderBy(*order_by)
    inside = {rn: F.row_number().over(w_chunk), cnt: F.count(F.lit(1)).over(Window.partitionBy(*keys))}
    inside.update({f"{p}in_{name}": F.lag(src, k).over(w_chunk) for name, (src, k) in lags.items()})
    inside.update({f"{p}in_{name}": F.lead(src, k).over(w_chunk) for name, (src, k) in leads.items()})
    d = d.withColumns(inside)

    # Border rows: the first max_lead and last max_lag rows of every chunk.
    # The rows after a chunk's last row, in border order, are exactly the rows
    # that follow it overall (up to max_lead of them), and likewise before.
    # The first row carries the chunk's lags and the last row its leads, so
    # both are kept whenever they are needed.
    head = max(max_lead, 1 if max_lag else 0)
    tail = max(max_lag, 1 if max_lead else 0)
    needed = sorted(set(lead_srcs) | set(lag_srcs))
    keep = list(dict.fromkeys([*partition_by, *order_by, *needed]))
    borders = d.where((F.col(rn) <= head) | (F.col(rn) > F.col(cnt) - tail)).select(*keep, *keys, rn, cnt)
    border_leads = {f"{p}lead_{s}_{j}": (s, j) for s in lead_srcs for j in range(1, max_lead + 1)}
    border_lags = {f"{p}lag_{s}_{j}": (s, j) for s in lag_srcs for j in range(1, max_lag + 1)}
    borders = with_neighbors(borders, partition_by, order_by, chunks[1:], border_lags, border_leads, _depth + 1)

    aggs = []
    if max_lead:
        after = F.array(
            *[F.struct(*[F.col(f"{p}lead_{s}_{j}").alias(s) for s in lead_srcs]) for j in range(1, max_lead + 1)]
        )
        aggs.append(F.first(F.when(F.col(rn) == F.col(cnt), after), ignorenulls=True).alias(f"{p}after"))
    if max_lag:
        before = F.array(
            *[F.struct(*[F.col(f"{p}lag_{s}_{j}").alias(s) for s in lag_srcs]) for j in range(1, max_lag + 1)]
        )
        aggs.append(F.first(F.when(F.col(rn) == 1, before), ignorenulls=True).alias(f"{p}before"))
    per_chunk = borders.groupBy(*keys).agg(*aggs)

    out = d.join(per_chunk, keys, "left")
    stitched = {}
    for name, (src, k) in lags.items():
        outside = F.get(F.col(f"{p}before"), F.lit(k) - F.col(rn)).getField(src)
        stitched[name] = F.when(F.col(rn) - k >= 1, F.col(f"{p}in_{name}")).otherwise(outside)
    for name, (src, k) in leads.items():
        outside = F.get(F.col(f"{p}after"), F.col(rn) + k - F.col(cnt) - 1).getField(src)
        stitched[name] = F.when(F.col(rn) + k <= F.col(cnt), F.col(f"{p}in_{name}")).otherwise(outside)
    out = out.withColumns(stitched)
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def _exclusive_prefix_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    coarser: Sequence[Sequence[str]],
    out_col: str,
) -> DataFrame:
    """Sum of ``weight`` over the rows before each row, per partition.

    ``coarser`` lists column groups (coarse to fine, each a prefix of
    ``order_by``) that split a partition into ordered chunks, so that no single
    window sorts a whole partition when it is large.
    """
    if not coarser:
        w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("long"))
    chunk_cols = [c for c in coarser[-1] if c not in partition_by]
    key = [*partition_by, *chunk_cols]
    rest = [c for c in order_by if c not in key]
    keyed, kcols = _keyed(df, key, f"__ps{len(coarser)}_")
    local = _exclusive_prefix_sum(keyed, kcols, rest, weight, [], "__local")
    totals = keyed.groupBy(*kcols, *key).agg(F.sum(weight).alias("__w"))
    totals = _exclusive_prefix_sum(totals, partition_by, chunk_cols, "__w", coarser[:-1], "__chunk_off")
    out = local.join(totals.drop(*key, "__w"), kcols, "left").drop(*kcols)
    return out.withColumn(out_col, (F.col("__local") + F.col("__chunk_off")).cast("long")).drop(
        "__local", "__chunk_off"
    )


def with_row_index(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    levels: Sequence[Sequence[str]],
    index_col: str = "row_index",
) -> DataFrame:
    """0-based position of each row in ``order_by`` within ``partition_by``.

    Equivalent to ``row_number() - 1`` over
    ``Window.partitionBy(*partition_by).orderBy(*order_by)`` but without sorting
    a whole partition (or, with no partition columns, the whole table) in one
    task. ``levels`` name column groups, coarse to fine, whose values are a
    leading part of the ordering; rows are numbered inside the finest group and
    offset by the sizes of the groups before it, which are themselves summed
    level by level.
    """
    finest = [c for c in levels[-1] if c not in partition_by]
    key = [*partition_by, *finest]
    keyed, kcols = _keyed(df, key, "__ri_")
    w = Window.partitionBy(*kcols).orderBy(*order_by)
    numbered = keyed.withColumn("__rn", F.row_number().over(w))
    counts = keyed.groupBy(*kcols, *key).agg(F.count(F.lit(1)).alias("__n"))
    offsets = _exclusive_prefix_sum(counts, partition_by, finest, "__n", levels[:-1], "__off")
    out = numbered.join(offsets.drop(*key, "__n"), kcols, "left").drop(*kcols)
    return out.withColumn(index_col, (F.col("__off") + F.col("__rn") - 1).cast("long")).drop("__rn", "__off")


def with_group_total(df: DataFrame, keys: Sequence[str], value: str, out_col: str) -> DataFrame:
    """Sum of ``value`` over all rows sharing ``keys`` (an aggregated table)."""
    return df.withColumn(out_col, F.sum(value).over(Window.partitionBy(*keys)).cast("long"))


def with_percentage(df: DataFrame, part: str, whole: str, out_col: str, digits: int = 2) -> DataFrame:
    """``part / whole * 100`` rounded half away from zero to ``digits``."""
    return df.withColumn(out_col, F.round(F.col(part) / F.col(whole) * 100, digits))
