"""Landed API responses: judging, flattening and lineage.

A landing is one row ``(source, fetched_at, body)``: the path the response was
stored under, when it was fetched, and the raw body. History responses cover
one station-day (``.../<station_id>/<yyyyMMdd>.json``); current-conditions
snapshots cover one station at one fetch time
(``.../<station_id>/<yyyyMMdd_HHmmss>.json``, local wall clock).

A body is accepted when it is one complete JSON value that is an object with
an ``observations`` array; an empty array is accepted and yields no rows.
Everything else is rejected with a reason: ``empty`` (blank body),
``not_json`` (HTML pages, bodies cut off mid-transfer) or ``no_observations``
(error objects, missing or null observations). Each landing is judged on its
own, so one bad response never stops the others.

Each array item of an accepted body gives one row. Its fields are read one by one
with fixed types: numbers may also be written as text, and a value that cannot be
read, or is not a finite number, becomes null without losing the rest of the item.
An item that is not an object has null fields only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import schema as S

REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NO_OBSERVATIONS = "no_observations"

_END_MARK = "end-of-body"
_HISTORY_PATH = r"([^/]+)/([0-9]{8})\.json$"
_CURRENT_PATH = r"([^/]+)/([0-9]{8}_[0-9]{6})\.json$"


def _judgement(body: str | Column = "body") -> tuple[Column, Column]:
    """``(reason, observations)``: the rejection reason (null when accepted) and the
    items of an accepted body. ``try_parse_json`` reads the first JSON value of a text
    and ignores what follows, so the body is parsed as the first of two array items;
    if it is not one complete value, the second is not the mark put there."""
    b = F.col(body) if isinstance(body, str) else body
    blank = b.isNull() | b.rlike(r"^\s*$")
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit(f',"{_END_MARK}"]'))), "$", "ARRAY<VARIANT>")
    is_json = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "STRING") == _END_MARK)
    observations = F.try_variant_get(F.get(both, F.lit(0)), "$.observations", "ARRAY<VARIANT>")
    reason = (
        F.when(blank, F.lit(REASON_EMPTY))
        .when(~F.coalesce(is_json, F.lit(False)), F.lit(REASON_NOT_JSON))
        .when(observations.isNull(), F.lit(REASON_NO_OBSERVATIONS))
    )
    return reason, F.when(reason.isNull(), observations)


def rejection_reason(body: str | Column = "body") -> Column:
    """Null for an accepted body, else ``empty``, ``not_json`` or ``no_observations``."""
    return _judgement(body)[0]


def judge_landings(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) to every landing."""
    return payloads.withColumn("reason", rejection_reason())


def history_path_parts(source: str | Column = "source") -> dict[str, Column]:
    """``station_id`` and ``request_date`` named by a history landing path;
    both null when the path does not have the form."""
    s = F.col(source) if isinstance(source, str) else source
    fits = s.rlike(_HISTORY_PATH)
    day = F.try_to_timestamp(F.regexp_extract(s, _HISTORY_PATH, 2), F.lit(S.REQUEST_DATE_FORMAT))
    ok = fits & day.isNotNull()
    return {
        "station_id": F.when(ok, F.regexp_extract(s, _HISTORY_PATH, 1)),
        "request_date": F.when(ok, F.to_date(day)),
    }


def current_path_parts(source: str | Column = "source") -> dict[str, Column]:
    """``station_id`` and ``fetch_time_local`` (wall clock) named by a
    current-conditions landing path; both null when it does not fit."""
    s = F.col(source) if isinstance(source, str) else source
    fits = s.rlike(_CURRENT_PATH)
    text = F.regexp_extract(s, _CURRENT_PATH, 2)
    stamp = F.try_to_timestamp(text, F.lit(S.FETCH_TIME_FORMAT))
    ok = fits & stamp.isNotNull()
    wall = F.make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 5, 2).cast("int"), F.substring(text, 7, 2).cast("int"),
        F.substring(text, 10, 2).cast("int"), F.substring(text, 12, 2).cast("int"), F.substring(text, 14, 2).cast("int"),
    )
    return {
        "station_id": F.when(ok, F.regexp_extract(s, _CURRENT_PATH, 1)),
        "fetch_time_local": F.when(ok, wall),
    }


def parse_landings(payloads: DataFrame) -> DataFrame:
    """Judge and parse every landing in one projection: ``source``,
    ``fetched_at``, ``reason`` (null when accepted) and ``observations``, the
    body's items (null when rejected).

    Reports that use the landings more than once parse them once this way
    and keep the result (see ``pluvio.session.keep``) instead of parsing the
    bodies in every branch of their plan.
    """
    reason, observations = _judgement()
    return payloads.select("source", "fetched_at", reason.alias("reason"), observations.alias("observations"))


def _parsed(payloads: DataFrame) -> DataFrame:
    if "observations" in payloads.columns and "body" not in payloads.columns:
        return payloads
    return parse_landings(payloads)


def _items(payloads: DataFrame) -> DataFrame:
    """One row per array item of the accepted landings.

    Acceptance is folded into the generator input rather than applied as a
    filter before it, so the optimizer keeps the parsing where the rows are
    (after any redistribution) instead of moving a parsing filter into the
    scan; rows of rejected or empty landings are dropped after the generator.
    """
    parsed = _parsed(payloads)
    exploded = parsed.select("source", "fetched_at", F.posexplode_outer("observations").alias("item_index", "__item"))
    return exploded.where(F.col("item_index").isNotNull())


def _text_field(name: str) -> Column:
    return F.try_variant_get("__item", f"$.{name}", "STRING")


def _typed_items(payloads: DataFrame, body_schema: T.StructType) -> DataFrame:
    """``_items`` with the fields of ``body_schema`` read in one pass over each item, as ``__fields``."""
    item = body_schema["observations"].dataType.elementType
    return _items(payloads).withColumn("__fields", F.try_variant_get("__item", "$", item.simpleString()))


def _field(path: str, kind: T.DataType) -> Column:
    value = F.col(f"__fields.{path}")
    return F.when(F.abs(value) < float("inf"), value) if isinstance(kind, T.DoubleType) else value


def _flat_columns(body_schema: T.StructType, top: dict[str, str], metric: dict[str, str]) -> list[Column]:
    item = body_schema["observations"].dataType.elementType
    cols = []
    for field, name in top.items():
        c = _field(field, item[field].dataType)
        if name == "obs_time_utc":
            c = c.try_cast("timestamp")
        elif name == "obs_time_local":
            c = c.try_cast("timestamp_ntz")
        cols.append(c.alias(name))
    for field, name in metric.items():
        cols.append(_field(f"metric.{field}", item["metric"].dataType[field].dataType).alias(name))
    return cols


def flatten_history(payloads: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """One row per observation item of every accepted history landing.

    Columns: ``source``, ``fetched_at``, ``item_index`` (0-based array
    position), the 35 canonical observation columns, ``tz`` and ``epoch``,
    then any ``extra_fields`` (further top-level item fields, as text). A
    source landed twice contributes both landings.
    """
    items = _typed_items(payloads, S.HISTORY_BODY_SCHEMA)
    return items.select(
        "source",
        "fetched_at",
        F.col("item_index").cast("int").alias("item_index"),
        *_flat_columns(S.HISTORY_BODY_SCHEMA, S.HISTORY_TOP_LEVEL_RENAMES, S.HISTORY_METRIC_RENAMES),
        *[_field(f, S.HISTORY_BODY_SCHEMA["observations"].dataType.elementType[f].dataType).alias(f) for f in ("tz", "epoch")],
        *[_text_field(f).alias(f) for f in extra_fields if f not in ("tz", "epoch")],
    )


def flatten_current(payloads: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """One typed row per item of every accepted current-conditions landing,
    with ``source``, ``fetched_at`` and ``item_index`` as lineage, then any
    ``extra_fields`` as text."""
    items = _typed_items(payloads, S.CURRENT_BODY_SCHEMA)
    known = set(S.CURRENT_TOP_LEVEL_RENAMES)
    return items.select(
        "source",
        "fetched_at",
        F.col("item_index").cast("int").alias("item_index"),
        *_flat_columns(S.CURRENT_BODY_SCHEMA, S.CURRENT_TOP_LEVEL_RENAMES, S.CURRENT_METRIC_RENAMES),
        *[_text_field(f).alias(f) for f in extra_fields if f not in known],
    )


def rejected_history_payloads(payloads: DataFrame) -> DataFrame:
    """History landings that cannot be used, with the reason and the
    station-day their path names. Takes raw landings or the output of
    ``parse_landings``."""
    judged = payloads if "reason" in payloads.columns else judge_landings(payloads)
    judged = judged.where(F.col("reason").isNotNull())
    parts = history_path_parts()
    return judged.select("source", "fetched_at", parts["station_id"].alias("station_id"),
                         parts["request_date"].alias("request_date"), "reason")


def rejected_current_payloads(payloads: DataFrame) -> DataFrame:
    """Current-conditions landings that cannot be used, with the reason, and
    the station and local fetch time their path names."""
    judged = judge_landings(payloads).where(F.col("reason").isNotNull())
    parts = current_path_parts()
    return judged.select("source", "fetched_at", parts["station_id"].alias("station_id"),
                         parts["fetch_time_local"].alias("fetch_time_local"), "reason")


def history_landing_status(payloads: DataFrame) -> DataFrame:
    """Per landing: the station-day it covers, whether it was accepted and how
    many items its observations array holds (null when rejected). Takes raw
    landings or the output of ``parse_landings``."""
    parts = history_path_parts()
    if "observations" in payloads.columns and "body" not in payloads.columns:
        accepted = F.col("reason").isNull()
        count = F.when(accepted, F.size("observations"))
    else:
        reason, observations = _judgement()
        accepted = reason.isNull()
        count = F.when(accepted, F.size(observations))
    return payloads.select(
        "source",
        "fetched_at",
        parts["station_id"].alias("station_id"),
        parts["request_date"].alias("request_date"),
        accepted.alias("accepted"),
        count.cast("long").alias("item_count"),
    )
