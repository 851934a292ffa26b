"""The payload reports stated in SQL (DuckDB), for the tests.

DuckDB's own JSON reader parses the bodies here, independently of Spark's, so
these statements check the flattening, the field mapping and the lineage
columns. Tables are registered under their own names.
"""

from __future__ import annotations

from pluvio import schema as S


def _value_sql(path: str, column: str) -> str:
    if column in ("station_id", "neighborhood", "country", "software_type", "tz"):
        return f"json_extract_string(it, '{path}')"
    if column == "obs_time_utc":
        return f"TRY_CAST(json_extract_string(it, '{path}') AS TIMESTAMPTZ)"
    if column == "obs_time_local":
        return f"TRY_CAST(json_extract_string(it, '{path}') AS TIMESTAMP)"
    if column == "qc_status":
        return f"TRY_CAST(json_extract(it, '{path}') AS INTEGER)"
    if column == "epoch":
        return f"TRY_CAST(json_extract(it, '{path}') AS BIGINT)"
    return f"TRY_CAST(json_extract(it, '{path}') AS DOUBLE)"


def _select_list(top: dict[str, str], metric: dict[str, str], extra: dict[str, str]) -> str:
    parts = [f"{_value_sql('$.' + f, c)} AS {c}" for f, c in top.items()]
    parts += [f"{_value_sql('$.metric.' + f, c)} AS {c}" for f, c in metric.items()]
    parts += [f"{_value_sql('$.' + f, c)} AS {c}" for f, c in extra.items()]
    return ",\n    ".join(parts)


def _items_sql(table: str) -> str:
    return f"""
acc AS (
  SELECT source, fetched_at, body FROM {table}
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'
), lists AS (
  SELECT source, fetched_at, json_extract(body, '$.observations[*]') AS arr FROM acc
), items AS (
  SELECT source, fetched_at, unnest(arr) AS it, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_index
  FROM lists
)
"""


_HISTORY_FLAT = (
    "WITH "
    + _items_sql("history_payloads")
    + """, flat AS (
  SELECT source, fetched_at, item_index,
    """
    + _select_list(S.HISTORY_TOP_LEVEL_RENAMES, S.HISTORY_METRIC_RENAMES, {"tz": "tz", "epoch": "epoch"})
    + """
  FROM items
)
"""
)

_CANONICAL = ", ".join(S.CANONICAL_COLUMNS)

INGEST_HISTORY_SQL = _HISTORY_FLAT + f"""
SELECT source, fetched_at, item_index,
  CAST(ROW_NUMBER() OVER (ORDER BY station_id NULLS FIRST, obs_time_utc NULLS FIRST, fetched_at, source, item_index) - 1
       AS BIGINT) AS row_index,
  {_CANONICAL}, tz, epoch
FROM flat
"""

FLATTEN_CURRENT_SQL = (
    "WITH "
    + _items_sql("current_payloads")
    + """
SELECT source, fetched_at, item_index,
    """
    + _select_list(S.CURRENT_TOP_LEVEL_RENAMES, S.CURRENT_METRIC_RENAMES, {})
    + """
FROM items
"""
)

PLAN_HISTORY_EXPORTS_SQL = _HISTORY_FLAT + f"""
, judged AS (
  SELECT source, fetched_at,
         regexp_extract(source, '([^/]+)/([0-9]{{8}})\\.json$', 1) AS st,
         CAST(try_strptime(regexp_extract(source, '/([0-9]{{8}})\\.json$', 1), '%Y%m%d') AS DATE) AS request_date
  FROM acc
), latest AS (
  SELECT j.* FROM judged j
  WHERE j.request_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM judged x WHERE x.st = j.st AND x.request_date = j.request_date
      AND (x.fetched_at > j.fetched_at OR (x.fetched_at = j.fetched_at AND x.source > j.source)))
), chosen AS (
  SELECT DISTINCT l.st, l.request_date, f.* FROM latest l JOIN flat f USING (source, fetched_at)
), req AS (
  SELECT plan_id, station_id AS st, CAST(d AS DATE) AS request_date, start_date, end_date
  FROM fetch_plans, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
)
SELECT r.plan_id,
  r.st || '_' || strftime(r.start_date, '%Y-%m-%d') || '_' || strftime(r.end_date, '%Y-%m-%d') || '_observations_data.csv'
    AS export_name,
  CAST(ROW_NUMBER() OVER (PARTITION BY r.plan_id ORDER BY r.request_date, c.item_index) - 1 AS BIGINT) AS row_index,
  r.request_date, c.item_index, {", ".join("c." + x for x in S.CANONICAL_COLUMNS)}, c.tz, c.epoch
FROM req r JOIN chosen c ON c.st = r.st AND c.request_date = r.request_date
"""

UPSERT_MEASUREMENTS_SQL = _HISTORY_FLAT + f"""
, incoming AS (
  SELECT * FROM flat f
  WHERE station_id IS NOT NULL AND obs_time_utc IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM flat x WHERE x.station_id = f.station_id AND x.obs_time_utc = f.obs_time_utc
      AND (x.fetched_at > f.fetched_at OR (x.fetched_at = f.fetched_at AND x.item_index > f.item_index)))
), one AS (
  SELECT DISTINCT ON (station_id, obs_time_utc) * FROM incoming ORDER BY station_id, obs_time_utc
), old_ids AS (
  SELECT station_id, obs_time_utc, MIN(id) AS old_id FROM measurements
  WHERE obs_time_utc IS NOT NULL GROUP BY ALL
), keyed AS (
  SELECT o.*, k.old_id,
    ROW_NUMBER() OVER (PARTITION BY k.old_id IS NULL ORDER BY o.station_id, o.obs_time_utc) AS n
  FROM one o LEFT JOIN old_ids k USING (station_id, obs_time_utc)
)
SELECT m.id, {", ".join("m." + x for x in S.CANONICAL_COLUMNS)}
FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM one o WHERE o.station_id = m.station_id AND o.obs_time_utc = m.obs_time_utc)
UNION ALL
SELECT CASE WHEN old_id IS NOT NULL THEN old_id
            ELSE (SELECT COALESCE(MAX(id), 0) FROM measurements) + n END AS id,
       {_CANONICAL}
FROM keyed
"""
