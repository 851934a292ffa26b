"""Reports on fetch requests and the responses that landed for them.

They answer: what was requested, what landed unusable and why, which
requested station-days still lack a usable response (to drive re-fetching),
and how complete each fetch plan is. Requests and landings are both reduced to
one row per station-day before they meet, so the join is between two
aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources import tables
from pluvio.sources.payloads import history_landing_status, rejected_current_payloads, rejected_history_payloads
from pluvio.sources.requests import current_requests, history_requests, requested_days
from pluvio.sources.sinks import write_table


def landed_station_days(payloads: DataFrame) -> DataFrame:
    """Per station-day named by landing paths: whether any landing was
    accepted, and the item count of the latest accepted landing (by
    ``fetched_at``, then ``source``)."""
    status = history_landing_status(payloads).where(F.col("station_id").isNotNull())
    latest = F.max(
        F.when(F.col("accepted"), F.struct("fetched_at", "source", "item_count"))
    )
    return status.groupBy("station_id", "request_date").agg(
        F.max(F.col("accepted").cast("int")).cast("boolean").alias("any_accepted"),
        latest.getField("item_count").alias("latest_item_count"),
    )


def missing_history_responses(plans: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requested station-days with no accepted landing, with the number of
    plans requesting each and whether some landing covered it but was rejected."""
    requested = history_requests(plans).groupBy("station_id", "request_date").agg(
        F.count(F.lit(1)).alias("plan_count")
    )
    landed = landed_station_days(payloads)
    joined = requested.join(landed, ["station_id", "request_date"], "left")
    missing = joined.where(~F.coalesce(F.col("any_accepted"), F.lit(False)))
    return missing.select(
        "station_id", "request_date", "plan_count", F.col("any_accepted").isNotNull().alias("has_rejected_landing")
    )


def fetch_plan_coverage(plans: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per plan: requested days, days landed usable, days landed only as
    rejects, days never landed, and observations in the latest accepted
    landing of each usable day. accepted + rejected + missing = requested."""
    days = history_requests(plans).join(landed_station_days(payloads), ["station_id", "request_date"], "left")
    per_plan = days.groupBy("plan_id").agg(
        F.count(F.when(F.col("any_accepted"), 1)).alias("accepted_days"),
        F.count(F.when(~F.col("any_accepted"), 1)).alias("rejected_days"),
        F.count(F.when(F.col("any_accepted").isNull(), 1)).alias("missing_days"),
        F.sum(F.when(F.col("any_accepted"), F.col("latest_item_count"))).alias("observation_count"),
    )
    out = requested_days(plans).join(per_plan, "plan_id", "left")
    return out.select(
        "plan_id",
        "station_id",
        "requested_days",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("accepted_days", "rejected_days", "missing_days", "observation_count")],
    )


def quarantine_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected landings, with their reasons, to a quarantine table."""
    write_table(rejects, path, mode="append")


def run_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_requests(tables.read_fetch_plans(spark, tables_dir))


def run_current_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_requests(tables.read_watchlists(spark, tables_dir))


def run_rejected_history_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_history_payloads(tables.read_history_payloads(spark, tables_dir))


def run_rejected_current_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_current_payloads(tables.read_current_payloads(spark, tables_dir))


def run_missing_history_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_history_responses(tables.read_fetch_plans(spark, tables_dir), tables.read_history_payloads(spark, tables_dir))


def run_fetch_plan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_plan_coverage(tables.read_fetch_plans(spark, tables_dir), tables.read_history_payloads(spark, tables_dir))


# The same results stated in SQL (DuckDB), for the tests. Validity uses DuckDB's own JSON parser.
_JUDGED_SQL = """
judged AS (
  SELECT source, fetched_at, body,
    CASE WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.observations'), '') <> 'ARRAY' THEN 'no_observations'
    END AS reason
  FROM {table}
)
"""

HISTORY_REQUESTS_SQL = """
SELECT plan_id, station_id, CAST(d AS DATE) AS request_date, strftime(d, '%Y%m%d') AS date_text
FROM fetch_plans, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
"""

CURRENT_REQUESTS_SQL = """
SELECT list_id, CAST(p.pos - 1 AS INTEGER) AS position, p.piece AS station_id
FROM watchlists, LATERAL (SELECT * FROM (SELECT unnest(string_split(station_list, ', ')) AS piece,
                                          generate_subscripts(string_split(station_list, ', '), 1) AS pos)) p
WHERE station_list IS NOT NULL
"""

REJECTED_HISTORY_PAYLOADS_SQL = "WITH " + _JUDGED_SQL.format(table="history_payloads") + """
SELECT source, fetched_at,
  CASE WHEN regexp_matches(source, '([^/]+)/([0-9]{8})\\.json$') AND try_strptime(regexp_extract(source, '([0-9]{8})\\.json$', 1), '%Y%m%d') IS NOT NULL
       THEN regexp_extract(source, '([^/]+)/([0-9]{8})\\.json$', 1) END AS station_id,
  CAST(try_strptime(regexp_extract(source, '/([0-9]{8})\\.json$', 1), '%Y%m%d') AS DATE) AS request_date,
  reason
FROM judged WHERE reason IS NOT NULL
"""

REJECTED_CURRENT_PAYLOADS_SQL = "WITH " + _JUDGED_SQL.format(table="current_payloads") + """
SELECT source, fetched_at,
  CASE WHEN try_strptime(regexp_extract(source, '/([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S') IS NOT NULL
       THEN regexp_extract(source, '([^/]+)/([0-9]{8}_[0-9]{6})\\.json$', 1) END AS station_id,
  try_strptime(regexp_extract(source, '/([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S') AS fetch_time_local,
  reason
FROM judged WHERE reason IS NOT NULL
"""

_PAIRS_SQL = """
req AS (
  SELECT plan_id, station_id, CAST(d AS DATE) AS request_date
  FROM fetch_plans, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
), land AS (
  SELECT regexp_extract(source, '([^/]+)/([0-9]{8})\\.json$', 1) AS station_id,
         CAST(try_strptime(regexp_extract(source, '/([0-9]{8})\\.json$', 1), '%Y%m%d') AS DATE) AS request_date,
         source, fetched_at, reason IS NULL AS accepted,
         CASE WHEN reason IS NULL THEN json_array_length(body, '$.observations') END AS n
  FROM judged
)
"""

MISSING_HISTORY_RESPONSES_SQL = "WITH " + _JUDGED_SQL.format(table="history_payloads") + "," + _PAIRS_SQL + """
SELECT r.station_id, r.request_date, COUNT(*) AS plan_count,
  EXISTS (SELECT 1 FROM land l WHERE l.station_id = r.station_id AND l.request_date = r.request_date) AS has_rejected_landing
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM land l WHERE l.station_id = r.station_id AND l.request_date = r.request_date AND l.accepted)
GROUP BY r.station_id, r.request_date
"""

FETCH_PLAN_COVERAGE_SQL = "WITH " + _JUDGED_SQL.format(table="history_payloads") + "," + _PAIRS_SQL + """
, per_day AS (
  SELECT r.plan_id, r.request_date,
    EXISTS (SELECT 1 FROM land l WHERE l.station_id = r.station_id AND l.request_date = r.request_date AND l.accepted) AS ok,
    EXISTS (SELECT 1 FROM land l WHERE l.station_id = r.station_id AND l.request_date = r.request_date) AS landed,
    (SELECT n FROM land l WHERE l.station_id = r.station_id AND l.request_date = r.request_date AND l.accepted
       ORDER BY fetched_at DESC, source DESC LIMIT 1) AS n
  FROM req r
)
SELECT p.plan_id, p.station_id,
  CASE WHEN p.start_date <= p.end_date THEN datediff('day', p.start_date, p.end_date) + 1 ELSE 0 END AS requested_days,
  (SELECT COUNT(*) FROM per_day d WHERE d.plan_id = p.plan_id AND d.ok) AS accepted_days,
  (SELECT COUNT(*) FROM per_day d WHERE d.plan_id = p.plan_id AND NOT d.ok AND d.landed) AS rejected_days,
  (SELECT COUNT(*) FROM per_day d WHERE d.plan_id = p.plan_id AND NOT d.landed) AS missing_days,
  (SELECT COALESCE(SUM(n), 0) FROM per_day d WHERE d.plan_id = p.plan_id AND d.ok) AS observation_count
FROM fetch_plans p
"""
