"""History ingest: landed responses to canonical observation rows.

``ingest_history`` flattens every accepted landing into the 35 canonical
columns with landing lineage and a global 0-based ``row_index``.
``ingest_landings`` is the resumable writer: it adds the rows of landings
not yet in its ledger to the observations table and their rejects to a quarantine
table, so a job stopped midway and started again neither skips nor repeats a
landing. ``plan_history_exports`` cuts the flattened rows into one indexed
export per fetch plan, and ``upsert_measurements`` merges fresh rows into an
existing observations table by station and UTC time; ``merge_into_measurements``
does so for a stored table, of which it rewrites only the dates that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schema as S
from pluvio.functions.time import utc_date
from pluvio.operators.windows import with_row_index
from pluvio.session import keep
from pluvio.sources import tables
from pluvio.sources.dated_table import DatedTable
from pluvio.sources.payloads import (
    flatten_history,
    history_landing_status,
    history_path_parts,
    parse_landings,
    rejected_history_payloads,
)
from pluvio.sources.requests import history_requests
from pluvio.sources.sinks import write_indexed_csv
from pluvio.streaming.state import BatchLog, complete_batches

LINEAGE = ["source", "fetched_at", "item_index"]
OBSERVATION_COLUMNS = [*LINEAGE, *S.CANONICAL_COLUMNS, "tz", "epoch"]
INDEXED_COLUMNS = [*LINEAGE, "row_index", *S.CANONICAL_COLUMNS, "tz", "epoch"]
EXPORT_COLUMNS = ["plan_id", "export_name", "row_index", "request_date", "item_index",
                  *S.CANONICAL_COLUMNS, "tz", "epoch"]
INDEX_ORDER = ["station_id", "obs_time_utc", "fetched_at", "source", "item_index"]


def with_ingest_index(rows: DataFrame) -> DataFrame:
    """Add ``row_index``: the 0-based position by station, UTC time (nulls
    first), fetch time, source and item position. Rows are numbered per
    station-day and offset by the sizes of the station-days before them."""
    keyed = rows.withColumn("__utc_day", F.to_date("obs_time_utc"))
    order = [F.col(c).asc_nulls_first() for c in INDEX_ORDER]
    indexed = with_row_index(keyed, [], order, [["station_id"], ["station_id", "__utc_day"]])
    return indexed.drop("__utc_day")


def ingest_history(payloads: DataFrame) -> DataFrame:
    """Canonical rows of every accepted landing, with lineage and ``row_index``.

    The index reads the rows twice (numbering and chunk sizes), so the
    flattened rows are kept once rather than parsed twice."""
    return with_ingest_index(keep(flatten_history(payloads))).select(*INDEXED_COLUMNS)


def export_name(station: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """``<station>_<start>_<end>_observations_data.csv`` with ISO dates."""
    return F.concat_ws(
        "_", station, F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"), F.lit("observations_data.csv")
    )


def ingest_landings(spark: SparkSession, payloads: DataFrame, observations_path: str, quarantine_path: str,
                    exports_path: str | None = None, ledger_path: str | None = None) -> int:
    """Add the landings not yet ingested to the observations and quarantine tables, and
    return how many there were; optionally write indexed CSV exports.

    The ledger (``<observations_path>-ledger`` by default) lists every finished landing,
    those with an empty array too, so no body is parsed twice. Each run writes one
    ``batch`` of rows, one of rejects, and last its part of the ledger: a run stopped
    before that is done anew under the same number.

    Exports hold all rows of each station that got new ones since the last exports, one
    folder per station and the date range of its landings, below the run's ``batch``.
    """
    keys = ["source", "fetched_at"]
    observations = BatchLog(spark, observations_path, _ddl(flatten_history(payloads)))
    quarantine = BatchLog(spark, quarantine_path, _ddl(rejected_history_payloads(payloads)))
    ledger = BatchLog(spark, ledger_path or f"{observations_path.rstrip('/')}-ledger", "source STRING, fetched_at TIMESTAMP, item_count BIGINT")
    finished = complete_batches(spark, ledger.root)
    newest = finished[-1] if finished else -1
    parsed = keep(parse_landings(payloads.join(ledger.read().select(*keys), keys, "left_anti")))
    added = parsed.count()
    if added:
        newest += 1
        observations.write(flatten_history(parsed), newest)
        quarantine.write(rejected_history_payloads(parsed), newest)
        ledger.write(history_landing_status(parsed).select(*keys, "item_count").distinct(), newest)
    if exports_path:
        exported = complete_batches(spark, exports_path)
        changed = observations.read(after=exported[-1] if exported else None, through=newest).select(F.col("station_id").alias("changed")).distinct()
        if not changed.isEmpty():
            rows = observations.read(through=newest)
            rows = rows.join(changed, rows["station_id"].eqNullSafe(changed["changed"]), "left_semi")
            write_station_exports(rows, f"{exports_path.rstrip('/')}/batch={newest}")
    return added


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def write_station_exports(rows: DataFrame, path: str) -> None:
    """Indexed CSV exports, one folder per station and the date range its
    landings cover, each numbered from 0 in ``INDEX_ORDER``."""
    parts = history_path_parts()
    dated = rows.withColumn("__day", parts["request_date"])
    span = dated.groupBy("station_id").agg(F.min("__day").alias("__start"), F.max("__day").alias("__end"))
    named = dated.join(span, "station_id", "left").withColumn(
        "export_name", export_name(F.col("station_id"), F.col("__start"), F.col("__end"))
    )
    named = named.withColumn("__utc_day", F.to_date("obs_time_utc"))
    order = [F.col(c).asc_nulls_first() for c in INDEX_ORDER]
    indexed = with_row_index(named, ["export_name"], order, [["export_name", "station_id", "__utc_day"]])
    write_indexed_csv(indexed.select("export_name", "row_index", *OBSERVATION_COLUMNS), path, partition_by=["export_name"])


def plan_history_exports(plans: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per fetch plan, the canonical rows of its requested days: for each day,
    the items of the latest accepted landing (by fetch time, then source),
    numbered per plan by date and item position. Overlapping plans repeat rows."""
    parsed = keep(parse_landings(payloads))
    status = history_landing_status(parsed).where(F.col("station_id").isNotNull())
    best = F.max(F.when(F.col("accepted"), F.struct("fetched_at", "source")))
    latest = status.groupBy("station_id", "request_date").agg(best.alias("__best")).where(F.col("__best").isNotNull())
    latest = latest.select(
        F.col("station_id").alias("__req_station"), "request_date",
        F.col("__best.fetched_at").alias("fetched_at"), F.col("__best.source").alias("source"),
    )
    # An empty latest landing selects no rows, even if an older one had some.
    chosen = flatten_history(parsed).join(latest, ["source", "fetched_at"], "inner")
    # Copies of one landing (same source and fetch time) hold the same items.
    chosen = chosen.dropDuplicates(["source", "fetched_at", "item_index"])
    requests = history_requests(plans).select(
        "plan_id", F.col("station_id").alias("__req_station"), "request_date"
    ).join(plans.select("plan_id", "start_date", "end_date"), "plan_id")
    joined = requests.join(chosen, ["__req_station", "request_date"], "inner")
    joined = joined.withColumn("export_name", export_name(F.col("__req_station"), F.col("start_date"), F.col("end_date")))
    indexed = with_row_index(joined, ["plan_id"], ["request_date", "item_index"], [["plan_id", "request_date"]])
    return indexed.select(*EXPORT_COLUMNS)


def write_plan_exports(exports: DataFrame, path: str) -> None:
    """One indexed CSV folder per export name."""
    write_indexed_csv(exports, path, partition_by=["export_name"])


def upsert_measurements(target: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merge fresh history rows into an observations table.

    Incoming rows need a station and a UTC time; per (station, UTC time) the
    item of the latest landing, then the greatest array position, wins. Every
    target row whose key matches no incoming row stays as it is (repeats
    included, and rows without a UTC time never match); each incoming key adds
    exactly one row and replaces all target rows with that key. Kept rows keep
    their ids; a replaced key reuses the smallest id it had, and new keys get
    ids above the table's largest, so merging the same input again changes
    nothing.
    """
    return _merged(target, _latest_incoming(payloads), target.agg(F.coalesce(F.max("id"), F.lit(0))).scalar())


_KEY = ["station_id", "obs_time_utc"]


def _latest_incoming(payloads: DataFrame) -> DataFrame:
    """The one row that counts for each incoming station and UTC time, kept for several uses."""
    incoming = flatten_history(payloads).where(F.col("station_id").isNotNull() & F.col("obs_time_utc").isNotNull())
    pick = F.max(F.struct("fetched_at", "item_index", *S.CANONICAL_COLUMNS)).alias("__r")
    latest = incoming.groupBy(*_KEY).agg(pick)
    return keep(latest.select(*[F.col(f"__r.{c}").alias(c) for c in S.CANONICAL_COLUMNS]))


def _merged(target: DataFrame, latest: DataFrame, top: Column) -> DataFrame:
    """``target`` with the ``latest`` rows in place of those of the same key; new keys get
    ids above ``top``."""
    # Only target rows whose key is incoming matter for the replaced ids, so
    # the grouping runs on the semi-join of the target with the incoming keys.
    target_keys = (
        target.where(F.col("obs_time_utc").isNotNull())
        .join(latest.select(*_KEY), _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(F.min("id").alias("__old_id"))
    )
    kept = target.join(latest.select(*_KEY), _KEY, "left_anti")
    merged = latest.join(target_keys, _KEY, "left")
    new_keys = merged.where(F.col("__old_id").isNull())
    new_keys = with_row_index(
        new_keys.withColumn("__day", F.to_date("obs_time_utc")), [], _KEY, [["station_id"], ["station_id", "__day"]], "__n"
    ).drop("__day")
    new_keys = new_keys.withColumn("id", top + F.col("__n") + 1)
    replaced = merged.where(F.col("__old_id").isNotNull()).withColumn("id", F.col("__old_id"))
    cols = ["id", *S.CANONICAL_COLUMNS]
    return kept.select(*cols).unionByName(replaced.select(*cols)).unionByName(new_keys.select(*cols))


def measurements_table(spark: SparkSession, table_root: str) -> DatedTable:
    """The observations table stored below ``table_root``, by UTC date."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.MEASUREMENTS_SCHEMA.fields)
    return DatedTable(spark, table_root, ddl, utc_date())


def _changed_days(current: DataFrame, latest: DataFrame) -> list:
    """UTC dates on which some incoming row is new, differs from the stored one, or stands
    for several."""
    values = F.struct(*S.CANONICAL_COLUMNS)
    stored = current.groupBy(*_KEY).agg(F.count("*").alias("n"), F.min(values).alias("stored"))
    same = (F.col("n") == 1) & F.col("stored").eqNullSafe(values)
    changed = latest.join(stored, _KEY, "left").where(~F.coalesce(same, F.lit(False)))
    return [r[0] for r in changed.select(utc_date()).distinct().collect()]


def merge_into_measurements(spark: SparkSession, table_root: str, payloads: DataFrame,
                            initial: DataFrame | None = None) -> int:
    """Merge landed history rows into a stored observations table (see ``upsert_measurements``).

    Only the UTC dates of incoming rows are read, and only those on which something
    changes are written again; merging the same input twice writes no rows. A new table
    starts from ``initial``. A merge that stops midway leaves the last version in place,
    and the next one does its work. Returns the version committed.
    """
    table = measurements_table(spark, table_root)
    if table.version() is None:
        start = spark.createDataFrame([], S.MEASUREMENTS_SCHEMA) if initial is None else initial
        return table.replace(upsert_measurements(start, payloads))
    latest = _latest_incoming(payloads)
    touched = [r[0] for r in latest.select(utc_date()).distinct().collect()]
    days = _changed_days(table.read(touched), latest)
    if not days:
        return table.replace(None)
    return table.replace(_merged(table.read(days), latest.where(utc_date().isin(days)), F.lit(table.top_id())), days)


def read_measurements_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of a table written by ``merge_into_measurements``."""
    return measurements_table(spark, table_root).read()


def run_ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(tables.read_history_payloads(spark, tables_dir))


def run_plan_history_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_history_exports(tables.read_fetch_plans(spark, tables_dir), tables.read_history_payloads(spark, tables_dir))


def run_upsert_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_measurements(tables.read_measurements(spark, tables_dir), tables.read_history_payloads(spark, tables_dir))
