"""Structured Streaming jobs that keep the reports current as data lands.

Each job reads a stream of landed files (observations in load order, or
landed payloads in any order), and a ``foreachBatch`` sink merges every
micro-batch into state kept under the job's folder:

- mergeable state (per-day counts, windowed rows, per-day extremes,
  per-station anchors, latest snapshots) is a ``CompactingLog``: each batch
  appends only its own combined rows, and every few batches the parts are
  merged into a new base version;
- append-only outputs keep one ``BatchLog`` folder per batch.

Every write is named by the batch id and overwritten on replay, so a batch
replayed after a failure leaves exactly the same state.

Within a batch all work is ordinary DataFrame work: aggregates combine inside
map tasks before shuffling, and no state is held per station in one task.
The streaming checkpoint (offsets and commits) lives in ``<root>/checkpoint``;
restarting a job with the same root resumes where it stopped.

``result()`` of each job gives the report as of the newest complete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio import schema as S
from pluvio.functions.time import OBS_TIME, local_date
from pluvio.functions.wind import direction_bin
from pluvio.operators.aggregates import direction_counts, latest_dates
from pluvio.operators.filters import in_trailing_window, non_calm, qc_passed
from pluvio.plans import extremes as X
from pluvio.plans.current import best_snapshots, snapshot_candidates, snapshot_points, MAP_COLUMNS
from pluvio.plans.labels import rain_training_set
from pluvio.plans.temperature import daily_temperature_report
from pluvio.plans.wind import DATE_COL, frequency_from_counts
from pluvio.sources.payloads import flatten_current, flatten_history, parse_landings, rejected_history_payloads
from pluvio.sources.tables import spread_for_parsing
from pluvio.streaming.state import BatchLog, CompactingLog, VersionedTable


def measurement_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Observations landing as Parquet files, oldest file first;
    ``files_per_batch`` caps the files one micro-batch takes."""
    reader = spark.readStream.schema(S.MEASUREMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def payload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed payload rows ``(source, fetched_at, body)`` as Parquet files."""
    reader = spark.readStream.schema(S.PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class _Job:
    """Shared start logic: one ``foreachBatch`` sink with a checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the query. ``available_now`` processes what has landed and
        stops; otherwise it triggers every ``processing_time``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


class WindRoseStream(_Job):
    """The per-station wind rose over each station's last ``days`` days.

    State: per-station anchor dates (max-merged) and per station-day-bin
    counts of kept rows (sum-merged), each a ``CompactingLog``: a batch
    appends only its own anchors and counts. Compaction drops the counts of
    days that have fallen out of their station's window as its anchor
    advanced; the result applies the same window, so late rows for such days
    never count.
    """

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame, days: int = 56, compact_every: int = 10):
        super().__init__(spark, root)
        self.labels = labels
        self.days = days
        self.anchors = CompactingLog(spark, f"{self.root}/state/anchors", "station_id STRING, latest_date DATE",
                                     compact_every)
        self.counts = CompactingLog(
            spark,
            f"{self.root}/state/counts",
            "station_id STRING, obs_date_local DATE, avg_wind_dir_bin BIGINT, occurrence BIGINT",
            compact_every,
        )

    @staticmethod
    def _anchors(parts: DataFrame) -> DataFrame:
        return parts.groupBy("station_id").agg(F.max("latest_date").alias("latest_date"))

    def _counts(self, parts: DataFrame, anchors: DataFrame) -> DataFrame:
        summed = parts.groupBy("station_id", DATE_COL, "avg_wind_dir_bin").agg(
            F.sum("occurrence").cast("long").alias("occurrence")
        )
        return in_trailing_window(summed, anchors, self.days, DATE_COL).drop("latest_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("station_id", OBS_TIME, "qc_status", "wind_gust_avg", "wind_direction_avg").persist()
        try:
            kept = non_calm(qc_passed(batch)).withColumn(DATE_COL, local_date()).withColumn(
                "avg_wind_dir_bin", direction_bin()
            )
            self.anchors.append(latest_dates(batch), batch_id)
            self.counts.append(direction_counts(kept, ["station_id"], DATE_COL, "avg_wind_dir_bin"), batch_id)
        finally:
            batch.unpersist()
        if self.counts.due(batch_id):
            anchors = self._anchors(self.anchors.read(through=batch_id))
            self.anchors.compact(anchors, batch_id)
            self.counts.compact(self._counts(self.counts.read(through=batch_id), anchors), batch_id)

    def result(self) -> DataFrame:
        counts = self._counts(self.counts.read(), self._anchors(self.anchors.read()))
        return frequency_from_counts(counts, self.labels, "avg_wind_dir_bin")


_TEMPERATURE_ROWS = ["station_id", OBS_TIME, "qc_status", "temperature_avg", "heat_index_avg", "wind_chill_avg",
                     "wind_direction_avg"]


class DailyTemperatureStream(_Job):
    """The daily temperature report over each station's last ``days`` days.

    State: the raw readings, as a ``CompactingLog`` to which each batch
    appends its own rows; compaction keeps only rows inside their station's
    window. The row holding a station's latest time is always inside its
    window, so the anchors follow from the state itself, and the report over
    the state equals the report over all rows: late rows inside the window
    revise their day, rows of days that left the window drop out.
    """

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame, labels: DataFrame, normals: DataFrame,
                 days: int = 28, compact_every: int = 10):
        super().__init__(spark, root)
        self.stations, self.labels, self.normals, self.days = stations, labels, normals, days
        self.rows = CompactingLog(
            spark,
            f"{self.root}/state/rows",
            "station_id STRING, obs_time_local TIMESTAMP_NTZ, qc_status INT, temperature_avg DOUBLE, "
            "heat_index_avg DOUBLE, wind_chill_avg DOUBLE, wind_direction_avg DOUBLE",
            compact_every,
        )

    def _in_window(self, rows: DataFrame) -> DataFrame:
        dated = rows.withColumn("__day", local_date())
        return in_trailing_window(dated, latest_dates(rows), self.days, "__day").select(*_TEMPERATURE_ROWS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.append(batch.select(*_TEMPERATURE_ROWS), batch_id)
        if self.rows.due(batch_id):
            self.rows.compact(self._in_window(self.rows.read(through=batch_id)), batch_id)

    def result(self) -> DataFrame:
        return daily_temperature_report(self.rows.read(), self.stations, self.labels, self.normals, self.days)


class DailyExtremesStream(_Job):
    """Daily rainfall and extremes with their times over the whole history.

    State: wide rows of ``struct(value, time)`` extremes per station-day, as
    a ``CompactingLog``: each batch appends its own per-day extremes, and
    merging (a min/max per parameter, idempotent) folds them into the base
    every few batches, so a late row updates its day wherever it falls.
    """

    def __init__(self, spark: SparkSession, root: str, parameters=X.ALL_PARAMETERS, pressure_direction: str = "min",
                 compact_every: int = 10):
        super().__init__(spark, root)
        self.specs = X.extreme_specs(parameters, pressure_direction)
        fields = ", ".join(f"{a} STRUCT<value: DOUBLE, time: TIMESTAMP_NTZ>" for a, *_ in self.specs)
        self.wide = CompactingLog(spark, f"{self.root}/state/daily", f"station_id STRING, obs_day DATE, {fields}",
                                  compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.wide.append(X.daily_extremes_wide(X.extreme_rows(batch, self.specs), self.specs), batch_id)
        if self.wide.due(batch_id):
            self.wide.compact(X.merge_daily_extremes_wide(self.wide.read(through=batch_id), self.specs), batch_id)

    def result(self) -> DataFrame:
        return X.daily_extremes_long(X.merge_daily_extremes_wide(self.wide.read(), self.specs), self.specs)


class RainLabelStream(_Job):
    """Rain labels kept current as observations arrive, late ones included.

    A row's labels depend on the row before it and the six after it in its
    station's time order. A batch can therefore only change labels in the
    station-days it touches, the six non-empty days before each of them and
    the one after. Per batch the job:

    1. appends the batch's rows to a row log partitioned by local date;
    2. merges per station-day row counts (the chunk table, one row per
       station-day) and numbers each station's days in order;
    3. relabels the affected days from their rows plus one more day on each
       side for context (six after, one before), read from the row log by
       date partition;
    4. appends the new labels of the affected days as a revision.

    The current labels are each row's newest revision.
    """

    CONTEXT_BEFORE = 6
    CONTEXT_AFTER = 1

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        fields = [f for f in S.MEASUREMENTS_SCHEMA.fields]
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        self.rows = BatchLog(spark, f"{self.root}/state/rows", f"{ddl}, obs_date DATE", partition_by=["obs_date"])
        self.days = VersionedTable(spark, f"{self.root}/state/days", "station_id STRING, obs_date DATE, n BIGINT")
        label_ddl = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in rain_training_set(self.spark.createDataFrame([], ddl)).schema.fields
        )
        self.revisions = BatchLog(spark, f"{self.root}/state/labels", label_ddl)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Dealt by date, each date of a batch is one file, whatever the number of tasks.
        self.rows.write(batch.withColumn("obs_date", local_date()).repartition("obs_date"), batch_id)
        fresh = self.rows.read(after=batch_id - 1, through=batch_id)
        touched = fresh.groupBy("station_id", "obs_date").agg(F.count(F.lit(1)).alias("n"))
        days = (
            self.days.before(batch_id)
            .unionByName(touched)
            .groupBy("station_id", "obs_date")
            .agg(F.sum("n").cast("long").alias("n"))
        )
        self.days.write(days, batch_id)
        numbered = self.days.latest().withColumn(
            "k", F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
        )
        hit = numbered.join(touched.select("station_id", "obs_date"), ["station_id", "obs_date"], "left_semi")
        reach_back = self.CONTEXT_BEFORE
        affected_k = hit.select(
            "station_id",
            F.explode(F.sequence(F.col("k") - reach_back, F.col("k") + self.CONTEXT_AFTER)).alias("k"),
        ).distinct()
        context_k = affected_k.select(
            "station_id",
            F.explode(F.sequence(F.col("k") - self.CONTEXT_AFTER, F.col("k") + reach_back)).alias("k"),
        ).distinct()
        affected = numbered.join(affected_k, ["station_id", "k"], "left_semi").select("station_id", "obs_date")
        context = numbered.join(context_k, ["station_id", "k"], "left_semi").select("station_id", "obs_date")
        rows = self.rows.read().join(F.broadcast(context.select("obs_date").distinct()), "obs_date", "left_semi")
        rows = rows.join(context, ["station_id", "obs_date"], "left_semi").drop("obs_date")
        relabelled = rain_training_set(rows)
        relabelled = relabelled.join(
            affected.withColumnRenamed("obs_date", "date"), ["station_id", "date"], "left_semi"
        )
        self.revisions.write(relabelled, batch_id)

    def result(self) -> DataFrame:
        revisions = self.revisions.read(with_batch=True)
        cols = [c for c in revisions.columns if c not in ("id", "batch")]
        newest = revisions.groupBy("id").agg(F.max(F.struct("batch", *cols)).alias("__r"))
        out = newest.select("id", *[F.col(f"__r.{c}").alias(c) for c in cols])
        return out.select(*rain_training_set(self.spark.createDataFrame([], S.MEASUREMENTS_SCHEMA)).columns)


class CurrentSnapshotStream(_Job):
    """Each station's latest current-conditions snapshot, as map points.

    State: per-station ordering structs, as a ``CompactingLog`` merged by
    ``max``, so a landing with an older fetch time never replaces a newer
    snapshot, whatever order landings arrive in.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        super().__init__(spark, root)
        self.best = CompactingLog(
            spark,
            f"{self.root}/state/latest",
            "station_id STRING, snapshot STRUCT<fetched_at: TIMESTAMP, obs_time_utc: TIMESTAMP, source: STRING, "
            "item_index: INT, latitude: DOUBLE, longitude: DOUBLE, precipitation_total: DOUBLE>",
            compact_every,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.best.append(best_snapshots(snapshot_candidates(flatten_current(spread_for_parsing(batch)))), batch_id)
        if self.best.due(batch_id):
            self.best.compact(best_snapshots(self.best.read(through=batch_id)), batch_id)

    def result(self) -> DataFrame:
        return snapshot_points(best_snapshots(self.best.read())).select(*MAP_COLUMNS)


class HistoryIngestStream(_Job):
    """Flatten history landings as they arrive; quarantine the rejects.

    Every landing of a batch lands in that batch's folder of the observations
    and quarantine logs, rewritten whole if the batch is replayed, so each
    landing contributes exactly once across stops and restarts. A landed file may
    hold many bodies in one piece, so they are dealt out to all tasks and parsed once.
    """

    OBSERVATION_DDL = ", ".join(
        ["source STRING", "fetched_at TIMESTAMP", "item_index INT"]
        + [f"{f.name} {f.dataType.simpleString()}" for f in S.MEASUREMENTS_SCHEMA.fields if f.name != "id"]
        + ["tz STRING", "epoch BIGINT"]
    )
    QUARANTINE_DDL = "source STRING, fetched_at TIMESTAMP, station_id STRING, request_date DATE, reason STRING"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.observations = BatchLog(spark, f"{self.root}/observations", self.OBSERVATION_DDL)
        self.quarantine = BatchLog(spark, f"{self.root}/quarantine", self.QUARANTINE_DDL)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landings(spread_for_parsing(batch)).persist()
        try:
            self.observations.write(flatten_history(parsed), batch_id)
            self.quarantine.write(rejected_history_payloads(parsed), batch_id)
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return self.observations.read()

    def rejects(self) -> DataFrame:
        return self.quarantine.read()
