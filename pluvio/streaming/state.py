"""Batch-versioned tables that make ``foreachBatch`` sinks exactly-once.

Structured Streaming replays a micro-batch with the same id and the same input
after a failure. A table written under a folder named by the batch id, with
``overwrite``, therefore ends up identical whether the batch ran once or
several times, and a reader of the newest complete version never sees a
half-merged state.

- ``VersionedTable`` keeps one full version per batch: version ``n`` is built
  from the newest complete version before ``n`` and the rows of batch ``n``.
  Used for state that is merged (latest snapshots, counts, daily extremes).
- ``BatchLog`` keeps one folder of rows per batch; the table is their union.
  Used for append-only outputs (ingested rows, quarantined landings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "batch="
_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder holds a committed write."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    ids = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE)):
                ids.append(int(name[len(_PREFIX):]))
    return sorted(ids)


class VersionedTable:
    """A table with one complete version per micro-batch.

    Versions this object wrote are removed once two newer complete versions
    exist; versions left by earlier runs are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id}"

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty if none)."""
        older = [b for b in complete_batches(self.spark, self.root) if b < batch_id]
        if not older:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(self.path(older[-1]))

    def latest(self) -> DataFrame:
        done = complete_batches(self.spark, self.root)
        if not done:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(self.path(done[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        done = complete_batches(self.spark, self.root)
        newest = done[-self.keep:] if self.keep else []
        for old in [b for b in self._written if b not in newest and b < batch_id]:
            fs, hpath, _ = _fs(self.spark, self.path(old))
            fs.delete(hpath, True)
            self._written.remove(old)


class BatchLog:
    """An append-only table with one folder of rows per micro-batch.

    ``schema`` names the data columns. With ``partition_by`` each batch folder
    is partitioned by those columns (which must end ``schema``), so readers
    that filter on them read only the matching folders. ``read`` can add the
    batch id as a ``batch`` column.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{_PREFIX}{batch_id}")

    def read(self, with_batch: bool = False, after: int | None = None, through: int | None = None) -> DataFrame:
        """Rows of the complete batches with ``after < id <= through``."""
        done = [
            b for b in complete_batches(self.spark, self.root)
            if (after is None or b > after) and (through is None or b <= through)
        ]
        full = f"{self.schema}, batch INT"
        if not done:
            out = self.spark.createDataFrame([], full)
        else:
            paths = [f"{self.root}/{_PREFIX}{b}" for b in done]
            out = self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)
        return out if with_batch else out.drop("batch")


class CompactingLog:
    """Mergeable state kept as a compacted base plus a log of batch parts.

    Each micro-batch appends only its own rows (already combined within the
    batch), so a batch costs in proportion to its size, not to the state.
    Every ``every`` batches the base and the newer parts are merged (and,
    with ``merge``, pruned) into a new base version. ``read`` returns the
    newest base and the parts after it; ``merge`` applied to it gives the
    current state. A replayed batch rewrites the same part and the same base
    version.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.every = every
        self.base = VersionedTable(spark, f"{self.root}/base", schema)
        self.parts = BatchLog(spark, f"{self.root}/parts", schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.parts.write(df, batch_id)

    def due(self, batch_id: int) -> bool:
        return self.every > 0 and (batch_id + 1) % self.every == 0

    def _base_version(self, before: int | None = None) -> int | None:
        done = complete_batches(self.spark, self.base.root)
        if before is not None:
            done = [b for b in done if b < before]
        return done[-1] if done else None

    def read(self, through: int | None = None) -> DataFrame:
        """The newest base (older than ``through`` when given) and the parts after it."""
        version = self._base_version(None if through is None else through)
        base = self.base._empty() if version is None else self.spark.read.schema(self.base.schema).parquet(
            self.base.path(version)
        )
        return base.unionByName(self.parts.read(after=version, through=through))

    def compact(self, merged: DataFrame, batch_id: int) -> None:
        """Write ``merged`` (the merge of ``read(through=batch_id)``) as the
        base version ``batch_id``."""
        self.base.write(merged, batch_id)
