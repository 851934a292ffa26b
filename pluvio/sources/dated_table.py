"""A stored table in one folder per date, of which a change rewrites only the dates it touches.

::

    <root>/data/<change>/day=2024-05-01/...   rows of one date as one change left them
    <root>/versions/batch=<n>                 which change holds each date in version n

A change writes its dates into a folder of its own and then commits a new version, a small
list. Readers use the newest committed version, so a change that stops midway leaves the
table as it was. One writer at a time is assumed; readers may be many.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.streaming.state import _fs, complete_batches

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null date
_VERSION = "day STRING, change STRING, top_id BIGINT"


class DatedTable:
    """``schema`` names the columns, ``day`` computes a row's date, and ``id_column`` is a
    number whose greatest value so far is kept with each version."""

    def __init__(self, spark: SparkSession, root: str, schema: str, day: Column, id_column: str = "id"):
        self.spark, self.root, self.schema, self.day, self.id_column = spark, root.rstrip("/"), schema, day, id_column
        self._written: list[tuple[str, str]] = []

    def version(self) -> int | None:
        """The newest committed version, or None for a table not written yet."""
        return max(complete_batches(self.spark, f"{self.root}/versions"), default=None)

    def _places(self, version: int | None) -> tuple[dict[str, str], int]:
        """The change that holds each date, and the greatest id."""
        if version is None or version < 0:
            return {}, 0
        rows = self.spark.read.schema(_VERSION).parquet(f"{self.root}/versions/batch={version}").collect()
        return {r.day: r.change for r in rows if r.day}, max((r.top_id for r in rows), default=0)

    def top_id(self) -> int:
        return self._places(self.version())[1]

    def read(self, days: Iterable[dt.date] | None = None, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The newest rows, of all dates or of those listed or between ``first`` and ``last``.
        Only the folders of these dates are opened. Rows without a date belong to no range."""
        places = self._places(self.version())[0]
        wanted = None if days is None else {str(d) for d in days}
        if first or last:
            between = {d for d in places if d != NO_DAY and str(first or "") <= d <= str(last or "9999-12-31")}
            wanted = between if wanted is None else wanted & between
        paths = [f"{self.root}/data/{change}/day={d}" for d, change in sorted(places.items()) if wanted is None or d in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame | None, days: Iterable[dt.date] | None = None) -> int:
        """Commit a version in which ``rows`` are all there is of ``days`` (of the whole table
        by default). With no rows and no days the new version equals the last one."""
        version = self.version()
        places, top = self._places(version)
        gone = set(places) if days is None and rows is not None else {str(d) for d in days or ()}
        places = {d: change for d, change in places.items() if d not in gone}
        if rows is not None:
            change = uuid.uuid4().hex
            folder = f"{self.root}/data/{change}"
            rows.withColumn("day", self.day).repartition("day").write.partitionBy("day").parquet(folder)
            fs, path, _ = _fs(self.spark, folder)
            written = [s.getPath().getName()[4:] for s in fs.listStatus(path) if s.getPath().getName().startswith("day=")]
            places |= dict.fromkeys(written, change)
            self._written += [(d, change) for d in written]
            if written:
                top = max(top, self.spark.read.schema(self.schema).parquet(*[f"{folder}/day={d}" for d in written]).agg(F.max(self.id_column)).first()[0] or 0)
        version = 0 if version is None else version + 1
        listed = [(d, change, top) for d, change in sorted(places.items())] or [("", "", top)]
        self.spark.createDataFrame(listed, _VERSION).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/batch={version}")
        self._drop_replaced(version)
        return version

    def replaced(self) -> list[str]:
        """Folders of dates that neither the newest version nor the one before it uses. Those
        this object wrote are deleted as it goes; the rest is for the table's owner to delete."""
        version = self.version()
        used = {(d, c) for v in (version, (version or 0) - 1) for d, c in self._places(v)[0].items()}
        fs, path, _ = _fs(self.spark, f"{self.root}/data")
        if not fs.exists(path):
            return []
        found = [(d.getPath().getName(), c.getPath().getName()) for c in fs.listStatus(path) for d in fs.listStatus(c.getPath())]
        return sorted(f"{self.root}/data/{c}/{d}" for d, c in found if d.startswith("day=") and (d[4:], c) not in used)

    def _drop_replaced(self, version: int) -> None:
        used = {(d, c) for v in (version, version - 1) for d, c in self._places(v)[0].items()}
        for place in [p for p in self._written if p not in used]:
            fs, path, _ = _fs(self.spark, f"{self.root}/data/{place[1]}/day={place[0]}")
            fs.delete(path, True)
            self._written.remove(place)
