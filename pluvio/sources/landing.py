"""Reading landed response files straight from storage.

Responses are often landed one file per request
(``.../history/<station_id>/<yyyyMMdd>.json``). ``read_landed_files`` turns such
a folder into the ``(source, fetched_at, body)`` rows the payload reports
take: the path relative to the folder, the file's modification time as the
fetch time, and the text. Files are read whole by the executors with the
``binaryFile`` source, so a folder of many files is read in parallel.

Zero-byte files are skipped by Spark's file sources; a station-day whose only
landing is such a file shows up as missing in ``missing_history_responses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, folder: str, pattern: str = "*.json", prefix: str = "") -> DataFrame:
    """``(source, fetched_at, body)`` for every file under ``folder``
    matching ``pattern``; ``source`` is ``prefix`` plus the path below the
    folder."""
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    base = F.regexp_replace(F.col("path"), r"^.*?" + _escaped(root.split(":", 1)[-1]) + "/", "")
    return files.select(
        F.concat(F.lit(prefix), base).alias("source"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def _escaped(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch)
    return "".join(out)
