"""Small document tables for the corpus tests, and plain-Python word handling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
