"""Combining batches of rows and stacking wide results into long form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Union by column name; duplicates stay and missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column (a parameter name, a map point size)."""
    return df.withColumn(name, F.lit(value))


def project(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """Select columns under new names: ``{output name: source column}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in columns.items()])


def stack_columns(df: DataFrame, keys: list[str], columns: dict[str, str], name_col: str, value_col: str) -> DataFrame:
    """One row per key and stacked column: ``{label: column}`` become
    ``name_col`` (the label) and ``value_col`` (the value)."""
    stacked = df.unpivot(keys, list(columns.values()), "__src", value_col)
    label = F.create_map(*[x for lab, c in columns.items() for x in (F.lit(c), F.lit(lab))])[F.col("__src")]
    return stacked.withColumn(name_col, label).drop("__src")
