"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pluvio.llm.textblocks import TextBlock, blocks
from pluvio.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names that ``df`` does not have yet, close to the wanted ones."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def add_text_columns(df: DataFrame, fields: dict[str, str], compute: Callable[[TextBlock], list]) -> DataFrame:
    """``df`` with new columns computed from its ``text``, a block of texts at a time.

    ``fields`` names the new columns and their types; ``compute`` returns their
    values in that order, one per text. Names that ``df`` has already get a
    leading underscore. Null texts are empty to ``compute``.
    """
    names = [*df.columns, *free_names(df, *fields)]
    schema = T.StructType(
        [*df.schema.fields, *(T.StructField(n, T._parse_datatype_string(t)) for n, t in zip(names[len(df.columns) :], fields.values()))]
    )
    kinds = [to_arrow_type(f.dataType) for f in schema.fields[len(df.columns) :]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values = compute(TextBlock(batch.column("text")))
            new = [v if isinstance(v, pa.Array) else pa.array(v).cast(k) for v, k in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return df.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """The texts of at most ``limit`` labelled documents, chosen by a hash of their id,
    with their label as ``label``. The sample is small enough to broadcast by its limit."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_doc"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_doc"), "labelled_doc")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["labelled_doc"]).drop("labelled_doc")
