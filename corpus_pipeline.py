"""Prepare the documents table for training: five stages, each over all that the last one kept."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.line_dedup import drop_repeated_lines
from pluvio.llm.mixing import mixing_rates, repeat_by_rate
from pluvio.llm.near_dedup import keep_one_of_each
from pluvio.llm.pieces import encode_pieces
from pluvio.llm.quality import fit_quality_model, judge_quality
from pluvio.llm.tables import read_documents
from pluvio.session import checkpoint_root
from pluvio.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    texts = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return judge_quality(texts, model).where("kept").select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others hold too; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).select(docs.columns).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those in rarer languages repeated to flatter shares."""
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    return repeat_by_rate(mixing_rates(docs, labelled, least_rate=1.0)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece ids, with the next best segmentations."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to the shared folder and read again."""
    docs = read_documents(spark, tables_dir)
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
