"""Find passwords, keys and other secrets in whole texts.

Three plain patterns come first: assignments such as ``password = ...``, access
key ids, and long hexadecimal strings. They miss secrets that stand alone, so two
Markov models of characters judge every other run of letters, digits and symbols of base64
that has at least eight letters or digits: one of random strings, counted over
what the plain patterns found in the corpus, and one of ordinary words, names and
numbers, counted over a sample of its documents. A run is reported when the random
model makes it ``least_odds`` times likelier. Shorter runs hold too little evidence.

All of this is DataFrame expressions. Runs are judged inside their documents. Only
matches leave those, never texts; a document's matches meet in one window to get
their positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.llm.tables import free_names, read_documents
from pluvio.session import keep

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "(?<![A-Za-z0-9+/_=-])(?=(?:[+/_=-]*+[A-Za-z0-9]){8})[A-Za-z0-9+/_=-]+",
}
PLAIN = ["assign", "access", "hex"]
_ORDER = {kind: n for n, kind in enumerate(PATTERNS)}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Runs made of words, capitals and numbers; random strings of mixed characters hardly ever are.
ORDINARY = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{6})(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[+/_=-])++(?![A-Za-z0-9])"
UNUSUAL = 0.05  # the share of steps in ordinary strings that may be any, as in abbreviations and names


def _matches(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Every match of the patterns of ``kinds``: ``doc_id``, ``text_key``, ``kind``, ``found`` (the
    matched string), and ``begin`` and ``end`` in code points."""
    text = F.col("text")

    def parts(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        between = F.transform(F.split(text, PATTERNS[kind], -1), F.char_length)
        return F.struct(F.lit(_ORDER[kind]).alias("kind"), between.alias("between"), F.regexp_extract_all(text, pattern, 0).alias("found"))

    any_match = F.lit(False)
    for kind in kinds:
        any_match |= text.rlike(PATTERNS[kind])
    one_each = (
        docs.where(any_match)
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.array(*map(parts, kinds))).alias("m"))
        .select("doc_id", "text_key", "m.*")
        .distinct()  # repeated rows have the same matches
    )
    each = one_each.select("doc_id", "text_key", "kind", "between", F.posexplode("found").alias("n", "found")).select(
        "doc_id", "text_key", "kind", "n", "found", F.element_at("between", F.col("n") + 1).alias("gap")
    )
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.char_length("found")).over(so_far)
    placed = each.select("doc_id", "text_key", "kind", "found", end.alias("end"))
    long_enough = (F.col("kind") != _ORDER["assign"]) | (F.char_length(F.regexp_extract("found", ASSIGN, 2)) >= 6)
    return placed.where(long_enough).withColumn("begin", F.col("end") - F.char_length("found"))


def _steps(strings: DataFrame, *also: str) -> DataFrame:
    """One row for each pair of neighbouring characters in ``value``."""
    at = F.explode(F.sequence(F.lit(1), F.char_length("value") - 1))
    return strings.where(F.char_length("value") > 1).select(*also, "value", at.alias("at")).select(*also, F.substring(F.col("value"), F.col("at"), F.lit(2)).alias("step"))


def transition_odds(samples: DataFrame) -> DataFrame:
    """``(step, odds)`` for every pair of characters of the alphabet: how much likelier, as
    a logarithm, the second follows the first in strings labelled 1 (random) than in those
    labelled 0 (ordinary) of ``samples`` (value, label).

    After a rare first character, ordinary strings are taken to go on with what is common
    in them, and random ones with any character alike. Repeated characters say nothing:
    they are as rare in words as in keys, but fill placeholders. Any ordinary string may
    stand in capitals now and then, so a tenth of the counts goes to capitals too.
    """
    counted = _steps(samples, "label").groupBy("step").agg(*[F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)])
    letters = F.explode(F.split(F.lit(ALPHABET), ""))
    grid = samples.sparkSession.range(1).select(letters.alias("a")).select("a", letters.alias("b")).select("a", "b", F.concat("a", "b").alias("step"))
    in_small = F.max(F.when(F.col("step") == F.lower("step"), F.col("n0"))).over(Window.partitionBy(F.lower("step")))
    capitals = F.when(F.col("step").rlike("[A-Z]{2}"), in_small / 10).otherwise(0)
    counts = grid.join(counted, "step", "left").na.fill(0).withColumn("n0", F.col("n0") + capitals)

    total = lambda n, *by: F.sum(n).over(Window.partitionBy(*by))  # over a table of a fixed number of rows
    common = (total("n0", "b") + 0.5) / (total("n0", F.lit(0)) + 0.5 * len(ALPHABET))
    ordinary = (F.col("n0") + 10 * common) / (total("n0", "a") + 10)
    random = (F.col("n1") + 1) / (total("n1", "a") + len(ALPHABET))
    odds = F.ln(random) - F.ln((1 - UNUSUAL) * ordinary + UNUSUAL / len(ALPHABET))
    return counts.select("step", F.when(F.col("a") == F.col("b"), 0.0).otherwise(odds).alias("odds"))


def _judge(odds: DataFrame) -> Callable[[Column], Column]:
    """The sum of ``odds`` (``transition_odds``) over a string's steps, as an expression.
    Steps from or to a symbol count nothing, as symbols also join words and draw lines."""
    table = [0.0] * (128 * 128)
    for r in odds.collect():  # as many rows as there are pairs of characters
        table[ord(r["step"][0]) * 128 + ord(r["step"][1])] = r["odds"]
    by_step = F.split(F.lit(",".join(f"{x:.4g}" for x in table)), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("odds"))

    def step(so_far: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.struct(code.alias("last"), (so_far["odds"] + F.get(by_step, so_far["last"] * 128 + code)).alias("odds"))

    return lambda value: F.aggregate(F.split(value, ""), start, step, lambda end: end["odds"])


def find_secrets(docs: DataFrame, sample_documents: int = 5000, least_odds: float = 1000.0) -> DataFrame:
    """``docs`` with ``secrets``: an array of (begin, kind, end), in order. Positions
    count code points from 0, and ends are exclusive.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; spans of the last kind
    never overlap others. Texts without secrets, null and empty ones included, have
    an empty array. Ordinary strings are counted in ``sample_documents`` documents,
    chosen by a hash of their id. All columns pass unchanged; a taken name gets a
    leading underscore.
    """
    (name,) = free_names(docs, "secrets")
    texts = docs.select("doc_id", "text").where("text is not null")
    plain = keep(_matches(texts, PLAIN))
    is_plain = F.col("kind") < _ORDER["random"]
    secret = F.when(F.col("kind") == _ORDER["assign"], F.regexp_extract("found", ASSIGN, 2)).otherwise(F.col("found"))
    picked = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi")  # the texts stay where they are
    without = F.col("text")
    for kind in PLAIN:
        without = F.regexp_replace(without, PATTERNS[kind], " ")
    ordinary = chosen.select(F.explode(F.regexp_extract_all(without, F.lit(ORDINARY), 0)).alias("value"))
    samples = plain.select(secret.alias("value"), F.lit(1).alias("label")).distinct().union(ordinary.select("value", F.lit(0)))
    odds = _judge(transition_odds(samples))
    is_secret = lambda run: odds(run) >= math.log(least_odds)
    suspect = texts.where(F.exists(F.regexp_extract_all("text", F.lit(PATTERNS["random"]), 0), is_secret))
    matches = plain.union(_matches(suspect, ["random"]).where(is_secret(F.col("found"))))

    by_text = ["doc_id", "text_key"]
    in_order = Window.partitionBy(*by_text).orderBy("begin", "kind")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    free = matches.select(
        "*",
        F.max(F.when(is_plain, F.col("end"))).over(before).alias("last_end"),
        F.min(F.when(is_plain, F.col("begin"))).over(after).alias("next_begin"),
    ).where("kind = %d and coalesce(last_end, 0) <= begin and coalesce(next_begin, end) >= end" % _ORDER["random"])
    where = [*by_text, "kind", "begin", "end"]
    spans = (
        plain.select(*where).union(free.select(*where))
        .groupBy(*by_text)
        .agg(F.array_sort(F.collect_list(F.struct("begin", "kind", "end"))).alias("spans"))
        .select(
            F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text"),
            F.transform("spans", lambda s: F.struct(s["begin"].alias("begin"), F.element_at(F.array(*map(F.lit, PATTERNS)), s["kind"] + 1).alias("kind"), s["end"].alias("end"))).alias(name),
        )
    )
    same = docs["doc_id"].eqNullSafe(spans["span_doc"]) & (F.xxhash64(docs["text"]) == spans["span_text"])
    nothing = F.expr("cast(array() as array<struct<begin: bigint, kind: string, end: bigint>>)")
    return docs.join(spans, same, "left").select(*[docs[c] for c in docs.columns], F.coalesce(spans[name], nothing).alias(name))


def as_text(spans: Column) -> Column:
    """``kind:begin:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each plain kind, a digest of those, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir).select("doc_id", "text"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN],
        F.sha2(as_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        as_text(F.col("secrets")).alias("spans"),
    )
