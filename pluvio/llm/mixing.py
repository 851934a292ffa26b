"""Mix a corpus to target weights when documents only partly belong to a domain.

A naive Bayes classifier, fitted to a labelled table, gives every document a
probability for each domain. A document's words then count toward all domains by
those shares. Rates (how often to use each document) are fitted by projected
gradient steps on a least-squares problem: the expected words per domain should
equal their targets, and no rate may fall below ``least_rate``.

Everything on documents is DataFrame expressions. A step reads one narrow row per
document and sends one sum per domain to the driver; each rate follows from its
document's shares and the steps so far, so no state is rewritten in between. Errors
are weighed by the inverse of the domains' overlap, which makes a step of length one
safe and lets a few steps suffice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import free_names, read_documents
from pluvio.session import keep

EVIDENCE_WORDS = 50  # a document's evidence counts as that of so many words at most


def _words(docs: DataFrame, *also: str) -> DataFrame:
    return docs.select(*also, F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")


def domain_shares(docs: DataFrame, labelled: DataFrame, max_per_domain: int = 10_000, vocabulary: int = 4096) -> tuple[DataFrame, list[str]]:
    """``(doc_id, n_words, shares)`` for each document with words, and the domains that
    ``shares`` refer to.

    ``labelled`` has ``doc_id`` and ``domain``. All its domains count, however rare. The
    classifier is fitted to about ``max_per_domain`` documents of each, chosen by a hash
    of their id, or to all if there are fewer. It knows the ``vocabulary`` words that are
    most frequent within the domains, so that rare domains have known words too.
    """
    named = labelled.where("doc_id is not null and domain is not null").select(F.col("doc_id").alias("labelled_doc"), F.col("domain").cast("string").alias("domain"))
    counts = keep(named.groupBy("domain").agg(F.count("*").alias("n")))
    sizes = {r["domain"]: r["n"] for r in counts.collect()}
    domains = sorted(sizes)
    if not domains:
        return docs.sparkSession.createDataFrame([], "doc_id long, n_words long, shares array<double>"), []
    place = F.pmod(F.xxhash64("labelled_doc"), F.lit(1 << 30)) / float(1 << 30)
    chosen = named.join(F.broadcast(counts), "domain").where(place * F.col("n") < max_per_domain).select("labelled_doc", "domain").distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_doc"))
    counted = keep(_words(texts, "domain").groupBy("word", "domain").count())
    seen = {r["domain"]: r["n"] for r in counted.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    of_domain = [F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)) for d in domains]
    frequency = sum((F.col("n")[k] / float(seen.get(d, 0) + vocabulary) for k, d in enumerate(domains)), F.lit(0.0))
    known = counted.groupBy("word").agg(F.array(*of_domain).alias("n")).orderBy(frequency.desc(), "word").limit(vocabulary)
    known = keep(known)
    totals = known.agg(*[F.sum(F.col("n")[k]) for k in range(len(domains))]).first()
    chances = [F.ln((F.col("n")[k] + 0.5) / F.lit((totals[k] or 0) + 0.5 * vocabulary)).alias(f"c{k}") for k in range(len(domains))]
    model = F.broadcast(known.select("word", *chances))  # no more rows than ``vocabulary``

    found = _words(docs, "doc_id").join(model, "word", "left").groupBy("doc_id").agg(
        F.count("*").alias("n_words"), F.count("c0").alias("n_known"), *[F.coalesce(F.sum(f"c{k}"), F.lit(0.0)).alias(f"c{k}") for k in range(len(domains))]
    )
    weight = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n_known", F.lit(1)))
    prior = [float(np.log(sizes[d] / sum(sizes.values()))) for d in domains]
    logits = F.array(*[prior[k] + weight * F.col(f"c{k}") for k in range(len(domains))])
    powers = found.select("doc_id", "n_words", logits.alias("l")).select("doc_id", "n_words", F.transform("l", lambda x: F.exp(x - F.array_max("l"))).alias("p"))
    total = F.aggregate("p", F.lit(0.0), lambda a, x: a + x)
    return powers.select("doc_id", "n_words", total.alias("total"), "p").select("doc_id", "n_words", F.transform("p", lambda x: x / F.col("total")).alias("shares")), domains


def even_out(totals: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Target shares that lift small domains: proportional to ``totals ** power``."""
    lifted = np.asarray(totals, float) ** power
    return lifted / (lifted.sum() or 1)


def _rate(steps: list[np.ndarray], least_rate: float) -> Column:
    """A document's rate after the given steps, from its ``shares``."""
    rate = F.greatest(F.lit(1.0), F.lit(least_rate))
    if not steps:
        return rate
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
    along = lambda s: F.aggregate(F.zip_with("shares", s, lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(taken, rate, lambda r, s: F.greatest(F.lit(least_rate), r + along(s)))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least_rate: float = 0.0, turns: int = 30) -> DataFrame:
    """``docs`` with ``rate``, ``n_words`` and ``domain_shares``.

    ``weights`` gives each domain's wanted share of all words; domains that it lacks
    get none, and without it small domains are lifted (``even_out``). The total stays
    that of the corpus with ``least_rate`` 0; a higher one raises the total until the
    fullest domain can keep that rate. Targets out of reach are met as nearly as
    possible. Documents without words have rate 1 (or ``least_rate`` if higher) and
    null shares. Rows with equal ``doc_id``, or with a null one, share one rate. All
    columns pass unchanged; a taken name gets a leading underscore.
    """
    shares, domains = domain_shares(docs, labelled)
    shares = keep(shares)
    n, steps = len(domains), []
    if n:
        mass = lambda *factors: F.coalesce(F.sum(np.prod([F.col("n_words"), *factors])), F.lit(0.0))
        p = [F.col("shares")[k] for k in range(n)]
        row = shares.agg(*[mass(p[a]) for a in range(n)], *[mass(p[a], p[b]) for a in range(n) for b in range(n)]).first()
        totals, overlap = np.array(row[:n], float), np.array(row[n:], float).reshape(n, n)
        wanted = np.array([weights.get(d, 0.0) for d in domains]) if weights else even_out(totals)
        wanted = wanted / (wanted.sum() or 1)
        held = wanted > 0
        total = max(totals.sum(), (least_rate * totals[held] / wanted[held]).max(initial=0))
        inverse = np.linalg.pinv(overlap, rcond=1e-9)
        for _ in range(turns):
            now = shares.select("n_words", "shares", _rate(steps, least_rate).alias("r")).agg(*[mass(p[a], F.col("r")) for a in range(n)]).first()
            short = total * wanted - np.array(now, float)
            step = inverse @ short
            if np.abs(short).max(initial=0) <= 1e-4 * total or np.abs(step).max(initial=0) < 1e-5:
                break
            steps.append(step)
    rate, words, parts = free_names(docs, "rate", "n_words", "domain_shares")
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares")) if n else F.lit(None).cast("map<string,double>")
    fitted = shares.select(F.col("doc_id").alias("rated_doc"), F.col("n_words").alias("rated_words"), named.alias("rated_parts"), _rate(steps, least_rate).alias("fitted"))
    return docs.join(fitted, docs["doc_id"].eqNullSafe(fitted["rated_doc"]), "left").select(
        *[docs[c] for c in docs.columns],
        F.when(fitted["fitted"].isNull(), max(1.0, least_rate)).when(F.length(F.trim(F.coalesce(docs["text"], F.lit("")))) == 0, max(1.0, least_rate)).otherwise(fitted["fitted"]).alias(rate),
        F.coalesce(fitted["rated_words"], F.lit(0)).alias(words),
        fitted["rated_parts"].alias(parts),
    )


def repeat_by_rate(docs: DataFrame, rate: str = "rate") -> DataFrame:
    """Each row as often as its rate says; the fraction decides by a hash of ``doc_id``
    whether there is one more."""
    (turn,) = free_names(docs, "turn")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    times = (F.floor(rate) + F.when(chance < F.col(rate) - F.floor(rate), 1).otherwise(0)).cast("int")
    return docs.withColumn(turn, F.explode(F.array_repeat(F.lit(1), times))).drop(turn)


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that mix the documents' languages to flatter shares, all documents included.

    The labelled table is the documents' own language column; the sources' texts do not
    differ in their words, so a source cannot be told from a text.
    """
    docs = read_documents(spark, tables_dir)
    return mixing_rates(docs.select("doc_id", "text"), docs.select("doc_id", F.col("lang").alias("domain"))).drop("text")
