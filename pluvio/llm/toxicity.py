"""Toxicity scores from a small convolutional network over whole texts.

Words (letters, digits and non-ASCII bytes, A-Z in lower case) are looked up in a
table of hashed embeddings: a word's vector is the sum of those for the word and
for its first four and six bytes, so that forms of one stem share what is learned.
Filters one, two and three words wide run over the text, each keeps its largest
response anywhere in it, and a logistic layer turns these into a score.

The network is trained in numpy on the driver, on at most ``max_labelled``
labelled documents. Every fifth of them is set aside to find the cut for each
language; the language is told from the text's words, not from a column. The cut
is part of the score: 0.5 is always the boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import add_text_columns, labelled_sample, read_documents
from pluvio.llm.textblocks import TextBlock, blocks
from pluvio.sources.tables import read_table

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
STEMS = (4, 6)
_NOT_IN_WORDS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


def word_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word (words x (1 + stems)), and where each text's words begin."""
    starts, ends, pointers = block.words(_NOT_IN_WORDS)
    forms = [block.hashes(starts, np.minimum(ends, starts + n) if n else ends, lower=True) + np.uint64(n) for n in (0, *STEMS)]
    return np.stack([f % np.uint64(BUCKETS - 1) for f in forms], 1).astype(np.int32) + 1, pointers


@dataclass
class TextNetwork:
    """Row 0 of ``table`` is all zeros and pads the ends of texts."""

    table: np.ndarray  # buckets x dimensions
    filters: list[np.ndarray]  # per width: words x dimensions x filters
    bias: np.ndarray
    out: np.ndarray
    constant: float = 0.0

    @classmethod
    def new(cls, seed: int, dimensions: int = 16, filters: int = 12) -> TextNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        table = draw(BUCKETS, dimensions, scale=0.1)
        table[0] = 0
        n = filters * len(WIDTHS)
        return cls(table, [draw(w, dimensions, filters, scale=0.3) for w in WIDTHS], np.zeros(n, np.float32), draw(n, scale=0.3))

    def respond(self, rows: np.ndarray, pointers: np.ndarray):
        """Every filter's largest response in each text, and what a training step needs."""
        pads = max(WIDTHS)
        n = int(pointers[-1]) + pads * (len(pointers) - 1)
        first = pointers[:-1] + pads * np.arange(len(pointers) - 1)
        word = np.arange(pointers[-1]) + pads * np.repeat(np.arange(len(pointers) - 1), np.diff(pointers))
        x = np.zeros((n + pads, self.table.shape[1]), np.float32)
        x[word] = sum(self.table[rows[:, k]] for k in range(rows.shape[1]))
        response = np.concatenate([sum(x[t : t + n] @ f[t] for t in range(len(f))) for f in self.filters], 1)
        tails = (first + np.diff(pointers))[:, None] + np.arange(1, pads)
        response[tails] = -np.inf  # these would reach into the next text
        return np.maximum.reduceat(response, first, 0) + self.bias, response, x, word, first

    def logits(self, rows: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(rows, pointers)[0], 0) @ self.out + self.constant


class _Steps:
    """Adam steps for dense arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.t = arrays, rate, 0
        self.mean, self.square = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def take(self, grads: list[np.ndarray]) -> None:
        self.t += 1
        for a, g, m, s in zip(self.arrays, grads, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(s / (1 - 0.99**self.t)) + 1e-6)


def train(texts: list[np.ndarray], y: np.ndarray, epochs: int = 12, batch: int = 32, seed: int = 1) -> TextNetwork:
    """Fit a network to texts given as table rows of their words. Both classes weigh the same."""
    net = TextNetwork.new(seed)
    if not len(y) or y.min() == y.max():
        net.out[:] = 0
        net.constant = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        return net
    rng = np.random.default_rng(seed)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    constant = np.zeros(1, np.float32)
    dense = _Steps([*net.filters, net.bias, net.out, constant], 0.01)
    table_square = np.full(BUCKETS, 1e-6, np.float32)
    per_width = net.filters[0].shape[2]
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for chosen in np.split(order, range(batch, len(order), batch)):
            rows = np.concatenate([texts[i] for i in chosen])
            pointers = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            top, response, x, word, first = net.respond(rows, pointers)
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(active @ net.out + constant[0]))) - y[chosen]) * weight[chosen] / len(chosen)
            back = (error[:, None] * net.out * (top > 0)).astype(np.float32)
            at = np.stack([a + response[a:b].argmax(0) for a, b in zip(first, [*first[1:], len(response)])])
            gx = np.zeros_like(x)
            grads = []
            for k, f in enumerate(net.filters):
                mine = slice(k * per_width, (k + 1) * per_width)
                g, p = back[:, mine], at[:, mine]
                grads.append(np.stack([np.einsum("df,dfe->ef", g, x[p + t]) for t in range(len(f))]) + 1e-4 * f)
                for t in range(len(f)):
                    np.add.at(gx, p + t, g[:, :, None] * f[t].T[None])
            touched = np.flatnonzero(gx[word].any(1))
            step = gx[word[touched]]
            for k in range(rows.shape[1]):
                np.add.at(table_square, rows[touched, k], (step**2).mean(1))
                np.add.at(net.table, rows[touched, k], -0.05 * step / np.sqrt(table_square[rows[touched, k]])[:, None])
            dense.take([*grads, back.sum(0), active.T @ error + 1e-4 * net.out, error.sum(keepdims=True)])
    net.constant = float(constant[0])
    return net


@dataclass
class ToxicityModel:
    network: TextNetwork
    language: np.ndarray  # buckets x languages: log likelihood of a word
    cut: np.ndarray  # logit at which a text of each language is called toxic

    def score(self, rows: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        logits = self.network.logits(rows, pointers) - self.cut[self.tell_language(rows, pointers)]
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    def tell_language(self, rows: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        before = np.zeros((len(rows) + 1, self.language.shape[1]))
        np.cumsum(self.language[rows[:, 0]], 0, out=before[1:])
        return (before[pointers[1:]] - before[pointers[:-1]]).argmax(1)


def _best_cut(logits: np.ndarray, y: np.ndarray, otherwise: float) -> float:
    """The middle of the widest-margin cut with the best F1; ``otherwise`` if there are too few examples."""
    if y.sum() < 5 or y.sum() == len(y):
        return otherwise
    order = np.argsort(-logits)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    below = np.append(logits[order][1:], logits[order][-1] - 1)
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    k = best[np.argmax((logits[order] - below)[best])]
    return float((logits[order][k] + below[k]) / 2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000) -> ToxicityModel:
    """Fit to ``labels.toxic`` (0 or 1). ``docs.lang`` groups the examples when the cuts are set."""
    sample = labelled_sample(docs, labels, "toxic", max_labelled)
    sample = sample.join(docs.select("doc_id", "lang").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi").distinct(), "doc_id")
    found = sample.orderBy("doc_id").select("text", "lang", "label").toArrow()
    texts: list[np.ndarray] = []
    for batch in blocks(found.to_batches()):
        rows, pointers = word_buckets(TextBlock(batch.column("text")))
        texts += [rows[a:b] for a, b in zip(pointers, pointers[1:])]
    y = found.column("label").to_numpy().astype(np.float64)
    names, lang = np.unique([x or "" for x in found.column("lang").to_pylist()], return_inverse=True)
    aside = np.arange(len(y)) % 5 == 4
    network = train([t for t, a in zip(texts, aside) if not a], y[~aside])

    counts = np.full((BUCKETS, max(1, len(names))), 0.1)
    for t, k in zip(texts, lang):
        np.add.at(counts[:, k], t[:, 0], 1)
    language = np.log(counts / counts.sum(0)).astype(np.float32)
    logits = np.zeros(len(y))
    for k in np.flatnonzero(aside):
        logits[k] = network.logits(texts[k], np.array([0, len(texts[k])]))[0]
    overall = _best_cut(logits[aside], y[aside], 0.0)
    return ToxicityModel(network, language, np.array([_best_cut(logits[aside & (lang == k)], y[aside & (lang == k)], overall) for k in range(len(names))] or [0.0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without words. All other columns
    pass unchanged and play no part; a taken name gets a leading underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: TextBlock) -> list:
        scores = shared.value.score(*word_buckets(block))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return add_text_columns(docs, {"score": "double", "predicted": "int"}, score)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; every fifth by a hash of its id is held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
