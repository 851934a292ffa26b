"""Quality rules: counts that any reader can check, then boosted trees.

Two plain rules reject a document at once: fewer than 20 words, or more than 30
percent of its words in 8-word runs that occur twice or more in it. Documents
that pass are judged by gradient-boosted trees over shares of symbols, capitals,
repeated lines and the like, fitted to labelled documents. More symbols, more
repeated lines and more repeated words can only lower a document's score.

The trees are fitted on the driver to one row of statistics for each of at most
``max_labelled`` labelled documents. Everything else is one pass over the texts
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from pluvio.llm.tables import add_text_columns, labelled_sample, read_documents
from pluvio.llm.textblocks import TextBlock, mix, owner, per_text_sum, span_mask, whole_windows, window_hashes
from pluvio.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
RUN_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Statistics the trees see, and how each may move the score (+1 up, -1 down, 0 either way).
FEATURES = {
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "same_word_again_share": -1,
    "mean_word_length": 0,
    "short_word_share": 0,
    "digit_share": 0,
    "words_per_line": 0,
}


def _seen_more_than_once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals an earlier one, and whether it equals any other."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = again
    again[:-1] |= again[1:]
    any_other[order] = again
    return later, any_other


def text_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The plain counts (texts x COUNTS) and the trees' statistics (texts x FEATURES)."""
    starts, ends, pointers = block.words()
    lengths = block.code_points(starts, ends)
    hashes = block.hashes(starts, ends)
    doc = owner(pointers)
    n_words, chars = np.diff(pointers), per_text_sum(lengths, pointers)

    line_starts, line_ends, line_pointers = block.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_doc = owner(line_pointers)
    later, _ = _seen_more_than_once(block.hashes(line_starts, line_ends)[filled] ^ mix(line_doc[filled].astype(np.uint64)))
    dup_lines = np.bincount(line_doc[filled][later], minlength=len(block))
    n_lines = np.bincount(line_doc[filled], minlength=len(block))

    runs = whole_windows(pointers, RUN_WORDS)
    _, repeated = _seen_more_than_once(window_hashes(hashes, RUN_WORDS)[runs] ^ mix(doc[runs].astype(np.uint64)))
    covered = span_mask(runs[repeated], runs[repeated] + RUN_WORDS, len(starts))
    repeat_words = per_text_sum(covered, pointers)

    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    count = lambda flags: per_text_sum(flags, block.offsets)
    symbols = count(is_symbol[block.data])
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    share = lambda a, b: a / np.maximum(b, 1)
    statistics = [
        share(symbols, chars),
        share(dup_lines, n_lines),
        share(repeat_words, n_words),
        share(count((block.data >= 65) & (block.data <= 90)), chars),
        share(count(block.data == 33), n_words),
        share(per_text_sum(same, pointers), n_words),
        share(chars, n_words),
        share(per_text_sum(lengths <= 3, pointers), n_words),
        share(count((block.data >= 48) & (block.data <= 57)), chars),
        share(n_words, n_lines),
    ]
    return np.stack([n_words, chars, symbols, dup_lines, repeat_words], 1), np.stack(statistics, 1).astype(np.float64)


@dataclass
class QualityModel:
    trees: BoostedTrees
    least_score: float


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, keep_good: float = 0.998) -> QualityModel:
    """Fit the trees to ``labels.quality`` (1 good, 0 poor) of documents in ``docs``.

    The lowest accepted score is set on every fifth labelled document, which a
    first fit does not see: at most 0.5, and low enough that ``keep_good`` of the
    good ones pass. Without labels every document scores the same and passes.
    """
    sample = labelled_sample(docs, labels, "quality", max_labelled)
    rows = add_text_columns(sample, {"statistics": "array<double>"}, lambda b: [list(text_counts(b)[1])])
    found = rows.select("doc_id", "label", "statistics").orderBy("doc_id").collect()
    x = np.array([r.statistics for r in found], np.float64).reshape(len(found), len(FEATURES))
    y = np.array([r.label for r in found], np.float64)
    signs = list(FEATURES.values())
    aside = np.arange(len(y)) % 5 == 4
    good = fit_boosted_trees(x[~aside], y[~aside], signs).score(x[aside & (y == 1)])
    least = min(0.5, float(np.quantile(good, 1 - keep_good))) if len(good) else 0.0
    return QualityModel(fit_boosted_trees(x, y, signs), least)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the plain counts, ``base_failed``, ``quality_score`` and ``kept``.

    Null and empty texts have no words and fail. All columns pass unchanged,
    whatever they hold; repeated rows are judged alike.
    """

    def judge(block: TextBlock) -> list:
        counts, statistics = text_counts(block)
        failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
        score = model.trees.score(statistics)
        return [*counts.T, failed, score, ~failed & (score >= model.least_score)]

    fields = {c: "long" for c in COUNTS} | {"base_failed": "boolean", "quality_score": "double", "kept": "boolean"}
    return add_text_columns(docs, fields, judge)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the plain counts, whether the plain rules reject it, and whether it is kept."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "quality_score", "kept")
