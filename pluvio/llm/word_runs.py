"""Collapse passages that repeat a few words over and over, as stuck generators and
broken scrapers leave them: "buy now buy now buy now ..." keeps one "buy now".

A run is a stretch of words in which every word equals the one ``period`` words before,
as long as it can be. Runs are found from an enhanced suffix array over word numbers:

1. Suffixes are ranked by their first 1, 2, 4, ... words until all differ. The ranks
   give the suffix array, its inverse, and common lengths in either direction.
2. In each interval of suffixes that share exactly ``depth`` words, every suffix ``i``
   outside the largest child interval is tested: if the one at ``i + depth`` or
   ``i - depth`` lies in the interval too, but in another child, the two form a square
   that no word to the right continues. The inverse array answers this at once, so no
   tree is built, and leaving out the largest child bounds the tests by n log n.
3. Each square is turned leftwards as long as the words before it allow. What it covers
   is a run; squares of a multiple of the period cover the same stretch and merge into it.

A run repeats words a period apart, so all of it lies under windows that occur twice in
the same text. The few words under such windows are all that steps 1 to 3 look at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pluvio.llm.tables import free_names
from pluvio.llm.textblocks import IS_SPACE, TextBlock, blocks, mix, owner, ragged, span_mask, string_column, whole_windows, window_hashes

_RUNS = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]), containsNull=False
)


def _ranks(items: np.ndarray) -> list[np.ndarray]:
    """The suffixes' ranks by their first 1, 2, 4, ... items, until all differ."""
    n, step = len(items), 1
    rank = np.unique(items, return_inverse=True)[1]
    ranks = [rank.astype(np.int32)]
    while int(rank.max()) < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[:-step] = rank[step:] + 1
        rank = np.unique(rank * np.int64(n + 1) + ahead, return_inverse=True)[1]
        ranks.append(rank.astype(np.int32))
        step *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, before: bool = False) -> np.ndarray:
    """How many items are equal from places ``a`` and ``b`` on, or right before them."""
    n, total = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = 1 << k
        x, y = (a - total - step, b - total - step) if before else (a + total, b + total)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)]
        total += step * (inside & equal)
    return total


def _intervals(shared: list[int]) -> tuple[np.ndarray, ...]:
    """For each place between two neighbours of the suffix array, the places that bound it:
    the last one before with a smaller value, the last with no greater one, the next
    with a smaller one, and the first place of the same interval."""
    n = len(shared) - 1  # the first and last value are below all others
    smaller, no_greater, following, first = [0] * n, [0] * n, [n] * n, list(range(n))
    open_places = [0]
    for p in range(1, n + 1):
        value = shared[p]
        while shared[open_places[-1]] > value:
            following[open_places.pop()] = p
        if p == n:
            break
        last = open_places[-1]
        no_greater[p] = last
        if shared[last] == value:
            smaller[p], first[p] = smaller[last], first[last]
        else:
            smaller[p] = last
        open_places.append(p)
    return tuple(np.array(x, np.int64) for x in (smaller, no_greater, following, first))


def _squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that the next item does not continue."""
    place = ranks[-1].astype(np.int64)
    n = len(place)
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    shared = np.full(n + 1, -1, np.int64)
    shared[1:n] = _common(ranks, suffix[:-1], suffix[1:])
    smaller, no_greater, following, first = _intervals(shared.tolist())

    inner = np.flatnonzero(shared[:n] > 0)
    continued = np.zeros(n, bool)
    continued[no_greater[inner[first[inner] != inner]]] = True
    last = inner[~continued[inner]]
    # Children: what lies left of each place, and what lies right of an interval's last one.
    at = np.concatenate([inner, last])
    low = np.concatenate([no_greater[inner], last])
    high = np.concatenate([inner, following[last]])
    order = np.lexsort((high - low, first[at]))
    at, low, high = at[order], low[order], high[order]
    largest = np.ones(len(at), bool)
    largest[:-1] = first[at[1:]] != first[at[:-1]]
    at, low, high = at[~largest], low[~largest], high[~largest]

    sizes = high - low
    i = suffix[ragged(low, sizes)]
    at, low, high = np.repeat(at, sizes), np.repeat(low, sizes), np.repeat(high, sizes)
    depth = shared[at]
    found = []
    for j in (i + depth, i - depth):
        inside = (j >= 0) & (j < n)
        other = place[np.where(inside, j, 0)]
        inside &= (other >= smaller[at]) & (other < following[at]) & ((other < low) | (other >= high))
        found.append(np.minimum(i, j)[inside] * np.int64(n + 1) + depth[inside])
    found = np.unique(np.concatenate(found))
    return found // (n + 1), found % (n + 1)


def find_runs(items: np.ndarray, least_items: int, least_times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs of at least ``least_items`` items and
    ``least_times`` periods, by start and then period."""
    if not len(items):
        return (np.empty(0, np.int64),) * 3
    ranks = _ranks(items)
    start, period = _squares(ranks)
    end = start + 2 * period
    start = start - _common(ranks, start, start + period, before=True)
    keep = end - start >= np.maximum(least_items, least_times * period)
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_block(words: np.ndarray, pointers: np.ndarray, least_words: int, least_times: int) -> tuple[np.ndarray, ...]:
    """``find_runs`` within each text of a block, in places of the block's words."""
    window = max(1, least_words - least_words // least_times)
    at = whole_windows(pointers, window)
    if not len(at):
        return find_runs(np.empty(0), least_words, least_times)
    keys = mix(window_hashes(words, window)[at] + owner(pointers)[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[times[which] > 1]
    covered = np.flatnonzero(span_mask(twice, twice + window, len(words)))
    if not len(covered):
        return find_runs(np.empty(0), least_words, least_times)
    text = owner(pointers)[covered]
    parted = np.zeros(len(covered), bool)
    parted[1:] = (np.diff(covered) > 1) | (text[1:] != text[:-1])
    place = np.arange(len(covered)) + np.cumsum(parted)
    items = -np.arange(1, int(place[-1]) + 2)  # every gap is an item of its own kind
    items[place] = np.unique(words[covered], return_inverse=True)[1]
    start, end, period = find_runs(items, least_words, least_times)
    back = np.zeros(len(items), np.int64)
    back[place] = covered
    return back[start], back[end - 1] + 1, period


def collapse_runs(docs: DataFrame, least_words: int = 24, least_times: int = 3) -> DataFrame:
    """``docs`` with ``text`` reduced to the words outside runs and the first period of each
    run, joined by single spaces, and a new column ``runs``.

    ``runs`` lists every run of at least ``least_words`` words and ``least_times`` (two or
    more) periods as ``start`` (word number from 0), ``length`` and ``period`` in words, by
    start and then period. A word under several runs stays only if none of them drops it.
    Each row is judged by itself: repeated rows and null ids change nothing. Null texts
    stay null and have no runs. Other columns pass unchanged; if ``runs`` is taken, the new
    column gets a leading underscore. Memory grows with the longest single text.
    """
    if least_times < 2:
        raise ValueError("least_times must be 2 or more")
    names = docs.columns
    (runs_name,) = free_names(docs, "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text = batch.column("text")
            block = TextBlock(text)
            starts, ends, pointers = block.words()
            start, end, period = _runs_of_block(block.hashes(starts, ends), pointers, least_words, least_times)
            kept = np.flatnonzero(~span_mask(start + period, end, len(starts)))
            doc = owner(pointers)[kept]
            follows = np.zeros(len(kept), np.int64)
            follows[1:] = doc[1:] == doc[:-1]
            spans = string_column(*_spaced(block, starts[kept], ends[kept], follows), text.is_null())
            first = pointers[owner(pointers)[start]] if len(start) else start
            bounds = np.searchsorted(start, pointers)
            values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first, end - start, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*(spans if n == "text" else batch.column(n) for n in names), runs], [*names, runs_name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(runs_name, _RUNS)]))


def _spaced(block: TextBlock, starts: np.ndarray, ends: np.ndarray, follows: np.ndarray) -> tuple[TextBlock, np.ndarray]:
    """The block with plain spaces between words, and which of its bytes make up the given
    words, each with the space before it where it ``follows`` another of its text."""
    mask = span_mask(starts - follows, ends, len(block.data))
    block.data = np.where(IS_SPACE[block.data], np.uint8(32), block.data)
    return block, mask
