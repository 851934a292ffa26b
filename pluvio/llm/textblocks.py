"""Whole columns of text seen as numpy arrays: words, lines and their hashes.

Arrow hands a Python task its texts as one UTF-8 buffer. ``TextBlock`` finds
words and lines in that buffer and hashes any span of it without a Python loop,
so a task handles a few hundred megabytes of text a minute per core.

Words are runs of bytes other than space and 0x09 to 0x0D. Null texts are empty.
Hashes are 64 bits, equal for equal bytes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE[LOWER_ASCII]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the tables of ordinary blocks are kept."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 16), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def window_hashes(items: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive item hashes, in order of their starts."""
    n = len(items) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE ^ (2 * seed))
        total += items[k : k + n]
    return mix(total)


class TextBlock:
    """The texts of one column of a record batch."""

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        if len(column) == 0 or data is None:
            self.offsets = np.zeros(len(column) + 1, np.int64)
            self.data = np.empty(0, np.uint8)
        else:
            raw = np.frombuffer(offsets, np.int64 if wide else np.int32)
            raw = raw[column.offset : column.offset + len(column) + 1].astype(np.int64)
            self.data = np.frombuffer(data, np.uint8)[raw[0] : raw[-1]]
            self.offsets = raw - raw[0]
        self._prefix: dict[bool, np.ndarray] = {}
        self._points: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin in them.
        ``between`` flags the bytes that part words."""
        solid = ~between[self.data]
        joined = np.zeros(len(self.data) + 1, bool)  # a byte whose left neighbour belongs to the same word
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(solid & ~joined[:-1])
        ends = np.flatnonzero(solid & ~joined[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines (split at 0x0A), and where each text's lines begin in them."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends, np.searchsorted(breaks, self.offsets) + np.arange(len(self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each span; ``lower`` reads A-Z as a-z."""
        if lower not in self._prefix:
            terms = (_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[self.data]
            terms *= _power_table(_BASE, len(terms))
            prefix = np.zeros(len(terms) + 1, np.uint64)
            np.cumsum(terms, out=prefix[1:])
            self._prefix[lower] = prefix
        prefix = self._prefix[lower]
        value = prefix[ends] - prefix[starts]
        value *= _power_table(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix(value)

    def code_points(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of code points in each span."""
        if self._points is None:
            self._points = count_before((self.data & 0xC0) != 0x80)
        return self._points[ends] - self._points[starts]


def count_before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each position, and in all."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def blocks(batches: Iterator[pa.RecordBatch], *columns: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes in the given text columns
    (``text`` by default), so memory is bounded by that or by the longest single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in columns or ["text"]]
        sizes = np.sum(lengths, axis=0, dtype=np.int64)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def owner(pointers: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the items' starting pointers."""
    return np.repeat(np.arange(len(pointers) - 1), np.diff(pointers))


def whole_windows(pointers: np.ndarray, size: int) -> np.ndarray:
    """Starts of all runs of ``size`` items that lie within one text."""
    n = int(pointers[-1])
    if n < size:
        return np.empty(0, np.int64)
    inside = np.ones(n - size + 1, bool)
    crossing = (pointers[1:-1, None] - np.arange(1, size)[None, :]).ravel()
    inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return np.flatnonzero(inside)


def per_text_sum(values: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Sum of the items' values (or count of true ones) for each text."""
    before = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=before[1:])
    return before[pointers[1:]] - before[pointers[:-1]]


def list_column(values: np.ndarray, pointers: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from flat values and where each row's begin."""
    return pa.ListArray.from_arrays(pa.array(pointers, pa.int32()), pa.array(values, kind))


def string_column(block: TextBlock, keep: np.ndarray, missing: pa.Array) -> pa.Array:
    """The block's texts with only the kept bytes; null where ``missing`` is."""
    offsets = count_before(keep)[block.offsets]
    texts = pa.LargeStringArray.from_buffers(
        len(block), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(block.data[keep])
    )
    return pc.if_else(missing, pa.scalar(None, pa.large_string()), texts).cast(pa.string())


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of every run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class WordIds:
    """Token ids of words, worked out once for each distinct word while it is remembered.

    ``encode`` takes a list of words as bytes and gives all their ids in a row, how
    many each has, and a row of further numbers for each. At most ``most`` words are
    remembered at a time, beside those of the current block.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], most: int = 400_000):
        self.encode, self.most = encode, most
        self.places: dict[int, int] = {}

    def look_up(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same three for all the given words."""
        hashes, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if not self.places or len(self.places) > self.most:
            self.places = {}
            self.ids, self.bounds, self.more = np.empty(0, np.int32), np.zeros(1, np.int64), None
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.places]
        if new or self.more is None:
            raw = block.data.tobytes()
            ids, lengths, more = self.encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.places.update(zip([keys[k] for k in new], range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths, dtype=np.int64)])
            self.more = more if self.more is None else np.concatenate([self.more, more])
        place = np.fromiter((self.places[h] for h in keys), np.int64, len(keys))[which]
        lengths = self.bounds[place + 1] - self.bounds[place]
        return self.ids[ragged(self.bounds[place], lengths)], lengths, self.more[place]
