"""SentencePiece encoding with the N best segmentations, and decoding.

A text's bytes form a lattice whose edges are vocabulary pieces; any single byte
has a byte piece as a last resort, so every text can be encoded and restored. The
lattice falls apart where no piece reaches across, mostly before spaces. Each
distinct part is solved once and remembered, many at a time in numpy.

The N best segmentations of a part come from an A* search from its end to its
beginning. The forward Viterbi score of a place is exactly the best way to finish
from there, so the search opens nothing in vain. A whole text's N best differ from
the best one in parts with the smallest losses only, so those alone are searched.

A unigram model's scores are log probabilities. A BPE model has merge ranks in
their place, which become probabilities by Zipf's law: ln p = -ln(rank + 2) - ln of
their sum.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pluvio.llm.tables import add_text_columns, read_documents
from pluvio.llm.textblocks import TextBlock, WordIds, list_column, owner, per_text_sum, ragged

ALTERNATIVE = "struct<score: double, edits: array<struct<at: int, drop: int, ids: array<int>>>>"


class PieceModel:
    """A vocabulary as a byte trie. Spaces stand for the vocabulary's space marks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.full(256, -1, np.int32)
        pieces, scores = {}, {}
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            else:
                pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
                scores[i] = model.get_score(i)
        if (self.byte_ids < 0).any():
            raise ValueError("the vocabulary has no byte pieces")
        if all(s == int(s) for s in scores.values()):
            total = np.log(sum(1 / (2 - s) for s in scores.values()))
            scores = {i: -float(np.log(2 - s) + total) for i, s in scores.items()}
        self.score = np.full(model.get_piece_size(), min(scores.values()) - 5)
        self.score[list(scores)] = list(scores.values())

        texts = [b""] * model.get_piece_size()
        for i, piece in pieces.items():
            texts[i] = piece
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.lengths = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

        inner = {b""} | {p[:n] for p in pieces.values() for n in range(1, len(p))}
        nodes = {p: k for k, p in enumerate([*sorted(inner, key=len), *(set(pieces.values()) - inner)])}
        self.inner = len(inner)  # these nodes have children; the root is node 0
        self.child = np.full((self.inner, 256), -1, np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        for p, k in nodes.items():
            if p:
                self.child[nodes[p[:-1]], p[-1]] = k
        for i, p in pieces.items():
            self.piece[nodes[p]] = i
        self.crossed = np.zeros((256, 256), bool)  # neighbouring bytes that some piece holds
        for p in pieces.values():
            self.crossed[list(p[:-1]), list(p[1:])] = True

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All edges of the lattice (begin, end, piece). ``ends`` is where each byte's part ends."""
        at = np.arange(len(data))
        found = [(at, at + 1, self.byte_ids[data])]
        node, length = np.zeros(len(data), np.int32), 0
        while len(at):
            node = self.child[node, data[at + length]]
            length += 1
            live = node >= 0
            at, node = at[live], node[live]
            whole = self.piece[node] >= 0
            found.append((at[whole], at[whole] + length, self.piece[node[whole]]))
            on = (node < self.inner) & (at + length < ends[at])
            at, node = at[on], node[on]
        return tuple(np.concatenate(x) for x in zip(*found))

    def solve(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best segmentation of each part: ids in a row, how many each has, and for each
        part its score and how much the second best loses against it."""
        sizes = np.array([len(p) for p in parts], np.int64)
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(parts), np.uint8)
        which = np.repeat(np.arange(len(parts)), sizes)
        begin, end, piece = self.edges(data, (begins + sizes)[which])
        cost = self.score[piece]
        # Places are numbered so that each part has one more than it has bytes.
        part = which[begin]
        begin, end = begin + part, end + part
        first, last = begins + np.arange(len(parts)), begins + np.arange(len(parts)) + sizes
        n = len(data) + len(parts)
        forward, backward, back = np.full(n, -np.inf), np.full(n, -np.inf), np.full(n, -1)
        forward[first] = backward[last] = 0

        def in_turn(distance: np.ndarray):
            """Edges in groups of equal distance; those of one group never share both a part and a place."""
            order = np.argsort(distance, kind="stable")
            cuts = np.flatnonzero(np.diff(distance[order])) + 1
            return np.split(order, cuts) if len(order) else []

        for e in in_turn(begin - first[part]):
            value = forward[begin[e]] + cost[e]
            better = value > forward[end[e]]
            forward[end[e][better]], back[end[e][better]] = value[better], e[better]
        for e in in_turn(last[part] - end):
            value = backward[end[e]] + cost[e]
            better = value > backward[begin[e]]
            backward[begin[e][better]] = value[better]

        used, place, steps = np.zeros(len(begin), bool), last.copy(), np.zeros(len(parts), np.int64)
        live = np.flatnonzero(sizes > 0)
        while len(live):
            e = back[place[live]]
            used[e] = True
            steps[live] += 1
            place[live] = begin[e]
            live = live[place[live] > first[live]]
        path = np.flatnonzero(used)
        path = path[np.argsort(begin[path])]
        second = np.full(len(parts), -np.inf)
        np.maximum.at(second, part[~used], (forward[begin] + cost + backward[end])[~used])
        best = forward[last]
        return piece[path], steps, np.stack([best, best - second], 1)

    def n_best(self, part: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of one part, best first, by A* from its end."""
        data = np.frombuffer(part, np.uint8)
        begin, end, piece = (x.tolist() for x in self.edges(data, np.full(len(data), len(data))))
        into: list[list[tuple[int, int]]] = [[] for _ in range(len(part) + 1)]
        for a, b, p in zip(begin, end, piece):
            into[b].append((a, p))
        forward = [0.0] * (len(part) + 1)
        for b in range(1, len(part) + 1):
            forward[b] = max(forward[a] + float(self.score[p]) for a, p in into[b])
        # Of equal hopes, the one nearest the beginning goes first: many cuts of "aaaa..." score the same.
        agenda = [(0.0, len(part), 0, 0.0, None)]
        found, count = [], 0
        while agenda and len(found) < n:
            _, place, _, done, path = heapq.heappop(agenda)
            if place == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((done, ids))
                continue
            for a, p in into[place]:
                count += 1
                so_far = done + float(self.score[p])
                heapq.heappush(agenda, (round(forward[-1] - so_far - forward[a], 6), a, count, so_far, (p, path)))
        return found

    def decode(self, ids: np.ndarray, pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row, and where each begins. ``pointers`` says where each text's ids begin."""
        lengths = self.lengths[ids]
        data = self.bytes[ragged(self.begins[ids], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])[pointers]
        keep = np.ones(len(data), bool)
        spaced = np.diff(before) > 0
        spaced[spaced] = data[before[:-1][spaced]] == 32  # the space put before each text; a part of one may have none
        keep[before[:-1][spaced]] = False
        return data[keep], before - np.concatenate([[0], np.cumsum(spaced)])


class PieceEncoder:
    def __init__(self, path: str, n: int):
        self.model, self.n = PieceModel(path), n
        self.parts = WordIds(self.model.solve)
        self.searched: dict[bytes, list] = {}

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Ids of all texts in a row, where each text's begin, the scores, and the runners-up."""
        spaced = TextBlock(pa.array([], pa.string()))
        spaced.data = np.insert(block.data, block.offsets[:-1], 32)
        spaced.offsets = block.offsets + np.arange(len(block.offsets))
        cut = np.ones(len(spaced.data) + 1, bool)
        cut[1:-1] = ~self.model.crossed[spaced.data[:-1], spaced.data[1:]]
        cut[spaced.offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        pointers = np.searchsorted(starts, spaced.offsets)
        ids, lengths, more = self.parts.look_up(spaced, starts, ends)
        before = np.concatenate([[0], np.cumsum(lengths)])
        scores = per_text_sum(more[:, 0], pointers)
        runners_up = self._runners_up(spaced, starts, ends, pointers, before, more[:, 1], scores) if self.n > 1 else [[]] * len(block)
        return ids, before[pointers], scores, runners_up

    def _runners_up(self, block, starts, ends, pointers, before, losses, scores) -> list:
        order = np.lexsort((losses, owner(pointers)))  # by text, smallest loss first
        out = []
        for text, (a, b) in enumerate(zip(pointers[:-1], pointers[1:])):
            choices = []
            for k in order[a : min(b, a + self.n - 1)].tolist():
                part = block.data[starts[k] : ends[k]].tobytes()
                if part not in self.searched:
                    if len(self.searched) > 100_000:
                        self.searched.clear()
                    self.searched[part] = self.model.n_best(part, self.n)
                best, *others = self.searched[part]
                at = int(before[k] - before[a])
                choices.append([(0.0, None)] + [(best[0] - s, {"at": at, "drop": len(best[1]), "ids": ids}) for s, ids in others])
            sums = [(0.0, [])]
            for options in choices:
                sums = heapq.nsmallest(self.n, ((x + y, e + [edit] if edit else e) for x, e in sums for y, edit in options), key=lambda c: c[0])
            out.append([{"score": float(scores[text] - loss), "edits": edits} for loss, edits in sums[1:]])
        return out


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model: str, n: int = 4) -> DataFrame:
    """``docs`` with its ``text`` encoded by the SentencePiece model file.

    New columns: ``ids`` (the best segmentation), ``score`` (its log probability),
    ``runners_up`` (the next ``n`` - 1, best first, each as edits of the best: at
    position ``at``, ``drop`` ids give way to others) and ``restored`` (whether decoding
    gives back the text). A space goes before every text, as the model was made with;
    null and empty texts are that space alone. All columns pass unchanged; a taken name
    gets a leading underscore.
    """

    def encode(block: TextBlock) -> list:
        if (model, n) not in _encoders:
            _encoders[model, n] = PieceEncoder(model, n)
        encoder = _encoders[model, n]
        ids, pointers, scores, runners_up = encoder.encode(block)
        data, offsets = encoder.model.decode(ids, pointers)
        wrong = np.zeros(len(block), bool)
        if len(data) != len(block.data) or (offsets != block.offsets).any():
            wrong[:] = True
        else:
            wrong = per_text_sum(data != block.data, offsets) > 0
        kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        return [list_column(ids, pointers, pa.int32()), scores, pa.array(runners_up, kind), ~wrong]

    return add_text_columns(docs, {"ids": "array<int>", "score": "double", "runners_up": f"array<{ALTERNATIVE}>", "restored": "boolean"}, encode)


def decode_pieces(encoded: DataFrame, model: str, column: str = "ids") -> DataFrame:
    """``(doc_id, text)`` from a table's ``doc_id`` and lists of ids. Null lists give null.
    Bytes that form no character, as in a list cut midway, become U+FFFD."""

    def decode(batches):
        pieces = PieceModel(model)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(lists.offsets.to_numpy())
            data, offsets = pieces.decode(ids, np.concatenate([[0], np.cumsum(sizes)]))
            raw = data.tobytes()
            texts = [None if missing else raw[a:b].decode("utf-8", "replace") for a, b, missing in zip(offsets, offsets[1:], lists.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) doc_id", f"`{column}` ids").mapInArrow(decode, "doc_id long, text string")


def run_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The four best segmentations of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_documents(spark, tables_dir).select("doc_id", "text"), model).drop("text")
