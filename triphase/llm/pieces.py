"""SentencePiece encoding and decoding with an Aho-Corasick automaton and one Viterbi pass.

The automaton reads a text byte by byte; at each position its output links
name every piece that ends there, and each such piece relaxes the best way to
reach that position. For unigram models a way's value is the sum of its piece
scores. For merge (BPE) models a step is allowed only between two pieces that
the model's merge order would leave apart, which exactly one way satisfies.

A text falls into stretches that no piece can span (at the start of each run
of spaces and around line feeds); equal stretches of a block are encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triphase.llm.hashing import span_hashes, text_blocks
from triphase.llm.trie import Trie

WORD_MARK = "▁"
CELLS = 2_000_000
# Stretches whose ids a task remembers from block to block (about 20 MB); others are encoded anew.
REMEMBERED = 1_000_000
_NONE, _START = -2, -1


def _merged_pair(text: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two pieces whose merge makes ``text`` when merging by ``rank``; None if merging never makes it."""
    parts = list(text)
    while len(parts) > 2:
        options = [(rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(options)
        if best >= rank[text]:
            return None
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class Model:
    """Pieces of a model file and the automaton over their bytes (the word mark is a space there)."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.piece_size()
        names = [sp.id_to_piece(i) for i in range(n)]
        self.is_merge = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.score = np.array([sp.get_score(i) for i in range(n)])
        self.byte_id = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        if not all(sp.is_byte(int(i)) for i in self.byte_id):
            raise ValueError("the model has no byte pieces, so unknown characters could not be decoded")
        if any("\n" in names[i] or WORD_MARK in names[i].lstrip(WORD_MARK) for i in plain):
            raise ValueError("the model has pieces that span words or lines")
        if self.is_merge:
            plain = self._merge_order(plain, names)
        self.unknown = min(self.score[plain]) - 10
        text = {i: names[i].replace(WORD_MARK, " ").encode() for i in plain}
        self.known = np.unique([ord(names[i].replace(WORD_MARK, " ")) for i in plain if len(names[i]) == 1])
        spelled = [text.get(i, b"") for i in range(n)]
        for b, i in enumerate(self.byte_id):
            spelled[i] = bytes([b])
        self.length = np.array([len(x) for x in spelled])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.cumsum(self.length) - self.length

        self._seen, self._seen_at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._seen_count, self._seen_ids = np.empty(0, np.int64), np.empty(0, np.int32)

        trie = Trie([(x, i) for i, x in text.items()])
        nodes = len(trie.parent)
        self.next, fail = np.zeros((nodes, 256), np.int32), np.zeros(nodes, np.int32)
        self.ends = trie.piece.astype(np.int32)  # the longest piece that ends at a node
        self.shorter = np.full(n, -1, np.int32)  # the next shorter piece that ends where this one does
        for level, below in trie.levels():
            if level[0]:
                self.next[level] = self.next[fail[level]]
            up, byte = trie.parent[below], trie.byte[below]
            fail[below] = np.where(up == 0, 0, self.next[fail[up], byte])
            self.next[up, byte] = below
            link, own = self.ends[fail[below]], trie.piece[below]
            self.shorter[own[own >= 0]] = link[own >= 0]
            self.ends[below] = np.where(own >= 0, own, link)

    def _merge_order(self, plain: list[int], names: list[str]) -> list[int]:
        """Rank pieces by when they are merged, and note from which two; drop those that merging never makes."""
        singles = [i for i in plain if len(names[i]) == 1]
        merges = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: (-self.score[i], i))
        rank = {names[i]: r for r, i in enumerate(merges)}
        number = {names[i]: i for i in plain}
        n = len(names)
        self.rank = np.full(n, -1)
        self.left, self.right, pairs = np.arange(n), np.arange(n), {}
        for i in merges:
            pair = _merged_pair(names[i], rank)
            if pair and pair[0] in number and pair[1] in number:
                self.rank[i] = rank[names[i]]
                self.left[i], self.right[i] = (number[x] for x in pair)
                pairs[self.left[i] * n + self.right[i]] = self.rank[i]
        self.pair = np.array(sorted(pairs))
        self.pair_rank = np.array([pairs[p] for p in self.pair])
        return singles + [i for i in merges if self.rank[i] >= 0]

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as they are.

        Undo the merges inside both pieces, latest first. If the two parts
        that touch could ever have merged before the merge just undone, the
        model would have joined them. Of equal merges the left one comes first.
        """
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        before = np.full(len(a), np.iinfo(np.int64).max)  # twice the rank, plus one after a merge on the right
        while len(open_):
            key = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            joined = (self.pair[at] == key) & (2 * self.pair_rank[at] < before)
            apart[open_[joined]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~joined & ((ra >= 0) | (rb >= 0))
            a, b, ra, rb, open_ = a[go], b[go], ra[go], rb[go], open_[go]
            undo_left = ra > rb
            before = np.where(undo_left, 2 * ra, 2 * rb + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return apart

    def _raw(self, data: np.ndarray) -> np.ndarray:
        """Bytes of characters that have no piece of their own: 1 for a character's first byte, 2 for others."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        unknown = ~np.isin(chars, self.known)
        raw = np.repeat(unknown, np.diff(np.r_[lead, len(data)])).astype(np.uint8) * 2
        raw[lead[unknown]] = 1
        return raw

    def encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all spans, one span after the other, and the number of ids of each."""
        raw, order = self._raw(data), np.argsort(starts - ends, kind="stable")
        ids, row_of, place = [], [], []
        done = 0
        while done < len(order):
            width = int(ends[order[done]] - starts[order[done]])
            rows = order[done:done + max(1, CELLS // (width + 1))]
            for step, (row, piece) in enumerate(self._best_ways(data, raw, starts[rows], ends[rows])):
                ids.append(piece)
                row_of.append(rows[row])
                place.append(np.full(len(row), -step))
            done += len(rows)
        if not ids:
            return np.empty(0, np.int32), np.zeros(len(starts), np.int64)
        row = np.concatenate(row_of)
        read = np.lexsort((np.concatenate(place), row))
        return np.concatenate(ids)[read].astype(np.int32), np.bincount(row, minlength=len(starts))

    def _best_ways(self, data, raw, starts, ends) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Viterbi over spans sorted by falling length; yields (spans, piece ids) from the last piece to the first."""
        length = ends - starts
        width = int(length[0])
        last = np.full((len(starts), width + 1), _NONE, np.int32)  # the piece that ends the best way to here
        best = np.full((len(starts), width + 1), -np.inf)
        last[:, 0], best[:, 0] = _START, 0
        node = np.zeros(len(starts), np.int32)
        for p, k in enumerate(np.searchsorted(-length, -np.arange(width), "left"), 1):
            at = starts[:k] + p - 1
            byte, unknown = data[at], raw[at]
            node[:k] = self.next[node[:k], byte]
            rows = np.flatnonzero(unknown)
            last[rows, p] = self.byte_id[byte[rows]]
            best[rows, p] = best[rows, p - 1] + np.where(unknown[rows] == 1, self.unknown, 0)
            rows, piece = np.arange(k), self.ends[node[:k]]
            while True:
                going = piece >= 0
                rows, piece = rows[going], piece[going]
                if not len(rows):
                    break
                start = p - self.length[piece]
                before, value = last[rows, start], best[rows, start]
                if self.is_merge:
                    better = before != _NONE
                    inner = np.flatnonzero(better & (before >= 0))
                    better[inner] = self._stay_apart(before[inner].astype(np.int64), piece[inner].astype(np.int64))
                else:
                    value = value + self.score[piece]
                    better = value > best[rows, p]
                last[rows[better], p], best[rows[better], p] = piece[better], value[better]
                if self.is_merge:  # only one way is left: look no further where it is found
                    rows, piece = rows[~better], piece[~better]
                piece = self.shorter[piece]
        rows, at = np.arange(len(starts)), length.copy()
        while len(rows := rows[at[rows] > 0]):
            piece = last[rows, at[rows]]
            yield rows, piece
            at[rows] -= self.length[piece]

    def _distinct_spans(self, data, hashes, starts, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids known so far, and where among them those of each distinct span start and how many they are."""
        at = np.searchsorted(self._seen, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._seen)
        known[inside] = self._seen[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        ids, count = self.encode_spans(data, starts[new], ends[new])
        ids, begin = np.concatenate([self._seen_ids, ids]), len(self._seen_ids) + np.cumsum(count) - count
        all_begin, all_count = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        all_begin[known], all_count[known] = self._seen_at[at[known]], self._seen_count[at[known]]
        all_begin[new], all_count[new] = begin, count
        if len(self._seen) + len(new) <= REMEMBERED:
            self._seen = np.insert(self._seen, at[new], hashes[new])
            self._seen_at, self._seen_count = (np.insert(a, at[new], b) for a, b in (
                (self._seen_at, begin), (self._seen_count, count)))
            self._seen_ids = ids
        return ids, all_begin, all_count

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each text."""
        ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for _, offsets, data in text_blocks(texts, 1 << 21):
            # Every text that isn't empty gets a space in front, as the model expects.
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], ord(" "))
            offsets = offsets + np.r_[0, np.cumsum(filled)]
            space, feed = data == ord(" "), data == ord("\n")
            start = (space | feed)
            start[1:] &= ~(space[1:] & space[:-1])
            start[1:] |= feed[:-1]
            start[offsets[:-1][filled]] = True
            starts = np.flatnonzero(start)
            ends = np.r_[starts[1:], len(data)][:len(starts)]
            hashes, where, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            pieces, begin, count = self._distinct_spans(data, hashes, starts[where], ends[where])
            begin, own = begin[which], count[which]
            total = np.r_[0, np.cumsum(own)]
            ids.append(pieces[np.repeat(begin - total[:-1], own) + np.arange(total[-1])])
            sizes.append(np.diff(total[np.searchsorted(starts, offsets)]))
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        out = []
        bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        row = 0
        while row < len(ids):  # about a million ids at a time
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + (1 << 20), "right")) - 1)
            own = flat[bounds[row]:bounds[end]]
            size = self.length[own]
            total = np.r_[0, np.cumsum(size)]
            text = self.spelling[np.repeat(self.spelled_at[own] - total[:-1], size) + np.arange(total[-1])].tobytes()
            cut = total[bounds[row:end + 1] - bounds[row]]
            out += [text[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cut[:-1], cut[1:])]
            row = end
        return out


@lru_cache(maxsize=2)
def _model(content: bytes) -> Model:
    return Model(content)


def read_model(model_file: str) -> bytes:
    """The content of a SentencePiece model file (a few MB at most), to be sent to the tasks."""
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each text into piece ids: ``doc_id``, ``token_ids`` and ``n_tokens``, one row per row of ``docs``.

    The ids are those of the SentencePiece library, except that a word mark
    (U+2581) in the text is kept as its bytes, so that decoding gives it back.
    A null text has null ids and an empty text none; both have 0 tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _model(model).encode(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(ids.offsets.to_numpy()), pa.int64()),
                "token_ids": pa.ListArray.from_arrays(ids.offsets, ids.values, mask=batch["text"].is_null())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` back into ``text``, keeping ``doc_id``, ``n_tokens`` and the ids. Null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            whole = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))], pa.int32()),
                                             ids.flatten())
            texts = pa.array(_model(model).decode(whole), pa.string(), mask=ids.is_null().to_numpy(False))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "token_ids": ids,
                                   "text": texts})

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, token_ids array<int>, text string")


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each text, decode the ids again, and add ``restored``: whether that gave the same text (null: null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own = batch["text"], _model(model)
            ids = own.encode(texts)
            same = pc.equal(texts, pa.array(own.decode(ids), texts.type))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(ids.offsets.to_numpy()), pa.int64()),
                "token_ids": pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
                "restored": same})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")
