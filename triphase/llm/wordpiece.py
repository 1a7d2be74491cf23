"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match tokenizing takes the longest vocabulary piece at the
start of a word, then the longest continuation piece, and so on. A trie of
the vocabulary with failure links does this in one pass: when a byte does
not continue the current node, the failure link gives the node reached after
cutting off the longest pieces, and a precomputed number says how many pieces
that cut off. Only these numbers are added up; no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triphase.llm.hashing import text_blocks, words
from triphase.llm.trie import Trie

WORD_MARK = "▁"


def vocabulary_from_sentencepiece(model_file: str) -> tuple[list[str], list[str]]:
    """Word-initial and continuation pieces of a SentencePiece model: those with and without its word mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [model.id_to_piece(i) for i in range(model.piece_size()) if not any(f(i) for f in special)]
    initial = [p[1:] for p in pieces if p.startswith(WORD_MARK) and p.strip(WORD_MARK)]
    return initial, [p for p in pieces if WORD_MARK not in p]


class LongestMatch:
    """The automaton: per node and byte the next node and the pieces popped on the way there."""

    DEAD = 2  # a third, empty root: no way to cover the word

    def __init__(self, initial: list[str], inner: list[str]):
        trie = Trie([(p.encode(), 1) for p in initial], [(p.encode(), 1) for p in inner], [])
        n = len(trie.parent)
        self.next = np.full((n, 256), self.DEAD, np.int32)
        self.pops = np.zeros((n, 256), np.uint8)
        fail, popped = np.full(n, self.DEAD, np.int32), np.zeros(n, np.uint8)
        for nodes, below in trie.levels():
            # A byte that leaves the trie goes on from the failure node, which lies higher up.
            self.next[nodes] = self.next[fail[nodes]]
            self.pops[nodes] = self.pops[fail[nodes]] + popped[nodes, None]
            up, byte = trie.parent[below], trie.byte[below]
            whole = trie.piece[below] >= 0
            fail[below] = np.where(whole, 1, self.next[fail[up], byte])
            popped[below] = np.where(whole, 1, popped[up] + self.pops[fail[up], byte])
            self.next[up, byte], self.pops[up, byte] = below, 0
        self.end = np.zeros(n, np.int32)  # pieces popped from a node when the word ends, 0: it can't be covered
        for nodes, _ in trie.levels():
            rest = fail[nodes]
            self.end[nodes] = np.where(rest == 1, popped[nodes],
                                       np.where(self.end[rest] > 0, popped[nodes] + self.end[rest], 0))

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word of ``data``; 0 where the vocabulary can't cover it."""
        order = np.argsort(starts - ends, kind="stable")
        at, length = starts[order], (ends - starts)[order]
        node, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        alive = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
        for step, k in enumerate(alive):
            byte = data[at[:k] + step]
            total[:k] += self.pops[node[:k], byte]
            node[:k] = self.next[node[:k], byte]
        out = np.zeros(len(at), np.int64)
        out[order] = np.where(self.end[node] > 0, total + self.end[node], 0)
        return out


@lru_cache(maxsize=2)
def _automaton(initial: str, inner: str) -> LongestMatch:
    return LongestMatch(initial.split("\0"), inner.split("\0"))


def count_pieces(docs: DataFrame, vocabulary: tuple[list[str], list[str]]) -> DataFrame:
    """Count each text's word pieces by greedy longest match.

    ``vocabulary`` holds the pieces that start a word and those that go on
    within one. Words are runs of anything but white space (0x20, 0x09 to
    0x0D), taken as they are. A word that the vocabulary can't cover whole is
    one unknown piece.

    Returns ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` (words),
    one row per row of ``docs``. A null or empty text has 0 of each.
    """
    initial, inner = "\0".join(vocabulary[0]), "\0".join(vocabulary[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(initial, inner)
        for batch in batches:
            n_words, n_tokens, n_unknown = [], [], []
            for _, offsets, data in text_blocks(batch["text"]):
                starts, ends, hashes, first = words(offsets, data, lower=False)
                _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
                pieces = automaton.count(data, starts[where], ends[where])[which]
                tokens, unknown = np.r_[0, np.cumsum(np.maximum(pieces, 1))], np.r_[0, np.cumsum(pieces == 0)]
                n_words.append(np.diff(first))
                n_tokens.append(np.diff(tokens[first]))
                n_unknown.append(np.diff(unknown[first]))
            if n_words:
                yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": np.concatenate(n_words),
                                       "n_tokens": np.concatenate(n_tokens), "n_unknown": np.concatenate(n_unknown)})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_unknown long")
