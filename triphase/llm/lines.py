"""Removal of lines that many documents repeat, through a sharded minimal perfect hash.

Documents are dealt into groups. Each group sends the hashes of its distinct
lines, packed, to shards by hash. A shard indexes its distinct hashes with a
minimal perfect hash over compact arrays (fingerprint, document count, last
document) and answers each group's probes from them, so no row per line is
ever joined and a line that every document holds reaches its shard once per
group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triphase.llm.groups import with_text_group
from triphase.llm.hashing import mix

MIN_CHARS = 20
MIN_DOCS = 3
_SPACE = b" \t\n\x0b\x0c\r"
#: A line is looked up by one half of its digest; ``mark``, from the other half, tells lines apart that share the first.
_LINE = np.dtype([("hash", "<u8"), ("mark", "<u4")])


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: key -> 0 .. n - 1.

    Each level places the keys that fall alone into a slot of a bit array;
    the others go on to the next level. A key's number is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray, slots_per_key: int = 2):
        self.levels, placed = [], 0
        while len(keys):
            slot = self._slot(keys, len(self.levels), size := slots_per_key * len(keys) + 1)
            alone = np.bincount(slot, minlength=size) == 1
            self.levels.append((alone, (placed - 1 + np.cumsum(alone)).astype(np.int32)))
            placed += int(alone.sum())
            keys = keys[~alone[slot]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys, level) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; a key that was not indexed gets any number, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            slot = self._slot(keys[open_], level, len(alone))
            hit = alone[slot]
            out[open_[hit]] = rank[slot[hit]]
            open_ = open_[~hit]
        return out


def _long_keys(text: str | None, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """A text's lines, and per line the packed ``_LINE`` of its key, or None where the key is too short to judge."""
    lines, keys = (text or "").encode("utf-8", "surrogatepass").split(b"\n"), []
    for line in lines:
        key = line.strip(_SPACE).lower()
        # A code point takes at most 4 bytes, so only keys in between are counted exactly.
        long = len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars
        keys.append(xxhash.xxh3_128_digest(key)[:_LINE.itemsize] if long else None)
    return lines, keys


def _sender(shards: int, min_chars: int):
    """Per group of documents: its distinct line hashes with document count and last document, by shard."""
    def send(table: pa.Table) -> pa.Table:
        found, docs = [], []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            own = {k for k in _long_keys(text, min_chars)[1] if k}
            found += own
            docs += [doc] * len(own)
        found, docs = np.frombuffer(b"".join(found), _LINE), np.array(docs, np.int64)
        order = np.lexsort((docs, found["mark"], found["hash"], found["hash"] % np.uint64(shards)))
        found, docs = found[order], docs[order]
        fresh = np.ones(len(found), bool)  # rows that repeat a document count once
        fresh[1:] = (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])
        found, docs = found[fresh], docs[fresh]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.empty(0, np.int64)
        ends = np.r_[first[1:], len(found)] if len(found) else first
        lines, last, count = found[first], docs[ends - 1] if len(found) else docs, (ends - first).astype(np.int32)
        shard = (lines["hash"] % np.uint64(shards)).astype(np.int32)
        cut = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]), len(lines)] if len(lines) else [0]
        parts = list(zip(cut[:-1], cut[1:]))
        return pa.table({
            "shard": pa.array([int(shard[a]) for a, _ in parts], pa.int32()),
            "text_group": pa.array([table["text_group"][0].as_py()] * len(parts), pa.int32()),
            "lines": pa.array([lines[a:b].tobytes() for a, b in parts], pa.binary()),
            "counts": pa.array([count[a:b].tobytes() for a, b in parts], pa.binary()),
            "last_docs": pa.array([last[a:b].tobytes() for a, b in parts], pa.binary())})
    return send


def _prober(min_docs: int):
    """Index one shard's lines and answer every group's probes: lines to drop, and the document that keeps each."""
    def probe(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, _LINE) for x in table["lines"].to_pylist()]
        lines = np.concatenate(sent)
        distinct = np.unique(lines["hash"])
        index = PerfectHash(distinct)
        number = index(lines["hash"])
        fingerprint = np.full(len(distinct), np.iinfo(np.uint32).max, np.uint32)
        np.minimum.at(fingerprint, number, lines["mark"])
        own = fingerprint[number] == lines["mark"]
        count = np.zeros(len(distinct), np.int64)
        np.add.at(count, number[own], np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)[own])
        last = np.full(len(distinct), np.iinfo(np.int64).min)
        np.maximum.at(last, number[own], np.frombuffer(b"".join(table["last_docs"].to_pylist()), np.int64)[own])
        groups, drops, keepers = [], [], []
        for group, own in zip(table["text_group"].to_pylist(), sent):
            at = index(own["hash"])
            drop = (fingerprint[at] == own["mark"]) & (count[at] >= min_docs)
            if drop.any():
                groups.append(group)
                drops.append(own[drop].tobytes())
                keepers.append(last[at[drop]].tobytes())
        return pa.table({"text_group": pa.array(groups, pa.int32()), "lines": pa.array(drops, pa.binary()),
                         "last_docs": pa.array(keepers, pa.binary())})
    return probe


def _dropper(columns: list[str], min_chars: int):
    """Rebuild each text of a group without the lines that a later document keeps."""
    def drop(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keeper: dict[bytes, int] = {}
        for lines, last in zip(answers["lines"].to_pylist(), answers["last_docs"].to_pylist()):
            packed = (lines[a:a + _LINE.itemsize] for a in range(0, len(lines), _LINE.itemsize))
            keeper.update(zip(packed, np.frombuffer(last, np.int64).tolist()))
        texts, n_lines, n_dropped = [], [], []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            lines, keys = _long_keys(text, min_chars)
            kept = [x for x, k in zip(lines, keys) if keeper.get(k, doc) == doc]
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
            texts.append(text if len(kept) == len(lines) else b"\n".join(kept).decode("utf-8", "surrogatepass"))
        new = {"text": pa.array(texts, docs.schema.field("text").type), "n_lines": pa.array(n_lines, pa.int64()),
               "n_dropped": pa.array(n_dropped, pa.int64())}
        return pa.table({c: new[c] if c in new else docs[c] for c in columns})
    return drop


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the largest ``doc_id`` among them.

    Lines are compared without white space at both ends and without the case
    of A-Z; lines shorter than ``min_chars`` code points then always stay.
    Returns all columns of ``docs`` with the new ``text``, and ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names.

    A null text is one empty line and stays null. Rows without ``doc_id`` are
    left out. Rows that repeat a ``doc_id`` count as one document and each
    give a row. No documents give no rows. Should two different lines share a
    64-bit hash, only one of them is judged and the other stays.
    """
    docs = docs.drop("n_lines", "n_dropped", "text_group")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    grouped, n = with_text_group(docs)
    sent = grouped.select("doc_id", "text", "text_group").groupBy("text_group").applyInArrow(
        _sender(n, min_chars), "shard int, text_group int, lines binary, counts binary, last_docs binary")
    answers = sent.groupBy("shard").applyInArrow(
        _prober(min_docs), "text_group int, lines binary, last_docs binary")
    return grouped.groupBy("text_group").cogroup(answers.groupBy("text_group")).applyInArrow(
        _dropper(schema.names, min_chars), schema)
