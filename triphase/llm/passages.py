"""Removal of passages that stand somewhere earlier, byte for byte, by sharded suffix arrays.

Windows of 100 bytes are dealt to shards by content-defined anchors, so equal
windows meet wherever they lie, in runs of neighbouring windows. Most runs
have no equal, or equals in whole, which their hashes settle. Only one copy
of each other run is sent as text; a shard's suffix array and its common
prefixes then show which windows of it stand in another run that is earlier.

A passage that very many documents hold in different surroundings would send
all of these runs to one shard. Where an anchor is that crowded, its windows
are dealt one by one, by a hash of all their bytes: equal ones still meet, each
at most once per group of texts, and the others spread over all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triphase.llm.anchors import WINDOW, window_runs
from triphase.llm.groups import GROUP_BYTES, with_text_group
from triphase.llm.hashing import BLOCK_BYTES, span_hashes
from triphase.llm.suffixes import common_prefixes, suffix_array

_PACKED = "shard int, text_group int, name binary, content binary, doc binary, place binary, text binary"
_COVERS = "text_group int, content binary, doc binary, place binary, start binary, length binary"
# A run's place: the row of its text within the group, then its first byte.
_ROW_BITS = 40
#: Up to so many different runs with one name (about 150 bytes each) are compared as text in one shard.
CROWD = 5_000
#: What an answer tells where its length is less than a window's: of a content, its first run, and whether that one's
#: text is wanted; a name whose windows are dealt one by one; a window that stands in an earlier group.
_REPEATED, _WANTED, _CROWDED, _EARLIER = range(4)


def _read(table: pa.Table):
    """A group's texts as one block, in the order in which earlier ones come first."""
    docs = table["doc_id"].to_pylist()
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in table["text"].to_pylist()]
    order = sorted(range(len(docs)), key=lambda i: (docs[i], texts[i]))
    docs, texts = np.array([docs[i] for i in order], np.int64), [texts[i] for i in order]
    offsets = np.cumsum([0, *map(len, texts)])
    return docs, offsets, np.frombuffer(b"".join(texts), np.uint8)


def _runs(offsets: np.ndarray, data: np.ndarray):
    """All runs of windows of a group: first byte, end of the last window, name, content, row and place."""
    start, end, name, content = window_runs(data, offsets)
    row = np.searchsorted(offsets, start, "right") - 1
    return start, end + WINDOW - 1, name, content, row, (row << _ROW_BITS) + start - offsets[row]


def _windows(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """First byte and hash of every window of some runs, in the order of the text."""
    count = end - start - WINDOW + 1
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = np.empty(len(at), np.uint64)
    for low in range(0, len(data) if len(at) else 0, BLOCK_BYTES):
        a, b = np.searchsorted(at, (low, low + BLOCK_BYTES))
        if a < b:
            part = data[low:low + BLOCK_BYTES + WINDOW]
            hashes[a:b] = span_hashes(part, at[a:b] - low, at[a:b] - low + WINDOW)
    return at, hashes


def _pack(shards: int, text_group: int, name, content, doc, place, texts=None) -> pa.Table:
    """One row per shard with the runs that it gets, packed."""
    shard = (name % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    cut = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]), len(shard)] if len(shard) else np.zeros(1, int)
    parts = [order[a:b] for a, b in zip(cut[:-1], cut[1:])]
    packed = {c: pa.array([x[p].tobytes() for p in parts], pa.binary())
              for c, x in (("name", name), ("content", content), ("doc", doc), ("place", place))}
    text = [b"\xff".join(texts[i] for i in p) if texts else None for p in parts]
    return pa.table({"shard": pa.array(shard[cut[:-1]], pa.int32()),
                     "text_group": pa.array([text_group] * len(parts), pa.int32()), **packed,
                     "text": pa.array(text, pa.binary())})


def _send_runs(shards: int, crowd: int):
    """The first run of each content in a group; a content that the group repeats is sent with its last run too.

    Of a name that is crowded by the group's share of runs alone, only the name is sent, with the place -1.
    """
    share = crowd // min(shards, 100)

    def send(table: pa.Table) -> pa.Table:
        docs, offsets, data = _read(table)
        _, _, name, content, row, place = _runs(offsets, data)
        order = np.lexsort((place, content, name))
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = (name[order[1:]] == name[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
        edge = order[~(same[:-1] & same[1:])]  # not between two equals
        names, contents = np.unique(name[order[~same[:-1]]], return_counts=True)
        crowded = names[contents > share]
        edge = edge[~np.isin(name[edge], crowded)]
        none = np.zeros(len(crowded), np.int64)
        return _pack(shards, table["text_group"][0].as_py(), np.r_[name[edge], crowded],
                     np.r_[content[edge], none.astype(np.uint64)], np.r_[docs[row[edge]], none], np.r_[place[edge], none - 1])
    return send


def _unpack(table: pa.Table):
    sent = [len(x) // 8 for x in table["name"].to_pylist()]
    columns = [np.frombuffer(b"".join(table[c].to_pylist()), t)
               for c, t in (("name", np.uint64), ("content", np.uint64), ("doc", np.int64), ("place", np.int64))]
    return np.repeat(table["text_group"].to_numpy(), sent), *columns


def _settle(crowd: int):
    """Per group, its contents that are repeated somewhere or share a name with others, and each one's first run.

    Of a crowded name, every group that has it is told just the name.
    """
    def settle(table: pa.Table) -> pa.Table:
        group, name, content, doc, place = _unpack(table)
        order = np.lexsort((place, doc, content, name))
        group, name, content, doc, place = (x[order] for x in (group, name, content, doc, place))
        new_name = np.r_[True, name[1:] != name[:-1]] if len(name) else np.zeros(0, bool)
        new = new_name | (np.r_[True, content[1:] != content[:-1]] if len(name) else new_name)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        own = np.cumsum(new_name) - 1
        contents = np.bincount(own, weights=new)[own] if len(name) else np.zeros(0)
        runs = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] if len(name) else np.zeros(0)
        crowded = (contents > crowd) | (np.bincount(own, weights=place < 0)[own] > 0) if len(name) else np.zeros(0, bool)
        tell = ~crowded & ((contents > 1) | (runs > 1))
        # The text is wanted only of the first run, where other contents share its name.
        kind = np.where((contents > 1) & new, _WANTED, _REPEATED)
        known = _by_group(group[tell], content[tell], doc[first][tell], place[first][tell], kind[tell] * 0, kind[tell])
        by_name = np.lexsort((group[crowded], name[crowded]))
        group, name = group[crowded][by_name], name[crowded][by_name]
        once = np.ones(len(name), bool)
        once[1:] = (name[1:] != name[:-1]) | (group[1:] != group[:-1])
        return pa.concat_tables([known, _tell(group[once], name[once], _CROWDED)])
    return settle


def _tell(group: np.ndarray, value: np.ndarray, kind: int) -> pa.Table:
    """Answers that consist of a name or a window."""
    none = np.zeros(len(value), np.int64)
    return _by_group(group, value, none, none, none, none + kind)


def _by_group(group, content, doc, place, start, length) -> pa.Table:
    order = np.argsort(group, kind="stable")
    group = group[order]
    cut = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)] if len(group) else np.zeros(1, int)
    pack = lambda x: pa.array([x[order[a:b]].astype(x.dtype).tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())
    return pa.table({"text_group": pa.array(group[cut[:-1]], pa.int32()), "content": pack(content), "doc": pack(doc),
                     "place": pack(place), "start": pack(start), "length": pack(length)})


def _answers(table: pa.Table):
    return [np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
        ("content", np.uint64), ("doc", np.int64), ("place", np.int64), ("start", np.int64), ("length", np.int64))]


def _send_texts(shards: int):
    """The text of each run that its shard must compare with others, and the first of each window under crowded names."""
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _pack(shards, 0, *(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)))
        docs, offsets, data = _read(table)
        start, end, name, content, row, place = _runs(offsets, data)
        told, doc, first, _, kind = _answers(answers)
        wanted = kind == _WANTED
        own = np.isin(place, first[wanted])
        own[own] = np.isin(_key(docs[row[own]], place[own]), _key(doc[wanted], first[wanted]))
        at = np.flatnonzero(own)
        texts = [data[a:b].tobytes() for a, b in zip(start[at], end[at])]
        group = table["text_group"][0].as_py()
        runs = _pack(shards, group, name[at], content[at], docs[row[at]], place[at], texts)
        crowded = np.isin(name, told[kind == _CROWDED])
        at, window = _windows(data, start[crowded], end[crowded])
        window, first = np.unique(window, return_index=True)
        doc, none = docs[np.searchsorted(offsets, at[first], "right") - 1], np.empty((len(window), 0))
        return pa.concat_tables([runs, _pack(shards, group, window, none, doc, none)])
    return send


def _key(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Document and place as one value that can be looked up."""
    return np.rec.fromarrays([doc, place]).view("V16")


def _compare(table: pa.Table) -> pa.Table:
    """What a shard finds to stand earlier, among its runs' texts and among the windows that were dealt one by one."""
    single = pc.is_null(table["text"])
    return pa.concat_tables([_compare_texts(table.filter(pc.invert(single))), _compare_windows(table.filter(single))])


def _compare_windows(table: pa.Table) -> pa.Table:
    """By group, the windows that an earlier document of another group holds; each group sent a window once."""
    group, window, _, doc, _ = _unpack(table)
    order = np.lexsort((doc, window))
    group, window = group[order], window[order]
    later = np.zeros(len(window), bool)
    later[1:] = window[1:] == window[:-1]
    return _tell(group[later], window[later], _EARLIER)


def _compare_texts(table: pa.Table) -> pa.Table:
    """Windows of a shard's runs that stand in an earlier run: stretches of bytes, by group."""
    group, name, content, doc, place = _unpack(table)
    texts = b"\xff".join(t for t in table["text"].to_pylist() if t).split(b"\xff") if len(name) else []
    length = np.array([len(t) for t in texts], np.int64)
    rank = np.empty(len(name), np.int64)
    rank[np.lexsort((place, doc))] = np.arange(len(name))
    text = np.frombuffer(b"\xff".join(texts) + b"\xff\xff", np.uint8).astype(np.int32) + 1
    text[-1] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    begin = np.cumsum(length + 1) - length - 1
    run = np.searchsorted(begin, order, "right") - 1
    offset = order - begin[run] if len(begin) else order
    window = offset + WINDOW <= length[run] if len(begin) else np.zeros(len(order), bool)
    # Windows are equal where neighbouring suffixes share them whole; the earliest of each set stays.
    equal = np.cumsum(shared < WINDOW)[window]
    run, offset = run[window], offset[window]
    when = rank[run] * (int(length.max(initial=0)) + 1) + offset
    least = np.full(int(equal.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, equal, when)
    later = when > least[equal]
    run, offset = run[later], offset[later]
    by_place = np.lexsort((offset, run))
    run, offset = run[by_place], offset[by_place]
    fresh = np.r_[True, (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)] if len(run) else np.zeros(0, bool)
    first = np.flatnonzero(fresh)
    count = np.diff(np.r_[first, len(run)])
    run, offset = run[first], offset[first]
    return _by_group(group[run], content[run], doc[run], place[run], offset.astype(np.int64), count + WINDOW - 1)


def _cut(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Take out of each text what stands earlier: whole runs that aren't the first of their content, and parts of others."""
    if not len(table):
        return pa.table({c: pa.array([], t) for c, t in (
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept", pa.binary()))})
    docs, offsets, data = _read(table)
    removed = np.zeros(len(data) + 1, np.int32)
    if len(answers):
        start, end, name, content, row, place = _runs(offsets, data)
        told, doc, first, offset, length = _answers(answers)
        settled, part = length <= _WANTED, length >= WINDOW  # the first run of a content, and a stretch of a run
        order = np.argsort(told[settled], kind="stable")
        contents, at = np.unique(told[settled][order], return_index=True)
        found = np.minimum(np.searchsorted(contents, content), max(0, len(contents) - 1))
        known = contents[found] == content if len(contents) else np.zeros(len(content), bool)
        at = order[at[found[known]]]
        later = np.flatnonzero(known)
        later = later[(doc[settled][at] != docs[row[later]]) | (first[settled][at] != place[later])]
        np.add.at(removed, start[later], 1)
        np.add.at(removed, end[later], -1)
        begin = offsets[first[part] >> _ROW_BITS] + (first[part] & ((1 << _ROW_BITS) - 1)) + offset[part]
        np.add.at(removed, begin, 1)
        np.add.at(removed, begin + length[part], -1)
        crowded = np.isin(name, told[length == _CROWDED])
        at, window = _windows(data, start[crowded], end[crowded])
        gone = np.ones(len(at), bool)
        gone[np.unique(window, return_index=True)[1]] = False  # the group's first of each stays if no other group's is earlier
        at = at[gone | np.isin(window, told[length == _EARLIER])]
        np.add.at(removed, at, 1)
        np.add.at(removed, at + WINDOW, -1)
    removed = np.cumsum(removed[:-1]) > 0
    begins = removed & ~np.r_[False, removed[:-1]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = removed[offsets[:-1][offsets[:-1] < len(data)]]
    bounds = list(zip(offsets[:-1], offsets[1:]))
    return pa.table({
        "doc_id": docs, "n_bytes": np.diff(offsets), "n_removed": [int(removed[a:b].sum()) for a, b in bounds],
        "n_spans": [int(begins[a:b].sum()) for a, b in bounds],
        "kept": pa.array([data[a:b][~removed[a:b]].tobytes() for a, b in bounds], pa.binary())})


def _exchange(docs: DataFrame, crowd: int, group_bytes: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts by group, what their runs' hashes settle, and what the shards must compare besides."""
    grouped, n = with_text_group(docs.select("doc_id", "text"), group_bytes)
    texts = grouped.groupBy("text_group")
    settled = texts.applyInArrow(_send_runs(n, crowd), _PACKED).groupBy("shard").applyInArrow(_settle(crowd), _COVERS)
    return texts, settled, texts.cogroup(settled.groupBy("text_group")).applyInArrow(_send_texts(n), _PACKED)


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also starts earlier.

    Earlier is in a smaller ``doc_id``, or further ahead in the same document.
    Strings are those of the UTF-8 bytes of each whole text as given, and never
    cross documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed) and ``kept`` (the remaining bytes).

    A null text is empty. Rows without ``doc_id`` are left out. Of rows that
    repeat a ``doc_id`` the one with the smaller text is earlier. ``crowd`` and
    ``group_bytes`` bound the work of a task and don't change the result.
    """
    texts, settled, wanted = _exchange(docs, crowd, group_bytes)
    parts = wanted.groupBy("shard").applyInArrow(_compare, _COVERS)
    return texts.cogroup(settled.union(parts).groupBy("text_group")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
