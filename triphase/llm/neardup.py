"""Near-duplicate documents by a chosen-path set similarity join over MinHash tokens.

Every document's set of word shingles has a sketch of minwise tokens. A tree
sends a document down the branches of one or two chosen tokens, so similar
documents stay together with a probability near their similarity. Small nodes
are compared sketch by sketch, all pairs; larger ones branch again. Several
independent trees bring the recall to the target. What the trees bring
together forms candidate groups, in which links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triphase.llm.components import connected_components
from triphase.llm.hashing import mix, shingle_sets
from triphase.session import shared_dir

THRESHOLD_PERCENT = 75
TOKENS = 64
#: At 75 % similarity a tree's first branching keeps a pair together with probability 0.81, three in a row with 0.53.
TREES = 10
DEPTH = 4
SMALL_NODE = 128
#: Sketches that agree in so many tokens may belong to sets at the threshold (4.6 standard deviations below it).
SIMILAR_TOKENS = 32
#: Text that one task compares at once.
BLOCK_BYTES = 12 << 20
_SEEDS = mix(np.arange(TOKENS, dtype=np.uint64), 5) | np.uint64(1)
_NODES = "node long, doc_id long, sketch binary"


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each token's hash function over a set."""
    out = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(shingles, len(shingles) // 8192 + 1):
        if len(part):
            np.minimum(out, (part * _SEEDS[:, None]).min(1), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size and a digest of its shingle set, its bytes, and one byte of each minwise token."""
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sketches.append(mix(_minwise(shingles)).astype(np.uint8).tobytes() if len(shingles) else None)
        if sizes:
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                   "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                                   "sketch": pa.array(sketches, pa.binary())})


def _branch(nodes: np.ndarray, docs: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
    """Send each document on from its node along the node's chosen tokens: one, or two in a third of the nodes."""
    chosen = mix(nodes, 1)
    first, second = chosen % np.uint64(TOKENS), (chosen >> np.uint64(16)) % np.uint64(TOKENS)
    out = []
    for token, rows in ((first, np.arange(len(nodes))), (second, np.flatnonzero((chosen >> np.uint64(32)) % np.uint64(3) == 0))):
        value = sketches[rows, token[rows].astype(np.int64)].astype(np.uint64)
        out.append((mix(nodes[rows] ^ mix(token[rows] * np.uint64(256) + value, 2)), rows))
    rows = np.concatenate([r for _, r in out])
    return pa.record_batch({"node": np.concatenate([n for n, _ in out]).view(np.int64), "doc_id": docs[rows],
                            "sketch": _rows_of_bytes(sketches[rows])})


def _rows_of_bytes(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * TOKENS
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put every document at the root of each tree and take the first branching there."""
    for batch in batches:
        docs, sketches = batch["doc_id"].to_numpy(), _bytes_of_rows(batch["sketch"])
        for tree in range(TREES if len(docs) else 0):
            yield _branch(np.full(len(docs), mix(np.array([tree], np.uint64), 3)[0]), docs, sketches)


def _bytes_of_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _similar_forest(docs: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Compare all pairs of a small node; link the members of each group of similar sketches with its first."""
    near = (sketches[:, None] == sketches[None]).sum(2) >= SIMILAR_TOKENS
    label = np.arange(len(docs))
    while True:
        new = np.where(near, label[None], len(docs)).min(1)
        if (new == label).all():
            break
        label = new
    return [(int(docs[i]), int(docs[j])) for i, j in enumerate(label) if i != j]


def _grow(last: bool):
    """One level of all trees, from rows sorted by node: compare small nodes, branch larger ones.

    Found links pass through as rows without a sketch. On the last level a
    node that is still large becomes one candidate group.
    """
    def links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch({"node": pa.array([a for a, _ in pairs], pa.int64()),
                                "doc_id": pa.array([b for _, b in pairs], pa.int64()),
                                "sketch": pa.nulls(len(pairs), pa.binary())})

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of the last node so far, as the next batch may go on with it
        large, leader = None, 0  # a node found to be large; its rows needn't be held
        for batch in _with_end(batches):
            found = []
            if batch is not None:
                done = batch.filter(batch["sketch"].is_null())
                if len(done):
                    yield done
                batch = batch.filter(batch["sketch"].is_valid())
                if not len(batch):
                    continue
                rows = (batch["node"].to_numpy().view(np.uint64), batch["doc_id"].to_numpy(), _bytes_of_rows(batch["sketch"]))
                rows = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows))
            elif held is None:
                continue
            else:
                rows = held
            nodes, docs, sketches = rows
            cut = np.r_[0, np.flatnonzero(nodes[1:] != nodes[:-1]) + 1, len(nodes)]
            open_ = int(cut[-2]) if batch is not None else len(nodes)
            onward = np.zeros(len(nodes), bool)
            for a, b in zip(cut[:-1], cut[1:]):
                if large == nodes[a] or b - a > SMALL_NODE:
                    if large != nodes[a]:
                        large, leader = nodes[a], int(docs[a])
                    onward[a:b] = True
                    if last:
                        found += [(int(d), leader) for d in docs[a:b] if d != leader]
                elif a < open_ and b - a > 1:
                    found += _similar_forest(docs[a:b], sketches[a:b])
            keep = slice(open_, len(nodes)) if not onward[open_:].any() else slice(0, 0)
            held = tuple(x[keep].copy() for x in rows) if keep.stop > keep.start else None
            if found:
                yield links(found)
            if onward.any() and not last:
                yield _branch(nodes[onward], docs[onward], sketches[onward])
    return grow


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _confirm(table: pa.Table) -> pa.Table:
    """Link the documents of a candidate group that reach the threshold, each connected set with its first.

    The first is the one with the smallest id. A document is compared with
    all that nothing has linked yet, so a group of near copies takes one
    comparison each.
    """
    table = table.sort_by("doc_id")
    docs = table["doc_id"].to_numpy()
    sets = list(shingle_sets(table["text"]))
    size = np.array([len(s) for s in sets])
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(size) - size
    src, dst = [], []
    rest, rest_token = np.arange(len(docs)), token
    mark = np.zeros(int(token.max()) + 1 if len(token) else 0, bool)
    queue: list[int] = []
    root = 0
    while len(rest):
        if not queue:
            root = int(rest[0])
            queue, rest, rest_token = [root], rest[1:], rest_token[size[root]:]
            continue
        own = token[start[x := queue.pop()]:start[x] + size[x]]
        mark[own] = True
        sums = np.r_[0, np.cumsum(mark[rest_token])]
        mark[own] = False
        ends = np.cumsum(size[rest])
        shared = sums[ends] - sums[ends - size[rest]]
        near = (100 * shared >= THRESHOLD_PERCENT * (size[rest] + size[x] - shared)) & (shared > 0)
        if near.any():
            linked = rest[near]
            src += docs[linked].tolist()
            dst += [int(docs[root])] * len(linked)
            queue += linked.tolist()
            rest_token = rest_token[np.repeat(~near, size[rest])]
            rest = rest[~near]
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _confirmed_links(members: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Links (``src``, ``dst``) that join what is similar in each candidate group (``component``, ``doc_id``, ``n_bytes``).

    A group with more text than one task should hold is split into blocks.
    Its first document goes to each of them, so near copies of it are settled
    block by block. Only documents that this leaves over are compared with
    the group's other blocks.
    """
    def blocks(of: DataFrame, name: str) -> DataFrame:
        n = F.greatest(F.ceil(F.sum("n_bytes") / F.lit(block_bytes)).cast("int"), F.lit(1))
        return of.groupBy("component").agg(n.alias(name))

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def confirm(tasks: DataFrame) -> DataFrame:
        return tasks.join(texts, "doc_id").groupBy("component", "block", "other").applyInArrow(
            _confirm, "src long, dst long").checkpoint()

    dealt = members.join(blocks(members, "blocks"), "component").checkpoint()
    is_first = F.col("doc_id") == F.col("component")
    links = confirm(dealt.select("component", "doc_id", F.lit(0).alias("other"), F.explode(
        F.when(is_first, every("blocks")).otherwise(F.array(block("blocks")))).alias("block")))

    large = dealt.where("blocks > 1")
    settled = links.select(F.col("src").alias("doc_id"), F.col("dst").alias("component"))
    left = large.where(~is_first).join(settled, ["component", "doc_id"], "left_anti").checkpoint()
    if left.isEmpty():
        return links
    large = large.join(blocks(left, "others"), "component")
    left = left.join(blocks(left, "others"), "component")
    tasks = large.select("component", "doc_id", block("blocks").alias("block"), F.explode(every("others")).alias("other")).union(
        left.select("component", "doc_id", F.explode(every("blocks")).alias("block"), block("others").alias("other")))
    return links.union(confirm(tasks.distinct()))


def find_near_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75 % alike (Jaccard), linked directly or not.

    Words are runs of anything but white space, with A-Z lower-cased. Returns
    ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the smallest
    ``doc_id`` reachable) and ``kept`` (whether it is this document's).

    A text of fewer than five words has one shingle; a null text or one
    without words has none and is linked with nothing. Rows without
    ``doc_id`` are left out; rows that repeat one each give a row.
    ``block_bytes`` is how much text one task compares at once.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketched = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0))).mapInArrow(
        _sketch, "doc_id long, n_bytes int, n_shingles long, digest binary, sketch binary").checkpoint()

    # Equal sets are linked with their first document, which alone goes on.
    filled = sketched.where("n_shingles > 0")
    first = filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_bytes", "sketch")).alias("first")).select("digest", "first.*")
    copies = filled.select("digest", F.col("doc_id").alias("src")).join(
        first.select("digest", F.col("doc_id").alias("dst")), "digest").where("src != dst").select("src", "dst")

    nodes = first.select("doc_id", "sketch").mapInArrow(_plant, _NODES)
    for level in range(1, DEPTH + 1):
        nodes = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_grow(level == DEPTH), _NODES)
    group = connected_components(nodes.select(F.col("node").alias("src"), F.col("doc_id").alias("dst")))

    members = group.withColumnRenamed("node", "doc_id").join(first.select("doc_id", "n_bytes"), "doc_id")
    links = _confirmed_links(members.select("component", "doc_id", "n_bytes"), texts, block_bytes)

    found = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
