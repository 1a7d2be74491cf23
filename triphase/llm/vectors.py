"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when it lies within a cap around
it. Directions are a structured random product code: every pair of a random
codeword for the first half of the dimensions and one for the second half, so
all directions that a vector passes are listed from two short score lists
instead of a scan over all of them. Similar vectors pass common filters;
they are compared there on 8-bit copies, and the groups this forms are then
verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triphase.llm.components import connected_components
from triphase.llm.groups import in_block_pairs
from triphase.llm.hashing import mix
from triphase.session import shared_dir

MIN_COSINE = 0.95
#: Filters that a vector passes on average, and vectors that a filter then holds.
FILTERS_PER_VECTOR = 40
VECTORS_PER_FILTER = 256
#: How far below the threshold 8-bit copies may fall (9 standard deviations of their error).
SLACK = 0.01
#: Independent product codes; several even out how many filters a vector passes.
CODES = 8
BLOCK_VECTORS = 2000


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles with a digest; null for those that can't be compared."""
    for batch in batches:
        values = []
        for x in batch["embedding"]:
            x = np.array([np.nan if v is None else v for v in x.as_py()] if x.is_valid else [], np.float64)
            values.append((x + 0.0).tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "vector": pa.array(values, pa.binary()),
            "digest": pa.array([v and xxhash.xxh3_128_digest(v) for v in values], pa.binary())})


def _unit(vector: bytes) -> np.ndarray:
    x = np.frombuffer(vector)
    x = x / np.abs(x).max()  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x)


@lru_cache(maxsize=8)
def _codes(size: int, dimensions: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Per code the codewords of both halves under a random rotation, and the threshold of its caps.

    The threshold is where random vectors pass the wanted number of filters on average.
    """
    rng = np.random.default_rng(dimensions)
    half, out = max(1, dimensions // 2), []
    probe = rng.standard_normal((100, dimensions))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    for _ in range(CODES):
        turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        words = []
        for part in (turn[:half], turn[half:]):
            code = rng.standard_normal((size, len(part)))
            words.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12) @ part)
        a, b = probe @ words[0].T, np.sort(probe @ words[1].T)
        low, high = 0.0, 2.0
        for _ in range(20):
            least = (low + high) / 2
            passed = sum(size * size - np.searchsorted(y, least - x).sum() for x, y in zip(a, b)) / len(probe)
            low, high = (least, high) if passed > FILTERS_PER_VECTOR / CODES else (low, least)
        out.append((*words, high))
    return out


def passed_filters(x: np.ndarray, codewords: int) -> np.ndarray:
    """List-decode a unit vector: the numbers of all product directions whose cap it lies in."""
    out = []
    for code, (first, second, least) in enumerate(_codes(codewords, len(x))):
        a, b = first @ x, second @ x
        i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
        at, to = np.nonzero(a[i][:, None] + b[j] >= least)
        out.append((code * codewords + i[at]) * codewords + j[to])
    return np.concatenate(out)


def _filter(codewords: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filters, ids, small = [], [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist()):
                x = _unit(vector)
                passed = passed_filters(x, codewords)
                filters.append(mix(passed.astype(np.uint64), len(x)).view(np.int64))
                ids += [vec_id] * len(passed)
                small += [np.round(x * (127 / np.abs(x).max())).astype(np.int8).tobytes()] * len(passed)
            if ids:
                yield pa.record_batch({"filter": np.concatenate(filters), "vec_id": pa.array(ids, pa.int64()),
                                       "small": pa.array(small, pa.binary())})
    return run


def _first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is linked with, directly or not."""
    label = np.arange(len(near))
    while True:
        new = np.minimum(label, np.where(near, label[None], len(near)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _candidates(table: pa.Table) -> pa.Table:
    """Within one filter, link each vector with the first of its group of similar ones."""
    ids = table["vec_id"].to_numpy()
    x = np.frombuffer(b"".join(table["small"].to_pylist()), np.int8).reshape(len(ids), -1).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    root = _first_reachable(x @ x.T >= MIN_COSINE - SLACK)
    linked = root != np.arange(len(ids))
    return pa.table({"src": ids[linked], "dst": ids[root[linked]]})


def _verify(table: pa.Table) -> pa.Table:
    """Links at or above the threshold between two blocks of a group, or within one.

    Returns per vector how many vectors it is linked with here, copies
    included, and one vector of those it is connected with.
    """
    ids, copies, block = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    x = np.stack([_unit(v) for v in table["vector"].to_pylist()])
    near = x @ x.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if low != high:
        near &= block[:, None] != block[None]
    return pa.table({"src": ids, "dst": ids[_first_reachable(near)], "n_links": near @ copies})


def find_near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with a cosine of at least 0.95 and group them by these links.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``
    (whether it is this vector's).

    A vector that is null, empty or zero, or holds a null or non-finite
    component, is linked with nothing, and so are vectors of different
    lengths. Rows without ``vec_id`` are left out.
    """
    shared_dir(vectors.sparkSession)
    read = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding").mapInArrow(
        _read, "vec_id long, vector binary, digest binary").checkpoint()
    # Equal vectors are one class, which its first vector stands for.
    first = read.where("vector is not null").groupBy("digest").agg(
        F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("copies")).select("digest", "copies", "first.*")
    codewords = max(32, math.isqrt(first.count() * FILTERS_PER_VECTOR // (CODES * VECTORS_PER_FILTER)))

    passed = first.select("vec_id", "vector").mapInArrow(_filter(codewords), "filter long, vec_id long, small binary")
    together = in_block_pairs(passed, "filter", "vec_id", F.lit(1), BLOCK_VECTORS)
    group = connected_components(
        together.groupBy("filter", "low", "high").applyInArrow(_candidates, "src long, dst long"))

    members = group.withColumnRenamed("node", "vec_id").join(first, "vec_id").select("component", "vec_id", "copies", "vector")
    links = in_block_pairs(members, "component", "vec_id", F.lit(1), BLOCK_VECTORS).groupBy(
        "component", "low", "high").applyInArrow(_verify, "src long, dst long, n_links long").checkpoint()
    component = connected_components(links.select("src", "dst")).select(F.col("node").alias("first_id"), "component")
    direct = links.groupBy(F.col("src").alias("first_id")).agg(F.sum("n_links").alias("direct"))

    classes = (first.select("digest", F.col("vec_id").alias("first_id"), "copies")
               .join(component, "first_id", "left").join(direct, "first_id", "left"))
    found = F.coalesce("component", "first_id", "vec_id")
    return read.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("direct", F.lit(0))).alias("n_links"),
        found.alias("component_id"), (found == F.col("vec_id")).alias("kept"))
