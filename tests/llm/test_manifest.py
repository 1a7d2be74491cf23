"""The Merkle manifest against one built in plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from triphase.llm import manifest

# A source of 300 rows has three levels; others have one row, a run's end of one, a null name and a repeated key.
ROWS = ([(i, "big", f"text é {i}") for i in range(300)] + [(1000, "one", "x")] + [(i, "runs", None) for i in range(400, 417)]
        + [(2000, None, "no source"), (2001, None, ""), (2002, "twice", "a"), (2002, "twice", "b"), (2003, "", "x")]
        + [(3000 + i, f"small{i:02}", "y") for i in range(20)])


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _row_digest(row) -> str:
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    out = []
    for level in levels:
        run = at - at % 16
        out += level[run:at] + level[at + 1:run + 16]
        at //= 16
    return out


def test_every_row_has_its_proof(spark):
    sources: dict = {}
    for row in ROWS:
        sources.setdefault(row[1], []).append((row[0], _row_digest(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for _, leaf in sorted(sources[s])]) for s in names]
    root, top = _tree([t[0] for t in trees])
    want = [(key, leaf, subroot, root, _digest(*_siblings(levels, i), *_siblings(top, n)))
            for n, (name, (subroot, levels)) in enumerate(zip(names, trees))
            for i, (key, leaf) in enumerate(sorted(sources[name]))]
    rows = spark.createDataFrame([(*r, "x", "y") for r in ROWS], "id long, source string, text string, pos string, root string")
    leaves = rows.withColumn("leaf", manifest.row_digest([F.col("id"), F.col("source"), F.col("text")]))
    built = manifest.build_manifest(leaves, "source", "id")
    assert built.columns == ["id", "source", "text", "pos", "leaf", "subroot", "root", "proof"]
    proof = F.col("proof")
    got = built.select("id", "leaf", "subroot", "root", manifest.proof_digest(proof).alias("siblings"),
                       manifest.fold_proof(F.col("leaf"), proof).alias("folded"),
                       manifest.fold_proof(F.sha2("leaf", 256), proof).alias("tampered")).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert all(r.folded == root != r.tampered for r in got)


def test_manifests_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(5, "a", "digest")], "id long, source string, leaf string")
    (row,) = manifest.build_manifest(leaves, "source", "id").collect()
    assert (row.subroot, row.root, row.proof) == ("digest", "digest", [])
    assert manifest.build_manifest(leaves.limit(0), "source", "id").collect() == []
