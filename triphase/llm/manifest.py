"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves. In each source, runs of 16 neighbours get a digest of
their own, level by level, until one is left; the sources' digests are then
joined the same way into the root. On every level, lag and lead columns at
fixed offsets, masked by a row's slot and the length of its run, supply its
siblings, and the first row of a run hashes the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triphase.session import new_run_dir

FANOUT = 16
_BLOCK = FANOUT ** 3  # rows that one window sees: whole runs, and few enough for any task
_NO_PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level.left, own, level.right), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in ``proof``, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), ""), 256)


def _number(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``pos``, the place of a row in its ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted over all tasks, and each task's share of a tree is
    counted, so a tree of any size is spread over many tasks. Also returns
    the largest size.
    """
    spark, folder = rows.sparkSession, f"{new_run_dir(rows.sparkSession, 'manifest')}/sorted"
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).write.parquet(folder))
    placed, tree = spark.read.parquet(folder), Window.partitionBy("tree")
    shares = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    shares = shares.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    numbered = placed.join(shares, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift"))
    return numbered.drop("part", "place", "shift"), shares.agg(F.max("size")).first()[0] or 0


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the digests of the other nodes of a node's run."""
    row, slot = Window.partitionBy("tree", F.floor(F.col("pos") / _BLOCK)).orderBy("pos"), F.col("pos") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("pos") + slot)
    left = [F.when(slot >= k, F.lag("hash", k).over(row)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("hash", k).over(row)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes of each level, from the leaves to one node per tree."""
    levels = [leaves]
    while largest > 1:
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("hash", "right"), 256)).otherwise(F.col("hash"))
        above = _with_siblings(levels[-1].select("tree", "pos", "size", "hash")).where(F.col("pos") % FANOUT == 0).select(
            "tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size"), parent.alias("hash"))
        levels.append(above.checkpoint())
        largest = -(-largest // FANOUT)
    return levels


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give every leaf its siblings on all levels, below the proof that ``tops`` has for its tree."""
    above = tops.withColumn("up", F.lit(0).cast("long"))
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    for nodes in reversed(levels[:-1]):
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_NO_PROOF))
        found = _with_siblings(nodes).withColumn("up", F.floor(F.col("pos") / FANOUT)).join(above, ["tree", "up"])
        found = found.withColumn("proof", F.concat(own, "proof"))
        above = found if nodes is levels[0] else found.select("tree", F.col("pos").alias("up"), "proof", *carried)
    return above


def build_manifest(leaves: DataFrame, source: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Join the digests ``leaf`` of all rows into one root, by ``source`` and then by ``key``.

    Returns the rows with all their columns and ``subroot`` (of the source),
    ``root`` and ``proof``, which replace columns of these names; a proof has
    per level the digests to the ``left`` and to the ``right`` in the row's run. A source of one row has that row's digest as
    its subroot, and levels without siblings to join are left out of proofs.

    Null sources are a source of their own, which comes first. Rows that
    repeat a key are leaves of their own, in the order of their digests. No
    rows give no rows.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    packed = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"),
                           F.col(key).alias("sort"), F.col(leaf).alias("hash"), F.struct(*leaves.columns).alias("row"))
    numbered, largest = _number(packed, ["sort", "hash"])
    levels = _levels(numbered, largest)
    subroots = levels[-1].select(F.col("tree").alias("source"), F.lit("").alias("tree"), "hash")
    tops, sources = _number(subroots, ["source"])
    upper = _levels(tops, sources)
    end = upper[-1].select("tree", F.col("hash").alias("root"), F.array().cast(_NO_PROOF).alias("proof"))
    proved = _prove(upper, end) if sources > 1 else tops.join(end, "tree")
    proved = proved.select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    rows = _prove(levels, proved) if largest > 1 else numbered.join(proved, "tree")
    return rows.select("row.*", "subroot", "root", "proof")
