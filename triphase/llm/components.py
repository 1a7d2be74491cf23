"""Connected components of a graph of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triphase.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``src``, ``dst``) the smallest node it is linked with, directly or not.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node. Each round hangs the larger neighbours of every node, then
    the smaller ones, onto the smallest neighbour; the number of edges never
    grows and the rounds grow with the logarithm of the longest chain. Only a
    count and a checksum reach the driver. A node with very many edges is
    combined before the shuffle and split by the adaptive join.
    """
    shared_dir(edges.sparkSession)  # rounds are cut off at checkpoints in this folder
    links = _pairs(edges, F.greatest("src", "dst"), F.least("src", "dst"))
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        least = both.groupBy("big").agg(F.least(F.min("small"), F.col("big")).alias("root"))
        hung = both.join(least, "big").where("small > big").select(F.col("small").alias("big"), "root").distinct()
        least = hung.groupBy("big").agg(F.min("root").alias("small"))
        rest = hung.join(least, "big").where("root != small").select(F.col("root").alias("big"), "small")
        links = _pairs(least.union(rest), F.col("big"), F.col("small"))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")).union(roots)


def _pairs(edges: DataFrame, big, small) -> DataFrame:
    return edges.select(big.alias("big"), small.alias("small")).where("big != small").distinct().checkpoint()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())
