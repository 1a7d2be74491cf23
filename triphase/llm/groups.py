"""Documents dealt into groups of bounded size, so that results of a shuffle find their way back to the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8 << 20


def with_text_group(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Add ``text_group``, a hash of the id over as many groups as the texts fill at ``group_bytes`` each.

    Rows without a ``doc_id`` are left out. Every use of the same frame
    shuffles by the same column, so Spark can write the texts once and read
    them again.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(1 + total // group_bytes)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")
    return docs.where(F.col("doc_id").isNotNull()).withColumn("text_group", group), n


def in_block_pairs(members: DataFrame, group: str, key: str, weight: Column, limit: float) -> DataFrame:
    """Deal the members of each group into tasks that can compare all pairs among them.

    A group whose ``weight`` adds up to no more than ``limit`` is one task.
    A larger one is split into blocks by a hash of ``key``, and every two
    blocks, and every block alone, make a task. Adds ``block``, and ``low``
    and ``high``, which name the task within the group.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("blocks"))
    dealt = members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(key), F.greatest("blocks", F.lit(1))).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
