"""Exact quantiles without gathering the values in one task.

Spark's exact ``percentile`` merges every distinct value of a column in a
single final task. Here the values are first collapsed to (value, count)
pairs with a partial aggregate. A rising function of the value alone, with
less than 100,000 results, deals the pairs into contiguous buckets, and counts
per bucket tell which few of them hold the wanted ranks. Each of these is cut
into 4,096 slices of equal width, and only the slices that hold a wanted rank
are sorted. The tables of counts are bounded, so they are broadcast.

Quantiles use linear interpolation between sorted values at position
``(n - 1) * q`` counting from 0, as pandas and NumPy do by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_E = 64
SLICES = 4096


def _holding(pairs: DataFrame, part: str, before: Column, within: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Keep the pairs of those ``part``s that hold a wanted rank, with the values ``before`` the part.

    ``within`` are the columns of the part's own bucket, if any.
    """
    counts = pairs.groupBy(*within, part).agg(F.sum("c").alias("_in"), F.min("v").alias("low"), F.max("v").alias("high"),
                                              *([F.first("n").alias("n"), F.first("before").alias("_outer")] if within else []))
    bucket = Window.partitionBy(*within)
    counts = counts.withColumn("before", before + F.coalesce(
        F.sum("_in").over(bucket.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if not within:
        counts = counts.withColumn("n", F.sum("_in").over(bucket))
    at = [(F.col("n") - 1) * F.lit(float(q)) for q in probs]
    wanted = reduce(Column.__or__, [(F.col("before") <= F.ceil(x)) & (F.floor(x) < F.col("before") + F.col("_in")) for x in at])
    kept = counts.where(wanted).select(*within, part, "before", "n", "low", "high")
    return pairs.select("v", "c", *within, part).join(F.broadcast(kept), [*within, part])


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row with one column per probability; NULL when there are no values.

    NULL values are ignored; filter NaN out first if it should not count.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    pairs = (values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
             .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    # Each bucket spans 1.6 % of its values' size; the largest double falls into bucket 45,426.
    size = F.floor(F.log1p(F.abs(F.col("v").cast("double"))) * BUCKETS_PER_E)
    pairs = _holding(pairs.withColumn("b", F.when(F.col("v") < 0, -size).otherwise(size)), "b", F.lit(0), [], probs)
    share = (F.col("v") - F.col("low")).cast("double") / (F.col("high") - F.col("low")).cast("double")
    cut = pairs.withColumn("s", F.when(F.col("high") > F.col("low"), F.floor(share * (SLICES - 1))).otherwise(F.lit(0)))
    pairs = _holding(cut, "s", F.col("_outer"), ["b"], probs)
    upto = F.sum("c").over(Window.partitionBy("b", "s").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = pairs.withColumn("end_rank", F.col("before") + upto).withColumn("first_rank", F.col("end_rank") - F.col("c"))
    picks = []
    for q, name in zip(probs, names):
        pos = (F.col("n") - 1) * F.lit(float(q))
        covers = lambda r: (F.col("first_rank") <= r) & (r < F.col("end_rank"))
        picks += [F.max(F.when(covers(F.floor(pos)), F.col("v"))).alias(f"{name}__lo"),
                  F.max(F.when(covers(F.ceil(pos)), F.col("v"))).alias(f"{name}__hi"),
                  F.max(pos - F.floor(pos)).alias(f"{name}__frac")]
    return ranks.agg(*picks).select(*[
        (F.col(f"{n}__lo") + (F.col(f"{n}__hi") - F.col(f"{n}__lo")) * F.col(f"{n}__frac")).alias(n)
        for n in names])
