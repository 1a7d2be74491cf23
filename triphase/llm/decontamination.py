"""Search for benchmark items inside documents by size-partitioned MinHash sketches of their word shingles.

An item of n shingles that lies in a document to at least the threshold t
shares one of its k smallest shingle hashes with it once k > n - t * n. Items
are partitioned by size, and each partition's k is that of its largest item.
Documents that share a sketch shingle with an item are candidates; only for
them are all shingles compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from triphase.session import new_run_dir

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: Sketches are sent to the documents in blocks of about so many shingles (100 bytes each), so documents are not shuffled.
BLOCK_ROWS = 200_000
#: Letters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]"
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def word_shingles(text: Column, size: int = SHINGLE_WORDS, shorter: Sequence[int] = ()) -> Column:
    """Runs of ``size`` words (letters and digits, lower-cased); all words as one run where there are fewer.

    ``shorter`` names further sizes whose runs are added. In scripts without
    spaces every letter is a word.
    """
    lower = F.lower(text)
    words = F.array_remove(F.when(lower.rlike(_UNSPACED), F.split(lower, f"{_BETWEEN_WORDS}|(?<={_UNSPACED})|(?={_UNSPACED})"))
                           .otherwise(F.split(lower, _BETWEEN_WORDS)), "")

    def of_size(w: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda i: F.array_join(F.slice(w, i, n), " "))

    def runs(w: Column) -> Column:
        found = F.when(F.size(w) >= size, of_size(w, size)).when(F.size(w) > 0, F.array(F.array_join(w, " ")))
        more = [F.when(F.size(w) >= n, of_size(w, n)).otherwise(F.array().cast("array<string>")) for n in shorter]
        return F.concat(found, *more) if more else found

    return F.element_at(F.transform(F.array(words), runs), 1)  # the words are split once and used several times


def index_items(items: DataFrame) -> DataFrame:
    """Per distinct shingle of each item: ``shingle``, ``item_id``, ``n_shingles`` and whether it is ``in_sketch``."""
    rows = items.where(F.col("item_id").isNotNull()).select("item_id", F.explode(word_shingles(F.col("text"))).alias("shingle"))
    item = Window.partitionBy("item_id")
    rows = rows.distinct().withColumns({
        "n_shingles": F.count("*").over(item),
        "place": F.row_number().over(item.orderBy(F.xxhash64("shingle"), "shingle"))})
    largest = F.pow(2, F.ceil(F.log2("n_shingles")))  # of the item's size partition
    sketch = largest - F.ceil(largest * THRESHOLD_PERCENT / 100) + 1
    return rows.select("shingle", "item_id", "n_shingles", (F.col("place") <= sketch).alias("in_sketch"))


def find_contamination(docs: DataFrame, items: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains to at least 75 % of the item's distinct shingles.

    Returns ``doc_id``, ``item_id``, ``n_matched``, ``n_shingles`` (of the
    item) and ``containment``, one row per pair. Rows that repeat an id count
    as one text made of both. Texts that are null or hold no word, and rows
    without an id, match nothing. An item of fewer than five words is found
    wherever these words stand in a row. No documents or no items give no rows.
    """
    spark, folder = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'benchmark')}/shingles"
    index_items(items).write.parquet(folder)
    index, words = spark.read.parquet(folder), F.size(F.split("shingle", " "))
    sketch_rows, shorter = index.agg(F.count_if("in_sketch"), F.collect_set(F.when(words < SHINGLE_WORDS, words))).first()
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def shingled(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.explode(word_shingles(F.col("text"), shorter=sorted(shorter))).alias("shingle"))

    blocks = 1 + sketch_rows // block_rows
    sketches = index.where("in_sketch").select("shingle", "item_id")
    found = [shingled(docs).join(F.broadcast(sketches.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block)), "shingle")
             .select("doc_id", "item_id").distinct() for block in range(blocks)]
    candidates = reduce(DataFrame.union, found).distinct().checkpoint()

    chosen = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    pairs = (shingled(chosen).join(index.drop("in_sketch"), "shingle").join(candidates, ["doc_id", "item_id"], "left_semi")
             .groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("n_matched")))
    return pairs.where(F.col("n_matched") * 100 >= F.col("n_shingles") * THRESHOLD_PERCENT).select(
        "doc_id", "item_id", "n_matched", "n_shingles", (F.col("n_matched") / F.col("n_shingles")).alias("containment"))
