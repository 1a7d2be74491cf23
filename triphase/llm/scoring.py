"""How likely texts are, by a causal self-attention model and by the plain frequency of their words.

A text is its words (lower-cased A-Z, split at white space) and one end. The
model reads them as subword ids of a given byte-level vocabulary. It learns
from all training text by parameter averaging: in each round every trainer
starts from the same weights, learns from its own texts, and the mean of all
results starts the next round. Word frequencies come from all training text too.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triphase.llm.attention import BLOCK, AttentionModel, cut_blocks
from triphase.llm.groups import with_text_group
from triphase.llm.hashing import text_blocks, words
from triphase.session import new_run_dir

CLASSES, PER_CLASS = 32, 64
#: Text that one trainer learns from in a round. Training text of up to this size is gone through in every round.
TRAINER_BYTES = 8 << 20
#: Learning rate of each round; in a round a trainer goes through its text until it has seen so many windows.
RATES, LEAST_WINDOWS = (0.02, 0.01, 0.005), 20_000
_STRETCH = 100_000  # code points
_STEPS = 300  # a trainer takes about so many, with 64 to 1024 windows each
_PARTS = 32
_END = 0  # stands for the end among the hashes of words


class Subwords:
    """The first pieces of a byte-level vocabulary, applied word by word; every text can be written with them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.starts_word = np.array([x[:1] == b" " for x in sorted(ranks, key=ranks.get)])

    def __call__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
        """Piece ids of all words in order, and where each word's begin; each distinct word is encoded once."""
        _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = b"".join([b" " + data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        pieces = np.array(self.encoding.encode_ordinary(distinct.lower().decode("utf-8", "replace")), np.int16)
        first = np.flatnonzero(self.starts_word[pieces])
        length = np.diff(np.r_[first, len(pieces)])[which]
        offsets = np.r_[0, np.cumsum(length)]
        return pieces[np.arange(offsets[-1]) + np.repeat(first[which] - offsets[:-1], length)], offsets


def read_ranks(vocabulary_file: str, size: int = CLASSES * PER_CLASS - 1) -> dict[bytes, int]:
    """The first ``size`` pieces of a file with a base64 piece and its rank per line; they include all 256 bytes."""
    with open(vocabulary_file, "rb") as f:
        rows = [line.split() for line in f if line.strip()]
    return {base64.b64decode(piece): int(rank) for piece, rank in rows if int(rank) < size}


def _stretches(docs: DataFrame, rounds: int, trainers: int) -> DataFrame:
    """All text, dealt evenly: ``round``, ``trainer``, ``doc_id``, ``at``, ``text``, and whether it ``ends`` its document.

    A text is one row, or several where it is longer than a stretch.
    """
    last = F.floor((F.length("text") - 1) / _STRETCH).cast("int")
    rows = docs.select("doc_id", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return rows.select(
        F.pmod(F.xxhash64("doc_id", "at"), F.lit(rounds)).cast("int").alias("round"),
        F.pmod(F.xxhash64("at", "doc_id"), F.lit(trainers)).cast("int").alias("trainer"), "doc_id", "at",
        F.substring("text", F.col("at") * _STRETCH + 1, F.lit(_STRETCH)).alias("text"), (F.col("at") == F.col("last")).alias("ends"))


def _trainer(ranks: dict[bytes, int], weights: np.ndarray | None, rate: float):
    """Train one copy of the model on one trainer's stretches and return it in parts."""
    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
        model, subwords, found = AttentionModel(CLASSES, PER_CLASS), Subwords(ranks), []
        if weights is not None:
            model.unpack(weights)
        ends = table["ends"].to_numpy()
        for row, offsets, data in text_blocks(table["text"]):
            begin, end, hashes, first_word = words(offsets, data)
            pieces, of_word = subwords(data.tobytes(), begin, end, hashes)
            inputs, first, targets, counted, block = cut_blocks(pieces, of_word[first_word], model.end)
            # A stretch that its document goes on behind has no end to learn.
            length, goes_on = np.diff(of_word[first_word]), ~ends[row:row + len(offsets) - 1]
            counted[(block[:-1] + length // BLOCK)[goes_on], (length % BLOCK)[goes_on]] = False
            windows = np.concatenate([np.roll(inputs, 1, axis=0), inputs], axis=1)
            used = counted.any(1)
            found.append([x[used] for x in (windows, first, targets, counted)])
        windows, first, targets, counted = (np.concatenate(x) for x in zip(*found))
        n, rng = len(windows), np.random.default_rng(0)
        if n:
            order = np.concatenate([rng.permutation(n) for _ in range(-(-LEAST_WINDOWS // n))])
            model.fit(windows[order], first[order], targets[order], counted[order], rate, min(1024, max(64, n // _STEPS)))
        parts = np.array_split(model.pack(), _PARTS)
        return pa.table({"part": pa.array(range(_PARTS), pa.int32()), "windows": pa.array([n] * _PARTS, pa.int64()),
                         "weights": pa.array([p.tobytes() for p in parts], pa.binary())})
    return train


def _mean(table: pa.Table) -> pa.Table:
    """The mean of one part of all trainers' weights, by how much text each had."""
    total, n = 0, 0
    for own, packed in zip(table["windows"].to_pylist(), table["weights"]):
        total, n = total + own * np.frombuffer(packed.as_py(), np.float32).astype(np.float64), n + own
    mean = (total / n).astype(np.float32) if n else np.frombuffer(table["weights"][0].as_py(), np.float32)
    return pa.table({"part": table["part"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})


def train_model(docs: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """Weights of an attention model that learned from ``docs`` (``doc_id``, ``text``); null texts teach nothing.

    Every text is learned from: in one of the rounds, or in each if there is
    little text. The number of trainers grows with the text, and what one of
    them holds does not. Without any text the weights are random.
    """
    docs, weights = docs.select("doc_id", "text").where(F.length("text") > 0), None
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = len(RATES) if size > TRAINER_BYTES else 1
    stretches = _stretches(docs, rounds, -int(-size // (rounds * TRAINER_BYTES)) or 1)
    for i, rate in enumerate(RATES):
        parts = (stretches.where(F.col("round") == i % rounds).groupBy("trainer")
                 .applyInArrow(_trainer(ranks, weights, rate), "part int, windows long, weights binary")
                 .groupBy("part").applyInArrow(_mean, "part int, weights binary").collect())  # one model in all
        if parts:
            weights = np.concatenate([np.frombuffer(p["weights"], np.float32) for p in sorted(parts, key=lambda p: p["part"])])
    return AttentionModel(CLASSES, PER_CLASS).pack() if weights is None else weights


def _count_words(table: pa.Table) -> pa.Table:
    """Distinct words of a group of documents and how often its training texts hold each."""
    found, trained = [np.zeros(len(table), np.uint64) + np.uint64(_END)], table["trained"].to_numpy()
    counted = [trained]
    for row, offsets, data in text_blocks(table["text"]):
        _, _, hashes, first = words(offsets, data)
        found.append(hashes)
        counted.append(np.repeat(trained[row:row + len(offsets) - 1], np.diff(first)))
    distinct, which = np.unique(np.concatenate(found), return_inverse=True)
    count = np.bincount(which, np.concatenate(counted), len(distinct)).astype(np.int64)
    group = pa.array(np.full(len(distinct), table["text_group"][0].as_py(), np.int32))
    return pa.table({"text_group": group, "word": distinct.view(np.int64), "n": count})


def _scorer(ranks: dict[bytes, int], weights: np.ndarray, all_tokens: int, all_words: int):
    """Score one group of documents with the counts of its words."""
    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        model, subwords = AttentionModel(CLASSES, PER_CLASS), Subwords(ranks)
        model.unpack(weights)
        known = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, count = known[order], counts["total"].to_numpy()[order]
        rarity = np.log10((count + 1) / (all_tokens + all_words + 1))
        tokens, seen, base, scores = ([np.empty(0, t)] for t in (np.int64, np.int64, np.float64, np.float64))
        end = np.searchsorted(known, np.uint64(_END))
        for _, offsets, data in text_blocks(docs["text"]):
            begin, stop, hashes, first = words(offsets, data)
            at = np.searchsorted(known, hashes)
            tokens.append(np.diff(first) + 1)
            for out, values in ((seen, count > 0), (base, rarity)):
                out.append(np.diff(np.r_[0, np.cumsum(values[at])][first]) + values[end])
            pieces, of_word = subwords(data.tobytes(), begin, stop, hashes)
            inputs, starts, targets, counted, block = cut_blocks(pieces, of_word[first], model.end)
            blocks = (model.score(inputs, starts, targets) * counted).sum(1, dtype=np.float64)
            scores.append(np.add.reduceat(blocks, block[:-1]) / np.log(10))
        return pa.table({"doc_id": docs["doc_id"], "held_out": pa.array(~docs["trained"].to_numpy()),
                         "n_tokens": np.concatenate(tokens), "n_known": np.concatenate(seen).astype(np.int64),
                         "train_tokens": np.full(len(docs), all_tokens), "base_score": np.concatenate(base),
                         "score": np.concatenate(scores)})
    return score


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) by models that learn from those not ``held_out``.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score``, the log10 probability by word frequency with one added to
    each count, and ``score``, that by the attention model.

    A null text is empty, so only its end is scored. A null in ``held_out``
    means no. Rows without ``doc_id`` are left out; rows that repeat one are
    scored and learned from each. No documents give no rows.
    """
    ranks, spark = read_ranks(vocabulary_file), docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", (~F.coalesce(held_out, F.lit(False))).alias("trained"))
    weights = train_model(docs.where("trained"), ranks)
    grouped, _ = with_text_group(docs)
    sent = grouped.groupBy("text_group").applyInArrow(_count_words, "text_group int, word long, n long")
    word, folder = Window.partitionBy("word"), f"{new_run_dir(spark, 'word-counts')}/counts"
    sent.select("text_group", "word", F.sum("n").over(word).alias("total"),
                (F.col("text_group") == F.min("text_group").over(word)).alias("once")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    n, v = counts.where("once").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    return grouped.groupBy("text_group").cogroup(counts.select("text_group", "word", "total").groupBy("text_group")).applyInArrow(
        _scorer(ranks, weights, n, v), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")
