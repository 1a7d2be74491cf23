"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three letters are hashed into a fixed number of features.
Their document frequencies come from all training documents. The classifier
is trained with follow-the-regularized-leader under elastic-net penalties on
a bounded, per-language sample, and a temperature fitted on held-aside
documents calibrates its scores.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triphase.llm.hashing import mix

FEATURES = 1 << 15
#: The classifier is fitted on about so many documents of each language, drawn evenly by a hash of their id.
DOCS_PER_LANGUAGE = 2000
EPOCHS = 3
UNKNOWN = "und"
_ALPHA, _BETA, _L1, _L2 = 2.0, 1.0, 1e-3, 1e-5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or a space for anything but letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(sys.maxunicode + 1)], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and how often each occurs; none for a text without a letter."""
    chars = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    chars = np.r_[np.uint32(32), chars, np.uint32(32)]
    chars = chars[~((chars == 32) & np.r_[False, chars[:-1] == 32])]
    if len(chars) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    counts, gram = 0, np.zeros(len(chars), np.uint32)
    for size in (1, 2, 3):
        gram = gram[:len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1:]
        bucket = (gram + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 15)
        counts = counts + np.bincount(bucket, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


class Classifier:
    """Weights of each feature and language, over TF-IDF vectors of length one."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((FEATURES + 1, len(languages)), np.float32)  # the last row is the bias

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        at, count = ngram_counts(text)
        value = (1 + np.log(count)) * self.idf[at]
        return np.r_[at, FEATURES] if len(at) else at, np.r_[value / max(np.linalg.norm(value), 1e-12), 1.0]

    @staticmethod
    def _probabilities(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def fit(self, texts: list[str], labels: list[str]) -> None:
        """Train on four fifths of the texts, in their order, and fit the temperature on the rest."""
        rows = [(*self.vector(t), self.languages.index(y)) for t, y in zip(texts, labels)]
        rows = [r for r in rows if len(r[0])]
        z, n = np.zeros(self.weights.shape), np.zeros(self.weights.shape)

        def leader(at: np.ndarray) -> np.ndarray:
            own = z[at]
            rate = (_BETA + np.sqrt(n[at])) / _ALPHA + _L2
            return -np.sign(own) * np.maximum(np.abs(own) - _L1, 0) / rate

        for _ in range(EPOCHS):
            for i, (at, value, y) in enumerate(rows):
                if i % 5 == 0 and len(rows) >= 50:
                    continue
                w = leader(at)
                error = self._probabilities(value @ w)
                error[y] -= 1
                gradient = value[:, None] * error
                squares = n[at] + gradient ** 2
                z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / _ALPHA * w
                n[at] = squares
        self.weights = leader(np.arange(FEATURES + 1)).astype(np.float32)
        aside = rows[::5]
        if aside:
            logits = np.array([value @ self.weights[at] for at, value, _ in aside])
            right = np.array([y for *_, y in aside])
            grid = np.geomspace(0.25, 20, 89)
            loss = [-np.log(np.maximum(self._probabilities(logits / t)[np.arange(len(right)), right], 1e-12)).mean()
                    for t in grid]
            self.temperature = float(grid[int(np.argmin(loss))])

    def predict(self, text: str | None) -> tuple[str, float]:
        at, value = self.vector(text)
        if not len(at) or not self.languages:
            return UNKNOWN, 0.0
        p = self._probabilities(value @ self.weights[at] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[ngram_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(total)
        yield pa.record_batch({"feature": pa.array(found, pa.int32()), "docs": total[found]})

    out = np.zeros(FEATURES)
    counted = docs.select("text").mapInArrow(count, "feature int, docs long").groupBy("feature").agg(F.sum("docs"))
    for feature, n in counted.collect():  # at most one row per feature
        out[feature] = n
    return out


def train_classifier(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> bytes:
    """Train on ``doc_id``, ``text`` and ``lang``; rows with a null in any of them are not used.

    Document frequencies cover all rows; the weights are fitted in one task
    on about ``docs_per_language`` whole texts of each language.
    """
    docs = docs.select("doc_id", "text", "lang").dropna()
    known = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(known)
    n, frequency = sum(known.values()), _document_frequencies(docs)
    model = Classifier(languages, np.log((1 + n) / (1 + frequency)) + 1)
    if not languages:
        return pickle.dumps(model)
    share = F.create_map(*[F.lit(x) for k, c in known.items() for x in (k, min(1.0, docs_per_language / c))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = docs.where(draw < F.element_at(share, F.col("lang")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b[c].to_pylist() for c in ("doc_id", "text", "lang")))]
        order = np.argsort(mix(np.array([r[0] for r in rows], np.int64).astype(np.uint64)), kind="stable")
        if len(rows):
            model.fit([rows[i][1] for i in order], [rows[i][2] for i in order])
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    return bytes(sample.repartition(1).mapInArrow(fit, "model binary").first()["model"])


def identify_languages(docs: DataFrame, model: bytes) -> DataFrame:
    """Predict each whole text's language: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text under a model trained on nothing. Only ``text`` is looked at.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(model)
        for batch in batches:
            found = [own.predict(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array([x for x, _ in found], pa.string()),
                                   "score": pa.array([x for _, x in found], pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: bytes, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language with at least ``min_score``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(model)
        for batch in batches:
            found = (own.predict(text.as_py()) for text in batch["text"])
            yield batch.filter(pa.array([x != UNKNOWN and score >= min_score for x, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: str) -> Column:
    """The quarter of all documents, by a checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
