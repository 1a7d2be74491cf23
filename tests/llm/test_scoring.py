"""Text scores: word frequencies against plain Python, the attention model by held-out accuracy and its gradients."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from triphase.llm import attention, scoring


@pytest.fixture(scope="module")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_scores_of_small_texts(spark, vocabulary_file):
    rng = random.Random(6)
    # Made-up texts in which every word tells the next one, so that context beats frequency.
    cycle = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("", "st", "ng", "lle", "rd")]
    texts = [" ".join(cycle[(start + k) % 25] for k in range(rng.randint(30, 90))) for start in range(120)]
    texts += [None, "", " \n\t ", "Ka\x0bKAST  é日本", "x" * 3000, texts[0], "word" * 30 + "\n" + texts[1].upper()]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "lost", "x"), (3, "ka again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trained string")
    got = scoring.score_texts(docs, F.col("doc_id") % 5 == 1, vocabulary_file).collect()

    def tokens(text):
        return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    rows = rows[:-2] + rows[-1:]
    count = Counter(w for i, t, _ in rows if i % 5 != 1 for w in tokens(t))
    n, v = sum(count.values()), len(count)
    want = sorted((i, i % 5 == 1, len(w := tokens(t)), sum(x in count for x in w), n,
                   round(sum(math.log10((count[x] + 1) / (n + v + 1)) for x in w), 6)) for i, t, _ in rows)
    assert sorted((*tuple(r)[:5], round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 120]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    same = {r.doc_id: r.score for r in got}
    assert same[0] == pytest.approx(same[125], rel=1e-4) and same[120] == pytest.approx(same[121], rel=1e-4)


def test_no_texts_to_learn_from_or_to_score(spark, vocabulary_file):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = scoring.score_texts(docs, F.lit(True), vocabulary_file).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in sorted(got)] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert scoring.score_texts(docs.limit(0), F.lit(False), vocabulary_file).collect() == []


def test_the_model_learns_from_all_text(spark):
    texts = {i: f"{i} " * (20_000 + 7 * i) for i in range(150)} | {150: "long \u00e9 " * 60_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = scoring._stretches(docs, 3, 4).collect()
    assert {(r["round"], r.trainer) for r in rows} == {(i, k) for i in range(3) for k in range(4)}
    found = {i: [r for r in sorted(rows, key=lambda r: r["at"]) if r.doc_id == i] for i in texts}
    assert {i: "".join(r.text for r in own) for i, own in found.items()} == texts
    assert all([r.ends for r in own] == [False] * (len(own) - 1) + [True] for own in found.values())


def test_training_in_many_parts_gives_one_model(spark, vocabulary_file, monkeypatch):
    monkeypatch.setattr(scoring, "TRAINER_BYTES", 30_000)
    texts = [(i, "one two three four five six seven " * 30) for i in range(100)]
    ranks = scoring.read_ranks(vocabulary_file)
    model = attention.AttentionModel(scoring.CLASSES, scoring.PER_CLASS)
    fresh = model.pack()
    model.unpack(scoring.train_model(spark.createDataFrame(texts, "doc_id long, text string"), ranks))
    assert np.isfinite(model.pack()).all() and not np.array_equal(model.pack(), fresh)


def _model_and_blocks():
    model, rng = attention.AttentionModel(4, 4), np.random.default_rng(1)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    lengths = np.array([0, 15, 16, 40, 3])
    return model, attention.cut_blocks(rng.integers(0, 15, lengths.sum()), np.r_[0, np.cumsum(lengths)], model.end)


def test_gradients_follow_the_loss():
    model, (inputs, first, targets, counted, _) = _model_and_blocks()
    args = np.concatenate([np.roll(inputs, 1, axis=0), inputs], axis=1), first, targets, counted
    loss, gradients = model.gradients(*args)
    assert loss == pytest.approx(-model.score(inputs, first, targets)[counted].mean(), rel=1e-5)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        around = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            around.append(model.gradients(*args)[0])
        weights[at] += 1e-5
        assert gradients[name][at] == pytest.approx((around[0] - around[1]) / 2e-5, rel=1e-3), name


@pytest.mark.parametrize("heads", [1, 2])
def test_rows_are_added_up_by_piece_in_small_parts(heads, monkeypatch):
    monkeypatch.setattr(attention, "_ADDED", 20)
    model, rng = attention.AttentionModel(4, 4), np.random.default_rng(2)
    pieces, rows = rng.integers(0, 12, (9, 6)), rng.normal(size=(9, heads, 6, 5))
    pieces[:, 0] = 3  # fills more than one part
    want = np.zeros((16, heads, 5))
    np.add.at(want, pieces, rows.transpose(0, 2, 1, 3))
    assert model._summed(pieces, rows) == pytest.approx(want.reshape(16, -1))


def test_no_piece_sees_a_later_one_or_another_text():
    model, (inputs, first, targets, _, starts) = _model_and_blocks()
    before = model.score(inputs, first, targets)
    changed = inputs.copy()
    changed[starts[3], 7] = 1 + changed[starts[3], 7] % 14
    after = model.score(changed, first, targets)
    differs = ~np.isclose(before, after, rtol=1e-6)
    assert not differs[:starts[3]].any() and not differs[starts[3], :7].any() and not differs[starts[4]:].any()
    assert differs[starts[3], 7:].any() and differs[starts[3] + 1].any()
