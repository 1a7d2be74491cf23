"""Corpus operators over documents, against plain Python on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from triphase.llm import decontamination, language, lines, neardup, passages, pieces, wordpiece

WORDS = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, n_lines string, text_group string, node string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(3)
    base = [_prose(rng, rng.randint(30, 200)) for _ in range(12)]
    passage, line = _prose(rng, 40), "  " + _prose(rng, 12) + "\t"
    texts = list(base)
    texts += [base[0]] * 6 + [base[1] + " another end", base[1].upper(), base[2].replace(" ", "  ")]
    texts += [f"{_prose(rng, 60)} {passage} {_prose(rng, 20)}" for _ in range(5)]
    texts += [f"{_prose(rng, 25)}\n{line if i % 2 else line.upper()}\nshort\n{_prose(rng, 9)}" for i in range(5)]
    texts += [None, "", " \n\t", "one two", "one two", "é" * 300, "ab" * 400, "a\n\n\nb", _prose(rng, 20_000)]
    return list(enumerate(texts)) + [(None, base[0]), (3, base[3])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def _texts(rows):
    """Rows with an id, the smaller text first where an id repeats."""
    return sorted((i, t or "") for i, t in rows if i is not None)


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_lines(docs, rows):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held: dict[str, set[int]] = {}
    for i, text in _texts(rows):
        for x in text.split("\n"):
            held.setdefault(key(x), set()).add(i)
    want = []
    for i, text in _texts(rows):
        every = text.split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        want.append((i, "\n".join(kept), len(every), len(every) - len(kept)))
    out = lines.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "node", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in out.collect()]
    assert sorted(got) == sorted(want) and sum(w[3] for w in want) > 3


def test_the_pipeline_keeps_documents_without_id(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(None, line), (None, None), (1, line), (2, line), (3, line)], "doc_id long, text string")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(map(str, spark.createDataFrame(
        [(None, line), (None, None), (1, ""), (2, ""), (3, line)], docs.schema).collect()))


def test_lines_that_share_a_hash_are_not_mixed_up():
    shared = np.array([(7, 1), (7, 2), (8, 5)], lines._LINE)  # two different lines under hash 7
    sent = pa.table({"text_group": pa.array([0], pa.int32()), "lines": [shared.tobytes()],
                     "counts": [np.array([2, 9, 3], np.int32).tobytes()],
                     "last_docs": [np.array([10, 20, 30], np.int64).tobytes()]})
    answer = lines._prober(3)(sent).to_pylist()
    assert answer == [{"text_group": 0, "lines": shared[2:].tobytes(), "last_docs": np.array([30], np.int64).tobytes()}]


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(lines.PerfectHash(keys)(keys)) == list(range(5000))


def _without_repeated_passages(rows):
    """Every window looked up in all earlier ones: what each row with an id should give."""
    seen, want = set(), []
    for i, text in _texts(rows):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        want.append((i, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), _sha(kept)))
    return sorted(want)


def _passages_removed(docs, **bounds):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, _sha(bytes(r.kept)))
                  for r in passages.remove_repeated_passages(docs, **bounds).collect())


def test_repeated_passages(docs, rows):
    want = _without_repeated_passages(rows)
    assert _passages_removed(docs) == want
    assert _passages_removed(docs, crowd=2, group_bytes=20_000) == want


def test_a_passage_in_many_surroundings_is_spread_over_shards(spark):
    """Made-up texts that all hold one passage: no shard gets a run from each of them."""
    rng = random.Random(12)
    passage = _prose(rng, 40)
    rows = [(i, f"{_prose(rng, 20)} {passage} {_prose(rng, 20)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bounds = {"crowd": 40, "group_bytes": 10_000}
    sent = passages._exchange(docs, **bounds)[2].selectExpr("shard", "length(name) + coalesce(length(text), 0) n")
    shards = [r.n for r in sent.groupBy("shard").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()]
    assert len(shards) > 10 and max(shards) < 2 * sum(shards) / len(shards)
    assert _passages_removed(docs, **bounds) == _without_repeated_passages(rows)


def _shingles(text: str) -> set:
    found = WORDS.findall(text.translate(LOWER))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _near_duplicates(rows):
    """Every pair compared: what each row with an id should give."""
    texts = _texts(rows)
    sets = [_shingles(t) for _, t in texts]
    near = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if x and 100 * len(x & y) >= 75 * len(x | y)]
    component = [i for i, _ in texts]
    for _ in texts:
        for a, b in near:
            component[a] = min(component[a], component[b])
    return sorted((i, len(s), c, c == i) for (i, _), s, c in zip(texts, sets, component))


def test_near_duplicates(docs, rows):
    assert sorted(map(tuple, neardup.find_near_duplicates(docs).collect())) == _near_duplicates(rows)


def test_near_duplicates_in_a_group_larger_than_a_task(spark):
    """Most made-up texts are near copies of the first; a chain of others leads away from it, one step at a time."""
    rng = random.Random(8)
    first, new = _prose(rng, 200).split(), _prose(rng, 200).split()
    texts = [first] + [first[:i] + ["changed"] + first[i + 1:] for i in range(0, 200, 5)]
    texts += [new[:n] + first[n:] for n in range(20, 200, 20)]
    rows = [(i * 7 % 101, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _near_duplicates(rows)
    assert len({c for _, _, c, _ in want}) == 1
    assert sorted(map(tuple, neardup.find_near_duplicates(docs, block_bytes=8000).collect())) == want


def test_contamination(spark, docs, rows):
    texts = dict(_texts(rows))
    rng = random.Random(9)
    item = texts[5].split()[4:44]
    changed = item[:20] + ["other"] + item[21:]
    items = [(0, " ".join(item).upper()), (1, ", ".join(changed)), (2, _prose(rng, 30)), (3, "one two"), (4, None),
             (None, " ".join(item)), (5, "")]
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id, r.n_matched, r.n_shingles) for r in got.collect()}
    short = [i for i, t in texts.items() if t == "one two"]
    assert pairs == {(5, 0, 36, 36), (5, 1, 31, 36), *((i, 3, 1, 1) for i in short)}


@pytest.mark.parametrize("block_rows", [7, decontamination.BLOCK_ROWS])
def test_contamination_by_comparing_all_pairs(spark, block_rows):
    rng = random.Random(12)
    items = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 60))] for _ in range(40)]
    docs = []
    for i in range(80):  # made-up documents, each with part of an item, some of it changed
        words = list(items[i % 40])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        words = words[:max(1, int(len(words) * rng.choice([1, 0.9, 0.78, 0.6])))]
        docs.append([*(f"w{rng.randint(0, 400)}" for _ in range(30)), *words, "end"])
    sets = [[{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts] for texts in (docs, items)]
    want = {(d, i, len(x & y), len(y)) for d, x in enumerate(sets[0]) for i, y in enumerate(sets[1])
            if len(x & y) * 100 >= len(y) * 75}
    frame = lambda key, rows: spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(rows)], f"{key} long, text string, shingle string")
    got = decontamination.find_contamination(frame("doc_id", docs), frame("item_id", items), block_rows)
    assert {tuple(r)[:4] for r in got.collect()} == want and 10 < len(want) < 75
    for d, i in ((docs, []), ([], items)):
        assert decontamination.find_contamination(frame("doc_id", docs).limit(len(d)), frame("item_id", items).limit(len(i))).isEmpty()


def test_short_and_unspaced_items_inside_longer_documents(spark):
    texts = ["it says One, two three here", "one three two", "two", "昨日は日本語の試験問題を読みました。", "日本の試験"]
    items = ["one two three", "TWO", "日本語の試験問題", "試験"]
    frame = lambda key, rows: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    got = decontamination.find_contamination(frame("doc_id", texts), frame("item_id", items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (0, 1), (1, 1), (2, 1), (3, 2), (3, 3), (4, 3)]


def test_languages(spark):
    rng = random.Random(4)
    sounds = {"xx": "aeioubdg", "yy": "aeiukrst"}
    make = lambda tongue: " ".join("".join(rng.choice(sounds[tongue]) for _ in range(5)) for _ in range(30))
    rows = [(i, make(t), t) for i in range(200) for t in [rng.choice("xy") * 2]]
    odd = [(900, None, "xx"), (901, "123 ...", "yy"), (902, make("xx"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train_classifier(docs.where(~language.is_held_out("doc_id")))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert sum(got[i][0] == t for i, _, t in rows) >= 195
    assert got[900] == got[901] == ("und", 0.0) and got[902][0] == "xx"
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} <= set(got) - {900, 901}
    nothing = language.train_classifier(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ODD_TEXTS = ["Ωmega ✓ 日本語 hello,world   x", "  a  b\n\n c", "def f(x):\n        return  x+1 #!!", "a" * 70,
             "<s> </s> <0x0A>", " tab\tend "]


def test_piece_ids_are_those_of_the_library(spark, rows, model_file):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [t for _, t in rows if t] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pieces.read_model(model_file)
    encoded = pieces.encode_pieces(docs, model)
    assert [r.token_ids for r in encoded.orderBy("doc_id").collect()] == library.encode(texts)
    assert [r.text for r in pieces.decode_pieces(encoded, model).orderBy("doc_id").collect()] == texts


def test_piece_round_trip_of_odd_texts(spark, model_file):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "a ▁b▁"), (2, "\0")], "doc_id long, text string")
    got = pieces.encode_and_check(docs, pieces.read_model(model_file)).collect()
    assert sorted((r.doc_id, r.token_ids is None, r.restored) for r in got) == [
        (0, True, None), (1, False, True), (2, False, True), (2, False, True)]


def test_word_pieces_are_those_of_greedy_longest_match(spark, rows, model_file):
    initial, inner = wordpiece.vocabulary_from_sentencepiece(model_file)
    starts, rest = set(initial), set(inner)

    def pieces_of(word: str) -> int:
        count, known = 0, starts
        while word:
            size = next((k for k in range(min(len(word), 20), 0, -1) if word[:k] in known), 0)
            if not size:
                return 0
            word, known, count = word[size:], rest, count + 1
        return count

    texts = [t for _, t in rows] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = []
    for i, t in enumerate(texts):
        counts = [pieces_of(w) for w in WORDS.findall(t or "")]
        want.append((i, len(counts), sum(max(1, c) for c in counts), counts.count(0)))
    assert sorted(map(tuple, wordpiece.count_pieces(docs, (initial, inner)).collect())) == want


@pytest.mark.parametrize("run", [
    lines.drop_repeated_lines, passages.remove_repeated_passages, neardup.find_near_duplicates])
def test_no_documents(docs, run):
    assert run(docs.limit(0)).collect() == []
