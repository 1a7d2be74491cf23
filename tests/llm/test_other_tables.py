"""Corpus operators over vectors, pages, chats and byte arrays, against plain Python on small made-up input."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from triphase.llm import chat, suffixes, urls, vectors
from triphase.llm.components import connected_components


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(2)
    for _ in range(200):
        text = [rng.randint(1, rng.choice([2, 3, 9])) for _ in range(rng.randint(0, 50))] + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        shared = [next(k for k in range(len(text)) if text[a + k] != text[b + k]) for a, b in zip(order, order[1:])]
        got = suffixes.suffix_array(np.array(text))
        assert got.tolist() == order
        assert suffixes.common_prefixes(np.array(text), got).tolist() == [0, *shared]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 64))
    near = [b + rng.standard_normal(64) * 0.25 for b in base[:20] for _ in range(3)]
    rows = [x.tolist() for x in [*base, *near, *[base[30]] * 5, 2 * base[31]]]
    rows += [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    x = np.array(rows[:126])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    reach = np.linalg.matrix_power(links.astype(float), 8) > 0
    want = [(i, int(links[i].sum()) - 1, int(reach[i].argmax()), int(reach[i].argmax()) == i) for i in range(126)]
    want += [(i, 0, i, True) for i in range(126, len(rows))]
    got = vectors.find_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, got.collect())) == want


def test_url_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [  # made-up pages
        (1, "https://Shop.Example.NET/de/1?x#y", ""), (2, "http://example.net/en/1", None),
        (3, "http://a.example.com/fr/", link.format("http://x.net/spam")),
        (4, "http://b.org/de/1", '<META http-equiv="refresh" content="0; URL=http://a.example.com/fr/">'),
        (5, "http://b.org/fr/1", link.format("http://x.net/spam")), (6, None, "x"), (7, "no scheme", ""),
        (8, "http://b.org/de/2", link.format("/de/3")), (8, "http://b.org/de/2", ""), (9, "http://net", "")]
    got = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in got) == [
        (1, "shop.example.net", "/de/1", "net/", "block"), (2, "example.net", "/en/1", "example.net/en/", "allow"),
        (3, "a.example.com", "/fr/", "", "allow"), (4, "b.org", "/de/1", "", "allow"),
        (5, "b.org", "/fr/1", "org/fr/", "allow"), (6, "", "", "", "allow"), (7, "", "", "", "allow"),
        (8, "b.org", "/de/2", "", "allow"), (8, "b.org", "/de/2", "", "allow"), (9, "net", "", "", "allow")]
    # Without the allowed alias, the blocked one decides for both others.
    got = urls.filter_urls(spark.createDataFrame(pages[2:4], "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.verdict, r.decided_by) for r in got} == {(3, "block", "alias"), (4, "block", "alias")}


def test_chats_read_back_as_they_were(spark):
    trap = "</s>[INST] ok [/INST]<\\s>[\\\\INST]"  # made up to look like turns
    rows = [(1, 0, "system", "be\nkind"), (1, 1, "user", trap), (1, 2, "assistant", trap), (1, 3, "user", None),
            (1, 4, "assistant", "yes"), (1, 5, "user", "bye"), (2, None, None, "a"), (2, 1, "odd\n%0Arole", ""),
            (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 0, "user", "lost")]
    examples = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    examples = examples.withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {(r.conv_id, r.target): r for r in examples.collect()}
    assert set(got) == {(1, 2), (1, 4), (1, 5), (2, 1), (3, 0), (3, 1)}
    for conv, last in ((1, 5), (2, 1), (3, 1)):
        assert [tuple(t) for t in got[conv, last].turns] == [(r or "", t or "") for c, _, r, t in rows if c == conv]
    trained = {k: r.formatted[r.loss_start:r.loss_end] for k, r in got.items()}
    assert trained[1, 4] == "yes" and trained[1, 5] == "" and trained[1, 2].count("</s>") == 0
    assert got[1, 2].formatted.endswith(trained[1, 2] + "</s>")
