"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_top(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in df}
    out = set()
    for item, wanted in items.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_words
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c), doc_id is None, doc_id or 0, doc_id))
        best = [s for s in sorted(scores)[:k] if s[0] < 0]
        out |= {(item, n, doc_id, -score) for n, (score, *_, doc_id) in enumerate(best, 1)}
    return out


def made_up_documents() -> list[tuple]:
    rng = random.Random(7)
    words = [f"w{n}" for n in range(300)] + ["Ärger", "ÄRGER", "naïve", "日本", "A1"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(n, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randint(1, 80)))) for n in range(400)]
    docs += [(n, docs[n % 3][1]) for n in range(400, 520)]  # copies: equal scores
    return [*docs, docs[0], (None, docs[5][1]), (900, None), (901, ""), (902, " .,! \x7f"), (903, "w1 " * 5000)]


@pytest.mark.parametrize(("block", "step"), [(1 << 21, 16), (500, 1)])
def test_best_documents_equal_scores_of_all(spark, monkeypatch, block, step):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", step)
    docs = made_up_documents()
    rng = random.Random(8)
    queries = [(n, " ".join(rng.choices(docs, k=1)[0][1].split()[:30]) if n % 2 else f"w{n} W{n + 3}, w250 ärger") for n in range(20)]
    queries += [(50, None), (51, "unheard-of"), (0, "naïve"), (None, "w7")]
    items: dict = {}
    for item, text in queries:
        items.setdefault(item, set()).update(terms(text))
    frame = spark.createDataFrame([(*d, n) for n, d in enumerate(docs)], "doc_id BIGINT, text STRING, terms INT").repartition(3)
    found = lexical_search.lexical_top_k(frame, spark.createDataFrame(queries, "item_id BIGINT, text STRING"), 7).collect()
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert {tuple(r) for r in found} == plain_top(docs, items, 7)


def test_many_queries_take_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(n, f"a{n} b") for n in range(50)], "doc_id BIGINT, text STRING")
    queries = docs.selectExpr("doc_id item_id", "text")
    whole = {tuple(r) for r in lexical_search.lexical_top_k(docs, queries, 3).collect()}
    monkeypatch.setattr(lexical_search, "PAIRS_PER_PASS", 40)
    assert {tuple(r) for r in lexical_search.lexical_top_k(docs, queries, 3).collect()} == whole and len(whole) >= 50


def test_reading_stops_before_the_end_of_the_lists(monkeypatch):
    rng = np.random.default_rng(1)
    impact = rng.integers(1, 1000, 40_000)
    impact[:40] = 5000
    lists = lexical_search.ImpactLists(np.arange(0, 40_001, 2), np.tile([0, 1], 20_000).astype(np.int32), impact, 2)
    looked_up, look_up = [], lists._look_up
    monkeypatch.setattr(lists, "_look_up", lambda docs, seen: looked_up.append(len(docs)) or look_up(docs, seen))
    docs, scores = lists.search(np.array([0, 1]), 10, 1)
    assert set(scores) == {10_000} and set(docs) == set(range(20)) and sum(looked_up) < 200


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    some = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert lexical_search.lexical_top_k(docs, queries.withColumnRenamed("doc_id", "item_id")).count() == 0
