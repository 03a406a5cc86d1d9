"""Mined phrases against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import collocations


def plain_collocations(rows: list[tuple], least: int, percent: int, most: int) -> set[tuple]:
    counts: dict = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside: Counter = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] >= percent * a and inside[p]:
                continue
            score, k = min((1000 * a * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "The", "cat", "sat", "on", "mat", "é", "x\x00y", "zoë", "日本"]
    fixed = ["new york city hall steps", "in spite of", "once upon a time", "a, b. c"]
    bit = lambda: rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n", "\xa0"])
    rows = [(n, " ".join(bit() for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "xx", None])) for n in range(300)]
    rows += [(n, "each copy of this text says the same", "en") for n in range(300, 340)]
    return [*rows, rows[0], (None, None, "en"), (1, "", "yy"), (2, "one", "zz"), (3, " ;\n", None)]


@pytest.mark.parametrize(("sample_part", "percent"), [(0.5, 100), (0.0, 60), (1.0, 100)])
def test_collocations_equal_counts_of_all_phrases(spark, sample_part, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id BIGINT, text STRING, lang STRING, phrase STRING").repartition(4)
    found = collocations.collocations(docs, 50, 12, percent, sample_part).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 12, percent, 50) and len(found) > 60


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "doc_id BIGINT, text STRING, lang STRING")
    expected = {tuple(r) for r in collocations.frequent_phrases(docs, 12).collect()}
    monkeypatch.setattr(collocations.PhraseFilter, "has", lambda self, codes: np.ones(len(codes), bool))
    assert {tuple(r) for r in collocations.frequent_phrases(docs, 12).collect()} == expected


def test_phrases_proposed_by_mistake_are_counted(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    # A filter that takes half of all phrases for proposed, often without their parts.
    bits = np.random.default_rng(1).integers(0, 1 << 64, 1 << (collocations.FILTER_BITS - 6), np.uint64)
    monkeypatch.setattr(collocations, "propose", lambda *_: collocations.PhraseFilter(bits))
    found = {tuple(r) for r in collocations.collocations(docs, 50, 12).collect()}
    assert found == plain_collocations(rows, 12, 100, 50)


def test_the_border_is_counted_as_numbers_and_the_rest_exactly_by_name(monkeypatch):
    monkeypatch.setattr(collocations, "CODE_BITS", collocations.FILTER_BITS)  # more phrases share a code
    texts, langs = pa.array(["a b a b, a", None, "", "b a"]), pa.array(["en", "en", "xx", "xx"])
    nothing, everything = (collocations.PhraseFilter(np.full(1 << 20, n, np.uint64)) for n in (0, 2**64 - 1))
    border = list(collocations.count_phrases(texts, langs, nothing))
    assert {str(t) for b in border for t in b.schema.types} == {"int64"}
    assert sum(sum(b["n"].to_pylist()) for b in border) == 7  # single words: no longer phrase has proposed parts
    named = [tuple(r.values()) for b in collocations.count_phrases(texts, langs, nothing, everything) for r in b.to_pylist()]
    pairs = [("en", "a b", 2), ("en", "b a", 1), ("en", "a b a", 1), ("en", "b a b", 1), ("en", "a b a b", 1), ("xx", "b a", 1)]
    words = [("en", "", 5), ("xx", "", 2), ("en", "a", 3), ("en", "b", 2), ("xx", "a", 1), ("xx", "b", 1)]
    assert sorted(named) == sorted(words + pairs)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, total, left, right = 10**12 + 1, 10**15 + 7, 3 * 10**12, 10**12 + 5
    rows = [("en", "", 0, total), ("en", "p", 1, left), ("en", "q", 1, right), ("en", "p q", 2, a)]
    table = spark.createDataFrame(rows, "lang STRING, phrase STRING, words INT, n BIGINT")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: table)
    (row,) = collocations.collocations(table).collect()
    assert row.score == 1000 * a * total // (left * right)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text STRING, lang STRING")).count() == 0
