"""Operators on documents against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tidemark.llm import language, packing, piece_sampling, simhash, token_counts, tokens, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, row INT, anchor STRING, score DOUBLE"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up texts: nulls, blanks, copies, near copies, repeated rows and ids, long runs of one letter."""
    base, shared = words(1, 120), words(2, 40)
    texts = [base, base, base + " end", None, "", " \t\n", "one", "Two words", "x" * 700, "é" * 130, "12 34 !!"]
    texts += [f"{words(10 + n, 20)} {shared} {words(40 + n, 20)}" for n in range(5)] + [f"{shared}\n" * 4, "日本語 ▁ \x1c <|endoftext|>"]
    rows = [(n, text, "aa", 1, "b", 0.5) for n, text in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None, None), (3, "another text under a known id", "aa", 1, "b", 0.5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from tidemark.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)


def encoder() -> tokens.WordEncoder:
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        return tokens.WordEncoder(file.read())


def test_token_ids_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    texts = [row[1] for row in odd_rows()] + ["ΑΣ ας", "don't I'LL", "İstanbul ＡＢ 12½", "nb\u3000a\u0085b\x00"]
    for part in (texts, [t for t in texts if t and "<|" not in t]):
        ids, bounds = encoder().encode(pa.array(part, pa.string()))
        for text, a, b in zip(part, bounds, bounds[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("task_rows", [4, 200_000])
def test_packing_places_every_piece_without_holes(spark, docs, task_rows):
    capacity = 64
    rows = packing.pack_documents(docs, capacity, task_rows=task_rows).collect()
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    expected = Counter()
    for doc_id, text, *_ in odd_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, a in enumerate(range(0, len(ids), capacity)):
            part = ids[a : a + capacity]
            expected[doc_id, n, a, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= -(-sum(r.length for r in rows) // capacity) + 2


def test_packing_in_rounds_is_as_tight_as_in_one_task(spark):
    rng = random.Random(5)
    pieces = spark.createDataFrame([(n, min(1000, int(rng.expovariate(1 / 180)) + 1)) for n in range(3000)], "id BIGINT, size BIGINT")
    one, many = (packing.pack_lengths(pieces, 1000, rows) for rows in (10_000, 400))
    assert many.count() == many.select("id").distinct().count() == 3000
    counts = [df.select("sequence_id").distinct().count() for df in (one, many)]
    assert counts[1] <= counts[0] * 1.02 + 1


def test_length_histogram_answers_every_limit(spark, docs):
    sizes = np.diff(encoder().encode(pa.array([r[1] for r in odd_rows()], pa.string()))[1])
    histogram = token_counts.length_histogram(token_counts.token_lengths(docs)).checkpoint()
    for r in histogram.collect():
        assert (r.documents, r.documents_up_to) == ((sizes == r.length).sum(), (sizes <= r.length).sum())
        assert r.truncated_tokens == np.minimum(sizes, r.length).sum()
    limits = {r.limit: r.tokens for r in token_counts.truncated_totals(histogram, [0, 7, 10**6]).collect()}
    assert limits == {x: np.minimum(sizes, x).sum() for x in (0, 7, 10**6)}
    median = token_counts.length_quantiles(histogram, [0.5]).first().length
    assert median == sorted(sizes)[(len(sizes) - 1) // 2]


def plain_simhash(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    rows = odd_rows()
    signs = [plain_simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (signs[i] ^ signs[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    expected = Counter((r[0], f"{s:016x}", least[g]) for r, s, g in zip(rows, signs, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.fixture
def cut_anew(spark, tmp_path):
    """Made-up texts in twelve files, and a switch that has later reads cut them into fewer partitions."""
    rows = [(n, words(n // 2, 60) + " " + words(900, 40)) for n in range(48)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(12, "doc_id").write.parquet(f"{tmp_path}/docs")
    parts = "spark.sql.files.minPartitionNum"
    spark.conf.set(parts, 12)
    yield spark.read.parquet(f"{tmp_path}/docs"), lambda: spark.conf.set(parts, 2)
    spark.conf.unset(parts)


def test_one_near_duplicate_stays_when_the_table_is_cut_anew(cut_anew):
    docs, fewer_partitions = cut_anew
    kept = simhash.drop_near_duplicates(docs)
    fewer_partitions()
    assert sorted(r.doc_id // 2 for r in kept.collect()) == list(range(24))


def test_close_fingerprints_are_found_in_divided_lists(spark):
    rng = random.Random(3)
    base = rng.getrandbits(63)
    signs = {base} | {base ^ sum(1 << b for b in rng.sample(range(63), 3)) for _ in range(60)}
    links = simhash.close_fingerprints(spark.createDataFrame([(s,) for s in signs], "bits BIGINT"), block=8)
    reached, pairs = {base}, [tuple(r) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    while more := {x for a, b in pairs if a in reached or b in reached for x in (a, b)} - reached:
        reached |= more
    assert reached == signs


def test_languages_and_toxicity_are_learned(spark):
    # Made-up languages of different letters; the toxic texts have one word of their own.
    rows = [(n, words(n, 30, letters), lang) for n in range(240) for letters, lang in [(("abcdefg", "xx"), ("defghij", "yy"))[n % 2]]]
    known = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    models = language.train_languages(known.where("doc_id < 160"))
    tested = language.identify(known.where("doc_id >= 160"), models, "lang").collect()
    assert np.mean([r.lang == r.language for r in tested]) > 0.95 and not any(r.rejected for r in tested)
    unusual = spark.createDataFrame([(None,), ("",), ("12 !",), ("щщщ щщщщ ммм ллл",)], "text STRING")
    found = language.identify(unusual, models).collect()
    assert [r.language for r in found[:3]] == ["und"] * 3 and all(r.rejected for r in found)

    marked = spark.createDataFrame([(n, text + " zonkbad" * (n % 5 == 0)) for n, text, _ in rows], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(160)] + [(7, None)], "doc_id BIGINT, toxic INT")
    model = toxicity.train_toxicity(marked, labels)
    scores = toxicity.score_toxicity(marked.where("doc_id >= 160"), model, "doc_id").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in scores)


def test_languages_with_few_texts_are_kept(spark):
    rows = [(n // 2, words(n // 2, 20, "abcdefg"), f"l{n // 2 % 40}") for n in range(160)]
    rows += [(n, "12 34", "digits") for n in range(5)]
    known = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    assert language.train_languages(known).languages == sorted({f"l{n}" for n in range(40)})


def test_sampled_pieces_decode_to_the_text_and_repeat(docs):
    first = piece_sampling.sample_pieces(docs).checkpoint()
    texts = piece_sampling.decode_pieces(first).select("doc_id", "text").collect()
    assert Counter(map(tuple, texts)) == Counter((r[0], r[1]) for r in odd_rows())
    again = piece_sampling.sample_pieces(docs.repartition(1))
    assert Counter(map(str, again.collect())) == Counter(map(str, first.collect()))
    other = piece_sampling.sample_pieces(docs, seed=1)
    assert Counter(map(str, other.collect())) != Counter(map(str, first.collect()))


def test_pieces_are_drawn_by_the_weight_of_whole_segmentations():
    with open(piece_sampling.default_pieces(), "rb") as file:
        model = file.read()
    pieces, sampler = sentencepiece.SentencePieceProcessor(model_proto=model), piece_sampling.PieceSampler(model, 0.3)

    def segmentations(rest: str) -> list[tuple[int, ...]]:
        if not rest:
            return [()]
        heads = [(rest[:n], pieces.piece_to_id(rest[:n])) for n in range(1, len(rest) + 1)]
        return [(i, *tail) for head, i in heads if i != pieces.unk_id() for tail in segmentations(rest[len(head) :])]

    weights = {s: float(np.prod([(i + 1) ** -0.3 for i in s])) for s in segmentations("▁then")}
    n = 20_000
    ids, bounds = sampler.encode(pa.array(["then"] * n), np.arange(n))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    for s, weight in weights.items():
        assert abs(drawn[s] / n - weight / sum(weights.values())) < 0.02
