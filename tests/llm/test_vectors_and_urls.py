"""Vector operators against all pairs, and verdicts on urls."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import url_reputation, vector_duplicates, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in clusters, with copies, nulls, zeros, infinities and repeated ids."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(n, (centres[n % 6] + rng.normal(size=8) * 0.25).tolist(), n % 3) for n in range(90)]
    rows += [(90, rows[0][1], 0), (0, rows[1][1], 0), (91, None, 0), (92, [0.0] * 8, 0), (93, [float("inf")] * 8, 0)]
    rows += [(94, [None] * 8, 1), (95, rows[2][1], None), (96, rows[3][1], None), (97, [], 1), (98, [1.0, 2.0], 1)]
    from tidemark.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return rows, spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT").repartition(2).checkpoint()


def usable(vector) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("task_rows", [20, 16_384])
def test_top_k_equals_all_products(vectors, task_rows):
    rows, table = vectors
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v, _ in rows if usable(v)]
    expected = []
    for n, (i, v) in enumerate(whole):
        if i % 10 == 0:
            others = sorted((-int(w @ v), j) for m, (j, w) in enumerate(whole) if m != n and len(w) == len(v))[:4]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    ready = vector_search.integer_vectors(table).checkpoint()
    found = vector_search.top_k(ready.where("vec_id % 10 = 0"), ready, 4, task_rows)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_skips_blocks_below_the_kth_score():
    rng = np.random.default_rng(1)
    blocks = [(rng.normal(size=(50, 4)) + shift, np.arange(50), np.arange(50)) for shift in (0, 20, -20)]
    top, bottom = (np.stack([f(b[0], axis=0) for b in blocks]) for f in (np.max, np.min))
    assert vector_search.search_blocks(np.ones(4), -1, blocks, top, bottom, 10)[2] == 1


def test_top_k_of_huge_components_and_null_ids(spark):
    rows = [(0, [1e7, 1.0]), (1, [2.0, 1.0]), (None, [3.0, 1.0]), (3, [1e15, 0.0]), (4, [-1e300, 0.0])]
    ready = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).checkpoint()
    found = vector_search.top_k(ready.where("vec_id = 0"), ready, 9).collect()
    unit = 1024**2
    assert [tuple(r)[2:] for r in sorted(found, key=lambda r: r.rank)] == [
        (3, 2**63 - 1), (None, unit * (3 * 10**7 + 1)), (1, unit * (2 * 10**7 + 1)), (4, -(2**63))]


def test_queries_go_only_to_ranges_that_can_matter(spark, monkeypatch):
    # Made-up vectors, each along one of four axes: a query's matches are all in one or two ranges.
    rows = [(n, [100.0 if n % 4 == axis else n / 1000 for axis in range(4)]) for n in range(400)]
    ready = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).checkpoint()
    searched, task = spark.sparkContext.accumulator(0), vector_search._search_task

    def counted(*options):
        search = task(*options)

        def run(queries, vectors):
            searched.add(len(queries) if len(vectors) else 0)
            return search(queries, vectors)

        return run

    monkeypatch.setattr(vector_search, "_search_task", counted)
    assert vector_search.top_k(ready.where("vec_id < 8"), ready, 3, 50).count() == 24
    assert 8 <= searched.value < 8 * 6  # of nine ranges


@pytest.mark.parametrize("block", [10, 2048])
def test_vector_duplicates_equal_all_pairs(vectors, block):
    rows, table = vectors
    units = [np.array(v) / np.linalg.norm(v) if usable(v) and np.any(v) else None for _, v, _ in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            same = rows[i][2] is not None and rows[i][2] == rows[j][2]
            if same and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.93:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    expected = sorted((r[0], n, least[g], r[0] == least[g]) for r, n, g in zip(rows, links, group))
    assert sum(links) and sorted(map(tuple, vector_duplicates.near_duplicate_vectors(table, block=block).collect())) == expected


def test_error_bounds_hold_and_leave_few_pairs():
    vectors = np.random.default_rng(2).normal(size=(300, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    i, j, recomputed = vector_duplicates.pairs_above(unit, unit, 0.6)
    assert set(zip(i.tolist(), j.tolist())) == set(map(tuple, np.argwhere(unit @ unit.T >= 0.6).tolist()))
    assert recomputed < 2 * len(i)


def test_url_parts_rules_and_reputation(spark):
    urls = {
        "http://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org?q=1/": ("notexample.org", "", None, "allow"),
        "x://h.com/fr/://b": ("h.com", "/fr/://b", "com/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # Made-up hosts: one blocked by all of its labelled pages, one with good pages only.
    rows = [(n, url) for n, url in enumerate(urls)]
    rows += [(100 + n, f"http://bad.com/de/{n}") for n in range(40)] + [(200 + n, f"http://good.com/fr/{n}") for n in range(40)]
    rows += [(300, "http://bad.com/en/"), (301, "http://good.com/en/"), (302, "http://new.net/")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id BIGINT, url STRING, host STRING")
    found = {r.page_id: r for r in url_reputation.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for n, expected in enumerate(urls.values()):
        assert (found[n].host, found[n].path, found[n].rule, found[n].verdict) == expected
    assert [found[n].verdict for n in (300, 301, 302)] == ["block", "allow", "allow"]
    assert url_reputation.judge_urls(pages.limit(0)).count() == 0
