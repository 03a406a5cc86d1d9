"""Operators against brute-force Python versions on small random inputs, and the approximate
statistics against exact ones on whole tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.functions import joined_text, parse_int, spaced_values, tuple_text
from tidemark.operators import Agg, cumulative, first_seen, keyed_reduce, running_distinct_count, scan, sessions
from tidemark.plans import clicks


def random_rows(seed, n=400, keys=4):
    rng = random.Random(seed)
    # Key 0 is hot: about half of the rows.
    return [(rng.choice([0, 0, 0, 1, 2, 3][: keys + 2]), i * 3 + rng.randint(0, 2), rng.randint(-50, 50))
            for i in range(n)]


@pytest.mark.parametrize("rows_per_range", [1_000_000, 500])
def test_tasks_of_a_scan_grow_with_its_rows(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100, raising=False)
    df = spark.range(4000).selectExpr("id % 97 AS k", "id AS o", "id % 7 AS v")
    out = running_distinct_count(df, ["k"], "o", "v", rows_per_range=rows_per_range)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) > 20 and max(sizes) < 800


def test_first_occurrences_shuffle_long_values_once(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id AS o", "repeat(id % 9, 100) AS v")
    flagged = first_seen(df, ["k"], "v", "o", rows=10 * scan.ROWS_PER_TASK).select("k", "o", "first_seen")
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\d+\)", flagged._jdf.queryExecution().executedPlan().toString())
    assert len([e for e in exchanges if "_seen_value" in e]) == 1, exchanges


def test_first_occurrences_among_odd_rows(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("a", 2, "y"), ("a", 3, None), ("a", 4, ""), (None, 5, "x"), ("b", 6, "x")]
    df = spark.createDataFrame(rows, "k STRING, o BIGINT, v STRING")
    flagged = first_seen(df, ["k"], "v", "o").select("k", "o", "v", "first_seen").collect()
    expected = [(*r, int(r not in [("a", 2, "x"), ("a", 3, None), (None, 5, "x")])) for r in rows]
    assert Counter(map(tuple, flagged)) == Counter(expected)
    assert first_seen(df.limit(0), ["k"], "v", "o").count() == 0


@pytest.mark.parametrize("rows_per_range", [1_000_000, 37, 5])
@pytest.mark.parametrize("inclusive", [True, False])
def test_cumulative_matches_brute_force(spark, rows_per_range, inclusive):
    rows = random_rows(rows_per_range + int(inclusive))
    df = spark.createDataFrame(rows, "k INT, o BIGINT, v INT")
    out = cumulative(
        df, ["k"], "o",
        [Agg("s", "sum", F.col("v").cast("long")), Agg("n", "count"), Agg("lo", "min", F.col("v")),
         Agg("hi", "max", F.struct("v", "o"))],
        inclusive=inclusive, rows_per_range=rows_per_range,
    )
    got = {r.o: (r.s, r.n, r.lo, None if r.hi is None else (r.hi.v, r.hi.o)) for r in out.collect()}
    seen = defaultdict(list)
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        prefix = seen[k] + [(v, o)] if inclusive else list(seen[k])
        vals = [p[0] for p in prefix]
        expect = (sum(vals) if vals else None, len(vals), min(vals) if vals else None, max(prefix) if prefix else None)
        assert got[o] == expect, (o, got[o], expect)
        seen[k].append((v, o))


def test_cumulative_keyless_and_null_keys(spark):
    rows = [(None if i % 7 == 0 else i % 2, i, 1) for i in range(60)]
    df = spark.createDataFrame(rows, "k INT, o BIGINT, v INT")
    out = cumulative(df, ["k"], "o", [Agg("n", "count")], rows_per_range=6)
    counts = defaultdict(int)
    expect = {}
    for k, o, _ in rows:
        counts[k] += 1
        expect[o] = counts[k]
    assert {r.o: r.n for r in out.collect()} == expect
    total = cumulative(df, [], "o", [Agg("n", "count")], rows_per_range=6)
    assert {r.o: r.n for r in total.collect()} == {o: o + 1 for o in range(60)}


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows, t = [], 0
    for i in range(300):
        t += rng.choice([0, 100, 500, 1000, 1000, 1001, 3000])
        rows.append((rng.choice(["a", "a", "b"]), i, t))
    df = spark.createDataFrame(rows, "k STRING, seq BIGINT, ms BIGINT").withColumn("ts", F.timestamp_millis("ms"))
    for rows_per_range in (1_000_000, 17):
        out = sessions(df, ["k"], "ts", 1000 * 1000, {"n": F.count(F.lit(1))}, tiebreak=["seq"],
                       rows_per_range=rows_per_range)
        got = sorted((r.k, r.session_start.timestamp(), r.n) for r in out.collect())
        expect = []
        for key in ("a", "b"):
            times = sorted(ms for k, _, ms in rows if k == key)
            start, n, prev = times[0], 0, None
            for ms in times:
                if prev is not None and ms - prev > 1000:
                    expect.append((key, start / 1000, n))
                    start, n = ms, 0
                n += 1
                prev = ms
            expect.append((key, start / 1000, n))
        assert got == sorted(expect)


def test_keyed_reduce_is_a_fold(spark):
    rows = [(i % 3, 1, i) for i in range(200)]
    df = spark.createDataFrame(rows, "key BIGINT, n BIGINT, total BIGINT").repartition(5)

    def fold(pdf):
        return pdf.groupby("key", as_index=False).agg(n=("n", "sum"), total=("total", "sum"))

    out = keyed_reduce(df, ["key"], fold, "key BIGINT, n BIGINT, total BIGINT")
    expect = {k: (sum(1 for r in rows if r[0] == k), sum(r[2] for r in rows if r[0] == k)) for k in range(3)}
    assert {r.key: (r.n, r.total) for r in out.collect()} == expect


def test_keyed_reduce_passes_partial_rows_on(spark):
    # Far more keys than are held at a time, a hot key and null keys.
    rows = [(None if i % 50 == 1 else i % 2 * i, 1, i) for i in range(4000)]
    schema = "key BIGINT, n BIGINT, total BIGINT"
    df = spark.createDataFrame(rows, schema).repartition(3)

    def fold(pdf):
        assert len(pdf) < 400
        return pdf.groupby("key", as_index=False, dropna=False).agg(n=("n", "sum"), total=("total", "sum"))

    expect = {}
    for key, n, total in rows:
        before = expect.get(key, (0, 0))
        expect[key] = (before[0] + n, before[1] + total)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        out = keyed_reduce(df, ["key"], fold, schema, max_rows=150).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(out) == len(expect) and {r.key: (r.n, r.total) for r in out} == expect


def test_parse_int_rules(spark):
    texts = ["5", "+5", "-0", "007", " 5", "5 ", "\t5", "1e3", "5.0", "", "2147483647", "2147483648",
             "-2147483648", "9223372036854775808", "0x1F", "1_000", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    out = df.select("t", parse_int("t").alias("strict"), parse_int("t", padded=True).alias("padded"),
                    parse_int("t", bits=64).alias("big")).collect()
    got = {r.t: (r.strict, r.padded, r.big) for r in out}
    assert got["5"] == (5, 5, 5) and got["+5"] == (5, 5, 5) and got["-0"] == (0, 0, 0) and got["007"] == (7, 7, 7)
    assert got[" 5"] == (None, 5, None) and got["5 "] == (None, 5, None) and got["\t5"] == (None, 5, None)
    for bad in ("1e3", "5.0", "", "0x1F", "1_000", "٣"):
        assert got[bad] == (None, None, None), bad
    assert got["2147483648"] == (None, None, 2147483648)
    assert got["-2147483648"][0] == -2147483648
    assert got["9223372036854775808"] == (None, None, None)


def test_text_layout(spark):
    df = spark.createDataFrame([("a", 1, None, [0, -2, 4])], "s STRING, n INT, m STRING, xs ARRAY<BIGINT>")
    row = df.select(tuple_text("s", "n").alias("t"), joined_text("s", "n", "m").alias("j"),
                    spaced_values(F.col("xs")).alias("v")).first()
    assert row.t == "(a,1)" and row.j == "a 1 NULL" and row.v == " 0 -2 4"


def test_approx_distinct_users_within_bound(spark, sf001):
    approx = {r.site: (r.clicks, r.approx_users) for r in clicks.click_approx_distinct_users(spark, sf001).collect()}
    base = clicks.one_per_seq(clicks.click_records(spark, sf001).where(F.col("fields") >= 5))
    exact = {r.site: (r.clicks, r.users) for r in base.groupBy("site").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    for site, (n, users) in exact.items():
        got_n, got_users = approx[site]
        assert got_n == n
        assert abs(got_users - users) <= max(1, 0.05 * users), (site, got_users, users)


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r.site: r for r in clicks.click_time_quantiles(spark, sf001).collect()}
    base = clicks.one_per_seq(
        clicks.click_records(spark, sf001, padded_seconds=True).where(
            (F.col("fields") >= 6) & F.col("seconds").isNotNull())
    )
    values = defaultdict(list)
    for r in base.select("site", "seconds").collect():
        values[r.site].append(r.seconds)
    assert got.keys() == values.keys()
    for site, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[site].records == n
        for q, value in ((0.5, got[site].p50), (0.95, got[site].p95)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (site, q, value)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_join_with_hot_keys_equals_plain_join(spark, how):
    from tidemark.operators import padded_join

    # Key 1 is hot on the right, 2 on the left, 3 on both; 4 and 5 are hot without a partner.
    many = lambda key, n: [(key, f"{key}-{i % 7}") for i in range(n)]
    left_rows = [*many(1, 2), *many(2, 300), *many(3, 150), *many(4, 200), (6, "a"), (None, "e")]
    right_rows = [*many(1, 300), *many(2, 3), *many(3, 120), *many(5, 200), (7, "r"), (7, "r"), (None, "s")]
    left = spark.createDataFrame(left_rows, "id INT, name STRING").repartition(4)
    right = spark.createDataFrame(right_rows, "id INT, place STRING").repartition(3)
    spark.conf.set("tidemark.join.hotKeySample", "1.0")
    try:
        spread = padded_join(left, right, "id", how, hot_rows=50).collect()
        plain = padded_join(left, right, "id", how, hot_rows=10_000).collect()
        assert Counter(map(tuple, spread)) == Counter(map(tuple, plain))
    finally:
        spark.conf.unset("tidemark.join.hotKeySample")


def test_hot_keys_of_both_sides_spread_over_cells(spark):
    from tidemark.operators import joins

    hot = spark.createDataFrame([(1, "same")] * 1000 + [(2, "x")], "id INT, name STRING").repartition(2)
    parts = joins.hot_keys(hot, "id", hot_rows=100, fraction=1.0)
    assert parts == {1: 10}
    grids = spark.createDataFrame([(1, 10, 4)], "id INT, _rows INT, _columns INT")
    dealt = joins._dealt(hot, grids, "id", "_rows", "_columns").where("id = 1").groupBy("_rows", "_columns").count()
    cells = {(r[0], r[1]): r[2] for r in dealt.collect()}
    assert len(cells) == 40 and max(cells.values()) <= 110


def test_ranges_hold_about_as_many_rows_each_beside_a_stray_one(spark):
    from tidemark.operators.scan import range_cuts, with_ranges

    # A week of bursts in microseconds, one stray row at time 0 and one far in the future.
    times = [1_772_409_600_000_000 + (i // 50) * 3_000_000_000 + (i % 50) * 50_000 for i in range(10_000)]
    df = spark.createDataFrame([(t,) for t in [0, *times, 2**62]], "t BIGINT")
    cuts = range_cuts(df, ["k"], "t", 500, None)
    ranged, _ = with_ranges(df, [], "t", cuts)
    counts = [r["count"] for r in ranged.groupBy("_scan_range").count().collect()]
    assert len(counts) >= 20 and max(counts) <= 2 * 500


def test_two_phase_top_k_equals_single_phase(spark):
    from tidemark.operators import top_k_per_group

    rng = random.Random(3)
    rows = [(d, f"s{i}", rng.randint(0, 20)) for d in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "day INT, site STRING, clicks INT")
    rank = [F.col("clicks").desc(), F.col("site").asc()]
    one = top_k_per_group(df, ["day"], rank, 10)
    two = top_k_per_group(df, ["day"], rank, 10, spread_by=F.col("site"), buckets=7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    assert one.count() == 30


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt

    from tidemark.functions import utc_day

    # 2026-03-03 02:00 UTC is still 2 March in New York.
    df = spark.createDataFrame([(1772503200,)], "s BIGINT").select(F.timestamp_seconds("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc_day("ts").alias("utc"), F.to_date("ts").alias("local")).first()
        assert row.utc == dt.date(2026, 3, 3) and row.local == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hot_key_list_is_bounded(spark, monkeypatch):
    from tidemark.operators import joins

    df = spark.createDataFrame([(i % 20,) for i in range(400)] + [(99,)] * 100, "id INT")
    assert len(joins.hot_keys(df, "id", hot_rows=10, fraction=1.0)) == 21
    # A key with less than its share of all rows is not hot, so the list is short for any table.
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    assert joins.hot_keys(df, "id", hot_rows=10, fraction=1.0) == {99: 10}
    assert joins.hot_keys(df, "id", hot_rows=1000, fraction=1.0) == {}


def test_hot_key_of_equal_rows_joins_once_each(spark):
    from tidemark.operators.joins import padded_join

    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id INT, name STRING")
    right = spark.createDataFrame([(1, "same")] * 50 + [(3, "other")], "id INT, place STRING")
    for how, rows in (("inner", 100), ("left", 101), ("right", 101), ("full", 102)):
        assert padded_join(left, right, "id", how, hot_rows=5).count() == rows


def test_iteration_goes_on_while_the_condition_is_null(spark):
    from tidemark.operators import iterate_until

    start = spark.createDataFrame([(1, None), (2, 5)], "id INT, n INT")
    result = iterate_until(
        start, lambda df: df.select("id", F.coalesce(F.col("n") + 1, F.lit(4)).alias("n")), lambda df: df.n >= 5, 10
    )
    assert sorted(map(tuple, result.finished.collect())) == [(1, 5), (2, 5)]
