"""Golden cases on small feeds built by the tests, including odd rows.

Each test lands a few lines as a feed table in a temporary data folder and runs the job on it.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import RoundLimitExceeded, iterate_until
from tidemark.plans import cab, clicks, keyed, numbers, people, profit, ticks, words

EPOCH = dt.datetime(1970, 1, 1)


def land(spark, folder, name, lines, arrived=None, first_seq=1):
    """Write ``lines`` as feed ``name`` (seq from ``first_seq``) into ``folder``."""
    if arrived is None:
        rows = [(first_seq + i, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "seq BIGINT, line STRING")
    else:
        rows = [(first_seq + i, arrived[i], line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "seq BIGINT, arrived_at TIMESTAMP, line STRING")
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


SALES = [
    "01-06-2018,June,Category5,Bat,12",
    "02-06-2018,June,Category4,Perfume,10",
    "01-07-2018,July,Category1,Lamp,50",
    "03-06-2018,June,Category2,Kite,30",
    "04-06-2018,June,Category3,Mug,10",
    "02-07-2018,July,Category2,Kite,-5",
    "05-06-2018,June,Category1,Lamp,30",
]


@pytest.fixture
def sales(spark, tmp_path):
    arrived = [EPOCH + dt.timedelta(seconds=i) for i in range(len(SALES))]
    return land(spark, tmp_path, "profit_lines", SALES, arrived)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_aggregates_follow_first_record(spark, sales):
    s = by_seq(profit.profit_running_sum(spark, sales), "month", "product", "profit_sum")
    assert s == {1: ("June", "Bat", 12), 2: ("June", "Bat", 22), 3: ("July", "Lamp", 50), 4: ("June", "Bat", 52),
                 5: ("June", "Bat", 62), 6: ("July", "Lamp", 45), 7: ("June", "Bat", 92)}
    mn = by_seq(profit.profit_running_min(spark, sales), "product", "profit_min")
    assert [mn[i] for i in range(1, 8)] == [("Bat", 12), ("Bat", 10), ("Lamp", 50), ("Bat", 10), ("Bat", 10),
                                            ("Lamp", -5), ("Bat", 10)]
    mx = by_seq(profit.profit_running_max(spark, sales), "profit_max")
    assert [mx[i][0] for i in range(1, 8)] == [12, 12, 50, 30, 30, 50, 30]


def test_running_extreme_records_earliest_wins_ties(spark, sales):
    mn = by_seq(profit.profit_running_min_by(spark, sales), "product", "best_seq")
    assert [mn[i][0] for i in range(1, 8)] == ["Bat", "Perfume", "Lamp", "Perfume", "Perfume", "Kite", "Perfume"]
    assert mn[5] == ("Perfume", 2)
    mx = by_seq(profit.profit_running_max_by(spark, sales), "product", "best_seq")
    assert [mx[i][0] for i in range(1, 8)] == ["Bat", "Bat", "Lamp", "Kite", "Kite", "Lamp", "Kite"]
    assert mx[7] == ("Kite", 4)
    avg = by_seq(profit.profit_running_avg(spark, sales), "avg_profit")
    assert avg[4][0] == pytest.approx(52 / 3) and avg[5][0] == 15.5 and avg[7][0] == 18.4


def test_count_trigger_never_resets(spark, tmp_path):
    folder = land(spark, tmp_path, "profit_lines", SALES + SALES,
                  [EPOCH + dt.timedelta(seconds=i) for i in range(14)])
    rows = profit.profit_count_trigger(spark, folder).orderBy("seq").collect()
    assert [(r.month, r.category, r.product, r.profit_sum, r.records) for r in rows] == [
        ("June", "Category5", "Bat", 92, 5), ("June", "Category5", "Bat", 184, 10)]


PERSONS = ["1,John", "2,Ash", "3,Bo", "1", "x,John", " 4,Pad"]
PLACES = ["1,DC", "1,NY", "3,LA", "4,TX"]


@pytest.fixture
def people_dir(spark, tmp_path):
    land(spark, tmp_path, "person_lines", PERSONS)
    return land(spark, tmp_path, "place_lines", PLACES)


def lines_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_joins_pad_with_null_text(spark, people_dir):
    inner = [(1, "John", "DC"), (1, "John", "NY"), (3, "Bo", "LA")]
    assert lines_of(people.person_place_inner_join(spark, people_dir)) == sorted(inner)
    assert lines_of(people.person_place_left_join(spark, people_dir)) == sorted(inner + [(2, "Ash", "NULL")])
    assert lines_of(people.person_place_right_join(spark, people_dir)) == sorted(inner + [(4, "NULL", "TX")])
    assert lines_of(people.person_place_full_join(spark, people_dir)) == sorted(
        inner + [(2, "Ash", "NULL"), (4, "NULL", "TX")])


def test_strict_ids_quarantine_short_and_bad_lines(spark, people_dir, tmp_path):
    typed = people.person_typed_records(spark, people_dir)
    assert sorted(r.id for r in typed.collect()) == [1, 2, 3]
    out = str(tmp_path / "out")
    people.run_people_jobs(spark, people_dir, out)
    quarantined = spark.read.parquet(f"{out}/persons").where("status = 'quarantine'")
    assert sorted(r.line for r in quarantined.collect()) == [" 4,Pad", "1", "x,John"]
    joined = spark.read.text(f"{out}/join_full").collect()
    assert sorted(r.value for r in joined) == sorted(["1 John DC", "1 John NY", "3 Bo LA", "2 Ash NULL", "4 NULL TX"])


def test_duplicate_ids(spark, tmp_path):
    folder = land(spark, tmp_path, "person_lines", ["7,Ann", "7,Ann", "7,Bea", "8,Cy", "9,Di", "9,Di"])
    assert lines_of(people.person_duplicate_ids(spark, folder)) == [(7, 3, 2), (9, 2, 1)]


def test_word_count_takes_whole_lines(spark, tmp_path):
    folder = land(spark, tmp_path, "word_lines", ["Noa", "Ash", "Noa", "noa", "Noa Nell", " Noa", "Ñoa", ""])
    assert lines_of(words.word_count(spark, folder)) == [("Noa", 2), ("Noa Nell", 1)]
    running = words.word_running_count_batch(spark, folder).orderBy("seq").collect()
    assert [(r.word, r["count"]) for r in running] == [("Noa", 1), ("Noa", 2), ("Noa Nell", 1)]


CABS = [
    "c1,P1,Sedan,Ash,yes,North,Port,1",
    "c2,P2,Van,Bo,YES,North,Mall,6",
    "c1,P1,Sedan,Ash,yes,South,Port,2",
    "c3,P3,Sedan,Cy,no,none,none,none",
    "c2,P2,Van,Bo,Yes,South,Port,2",
    "c4,P4,Van,Di, yes,South,Mall,5",
    "c5,P5,Van,Ed,yes,South,Mall, 3",
    "c6,P6,Van,Fa,yes,South",
]


def test_cab_jobs(spark, tmp_path):
    folder = land(spark, tmp_path, "cab_lines", CABS)
    assert lines_of(cab.cab_top_destination(spark, folder)) == [("Mall", 6)]
    assert lines_of(cab.cab_avg_passengers_by_pickup(spark, folder)) == [("North", 3.5), ("South", 2.0)]
    assert lines_of(cab.cab_avg_passengers_by_driver(spark, folder)) == [("Ash", 1.5), ("Bo", 4.0)]
    typed = {r.seq: r for r in cab.cab_typed_trips(spark, folder).collect()}
    assert typed[4].passengers == 0 and typed[4].on_trip is False
    assert typed[6].on_trip is False and typed[6].passengers == 0
    assert 7 not in typed and 8 not in typed


def test_top_destination_ties_go_to_smallest_text(spark, tmp_path):
    folder = land(spark, tmp_path, "cab_lines", ["a,b,c,d,yes,p,Zed,4", "a,b,c,d,yes,p,Amy,4"])
    assert lines_of(cab.cab_top_destination(spark, folder)) == [("Amy", 4)]
    empty = land(spark, tmp_path / "empty", "cab_lines", ["a,b,c,d,no,p,Zed,4"])
    result = cab.cab_top_destination(spark, empty)
    assert result.collect() == [] and result.columns == ["destination", "passengers"]


CLICKS = [
    (0, "u1,x,x,US,a.example,10"),
    (1, "u1,x,x,US,a.example,5"),
    (2, "u2,x,x,US,b.example,7"),
    (3, "u3,x,x,us,a.example,99"),
    (5, "u1,x,x,US,a.example,10"),
    (6, "u2,x,x,US,a.example,3"),
]


@pytest.fixture
def click_dir(spark, tmp_path):
    # A repeated delivery of seq 2 must count once.
    lines = [line for _, line in CLICKS]
    arrived = [EPOCH + dt.timedelta(milliseconds=ms) for ms, _ in CLICKS]
    rows = [(i + 1, arrived[i], lines[i]) for i in range(len(lines))] + [(3, arrived[2], lines[2])]
    spark.createDataFrame(rows, "seq BIGINT, arrived_at TIMESTAMP, line STRING").write.parquet(
        f"{tmp_path}/click_lines.parquet")
    return str(tmp_path)


def ms(n):
    return EPOCH + dt.timedelta(milliseconds=n)


def test_click_window_counts_and_means(spark, click_dir):
    counts = lines_of(clicks.click_site_window_counts(spark, click_dir).select("window_start", "site", "clicks"))
    assert counts == [(ms(0), "a.example", 2), (ms(0), "b.example", 1), (ms(5), "a.example", 2)]
    means = lines_of(clicks.click_site_window_avg_time(spark, click_dir).select("window_start", "site", "avg_seconds"))
    assert means == [(ms(0), "a.example", 7), (ms(0), "b.example", 7), (ms(5), "a.example", 6)]


def test_click_distinct_so_far(spark, click_dir):
    lines = by_seq(clicks.click_running_distinct_lines(spark, click_dir), "distinct_lines")
    assert lines == {1: (1,), 2: (2,), 3: (1,), 5: (2,), 6: (3,)}
    users = by_seq(clicks.click_running_distinct_users(spark, click_dir), "distinct_users")
    assert users == {1: (1,), 2: (1,), 3: (1,), 5: (1,), 6: (2,)}


def test_click_extremes_and_busiest(spark, click_dir):
    mx = lines_of(clicks.click_site_window_max_count(spark, click_dir, outer="10 milliseconds")
                  .select("site", "window_start", "inner_start", "clicks"))
    assert mx == [("a.example", ms(0), ms(0), 2), ("b.example", ms(0), ms(0), 1)]
    mn = lines_of(clicks.click_site_window_min_count(spark, click_dir, outer="10 milliseconds")
                  .select("site", "window_start", "inner_start", "clicks"))
    assert mn == [("a.example", ms(0), ms(0), 2), ("b.example", ms(0), ms(0), 1)]
    busiest = lines_of(clicks.click_busiest_site_per_window(spark, click_dir, outer="10 milliseconds"))
    assert busiest == [(ms(0), "a.example", ms(0), 2)]


def test_click_quality_report_adds_up(spark, tmp_path):
    lines = ["u,n,i,US,s,1", "", "   ", "u,n,i,US", "u,n,i,US,s,1.5", "u,n,i,US,s,2,extra", "u,n,i,US,s,+3"]
    arrived = [EPOCH] * len(lines)
    folder = land(spark, tmp_path, "click_lines", lines, arrived)
    spark.createDataFrame([(1, EPOCH, lines[0])], "seq BIGINT, arrived_at TIMESTAMP, line STRING").write.mode(
        "append").parquet(f"{folder}/click_lines.parquet")
    report = dict(lines_of(clicks.click_line_quality_report(spark, folder)))
    assert report == {"repeated_delivery": 1, "blank": 2, "short": 1, "bad_seconds": 1, "extra_fields": 1,
                      "valid": 2}


def test_block_operators(spark, tmp_path):
    folder = land(spark, tmp_path, "keyed_values", [f"{x % 2 + 1},{x}" for x in range(50)] + ["k1,3", "1,abc"])
    sums = lines_of(keyed.keyed_block_sum(spark, folder).select("key", "block", "block_sum"))
    assert sums == [(1, 0, 90), (1, 1, 290), (2, 0, 100), (2, 1, 300)]
    listed = {(r.key, r.block): r.values_text for r in keyed.keyed_block_list(spark, folder).collect()}
    assert listed[(1, 0)] == " 0 2 4 6 8 10 12 14 16 18"
    reduced = lines_of(keyed.keyed_block_reduce(spark, folder, reducer=lambda a, b: F.greatest(a, b))
                       .select("key", "block", "block_value"))
    assert reduced == [(1, 0, 18), (1, 1, 38), (2, 0, 19), (2, 1, 39)]
    emitted = lines_of(keyed.keyed_stateful_emit(spark, folder).select("key", "block", "block_sum"))
    assert emitted == sums


TICKS = ["0,1", "500,2", "1500,4", "2501,8", "4000,16"]


def test_tick_sliding_and_sessions(spark, tmp_path):
    folder = land(spark, tmp_path, "tick_lines", TICKS)
    sliding = lines_of(ticks.tick_sliding_sum(spark, folder))
    assert sliding == [(ms(-2000), ms(2000), 7), (ms(0), ms(4000), 15), (ms(2000), ms(6000), 24),
                       (ms(4000), ms(8000), 16)]
    sessions = lines_of(ticks.tick_session_sum(spark, folder).select("window_start", "window_end", "value_sum"))
    assert sessions == [(ms(0), ms(2500), 7), (ms(2501), ms(3501), 8), (ms(4000), ms(5000), 16)]


def test_session_gap_is_inclusive(spark, tmp_path):
    folder = land(spark, tmp_path, "tick_lines", ["0,1", "1000,1", "2001,1"])
    sessions = lines_of(ticks.tick_session_sum(spark, folder).select("window_start", "ticks"))
    assert sessions == [(ms(0), 2), (ms(2001), 1)]


def test_late_ticks(spark, tmp_path):
    folder = land(spark, tmp_path, "tick_lines", ["10000,1", "15000,2", "10100,100", " 30000 ,4", "9999,7"])
    late = lines_of(ticks.tick_late_rows(spark, folder))
    assert late == [(3, ms(10100), 100, 4900), (5, ms(9999), 7, 20001)]
    on_time = lines_of(ticks.tick_tumbling_on_time_sum(spark, folder).select("window_start", "value_sum"))
    assert on_time == [(ms(10000), 1), (ms(14000), 2), (ms(30000), 4)]


def test_parity_routes(spark, tmp_path):
    folder = land(spark, tmp_path, "number_lines", ["1", "2", "0", "-3", "-4", "+5", " 6", "1_000", "0x1F", "5.0",
                                                     "2147483648", ""])
    rows = numbers.number_parity_routes(spark, folder).collect()
    main = sorted(r.n for r in rows if r.route == "main")
    assert main == [-4, -3, 0, 1, 2, 5]
    assert sorted(r.n_text for r in rows if r.route == "even") == ["-4", "0", "2"]
    assert sorted(r.n for r in rows if r.route == "odd") == [-3, 1, 5]


def test_iteration_counts_steps_and_traces(spark, tmp_path):
    folder = land(spark, tmp_path, "number_lines", ["0", "1", "2", "3", "4", "5", " 10 ", "-1"])
    finished = sorted((r.value, r.steps) for r in numbers.iterate_to_target(spark, folder).collect())
    assert finished == sorted([(10, 10), (10, 9), (10, 8), (10, 7), (10, 6), (10, 5), (10, 0), (10, 0)])
    trace = numbers.iterate_trace(spark, folder).collect()
    assert len(trace) == 39 + 0 + 0
    seeds = spark.createDataFrame([(1, 11, 0)], "seq BIGINT, value BIGINT, steps INT")
    with pytest.raises(RoundLimitExceeded):
        iterate_until(seeds, lambda df: df.select("seq", (F.col("value") + 1).alias("value"), "steps"),
                      lambda df: F.col("value") == 10, max_rounds=15)


def test_typed_profit_dates(spark, tmp_path):
    folder = land(spark, tmp_path, "profit_lines",
                  ["31-02-2025,Feb,C,P,1", "01-06-2025,June,C,P, 2 ", "1-6-2025,June,C,P,3", "x,June,C,P,abc"],
                  [EPOCH] * 4)
    rows = {r.seq: r for r in profit.profit_typed_records(spark, folder).collect()}
    assert rows[1].sale_date is None and rows[2].sale_date == dt.date(2025, 6, 1) and rows[2].profit == 2
    assert rows[3].sale_date is None and 4 not in rows
