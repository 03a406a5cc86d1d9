"""Streams give the batch result however the input is divided into files, reads and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from conftest import rows_of_spark
from pyspark.sql import functions as F

from tidemark.plans import clicks, words
from tidemark.streaming import jobs
from tidemark.streaming.runner import run_and_close, run_until_done


LANDED_AT = 1_700_000_000


def land_files(table: pa.Table, folder: str, name: str, parts: int, start: int = 0) -> None:
    """Land ``table`` (already in landing order) as ``parts`` files named ``<name>-NNN.parquet``.

    File streams take new files in order of modification time, so each file gets its own
    landing second, as files landing one after another would.
    """
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"{name}-{start + i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (LANDED_AT + start + i, LANDED_AT + start + i))


def feed(data_dir: str, name: str, order: list[str]) -> pa.Table:
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    return table.sort_by([(c, "ascending") for c in order])


def as_set(df):
    return sorted(rows_of_spark(df))


def test_word_running_count_survives_restarts(spark, sf001, tmp_path):
    start_job = jobs.start_word_running_count
    table = feed(sf001, "word_lines", ["seq"])
    half = table.num_rows // 2
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land_files(table.slice(0, half), landing, "word_lines", 3)
    run_until_done(start_job(spark, landing, out, ckpt, max_files_per_trigger=1))
    land_files(table.slice(half), landing, "word_lines", 2, start=3)
    run_until_done(start_job(spark, landing, out, ckpt, max_files_per_trigger=2))
    streamed = spark.read.parquet(out).select("seq", "word", "count")
    batch = words.word_running_count_batch(spark, sf001)
    assert as_set(streamed) == as_set(batch)


def test_click_ingest_drops_copies_across_reads(spark, sf001, tmp_path):
    table = feed(sf001, "click_lines", ["arrived_at", "seq"])
    landing = str(tmp_path / "landing")
    land_files(table, landing, "click_lines", 4)
    # Made up for the test: the first rows delivered once more in a later file.
    copies = os.path.join(landing, "click_lines-001a.parquet")
    pq.write_table(table.slice(table.num_rows // 4 - 3, 3), copies)
    os.utime(copies, (LANDED_AT + 1, LANDED_AT + 1))
    table_dir, quarantine, ckpt = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c")
    run_until_done(jobs.start_click_ingest(spark, landing, table_dir, quarantine, ckpt, max_files_per_trigger=2))
    run_until_done(jobs.start_click_ingest(spark, landing, table_dir, quarantine, ckpt))
    streamed = spark.read.parquet(table_dir).select(*clicks.LANDED_COLUMNS)
    assert as_set(streamed) == as_set(jobs.click_stream_ingest(spark, sf001))
    assert streamed.count() == streamed.select("seq").distinct().count()


def test_click_window_counts_stream_closes_at_end(spark, sf001, tmp_path):
    table = feed(sf001, "click_lines", ["arrived_at", "seq"])
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    windows = jobs.click_windows(out, ckpt)
    land_files(table.slice(0, table.num_rows // 2), landing, "click_lines", 2)
    run_until_done(jobs.start_click_window_counts(spark, landing, windows, max_files_per_trigger=1))
    land_files(table.slice(table.num_rows // 2), landing, "click_lines", 2, start=2)
    run_until_done(jobs.start_click_window_counts(spark, landing, windows, max_files_per_trigger=1))
    windows.close(spark)
    streamed = spark.read.parquet(out).select("site", "window_start", "window_end", "clicks")
    assert as_set(streamed) == as_set(clicks.click_site_window_counts(spark, sf001))


def test_click_windows_keep_and_report_late_visits(spark, tmp_path):
    # Made-up visits, read newest first; visit 1 is delivered again after its window has closed.
    from tidemark.streaming.landing_windows import LateRecords

    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    parts = [[(1, 0)], [(2, 60), (3, 60)], [(1, 0), (4, 0), (4, 0), (5, 50)]]  # seq and minutes after noon
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for n, part in enumerate(parts):
        table = pa.table({
            "seq": pa.array([seq for seq, _ in part], pa.int64()),
            "arrived_at": pa.array([noon + dt.timedelta(minutes=m) for _, m in part], pa.timestamp("us", tz="UTC")),
            "line": ["u,n,192.0.2.1,US,a.example,5"] * len(part),
        })
        land_files(table, landing, "click_lines", 1, start=n)
    windows = jobs.click_windows(out, ckpt, "1 minute")
    run_until_done(jobs.start_click_window_counts(spark, landing, windows, max_files_per_trigger=1))
    for _ in range(2):  # closing twice changes nothing
        with pytest.raises(LateRecords, match="1 records"):
            windows.close(spark)
        assert sorted(r.clicks for r in spark.read.parquet(out).collect()) == [1, 1, 2]
    assert [r.seq for r in spark.read.parquet(f"{out}_late").collect()] == [4]


def plain_sessions(lines: list[tuple[int, str]], gap: int) -> tuple[set, list[int]]:
    """Sessions (first, last, sum, ticks) of the ticks that are on time, and the seq of the others."""
    watermark, on_time, late = None, [], []
    for seq, line in lines:
        ms, value = map(int, line.split(","))
        if watermark is not None and watermark - ms > gap:
            late.append(seq)
        else:
            on_time.append((ms, value))
        watermark = ms if watermark is None else max(watermark, ms)
    found: list[list[int]] = []
    for ms, value in sorted(on_time):
        if found and ms - found[-1][1] <= gap:
            found[-1][1:] = [ms, found[-1][2] + value, found[-1][3] + 1]
        else:
            found.append([ms, ms, value, 1])
    return {tuple(f) for f in found}, late


@pytest.mark.parametrize("reads", [1, 5])
def test_tick_session_stream_does_not_depend_on_reads(spark, tmp_path, reads):
    from tidemark.streaming.event_time import flush_windows, read_windows

    # Made-up ticks in bursts, some late by less than the gap, some by more, one that joins two bursts.
    rng = random.Random(2)
    times = [10_000, 11_001, 10_500, 13_000, 11_900, 11_999, 20_000]
    times += [30_000 + 1400 * (n // 4) + rng.randint(-1200, 600) for n in range(200)]
    lines = [(n, f"{ms},{n % 9}") for n, ms in enumerate(times)]
    table = pa.table({"seq": pa.array([n for n, _ in lines], pa.int64()), "line": [line for _, line in lines]})
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land_files(table, landing, "tick_lines", reads)
    run_until_done(jobs.start_tick_session_stream(spark, landing, out, ckpt, max_files_per_trigger=1))
    flush_windows(spark, ckpt, out, gap_ms=1000)
    expected, late = plain_sessions(lines, 1000)
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    found = {tuple(r) for r in read_windows(spark, out).collect()}
    assert found == {(at(first), at(last + 1000), total, count) for first, last, total, count in expected}
    assert late and sorted(r.seq for r in spark.read.parquet(f"{out}/late").collect()) == late


def test_window_stream_stops_when_reads_go_back(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    table = pa.table({"seq": pa.array([5, 6, 1, 2], pa.int64()), "line": ["5,1", "6,1", "1,1", "2,1"]})
    land_files(table, landing, "tick_lines", 2)
    with pytest.raises(Exception, match="begins with seq 1, after 6"):
        run_until_done(jobs.start_tick_on_time_windows(spark, landing, out, ckpt, max_files_per_trigger=1))


def test_ticks_at_the_ends_of_64_bits(spark, tmp_path):
    from tidemark.plans import ticks

    most = 2**63 - 1
    lines = ["5000,1", f"{most},2", "5100,4", f"{-most - 1},8", "7000,16"]
    table = pa.table({"seq": pa.array(range(5), pa.int64()), "line": lines})
    pq.write_table(table, tmp_path / "tick_lines.parquet")
    late = {(r.seq, r.lateness_ms) for r in ticks.tick_late_rows(spark, str(tmp_path)).collect()}
    assert late == {(2, most - 5100), (3, None), (4, most - 7000)}
    at = dt.datetime(1970, 1, 1, 0, 0, 4)
    for job in (ticks.tick_tumbling_on_time_sum, jobs.tick_tumbling_on_time_sum_stream):
        rows = {(r.window_start, r.value_sum, r.ticks) for r in job(spark, str(tmp_path)).collect()}
        assert rows == {(at, 1, 1), (None, 2, 1)}
    assert ticks.tick_session_sum(spark, str(tmp_path)).count() == 4
    assert sum(r.value_sum for r in ticks.tick_sliding_sum(spark, str(tmp_path)).collect()) == 2 * 31


def run_in_two_parts(spark, sf001, tmp_path, feed_name, start):
    """Land the first half of a feed in three files and run, then land the rest and resume."""
    table = feed(sf001, feed_name, ["seq"])
    half = table.num_rows // 2
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land_files(table.slice(0, half), landing, feed_name, 3)
    run_until_done(start(landing, out, ckpt, 1))
    land_files(table.slice(half), landing, feed_name, 2, start=3)
    run_until_done(start(landing, out, ckpt, None))
    return spark.read.parquet(out)


@pytest.mark.parametrize("start", ["start_keyed_blocks", "start_keyed_stateful_emit"])
def test_keyed_block_streams_match_batch(spark, sf001, tmp_path, start):
    from tidemark.plans import keyed

    start_job = getattr(jobs, start)
    sums = run_in_two_parts(spark, sf001, tmp_path / "sum", "keyed_values", lambda src, out, ckpt, m: (
        start_job(spark, src, out, ckpt, max_files_per_trigger=m)))
    assert as_set(sums.select("key", "block", "block_sum", "last_seq")) == as_set(keyed.keyed_block_sum(spark, sf001))
    if start == "start_keyed_stateful_emit":
        return
    listed = run_in_two_parts(spark, sf001, tmp_path / "list", "keyed_values", lambda src, out, ckpt, m: (
        start_job(spark, src, out, ckpt, listed=True, max_files_per_trigger=m)))
    assert as_set(listed.select("key", "block", "values_text", "block_sum")) == as_set(
        keyed.keyed_block_list(spark, sf001))


def test_keyed_function_sees_its_key_in_order_across_batches(spark, tmp_path):
    from tidemark.operators import KeyedProcessor
    from tidemark.streaming.carried import start_keyed_processor

    class Steps(KeyedProcessor):
        """Emits each value that isn't one more than the value before it."""

        output_schema = "key BIGINT, value BIGINT"

        def initial_state(self):
            return None

        def process(self, state, record):
            jumped = state is not None and record["value"] != state + 1
            return record["value"], [record | {"value": record["value"]}] if jumped else []

    big = 2**60  # beyond what a double holds exactly
    table = pa.table({"key": [7] * 400 + [None] * 2, "seq": [*range(400), 1, 2], "value": [*range(big, big + 400), 5, 9]})
    landing = str(tmp_path / "in")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        land_files(table, landing, "values", 3)
        stream = spark.readStream.schema("key BIGINT, seq BIGINT, value BIGINT").option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_done(start_keyed_processor(stream, Steps(), ["key"], "seq", str(tmp_path / "out"), str(tmp_path / "ckpt")))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r.key, r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(None, 9)]


def test_keyed_distinct_stream_matches_batch(spark, sf001, tmp_path):
    from tidemark.plans import keyed

    out = run_in_two_parts(spark, sf001, tmp_path, "keyed_values", lambda src, o, ckpt, m: (
        jobs.start_keyed_distinct_values(spark, src, o, ckpt, max_files_per_trigger=m)))
    assert as_set(out.select("seq", "key", "distinct_values")) == as_set(
        keyed.keyed_running_distinct_values(spark, sf001))


def test_profit_streams_match_batch(spark, sf001, tmp_path):
    from tidemark.plans import profit

    metrics_job = jobs.start_profit_running_metrics
    trigger_job = jobs.start_profit_count_trigger
    metrics = run_in_two_parts(spark, sf001, tmp_path / "m", "profit_lines", lambda src, o, ckpt, m: (
        metrics_job(spark, src, o, ckpt, max_files_per_trigger=m)))
    cols = ["metric", "seq", "month", "category", "product", "value"]
    assert as_set(metrics.select(*cols)) == as_set(profit.profit_running_aggregates(spark, sf001))
    trig = run_in_two_parts(spark, sf001, tmp_path / "t", "profit_lines", lambda src, o, ckpt, m: (
        trigger_job(spark, src, o, ckpt, max_files_per_trigger=m)))
    cols = ["seq", "month", "category", "product", "profit_sum", "records"]
    assert as_set(trig.select(*cols)) == as_set(profit.profit_count_trigger(spark, sf001))


def test_block_reduce_stream_and_tick_fan_out(spark, sf001, tmp_path):
    from tidemark.operators import sliding
    from tidemark.plans import keyed, ticks

    folded = run_in_two_parts(spark, sf001, tmp_path / "r", "keyed_values", lambda src, o, ckpt, m: (
        jobs.start_keyed_block_reduce(spark, src, o, ckpt, reducer=F.greatest, max_files_per_trigger=m)))
    batch = keyed.keyed_block_reduce(spark, sf001, reducer=lambda a, b: F.greatest(a, b))
    assert as_set(folded.select("key", "block", "block_value", "last_seq")) == as_set(batch)

    table = feed(sf001, "tick_lines", ["seq"])
    landing, out, ckpt, control = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "control"))
    land_files(table, landing, "tick_lines", 1)
    run_and_close(spark, lambda: jobs.start_tick_sliding_fan_out(spark, landing, out, ckpt, control),
                  control, "event_time")
    # With all ticks in one micro-batch nothing is behind the watermark: plain sliding sums.
    streamed = spark.read.parquet(f"{out}/table").select("window_start", "window_end", "value_sum")
    padded = ticks.ticks(spark, sf001, padded=True)
    expected = sliding(padded, [], "event_time", "4 seconds", "2 seconds",
                             {"value_sum": F.sum(F.col("value").cast("long"))})
    assert as_set(streamed) == as_set(expected)
    assert spark.read.text(f"{out}/rolling").count() == streamed.count()


def test_on_time_windows_stream_matches_batch_across_restarts(spark, sf001, tmp_path):
    from tidemark.plans import ticks
    from tidemark.streaming.event_time import flush_windows, read_windows

    table = feed(sf001, "tick_lines", ["seq"])
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    third = table.num_rows // 3
    land_files(table.slice(0, third), landing, "tick_lines", 3)
    run_until_done(jobs.start_tick_on_time_windows(spark, landing, out, ckpt, max_files_per_trigger=1))
    land_files(table.slice(third), landing, "tick_lines", 4, start=3)
    run_until_done(jobs.start_tick_on_time_windows(spark, landing, out, ckpt, max_files_per_trigger=2))
    flush_windows(spark, ckpt, out, 2000)
    assert as_set(read_windows(spark, out)) == as_set(ticks.tick_tumbling_on_time_sum(spark, sf001))
    late = spark.read.parquet(f"{out}/late").select("seq")
    assert sorted(r.seq for r in late.collect()) == sorted(r.seq for r in ticks.tick_late_rows(spark, sf001).collect())


def test_click_distinct_so_far_streams_match_batch(spark, sf001, tmp_path):
    from tidemark.plans import clicks as click_jobs

    table = feed(sf001, "click_lines", ["seq"])
    for value, batch_job, column in (
        ("line", click_jobs.click_running_distinct_lines, "distinct_lines"),
        ("user", click_jobs.click_running_distinct_users, "distinct_users"),
    ):
        landing, out, ckpt = (str(tmp_path / value / n) for n in ("landing", "out", "ckpt"))
        half = table.num_rows // 2
        land_files(table.slice(0, half), landing, "click_lines", 2)
        run_until_done(jobs.start_click_running_distinct(spark, landing, out, ckpt, value, max_files_per_trigger=1))
        land_files(table.slice(half), landing, "click_lines", 2, start=2)
        run_until_done(jobs.start_click_running_distinct(spark, landing, out, ckpt, value))
        streamed = spark.read.parquet(out).select("seq", "site", column)
        assert as_set(streamed) == as_set(batch_job(spark, sf001))


def test_rolling_profit_windows_match_batch(spark, sf001, tmp_path):
    from tidemark.functions import tuple_text
    from tidemark.plans import profit

    table = feed(sf001, "profit_lines", ["seq"])
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    windows = profit.profit_windows(out, ckpt)
    land_files(table.slice(0, table.num_rows // 2), landing, "profit_lines", 2)
    run_until_done(profit.start_profit_tumbling_stream(spark, landing, windows, max_files_per_trigger=1))
    land_files(table.slice(table.num_rows // 2), landing, "profit_lines", 2, start=2)
    run_until_done(profit.start_profit_tumbling_stream(spark, landing, windows))
    windows.close(spark)
    written = sorted(r.value for r in spark.read.text(out).collect())
    batch = profit.profit_tumbling_totals(spark, sf001)
    expected = sorted(r.v for r in batch.select(tuple_text(
        "month", "window_start", "category", "product", "profit_sum", "records").alias("v")).collect())
    assert written == expected


def test_carried_streams_with_tiny_ranges(spark, sf001, tmp_path):
    from tidemark.plans import keyed

    spark.conf.set("tidemark.scan.rowsPerRange", "100")
    try:
        sums = run_in_two_parts(spark, sf001, tmp_path / "b", "keyed_values", lambda src, out, ckpt, m: (
            jobs.start_keyed_blocks(spark, src, out, ckpt, max_files_per_trigger=m)))
        assert as_set(sums.select("key", "block", "block_sum", "last_seq")) == as_set(
            keyed.keyed_block_sum(spark, sf001))
        counts = run_in_two_parts(spark, sf001, tmp_path / "w", "word_lines", lambda src, out, ckpt, m: (
            jobs.start_word_running_count(spark, src, out, ckpt, max_files_per_trigger=m)))
        assert as_set(counts.select("seq", "word", "count")) == as_set(words.word_running_count_batch(spark, sf001))
    finally:
        spark.conf.unset("tidemark.scan.rowsPerRange")


def test_click_ingest_parses_each_record_once(spark, tmp_path, monkeypatch):
    parsed = []
    parse = jobs.parse_click_lines
    monkeypatch.setattr(jobs, "parse_click_lines", lambda lines: parsed.append(sorted(r.seq for r in lines.collect())) or parse(lines))
    # Made up for the test: repeated deliveries within a file and across files, a bad and an empty line.
    at = dt.datetime(2026, 3, 2, 12)
    good, bad, empty = (1, at, "u1,n,192.0.2.1,US,a.example,5"), (2, at, "u2,n,192.0.2.1,US,a.example,bad"), (3, at, "")
    landing, table, quarantine, ckpt = (str(tmp_path / n) for n in ("landing", "table", "bad", "ckpt"))
    for n, part in enumerate([[good, bad, good], [bad, good, empty, empty, (4, at, good[2])]]):
        columns = dict(zip(("seq", "arrived_at", "line"), map(list, zip(*part, strict=True)), strict=True))
        land_files(pa.table(columns), landing, "click_lines", 1, start=n)
    run_until_done(jobs.start_click_ingest(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1))
    assert parsed == [[1, 2], [3, 4]]
    assert sorted((r.seq, r.user, r.seconds) for r in spark.read.parquet(table).collect()) == [(1, "u1", 5), (4, "u1", 5)]
    assert sorted((r.seq, r.line) for r in spark.read.parquet(quarantine).collect()) == [(2, bad[2]), (3, "")]


def test_click_ingest_keeps_records_that_land_an_hour_late(spark, tmp_path):
    # Made up for the test: the second file holds a record that landed long before the first's.
    newest = dt.datetime(2026, 3, 2, 12)
    rows = [
        [(1, newest, "u1,n,192.0.2.1,US,a.example,5"), (2, newest, "u2,n,192.0.2.1,US,a.example,bad")],
        [(3, newest - dt.timedelta(hours=1), "u3,n,192.0.2.1,US,a.example,7"), (2, newest, "u2,n,192.0.2.1,US,a.example,bad")],
    ]
    landing, table, bad, ckpt = (str(tmp_path / n) for n in ("landing", "table", "bad", "ckpt"))
    for n, part in enumerate(rows):
        columns = dict(zip(("seq", "arrived_at", "line"), map(list, zip(*part, strict=True)), strict=True))
        land_files(pa.table(columns), landing, "click_lines", 1, start=n)
    run_until_done(jobs.start_click_ingest(spark, landing, table, bad, ckpt, max_files_per_trigger=1))
    assert sorted(r.seq for r in spark.read.parquet(table).collect()) == [1, 3]
    assert [r.seq for r in spark.read.parquet(bad).collect()] == [2]


@pytest.mark.parametrize(
    "job",
    ["word_running_count", "click_stream_ingest", "click_site_window_counts_stream", "tick_tumbling_on_time_sum_stream",
     "tick_sliding_sum_stream", "tick_session_sum_stream"],
)
def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path, job):
    for name in ("word_lines", "click_lines", "tick_lines"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(jobs, job)
    expected = as_set(run(spark, sf0001))
    assert expected and as_set(run(spark, str(tmp_path))) == expected


def test_lost_state_is_an_error(spark, tmp_path):
    from tidemark.streaming.carried import LostState, _carried

    assert _carried(spark, str(tmp_path / "none"), -1, "key INT") is None
    with pytest.raises(LostState):
        _carried(spark, str(tmp_path / "none"), 0, "key INT")


def test_keyed_block_sum_stream_equals_batch(spark, sf0001):
    from tidemark.plans.keyed import keyed_block_sum

    assert as_set(jobs.keyed_block_sum_stream(spark, sf0001)) == as_set(keyed_block_sum(spark, sf0001))
