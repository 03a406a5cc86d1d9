"""Sources and sinks: exact round trips through text files, typed tables and streams."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.functions import joined_text, tuple_text
from tidemark.plans import cab, clicks, keyed, numbers, people, profit, ticks, words
from tidemark.sinks import fan_out, start_rolling_text, write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed, read_text_lines, read_text_stream, sequence
from tidemark.streaming.runner import run_until_done


def test_text_lines_keep_order_and_empty_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\n\nthird,with,commas\n")
    (tmp_path / "b.txt").write_text("no trailing newline")
    rows = read_text_lines(spark, str(tmp_path), with_order=True).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.source_file), []).append((r.line_no, r.value))
    assert sorted(by_file["a.txt"]) == [(0, "first"), (1, ""), (2, "third,with,commas")]
    assert by_file["b.txt"] == [(0, "no trailing newline")]
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path / "a.txt")).collect()) == [
        "", "first", "third,with,commas"]


def test_line_numbers_of_files_read_in_parts(spark, tmp_path):
    texts = {"a.txt": [f"line {n} " + "x" * (n % 40) for n in range(3000)], "b.txt": ["", "", "last"], "c.txt": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_text_lines(spark, str(tmp_path), with_order=True)
        assert rows.rdd.getNumPartitions() > 1
        found = sorted((os.path.basename(r.source_file), r.line_no, r.value) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(name, n, line) for name, lines in texts.items() for n, line in enumerate(lines)]


def test_rolling_text_stream_writes_hourly_folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.txt").write_text("2026-03-02 13:59:59\n2026-03-02 14:00:00\n")
    lines = read_text_stream(spark, str(tmp_path / "in"))
    for _ in range(2):
        run_until_done(start_rolling_text(lines, F.col("value"), F.to_timestamp("value"), str(tmp_path / "out"), str(tmp_path / "c")))
    assert sorted(r.bucket for r in spark.read.text(str(tmp_path / "out")).collect()) == ["2026-03-02--13", "2026-03-02--14"]


def test_sequence_is_inclusive(spark):
    assert [r.value for r in sequence(spark, 0, 5).orderBy("value").collect()] == [0, 1, 2, 3, 4, 5]


def test_text_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", None), (2, "x,y", "z")], "id INT, name STRING, place STRING")
    write_lines(df, joined_text("id", "name", "place"), str(tmp_path / "spaced"), single_file=True)
    files = [f for f in glob.glob(str(tmp_path / "spaced" / "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    assert sorted(open(files[0]).read().splitlines()) == ["1 a b NULL", "2 x,y z"]
    write_lines(df, tuple_text("id", "name"), str(tmp_path / "tuples"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "tuples")).collect()) == ["(1,a b)", "(2,x,y)"]
    # Replacing the previous output.
    write_lines(df.limit(0), tuple_text("id"), str(tmp_path / "tuples"))
    assert spark.read.text(str(tmp_path / "tuples")).count() == 0


def test_typed_and_quarantine_in_one_pass(spark, tmp_path):
    lines = spark.createDataFrame([(1, "7,Ann"), (2, "x,Bo"), (3, "8")], "seq BIGINT, line STRING")
    parsed = people.parse_person_lines(lines)
    write_typed_and_quarantine(parsed, F.col("valid"), ["seq", "id", "name"], str(tmp_path / "t"))
    valid = spark.read.parquet(str(tmp_path / "t" / "status=valid"))
    bad = spark.read.parquet(str(tmp_path / "t" / "status=quarantine"))
    assert valid.columns == ["seq", "id", "name"] and bad.columns == ["seq", "line"]
    valid, bad = valid.collect(), bad.collect()
    assert [tuple(r) for r in valid] == [(1, 7, "Ann")]
    assert sorted(tuple(r) for r in bad) == [(2, "x,Bo"), (3, "8")]


def test_fan_out_writes_every_sink(spark, tmp_path):
    df = spark.range(5)
    fan_out(df, [lambda d: d.write.parquet(str(tmp_path / "p")), lambda d: d.write.json(str(tmp_path / "j"))])
    assert spark.read.parquet(str(tmp_path / "p")).count() == 5 and spark.read.json(str(tmp_path / "j")).count() == 5


def test_text_stream_reads_landed_files_once(spark, tmp_path):
    landing, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    (landing / "1.txt").write_text("a\nb\n")

    def start():
        return read_text_stream(spark, str(landing), 1).writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", ckpt).trigger(availableNow=True).start()

    run_until_done(start())
    (landing / "2.txt").write_text("c\n")
    run_until_done(start())
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_rolling_profit_windows(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 13, 59, 59)
    rows = [(1, base, "01-06-2025,June,C1,Bat,5"), (2, base + dt.timedelta(milliseconds=500), "01-06-2025,June,C2,Mug,7"),
            (3, base + dt.timedelta(seconds=3), "01-06-2025,June,C3,Kite, 1")]
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()),
                      "arrived_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
                      "line": [r[2] for r in rows]})
    landing = tmp_path / "in"
    landing.mkdir()
    pq.write_table(table, str(landing / "profit_lines-000.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_until_done(profit.start_profit_tumbling_stream(spark, str(landing), profit.profit_windows(out, ckpt)))
    # Made up for the test: a far later record closes the open windows.
    later = table.slice(0, 1).set_column(1, "arrived_at", pa.array([base + dt.timedelta(hours=2)],
                                                                   pa.timestamp("us", tz="UTC")))
    later = later.set_column(0, "seq", pa.array([4], pa.int64()))
    pq.write_table(later, str(landing / "profit_lines-001.parquet"))
    run_until_done(profit.start_profit_tumbling_stream(spark, str(landing), profit.profit_windows(out, ckpt)))
    run_until_done(profit.start_profit_tumbling_stream(spark, str(landing), profit.profit_windows(out, ckpt)))
    written = spark.read.text(out)
    buckets = sorted({r.bucket for r in written.collect()})
    assert buckets == ["2026-03-02--13", "2026-03-02--14"]
    lines = sorted(r.value for r in written.collect())
    assert lines == ["(June,2026-03-02 13:59:58,C1,Bat,12,2)", "(June,2026-03-02 14:00:02,C3,Kite,1,1)"]


def test_every_job_writes_its_outputs(spark, sf0001, tmp_path):
    cab.run_cab_jobs(spark, sf0001, str(tmp_path / "cab"))
    people.run_people_jobs(spark, sf0001, str(tmp_path / "people"))
    words.run_word_count(spark, sf0001, str(tmp_path / "words"))
    numbers.run_number_jobs(spark, sf0001, str(tmp_path / "numbers"))
    keyed.run_keyed_jobs(spark, sf0001, str(tmp_path / "keyed"))
    profit.run_profit_jobs(spark, sf0001, str(tmp_path / "profit"))
    ticks.run_tick_jobs(spark, sf0001, str(tmp_path / "ticks"))
    clicks.run_click_report(spark, sf0001, str(tmp_path / "report"))
    clicks.run_click_ingest(spark, sf0001, str(tmp_path / "ingest"))
    text = spark.read.text
    assert text(str(tmp_path / "cab" / "top_destination")).count() == 1
    assert text(str(tmp_path / "people" / "join_inner")).count() == people.person_place_inner_join(spark, sf0001).count()
    assert text(str(tmp_path / "words" / "word_count")).count() == words.word_count(spark, sf0001).count()
    assert text(str(tmp_path / "numbers" / "even")).count() + text(str(tmp_path / "numbers" / "odd")).count() == (
        numbers.number_typed_values(spark, sf0001).count())
    assert text(str(tmp_path / "keyed" / "block_sums")).count() == keyed.keyed_block_sum(spark, sf0001).count()
    valid = profit.profit_running_sum(spark, sf0001).count()
    for metric in ("sum", "min", "min_by", "max", "max_by"):
        assert text(str(tmp_path / "profit" / f"running_{metric}")).count() == valid
    assert text(str(tmp_path / "ticks" / "late_ticks")).count() == ticks.tick_late_rows(spark, sf0001).count()
    assert text(str(tmp_path / "report" / "distinct_lines")).count() == (
        clicks.click_running_distinct_lines(spark, sf0001).count())
    ingested = spark.read.parquet(str(tmp_path / "ingest" / "clicks")).where("status = 'valid'")
    assert ingested.count() == clicks.click_landing_ingest(spark, sf0001).count()
    assert read_feed(spark, sf0001, "click_lines").count() > 0


def test_command_line_lists_and_saves(spark, sf0001, tmp_path, capsys):
    from tidemark.__main__ import main
    from tidemark.catalog import QUERIES

    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(QUERIES) and any(line.startswith("cab_top_destination:") for line in listed)
    main(["save", "cab_top_destination", "--data", sf0001, "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 1


def test_default_job_prints_and_rolls_all_sliding_sums(spark, sf0001, tmp_path, capsys):
    from tidemark.__main__ import main

    out = str(tmp_path / "ticks")
    for _ in range(2):  # text files are replaced, rolling ones added to
        main(["--data", sf0001, "--out", out])
    expected = ticks.tick_sliding_sum(spark, sf0001)
    lines = [f"({r.window_start},{r.window_end},{r.value_sum})" for r in expected.selectExpr(
        "cast(window_start as string) window_start", "cast(window_end as string) window_end", "value_sum").collect()]
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("(")]
    assert sorted(printed) == sorted(2 * lines) and len(lines) > 20
    assert sorted(r.value for r in spark.read.text(f"{out}/sliding_text").collect()) == sorted(lines)
    rolled = spark.read.text(f"{out}/sliding_rolling").collect()
    assert sorted(r.value for r in rolled) == sorted(2 * lines)
    assert all(r.value[1:14].replace(" ", "--") == r.bucket for r in rolled)


def test_batch_outputs_roll_in_hourly_folders(spark, sf0001, tmp_path):
    ticks.run_tick_jobs(spark, sf0001, str(tmp_path / "ticks"))
    rolled = spark.read.text(str(tmp_path / "ticks" / "sessions_rolling"))
    assert rolled.count() == ticks.tick_session_sum(spark, sf0001).count() and "bucket" in rolled.columns
    profit.run_profit_jobs(spark, sf0001, str(tmp_path / "profit"))
    rolled = spark.read.text(str(tmp_path / "profit" / "count_trigger"))
    assert rolled.count() == profit.profit_count_trigger(spark, sf0001).count() and "bucket" in rolled.columns
