"""Tick jobs: typed event-time records, keyless sliding and session sums, and lateness under a
zero-delay event-time watermark.

A tick line is ``epoch_ms,value``: event time in epoch milliseconds and an INT value. Ticks come
in bursts and about one in a hundred arrives late (its seq is above ticks up to minutes younger).

The watermark seen just before a tick is the largest event time among valid ticks of lower
seq. A tick is late for a window once that watermark is at or past the window's end. The
watermark is a keyless running maximum, computed with the range-split scan so that it never
runs in a single task.

Times are kept as whole milliseconds until a result is formed. A tick may carry any 64-bit number; where
a time or window bound is beyond what a timestamp can hold, the timestamp is null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import epoch_millis_to_timestamp, tuple_text
from tidemark.operators import floor_div, number_sessions, parse_delimited, watermark_before, window_numbers
from tidemark.plans.common import feed_range_plan
from tidemark.sinks import fan_out, print_lines, write_lines, write_rolling_lines, write_typed_and_quarantine
from tidemark.sources import read_feed

SECOND = 1000  # in milliseconds


def parse_tick_lines(lines: DataFrame, padded: bool = False) -> DataFrame:
    """``seq, line, epoch_ms, value, event_time, valid`` for every tick line."""
    parsed = parse_delimited(lines, [("epoch_ms", "bigint"), ("value", "int")], padded=padded)
    return parsed.withColumn("event_time", epoch_millis_to_timestamp("epoch_ms"))


def ticks(spark: SparkSession, data_dir: str, padded: bool = False) -> DataFrame:
    """Valid ticks: seq, epoch_ms, event_time, value."""
    parsed = parse_tick_lines(read_feed(spark, data_dir, "tick_lines"), padded)
    return parsed.where("valid").select("seq", "epoch_ms", "event_time", "value")


def tick_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tick lines as (seq, event_time, value)."""
    return ticks(spark, data_dir).select("seq", "event_time", "value")


def window_sums(ticks: DataFrame, size_ms: int, slide_ms: int, *more: Column) -> DataFrame:
    """Sums of ``value`` (and ``more`` aggregates) for each ``number`` of a window in ``ticks``."""
    grouped = ticks.groupBy("number").agg(F.sum(F.col("value").cast("long")).alias("value_sum"), *more)
    others = [c for c in grouped.columns if c != "number"]
    return grouped.select(*window_bounds("number", size_ms, slide_ms), *others)


def window_bounds(number: str, size_ms: int, slide_ms: int) -> list[Column]:
    """``window_start`` and ``window_end`` of windows by number."""
    start = F.try_multiply(F.col(number), F.lit(slide_ms))
    return [
        epoch_millis_to_timestamp(start).alias("window_start"),
        epoch_millis_to_timestamp(F.try_add(start, F.lit(size_ms))).alias("window_end"),
    ]


def tick_sliding_sum(spark: SparkSession, data_dir: str, size_ms: int = 4 * SECOND, slide_ms: int = 2 * SECOND) -> DataFrame:
    """Sum of tick values per event-time window ``size_ms`` wide, a new one every ``slide_ms``."""
    numbered = ticks(spark, data_dir).select("value", F.explode(window_numbers("epoch_ms", size_ms, slide_ms)).alias("number"))
    return window_sums(numbered, size_ms, slide_ms)


def tick_session_sum(spark: SparkSession, data_dir: str, gap_ms: int = SECOND) -> DataFrame:
    """Sum of tick values per burst: a tick more than ``gap_ms`` after the previous one (in
    event time, over all ticks) starts a new burst. Bounds are the first tick's time and the
    last tick's time plus the gap."""
    sums = {"value_sum": F.sum(F.col("value").cast("long")), "ticks": F.count(F.lit(1))}
    return session_bounds(number_sessions(ticks(spark, data_dir), [], "epoch_ms", gap_ms, sums, ["seq"]), gap_ms)


def session_bounds(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of ticks with their bounds as timestamps."""
    return sessions.select(
        epoch_millis_to_timestamp("session_start").alias("window_start"),
        epoch_millis_to_timestamp(F.try_add("session_last", F.lit(gap_ms))).alias("window_end"),
        "value_sum", "ticks",
    )


def ticks_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks (white space around numbers allowed) with ``watermark_ms`` as seen before each."""
    plan = feed_range_plan(spark, data_dir, "tick_lines", "seq")
    return watermark_before(ticks(spark, data_dir, padded=True), "seq", "epoch_ms", "watermark_ms", plan=plan)


def window_passed(
    number: Column | str, size_ms: int, slide_ms: int, watermark_ms: Column | str = "watermark_ms"
) -> Column:
    """Whether the watermark is at or past the end of the window; false before there is one."""
    ends = (F.col(number) if isinstance(number, str) else number) + size_ms // slide_ms
    return F.coalesce(floor_div(watermark_ms, slide_ms) >= ends, F.lit(False))


def lateness_ms() -> Column:
    """How far the watermark had passed a tick; null beyond 64 bits."""
    return F.try_subtract("watermark_ms", "epoch_ms").alias("lateness_ms")


def tick_late_rows(spark: SparkSession, data_dir: str, size_ms: int = 2 * SECOND) -> DataFrame:
    """Ticks that a zero-delay watermark drops from tumbling windows, with how far the watermark
    had passed them."""
    late = ticks_with_watermark(spark, data_dir).where(window_passed(floor_div("epoch_ms", size_ms), size_ms, size_ms))
    return late.select("seq", "event_time", "value", lateness_ms())


def tick_tumbling_on_time_sum(spark: SparkSession, data_dir: str, size_ms: int = 2 * SECOND) -> DataFrame:
    """Per tumbling event-time window, the sum and count of ticks that were not late."""
    return window_sums(_on_time(spark, data_dir, size_ms, size_ms), size_ms, size_ms, F.count(F.lit(1)).alias("ticks"))


def tick_sliding_sum_on_time(
    spark: SparkSession, data_dir: str, size_ms: int = 4 * SECOND, slide_ms: int = 2 * SECOND
) -> DataFrame:
    """Sliding-window sums where a tick adds only to the windows still open for it: a window
    has closed once the watermark seen before the tick is at or past its end."""
    return window_sums(_on_time(spark, data_dir, size_ms, slide_ms), size_ms, slide_ms)


def _on_time(spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int) -> DataFrame:
    numbers = F.explode(window_numbers("epoch_ms", size_ms, slide_ms)).alias("number")
    numbered = ticks_with_watermark(spark, data_dir).select("value", "watermark_ms", numbers)
    return numbered.where(~window_passed("number", size_ms, slide_ms))


def run_tick_sliding(spark: SparkSession, data_dir: str, out_dir: str, console: bool = True) -> None:
    """Deliver the sliding sums to several sinks from one computation: one text file that replaces
    the last run's, rolling files in the hourly folder of each window's start, and the console."""
    line = tuple_text("window_start", "window_end", "value_sum")
    writers = [
        lambda df: write_lines(df, line, f"{out_dir}/sliding_text", single_file=True),
        lambda df: write_rolling_lines(df, line, f"{out_dir}/sliding_rolling", F.col("window_start")),
        lambda df: print_lines(df, line),
    ]
    fan_out(tick_sliding_sum(spark, data_dir), writers if console else writers[:2])


def run_tick_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed ticks, the sliding and session sums to text and rolling files, and late ticks
    to their own output apart from the window results."""
    parsed = parse_tick_lines(read_feed(spark, data_dir, "tick_lines"))
    write_typed_and_quarantine(parsed, F.col("valid"), ["seq", "event_time", "value"], f"{out_dir}/typed")
    run_tick_sliding(spark, data_dir, out_dir, console=False)
    session_line = tuple_text("window_start", "window_end", "value_sum", "ticks")
    fan_out(tick_session_sum(spark, data_dir), [
        lambda df: write_lines(df, session_line, f"{out_dir}/sessions", single_file=True),
        lambda df: write_rolling_lines(df, session_line, f"{out_dir}/sessions_rolling", F.col("window_start")),
    ])
    write_lines(tick_late_rows(spark, data_dir), tuple_text("seq", "event_time", "value", "lateness_ms"),
                f"{out_dir}/late_ticks")
    write_lines(tick_tumbling_on_time_sum(spark, data_dir), tuple_text("window_start", "value_sum", "ticks"),
                f"{out_dir}/on_time_windows")


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_TICKS_STRICT = """
WITH f AS (SELECT seq, string_split(line, ',') AS a FROM tick_lines),
t AS (
  SELECT seq, TRY_CAST(a[1] AS BIGINT) AS ms, TRY_CAST(a[2] AS INTEGER) AS value FROM f
  WHERE len(a) >= 2
    AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(a[2], '[+-]?[0-9]+') AND TRY_CAST(a[2] AS INTEGER) IS NOT NULL
)
"""

_TICKS_PADDED = """
WITH f AS (SELECT seq, string_split(line, ',') AS a FROM tick_lines),
p AS (
  SELECT seq, regexp_extract(a[1], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS m, regexp_extract(a[2], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS v
  FROM f WHERE len(a) >= 2
),
t0 AS (
  SELECT seq, TRY_CAST(m AS BIGINT) AS ms, TRY_CAST(v AS INTEGER) AS value FROM p
  WHERE m <> '' AND v <> '' AND TRY_CAST(m AS BIGINT) IS NOT NULL AND TRY_CAST(v AS INTEGER) IS NOT NULL
),
t AS (
  SELECT *, MAX(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM t0
)
"""

TICK_TYPED_RECORDS_SQL = _TICKS_STRICT + "SELECT seq, make_timestamp(ms * 1000) AS event_time, value FROM t"

TICK_SLIDING_SUM_SQL = _TICKS_STRICT + """
, w AS (
  SELECT (ms // 2000) * 2000 AS ws, value FROM t
  UNION ALL SELECT (ms // 2000) * 2000 - 2000 AS ws, value FROM t
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum
FROM w GROUP BY ws
"""

TICK_SESSION_SUM_SQL = _TICKS_STRICT + """
, o AS (SELECT seq, ms, value, LAG(ms) OVER (ORDER BY ms, seq) AS prev FROM t),
s AS (SELECT ms, value, SUM(CASE WHEN prev IS NULL OR ms - prev > 1000 THEN 1 ELSE 0 END)
                           OVER (ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT make_timestamp(MIN(ms) * 1000) AS window_start, make_timestamp((MAX(ms) + 1000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS ticks
FROM s GROUP BY sid
"""

TICK_LATE_ROWS_SQL = _TICKS_PADDED + """
SELECT seq, make_timestamp(ms * 1000) AS event_time, value, wm - ms AS lateness_ms
FROM t WHERE wm >= (ms // 2000) * 2000 + 2000
"""

TICK_TUMBLING_ON_TIME_SUM_SQL = _TICKS_PADDED + """
, o AS (SELECT (ms // 2000) * 2000 AS ws, value FROM t WHERE wm IS NULL OR wm < (ms // 2000) * 2000 + 2000)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS ticks
FROM o GROUP BY ws
"""

TICK_SLIDING_SUM_ON_TIME_SQL = _TICKS_PADDED + """
, w AS (
  SELECT (ms // 2000) * 2000 AS ws, value, wm FROM t
  UNION ALL SELECT (ms // 2000) * 2000 - 2000 AS ws, value, wm FROM t
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum
FROM w WHERE wm IS NULL OR wm < ws + 4000 GROUP BY ws
"""
