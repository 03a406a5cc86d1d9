"""Time windows: tumbling, sliding, nested extremes, sessions and event-time lateness.

Tumbling and sliding windows are aligned to the epoch and half-open, ``[start, start + size)``;
empty windows emit nothing. These functions work on batch DataFrames; grouping by a window
aggregates partially before the shuffle, so a busy window or key costs little extra.

Sessions and lateness need the rows before each row in time or arrival order. They are built
on ``cumulative``, which spreads a hot key (or a keyless scan) over order ranges instead of
sending it to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, RangePlan, cumulative, range_cuts, with_ranges


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling(
    df: DataFrame, keys: Sequence[str], time: Column | str, size: str, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate per key and tumbling window of ``time``; adds ``window_start``/``window_end``.

    ``aggs`` maps output names to aggregate expressions.
    """
    w = F.window(_col(time), size).alias("_w")
    return df.groupBy(*keys, w).agg(*[c.alias(n) for n, c in aggs.items()]).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *aggs
    )


def sliding(
    df: DataFrame, keys: Sequence[str], time: Column | str, size: str, slide: str, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate per key and sliding window (``size`` wide, a new one every ``slide``)."""
    w = F.window(_col(time), size, slide).alias("_w")
    return df.groupBy(*keys, w).agg(*[c.alias(n) for n, c in aggs.items()]).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *aggs
    )


def floor_div(value: Column | str, size: int) -> Column:
    """``value / size`` rounded down, in whole numbers of any size: no overflow, no rounding error."""
    value = _col(value)
    quotient = F.call_function("div", value, F.lit(size).cast("long"))
    return quotient - F.when(value % size < 0, 1).otherwise(0)


def window_numbers(time: Column | str, size: int, slide: int) -> Column:
    """All windows that hold ``time``, a whole number: window ``n`` is ``[n * slide, n * slide + size)``.

    ``size`` is a multiple of ``slide``. Numbers stay within 64 bits where bounds would not.
    """
    if size % slide:
        raise ValueError("the size of a window must be a multiple of its slide")
    return F.transform(F.sequence(F.lit(0), F.lit(size // slide - 1)), lambda i: floor_div(time, slide) - i)


def last_instant(end: Column | str) -> Column:
    """The last instant of a half-open window: its end minus one microsecond."""
    return _col(end) - F.expr("INTERVAL 1 MICROSECOND")


def pick_per_window(
    df: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    size: str,
    rank: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """Per key and tumbling window of ``time``, the row that sorts first by ``rank``.

    ``rank`` columns sort ascending (negate a number to prefer large values). Returns keys,
    ``window_start`` and the payload fields of the chosen row. The choice is a grouped minimum
    over a struct, so it aggregates partially and never sorts a whole group.
    """
    w = F.window(_col(time), size).alias("_w")
    best = F.min(F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(p) for p in payload]))
    grouped = df.groupBy(*keys, w).agg(best.alias("_best"))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"), *[F.col(f"_best.{p}").alias(p) for p in payload])


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_micros: int,
    aggs: dict[str, Column],
    tiebreak: Sequence[str] = (),
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Split each key's rows into sessions by the timestamp ``time`` (see ``number_sessions``).

    Returns keys, ``session_start`` (first time), ``session_end`` (last time plus the gap) and
    the aggregates.
    """
    micros = df.withColumn("_sess_time", F.unix_micros(F.col(time).cast("timestamp")))
    found = number_sessions(micros, keys, "_sess_time", gap_micros, aggs, tiebreak, rows_per_range, plan)
    return found.select(
        *keys,
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros(F.col("session_last") + gap_micros).alias("session_end"),
        *aggs,
    )


def number_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: int,
    aggs: dict[str, Column],
    tiebreak: Sequence[str] = (),
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Split each key's rows into sessions by ``time``, any 64-bit whole number: a row more than the
    gap after the previous row of its key starts a new session; exactly the gap apart stays in it.

    Returns keys, ``session_start`` (first time), ``session_last`` (last time) and the aggregates.
    The time axis is cut into ranges (see ``cumulative``) and one shuffle by (key, range) serves the
    whole search for session starts:

    * within a range, each row but the first compares itself with the previous row (``lag``);
    * a small table of range totals (first time, last time, latest start found inside the
      range) tells the first row of each range whether it starts a session, and gives each
      range the start of the session that is open when it begins;
    * the totals are computed from the already partitioned window output and joined back,
      so no second shuffle of the rows is needed.

    The grouping by session then aggregates partially.
    """
    t = "_sess_t"
    staged = df.withColumn(t, F.col(time).cast("long"))
    ordering = [F.col(t)] + [F.col(c) for c in tiebreak]
    cuts = range_cuts(staged, keys, t, rows_per_range, plan)
    upto = (Window.unboundedPreceding, Window.currentRow)
    # A difference beyond 64 bits is null, and larger than any gap.
    parted = lambda later, earlier: F.coalesce(F.try_subtract(later, earlier) > gap, later > earlier)

    if not cuts:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        prev = F.lag(t).over(w)
        mark = F.when(prev.isNull() | parted(F.col(t), prev), F.col(t))
        marked = staged.withColumn("_sess_mark", mark).withColumn(
            "_sess_start", F.max("_sess_mark").over(w.rowsBetween(*upto)))
    else:
        ranged, part = with_ranges(staged, keys, t, cuts)
        w = Window.partitionBy(*part).orderBy(*ordering)
        prev = F.lag(t).over(w)
        local = ranged.select(
            "*", F.when(prev.isNotNull() & parted(F.col(t), prev), F.col(t)).alias("_sess_mark")
        ).withColumn("_sess_local", F.max("_sess_mark").over(w.rowsBetween(*upto)))
        totals = local.groupBy(*part).agg(
            F.min(t).alias("_r_first"), F.max(t).alias("_r_last"), F.max("_sess_mark").alias("_r_marked")
        )
        before = Window.partitionBy(*part[:-1]).orderBy(part[-1]).rowsBetween(Window.unboundedPreceding, -1)
        prev_last = F.max("_r_last").over(before)
        carried = totals.select(
            *part, "_r_first", "_r_marked",
            (prev_last.isNull() | parted(F.col("_r_first"), prev_last)).alias("_r_first_starts"),
        ).withColumn(
            "_r_latest", F.greatest("_r_marked", F.when(F.col("_r_first_starts"), F.col("_r_first")))
        ).withColumn("_r_carry", F.max("_r_latest").over(before))
        joined = local.join(carried.select(*part, "_r_first", "_r_first_starts", "_r_carry"), on=part)
        start = F.greatest(
            F.col("_sess_local"), F.when(F.col("_r_first_starts"), F.col("_r_first")), F.col("_r_carry")
        )
        marked = joined.withColumn("_sess_start", start)
    grouped = marked.groupBy(*keys, "_sess_start").agg(
        F.max(t).alias("session_last"), *[c.alias(n) for n, c in aggs.items()]
    )
    return grouped.select(*keys, F.col("_sess_start").alias("session_start"), "session_last", *aggs)


def watermark_before(
    df: DataFrame, order: str, event_time: str, name: str = "watermark", rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Add the event-time watermark seen just before each row: the largest event time (a timestamp
    or a whole number) among rows earlier in ``order`` (null for the first). No disorder is allowed for."""
    latest = Agg(name, "max", F.col(event_time))
    return cumulative(df, [], order, [latest], inclusive=False, rows_per_range=rows_per_range, plan=plan)
