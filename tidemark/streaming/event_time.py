"""Event-time windows and sessions with a watermark taken just before every record, as restartable streams.

Structured Streaming advances its watermark once per micro-batch, so a late record that
arrives in the same micro-batch as a newer one is still counted. These streams apply the
stricter rule of the window jobs: the watermark seen by a record is the largest event time
among earlier records (in ``seq`` order), and a record counts only where this watermark has not
yet passed it. So results don't depend on how the feed is cut into micro-batches.

Each micro-batch (``foreachBatch``) is processed as a batch job:

1. the per-record watermark is the larger of the watermark carried from earlier micro-batches
   and a distributed running maximum over the micro-batch in ``seq`` order (``cumulative``);
2. late records go to the ``late`` output; the others are summed and merged with what was still
   open after earlier micro-batches: partial sums of windows, or the last few sessions;
3. what the new watermark has passed is written to ``windows``; the rest, with the new watermark,
   becomes the state for the next micro-batch.

State and outputs are written to ``batch_id=N`` folders with overwrite, and micro-batch N
reads the state of N - 1, so a micro-batch replayed after a failure recomputes the same result
instead of adding to it. Records must land in ascending ``seq`` order across micro-batches; a
micro-batch that goes back stops the stream with ``OutOfOrder`` before anything is written.
``flush_windows`` emits what is still open once the input is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import number_sessions, watermark_before, window_numbers
from tidemark.plans.ticks import lateness_ms, session_bounds, window_bounds, window_passed
from tidemark.streaming.carried import LostState

WINDOW_STATE = "number BIGINT, value_sum BIGINT, ticks BIGINT"
SESSION_STATE = "session_start BIGINT, session_last BIGINT, value_sum BIGINT, ticks BIGINT"
PROGRESS = "watermark_ms BIGINT, last_seq BIGINT"
RESULT = "window_start TIMESTAMP, window_end TIMESTAMP, value_sum BIGINT, ticks BIGINT"


class OutOfOrder(RuntimeError):
    """Raised when a micro-batch holds records older than those of earlier ones."""


class _Windows:
    """Tumbling or sliding windows, by number."""

    schema = WINDOW_STATE

    def __init__(self, size_ms: int, slide_ms: int):
        self.size_ms, self.slide_ms = size_ms, slide_ms

    def places(self, records: DataFrame) -> DataFrame:
        """Records with their windows and whether they are late for each."""
        numbers = F.explode(window_numbers("epoch_ms", self.size_ms, self.slide_ms)).alias("number")
        return records.select("*", numbers).withColumn("late", window_passed("number", self.size_ms, self.slide_ms))

    def merged(self, records: DataFrame, still_open: DataFrame) -> DataFrame:
        sums = records.groupBy("number").agg(
            F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("ticks")
        )
        both = sums.unionByName(still_open).groupBy("number")
        return both.agg(F.sum("value_sum").alias("value_sum"), F.sum("ticks").alias("ticks"))

    def closed(self, watermark: int | None):
        return window_passed("number", self.size_ms, self.slide_ms, F.lit(watermark).cast("long"))

    def result(self, sums: DataFrame) -> DataFrame:
        return sums.select(*window_bounds("number", self.size_ms, self.slide_ms), "value_sum", "ticks")


class _Sessions:
    """Bursts of records, none more than the gap after the one before it.

    A record is late once the watermark is more than the gap past it. So a session can still grow, or
    grow together with the next one, until the watermark is more than two gaps past its last record.
    """

    schema = SESSION_STATE

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def places(self, records: DataFrame) -> DataFrame:
        return records.withColumn("late", self._passed(F.col("watermark_ms"), F.col("epoch_ms"), self.gap_ms))

    def _passed(self, watermark, time, distance: int):
        far = F.coalesce(F.try_subtract(watermark, time) > distance, watermark > time)
        return F.coalesce(far, F.lit(False))

    def merged(self, records: DataFrame, still_open: DataFrame) -> DataFrame:
        sums = {"value_sum": F.sum(F.col("value").cast("long")), "ticks": F.count(F.lit(1))}
        found = number_sessions(records, [], "epoch_ms", self.gap_ms, sums, ["seq"])
        carried = still_open.collect()  # all within two gaps before the watermark: two or three at most
        if not carried:
            return found
        found = found.persist()
        reach = max(r["session_last"] for r in carried) + self.gap_ms
        near = found.where(F.col("session_start") <= reach).collect()  # as few, for the same reason
        joined: list[list[int]] = []
        for start, last, total, count in sorted(tuple(r) for r in carried + near):
            if joined and start - joined[-1][1] <= self.gap_ms:
                before = joined[-1]
                joined[-1] = [before[0], max(before[1], last), before[2] + total, before[3] + count]
            else:
                joined.append([start, last, total, count])
        merged = records.sparkSession.createDataFrame([tuple(r) for r in joined], self.schema)
        return merged.unionByName(found.where(F.col("session_start") > reach))

    def closed(self, watermark: int | None):
        return self._passed(F.lit(watermark).cast("long"), F.col("session_last"), 2 * self.gap_ms)

    def result(self, sums: DataFrame) -> DataFrame:
        return session_bounds(sums, self.gap_ms)


def _read_state(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> tuple[int | None, int | None, DataFrame]:
    if batch_id < 0:
        return None, None, spark.createDataFrame([], schema)
    try:
        progress = spark.read.schema(PROGRESS).parquet(f"{state_dir}/progress/batch_id={batch_id}").first()
        still_open = spark.read.schema(schema).parquet(f"{state_dir}/open/batch_id={batch_id}")
    except AnalysisException as error:
        raise LostState(f"no state of micro-batch {batch_id} in {state_dir}") from error
    return progress["watermark_ms"], progress["last_seq"], still_open


def _process(kind: _Windows | _Sessions, state_dir: str, out_dir: str) -> Callable[[DataFrame, int], None]:
    """What each micro-batch of ``seq, epoch_ms, value`` records goes through (see the module docstring)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, last_seq, still_open = _read_state(spark, state_dir, batch_id - 1, kind.schema)
        records = batch.select("seq", "epoch_ms", "value")
        new = records.agg(F.max("epoch_ms").alias("latest"), F.min("seq").alias("first"), F.max("seq").alias("last")).first()
        if None not in (last_seq, new["first"]) and new["first"] <= last_seq:
            raise OutOfOrder(f"micro-batch {batch_id} begins with seq {new['first']}, after {last_seq} was read")
        watermark = max((w for w in (carried, new["latest"]) if w is not None), default=None)
        marked = watermark_before(records, "seq", "epoch_ms", "watermark_ms")
        if carried is not None:
            marked = marked.withColumn("watermark_ms", F.greatest("watermark_ms", F.lit(carried)))
        placed = kind.places(marked).persist()
        merged = kind.merged(placed.where("not late"), still_open).persist()
        try:
            late = placed.where("late").select("seq", "epoch_ms", "value", lateness_ms())
            late.write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
            done = kind.closed(watermark)
            kind.result(merged.where(done)).write.mode("overwrite").parquet(f"{out_dir}/windows/batch_id={batch_id}")
            merged.where(~done).write.mode("overwrite").parquet(f"{state_dir}/open/batch_id={batch_id}")
            seen = max((x for x in (last_seq, new["last"]) if x is not None), default=None)
            progress = spark.createDataFrame([(watermark, seen)], PROGRESS)
            progress.write.mode("overwrite").parquet(f"{state_dir}/progress/batch_id={batch_id}")
        finally:
            merged.unpersist()
            placed.unpersist()

    return each


def _start(records: DataFrame, kind: _Windows | _Sessions, out_dir: str, checkpoint: str, trigger: dict | None):
    return (
        records.writeStream.foreachBatch(_process(kind, f"{checkpoint}/window_state", out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_on_time_windows(
    records: DataFrame, out_dir: str, checkpoint: str, size_ms: int, slide_ms: int | None = None, trigger: dict | None = None
):
    """Start window sums over ``records`` (a streaming DataFrame of seq, epoch_ms, value)."""
    return _start(records, _Windows(size_ms, slide_ms or size_ms), out_dir, checkpoint, trigger)


def start_on_time_sessions(records: DataFrame, out_dir: str, checkpoint: str, gap_ms: int, trigger: dict | None = None):
    """Start session sums over ``records`` (a streaming DataFrame of seq, epoch_ms, value)."""
    return _start(records, _Sessions(gap_ms), out_dir, checkpoint, trigger)


def flush_windows(
    spark: SparkSession, checkpoint: str, out_dir: str, size_ms: int = 0, slide_ms: int | None = None, gap_ms: int = 0
) -> None:
    """Emit what is still open after the last processed micro-batch (input complete).

    Takes the same ``size_ms`` and ``slide_ms``, or ``gap_ms``, as the stream.
    """
    kind = _Sessions(gap_ms) if gap_ms else _Windows(size_ms, slide_ms or size_ms)
    state_dir = f"{checkpoint}/window_state"
    try:
        last = spark.read.parquet(f"{state_dir}/progress").agg(F.max("batch_id").alias("last")).first()["last"]
    except AnalysisException:
        return
    *_, still_open = _read_state(spark, state_dir, last, kind.schema)
    kind.result(still_open).write.mode("overwrite").parquet(f"{out_dir}/windows/batch_id=final")


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed windows or sessions written so far: window_start, window_end, value_sum, ticks."""
    return spark.read.schema(RESULT).parquet(f"{out_dir}/windows").select("window_start", "window_end", "value_sum", "ticks")
