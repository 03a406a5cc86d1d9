"""Structured Streaming forms of the feed jobs.

Every ``start_*`` function reads feed files landing in a source folder, keeps its progress and
state in ``checkpoint`` and writes to ``out_dir``; a stopped query restarted on the same
checkpoint resumes where it stopped, with no lost or repeated output. They default to
``trigger(availableNow=True)``: read what has landed, then stop.

The functions named after a job (``word_running_count`` and so on) run the stream once over
the feed table in a data folder, in a fresh folder below the shared checkpoint folder, and
return the output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.stateful import BlockSumProcessor, KeyedProcessor
from tidemark.plans.clicks import CLICK_LANDING_INGEST_SQL, LANDED_COLUMNS, parse_click_lines
from tidemark.plans.keyed import parse_keyed_lines
from tidemark.plans.profit import parse_profit_lines
from tidemark.plans.ticks import parse_tick_lines
from tidemark.plans.words import starts_with
from tidemark.functions import spaced_values, tuple_text
from tidemark.operators.scan import Agg
from tidemark.streaming.carried import (
    start_keyed_blocks_carried,
    start_keyed_processor,
    start_running_aggregates,
    start_running_counts,
    start_running_distinct,
)
from tidemark.streaming.event_time import flush_windows, read_windows, start_on_time_sessions, start_on_time_windows
from tidemark.session import new_work_dir
from tidemark.streaming.landing_windows import LandingWindows
from tidemark.sinks import fan_out_batches, hourly_bucket, print_lines, write_lines
from tidemark.sources import read_feed_stream
from tidemark.streaming.runner import (
    control_stream,
    drop_end_marker,
    run_until_done,
)

_AVAILABLE_NOW = {"availableNow": True}
# Rows of the tick window streams (and of their end-of-input marker).
TICK_MARKER_SCHEMA = "seq BIGINT, event_time TIMESTAMP, value INT"


# Running word count ------------------------------------------------------------------------


def start_word_running_count(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, prefix: str = "N",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """After every line starting with ``prefix``, emit (seq, word, count so far of its text).

    Counts within a micro-batch come from a range-split running scan and per-word totals are
    carried between micro-batches (``tidemark.streaming.carried``), so a hot word is not
    counted by one task. Files are expected to land in seq order.
    """
    lines = read_feed_stream(spark, source_dir, "word_lines", max_files_per_trigger)
    words = lines.where(starts_with(prefix)).select("seq", F.col("line").alias("word"))
    return start_running_counts(spark, words, ["word"], "seq", out_dir, checkpoint, "count", trigger)


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of lines starting with N, run as a stream over the word feed."""
    work = new_work_dir(spark, "word-running-count")
    run_until_done(start_word_running_count(spark, data_dir, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("seq", "word", "count")


# Click ingest ------------------------------------------------------------------------------


def start_click_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Append newly landed click lines to the typed click table, quarantining bad lines.

    However late a record lands, it is loaded, and repeated deliveries of a seq are loaded once:
    copies carry the same landing time, so each micro-batch is compared with what earlier ones
    loaded for the landing days it holds. Each micro-batch writes its own ``batch_id=N`` folder
    with overwrite, so a batch replayed after a failure replaces its earlier partial output.
    """
    stream = read_feed_stream(spark, source_dir, "click_lines", max_files_per_trigger)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        landed_on = F.to_date("arrived_at").alias("landed_on")
        new = lines.dropDuplicates(["seq"])  # before parsing, which more than doubles the width of a row
        if batch_id:
            days = [row[0] for row in lines.select(landed_on).distinct().collect()]
            for folder in (table_dir, quarantine_dir):
                loaded = spark.read.schema("seq BIGINT, batch_id BIGINT, landed_on DATE").parquet(folder)
                earlier = loaded.where((F.col("batch_id") < batch_id) & F.col("landed_on").isin(days))
                new = new.join(earlier.select("seq"), "seq", "left_anti")
        valid = F.coalesce((F.col("fields") >= 6) & F.col("seconds").isNotNull(), F.lit(False))
        bad_line = F.when(~valid, F.col("line")).alias("line")
        batch = parse_click_lines(new).select(*LANDED_COLUMNS, landed_on, valid.alias("_valid"), bad_line)
        batch.persist()
        try:
            batch.where("_valid").select(*LANDED_COLUMNS, "landed_on").write.mode("overwrite").partitionBy(
                "landed_on").parquet(f"{table_dir}/batch_id={batch_id}")
            batch.where(~F.col("_valid")).select("seq", "line", "landed_on").write.mode("overwrite").partitionBy(
                "landed_on").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start()
    )


def click_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed loaded by the streaming ingest, read back from the typed table."""
    work = new_work_dir(spark, "click-ingest")
    run_until_done(start_click_ingest(spark, data_dir, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select(*LANDED_COLUMNS)


def start_click_running_distinct(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, value: str = "line",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """After every US visit, the distinct ``value`` texts (raw lines or users) seen so far on
    its site. Repeated deliveries count once. Records are expected to land in ``seq`` order."""
    parsed = parse_click_lines(read_feed_stream(spark, source_dir, "click_lines", max_files_per_trigger))
    us = parsed.where((F.col("fields") >= 5) & (F.col("country") == "US")).select("seq", "site", value)
    name = "distinct_lines" if value == "line" else f"distinct_{value}s"
    return start_running_distinct(spark, us, ["site"], "seq", value, out_dir, checkpoint, name, trigger)


# Click window counts -----------------------------------------------------------------------


def click_windows(
    out_dir: str, checkpoint: str, size: str = "5 milliseconds", delay: str = "15 minutes"
) -> LandingWindows:
    """US visits per site and tumbling window of landing time, each window written once to ``out_dir``.

    Visits that land more than ``delay`` behind the newest one, in a window already written, go to
    ``<out_dir>_late``. Repeated deliveries count once. ``close`` writes the last windows.
    """
    def totals(visits: DataFrame) -> DataFrame:
        return visits.groupBy("site", "window_start", "window_end").agg(F.count(F.lit(1)).alias("clicks"))

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return LandingWindows(size, delay, totals, write, f"{out_dir}_late", checkpoint, copies=True)


def start_click_window_counts(
    spark: SparkSession, source_dir: str, windows: LandingWindows, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Count the US visits landing in ``source_dir`` in ``windows`` (see ``click_windows``)."""
    parsed = parse_click_lines(read_feed_stream(spark, source_dir, "click_lines", max_files_per_trigger))
    us = parsed.where((F.col("fields") >= 5) & (F.col("country") == "US")).select("seq", "arrived_at", "site")
    return windows.start(us, trigger)


def click_site_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """US window counts computed by the stream over the whole click feed, last windows closed."""
    work = new_work_dir(spark, "click-window-counts")
    windows = click_windows(f"{work}/out", f"{work}/checkpoint")
    run_until_done(start_click_window_counts(spark, data_dir, windows))
    windows.close(spark)
    return spark.read.parquet(f"{work}/out").select("site", "window_start", "window_end", "clicks")


# Tick windows with an event-time watermark -------------------------------------------------


def _tick_stream(spark: SparkSession, source_dir: str, control_dir: str, max_files_per_trigger: int | None):
    data = read_feed_stream(spark, source_dir, "tick_lines", max_files_per_trigger)
    parsed = parse_tick_lines(data, padded=True).where("valid").select("seq", "event_time", "value")
    marker = control_stream(spark, control_dir, TICK_MARKER_SCHEMA)
    # A grouping column shared by all ticks, added on both sides of the union so that it is
    # not folded away: streaming session windows need a key.
    both = parsed.withColumn("_all", F.lit(0)).unionByName(marker.withColumn("_all", F.lit(0)))
    return drop_end_marker(both.withWatermark("event_time", "0 seconds"), "event_time")


def start_tick_session_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, gap_ms: int = 1000,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Sum of tick values per session (bursts separated by more than ``gap_ms`` of event time).

    The watermark allows no disorder: a tick goes to ``out_dir/late`` once an earlier one was more than
    the gap younger. See ``tidemark.streaming.event_time``."""
    records = _tick_records(spark, source_dir, max_files_per_trigger)
    return start_on_time_sessions(records, out_dir, checkpoint, gap_ms, trigger)


def _tick_records(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    data = read_feed_stream(spark, source_dir, "tick_lines", max_files_per_trigger)
    return parse_tick_lines(data, padded=True).where("valid").select("seq", "epoch_ms", "value")


def start_tick_sliding_fan_out(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, control_dir: str,
    size: str = "4 seconds", slide: str = "2 seconds", trigger: dict | None = None,
    max_files_per_trigger: int | None = None, console: bool = False,
):
    """Sliding-window tick sums delivered to several sinks from one computation per
    micro-batch: rolling text files in hourly folders, a Parquet output and, optionally, the
    console. Each micro-batch replaces its own ``batch_id=N`` folders, so replays are
    idempotent."""
    ticks = _tick_stream(spark, source_dir, control_dir, max_files_per_trigger)
    sums = ticks.groupBy(F.window("event_time", size, slide).alias("w")).agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"))
    out = sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value_sum")
    line = tuple_text("window_start", "window_end", "value_sum")

    def rolling(batch: DataFrame, batch_id: int) -> None:
        batch.select(line.alias("value"), hourly_bucket(F.col("window_start")).alias("bucket")).write.mode(
            "overwrite").partitionBy("bucket").text(f"{out_dir}/rolling/batch_id={batch_id}")

    def table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={batch_id}")

    def show(batch: DataFrame, batch_id: int) -> None:
        print_lines(batch, line)

    writers = [rolling, table] + ([show] if console else [])
    return fan_out_batches(out, writers, checkpoint, trigger)


def start_tick_on_time_windows(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, size_ms: int = 2000,
    slide_ms: int | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Tick value sums per event-time window (tumbling, or sliding with ``slide_ms``) where
    a tick adds only to windows the watermark seen just before it has not passed; late ticks go
    to ``out_dir/late``. See ``tidemark.streaming.event_time``."""
    records = _tick_records(spark, source_dir, max_files_per_trigger)
    return start_on_time_windows(records, out_dir, checkpoint, size_ms, slide_ms, trigger)


def tick_tumbling_on_time_sum_stream(spark: SparkSession, data_dir: str, size_ms: int = 2000) -> DataFrame:
    """Two-second on-time window sums of the tick feed, run as a stream and flushed at the end."""
    work = new_work_dir(spark, "tick-on-time")
    run_until_done(start_tick_on_time_windows(spark, data_dir, f"{work}/out", f"{work}/checkpoint", size_ms))
    flush_windows(spark, f"{work}/checkpoint", f"{work}/out", size_ms)
    return read_windows(spark, f"{work}/out")


def tick_sliding_sum_stream(spark: SparkSession, data_dir: str, size_ms: int = 4000, slide_ms: int = 2000) -> DataFrame:
    """Four-second windows every two seconds of on-time tick sums, run as a stream."""
    work = new_work_dir(spark, "tick-sliding")
    run_until_done(start_tick_on_time_windows(spark, data_dir, f"{work}/out", f"{work}/checkpoint", size_ms, slide_ms))
    flush_windows(spark, f"{work}/checkpoint", f"{work}/out", size_ms, slide_ms)
    return read_windows(spark, f"{work}/out").select("window_start", "window_end", "value_sum")


def tick_session_sum_stream(spark: SparkSession, data_dir: str, gap_ms: int = 1000) -> DataFrame:
    """Session sums of the tick feed computed by the stream, open sessions closed at the end."""
    work = new_work_dir(spark, "tick-sessions")
    run_until_done(start_tick_session_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint", gap_ms))
    flush_windows(spark, f"{work}/checkpoint", f"{work}/out", gap_ms=gap_ms)
    return read_windows(spark, f"{work}/out")


# Keyed values and profits, record by record --------------------------------------------------


def _keyed_values(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_feed_stream(spark, source_dir, "keyed_values", max_files_per_trigger)
    return parse_keyed_lines(stream).where("valid").select("seq", "key", "value")


def start_keyed_blocks(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, n: int = 10, listed: bool = False,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Per key, every complete block of ``n`` consecutive values: its sum and last seq, or with
    ``listed`` its values as text and its sum. The open block's records and the count of closed
    blocks are carried between micro-batches (``tidemark.streaming.carried``), so a restarted
    query finishes an open block with no lost or repeated blocks."""
    values = _keyed_values(spark, source_dir, max_files_per_trigger)

    def shape(blocks: DataFrame) -> DataFrame:
        if listed:
            return blocks.select("key", "block", spaced_values(F.col("block_values")).alias("values_text"), "block_sum")
        return blocks.select("key", "block", "block_sum", "last_seq")

    return start_keyed_blocks_carried(spark, values, "key", "seq", "value", n, out_dir, checkpoint, shape, trigger)


def keyed_block_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block sums of ten values per key, run as a stream over the keyed values; the sums are also
    written as text lines next to the stream's output."""
    work = new_work_dir(spark, "keyed-block-sum")
    run_until_done(start_keyed_blocks(spark, data_dir, f"{work}/out", f"{work}/checkpoint"))
    blocks = spark.read.parquet(f"{work}/out").select("key", "block", "block_sum", "last_seq")
    write_lines(blocks, F.col("block_sum").cast("string"), f"{work}/lines")
    return blocks


def start_keyed_stateful_emit(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, processor: KeyedProcessor | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Run a user-supplied per-key function over the keyed values; by default it sums blocks of ten.
    Each key's state is carried between micro-batches."""
    values = _keyed_values(spark, source_dir, max_files_per_trigger)
    processor = processor or BlockSumProcessor("key", "seq", "value", 10)
    return start_keyed_processor(values, processor, ["key"], "seq", out_dir, checkpoint, trigger)


def start_keyed_block_reduce(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, n: int = 10, reducer=None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Per key, every complete block of ``n`` values folded in order by ``reducer`` (a function of two
    columns, addition by default), from the same carried records as ``start_keyed_blocks``."""
    fold = lambda total, value: reducer(total, value) if reducer else total + value

    def shape(blocks: DataFrame) -> DataFrame:
        rest = F.slice("block_values", 2, n)
        folded = F.aggregate(rest, F.get("block_values", F.lit(0)), fold)
        return blocks.select("key", "block", folded.alias("block_value"), "last_seq")

    values = _keyed_values(spark, source_dir, max_files_per_trigger)
    return start_keyed_blocks_carried(spark, values, "key", "seq", "value", n, out_dir, checkpoint, shape, trigger)


def start_keyed_distinct_values(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """After every keyed record, the distinct values its key has had so far."""
    values = _keyed_values(spark, source_dir, max_files_per_trigger)
    return start_running_distinct(spark, values, ["key"], "seq", "value", out_dir, checkpoint, "distinct_values", trigger)


def _profit_records(spark: SparkSession, source_dir: str, padded: bool, max_files_per_trigger: int | None):
    stream = read_feed_stream(spark, source_dir, "profit_lines", max_files_per_trigger)
    return parse_profit_lines(stream, padded=padded).where("valid").select(
        "seq", "month", "category", "product", "profit")


def start_profit_running_metrics(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """After every profit record, its month's running sum, minimum, maximum and minimum and
    maximum records, as five rows tagged by ``metric``. Computed per micro-batch with the
    range-split scan and carried month totals (``tidemark.streaming.carried``)."""
    records = _profit_records(spark, source_dir, False, max_files_per_trigger)
    o, p = F.col("seq"), F.col("profit")
    aggs = [
        Agg("_sum", "sum", p.cast("long")),
        Agg("_min", "min", p),
        Agg("_max", "max", p),
        Agg("_first", "min", F.struct(o.alias("o"), "category", "product")),
        Agg("_min_by", "min", F.struct(p.alias("v"), o.alias("t"), "category", "product")),
        Agg("_max_by", "max", F.struct(p.alias("v"), (-o).alias("t"), "category", "product")),
    ]

    def as_metrics(rows: DataFrame) -> DataFrame:
        first = [F.col("_first.category").alias("category"), F.col("_first.product").alias("product")]
        metrics = F.array(
            F.struct(F.lit("sum").alias("metric"), *first, F.col("_sum").alias("value")),
            F.struct(F.lit("min").alias("metric"), *first, F.col("_min").cast("long").alias("value")),
            F.struct(F.lit("min_by").alias("metric"), F.col("_min_by.category").alias("category"),
                     F.col("_min_by.product").alias("product"), F.col("_min_by.v").cast("long").alias("value")),
            F.struct(F.lit("max").alias("metric"), *first, F.col("_max").cast("long").alias("value")),
            F.struct(F.lit("max_by").alias("metric"), F.col("_max_by.category").alias("category"),
                     F.col("_max_by.product").alias("product"), F.col("_max_by.v").cast("long").alias("value")),
        )
        return rows.select("seq", "month", F.inline(metrics)).select(
            "metric", "seq", "month", "category", "product", "value")

    return start_running_aggregates(spark, records, ["month"], "seq", aggs, out_dir, checkpoint, as_metrics, trigger)


def start_profit_count_trigger(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, n: int = 5,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """On every ``n``-th profit record of a month, the month's cumulative sum and count, with
    the category and product of its first record (never reset)."""
    records = _profit_records(spark, source_dir, True, max_files_per_trigger)
    aggs = [
        Agg("profit_sum", "sum", F.col("profit").cast("long")),
        Agg("records", "count"),
        Agg("_first", "min", F.struct(F.col("seq").alias("o"), "category", "product")),
    ]

    def every_nth(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("records") % n == 0).select(
            "seq", "month", F.col("_first.category").alias("category"), F.col("_first.product").alias("product"),
            "profit_sum", "records")

    return start_running_aggregates(spark, records, ["month"], "seq", aggs, out_dir, checkpoint, every_nth, trigger)


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

CLICK_STREAM_INGEST_SQL = CLICK_LANDING_INGEST_SQL  # a stream loads what a batch does
