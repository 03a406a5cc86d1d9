"""Shop profit jobs: typed records, per-record running aggregates per month, the count
trigger, tumbling windows of landing time and monthly totals.

A profit line is ``dd-MM-yyyy,month,category,product,profit``. The key is the month text exactly
as written. Records of a key are ordered by ascending ``seq``. Months are few and seasonal, so a
key can hold a large share of the feed: every running aggregate here is range-split (see
``cumulative``) rather than one window task per month.

Sum, minimum and maximum carry category and product from the month's first record; the
minimum and maximum records are whole records, the earliest winning ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_day_month_year, tuple_text
from tidemark.operators import (
    count_trigger,
    parse_delimited,
    running_avg,
    running_extreme_record,
    running_fold,
    tumbling,
)
from tidemark.operators.scan import Agg, RangePlan, cumulative
from tidemark.plans.common import feed_range_plan
from tidemark.sinks import fan_out, write_hourly_batch, write_lines, write_rolling_lines, write_typed_and_quarantine
from tidemark.sources import read_feed, read_feed_stream
from tidemark.streaming.landing_windows import LandingWindows

PROFIT_FIELDS = [("sale_date_text", "string"), ("month", "string"), ("category", "string"),
                 ("product", "string"), ("profit", "int")]


def parse_profit_lines(lines: DataFrame, padded: bool = False) -> DataFrame:
    """``seq, [arrived_at,] line, sale_date_text, month, category, product, profit, valid``."""
    keep = ["seq", "arrived_at"] if "arrived_at" in lines.columns else ["seq"]
    return parse_delimited(lines, PROFIT_FIELDS, padded=padded, keep=keep)


def profit_records(spark: SparkSession, data_dir: str, padded: bool = False, timed: bool = False) -> DataFrame:
    """Valid profit records: seq, [arrived_at,] month, category, product, profit."""
    columns = ["seq", "arrived_at", "line"] if timed else ["seq", "line"]
    parsed = parse_profit_lines(read_feed(spark, data_dir, "profit_lines", columns), padded)
    keep = ["seq", "arrived_at"] if timed else ["seq"]
    return parsed.where("valid").select(*keep, "month", "category", "product", "profit")


def _plan(spark: SparkSession, data_dir: str) -> RangePlan:
    return feed_range_plan(spark, data_dir, "profit_lines", "seq")


def profit_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid profit lines as typed records with the sale date parsed (null when not a date)."""
    parsed = parse_profit_lines(read_feed(spark, data_dir, "profit_lines"), padded=True)
    return parsed.where("valid").select(
        "seq", "arrived_at", parse_day_month_year("sale_date_text").alias("sale_date"),
        "month", "category", "product", "profit",
    )


def profit_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's running profit sum, with the first record's fields."""
    out = running_fold(profit_records(spark, data_dir), ["month"], "seq", "sum", "profit", "profit_sum",
                       carry=["category", "product"], plan=_plan(spark, data_dir))
    return out.select("seq", "month", F.col("first_category").alias("category"),
                      F.col("first_product").alias("product"), "profit_sum")


def profit_running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's smallest profit so far, with the first record's fields."""
    out = running_fold(profit_records(spark, data_dir), ["month"], "seq", "min", "profit", "profit_min",
                       carry=["category", "product"], plan=_plan(spark, data_dir))
    return out.select("seq", "month", F.col("first_category").alias("category"),
                      F.col("first_product").alias("product"), "profit_min")


def profit_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's largest profit so far, with the first record's fields."""
    out = running_fold(profit_records(spark, data_dir), ["month"], "seq", "max", "profit", "profit_max",
                       carry=["category", "product"], plan=_plan(spark, data_dir))
    return out.select("seq", "month", F.col("first_category").alias("category"),
                      F.col("first_product").alias("product"), "profit_max")


def _extreme(spark: SparkSession, data_dir: str, largest: bool) -> DataFrame:
    out = running_extreme_record(profit_records(spark, data_dir), ["month"], "seq", "profit",
                                 ["category", "product"], largest=largest, plan=_plan(spark, data_dir))
    return out.select("seq", "month", "best_seq", F.col("best_category").alias("category"),
                      F.col("best_product").alias("product"), F.col("best_profit").alias("profit"))


def profit_running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's record with the smallest profit so far."""
    return _extreme(spark, data_dir, largest=False)


def profit_running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's record with the largest profit so far."""
    return _extreme(spark, data_dir, largest=True)


def profit_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the month's mean profit so far."""
    return running_avg(profit_records(spark, data_dir), ["month"], "seq", "profit", "avg_profit",
                       plan=_plan(spark, data_dir)).select(
        "seq", "month", "avg_profit"
    )


def profit_running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five running aggregates from one read and one range-split scan, one row per record
    and metric: ``sum``, ``min``, ``min_by``, ``max``, ``max_by``."""
    records = profit_records(spark, data_dir)
    o = F.col("seq")
    p = F.col("profit")
    scanned = cumulative(
        records, ["month"], "seq",
        [
            Agg("_sum", "sum", p.cast("long")),
            Agg("_min", "min", p),
            Agg("_max", "max", p),
            Agg("_first", "min", F.struct(o.alias("o"), "category", "product")),
            Agg("_min_by", "min", F.struct(p.alias("v"), o.alias("t"), "category", "product")),
            Agg("_max_by", "max", F.struct(p.alias("v"), (-o).alias("t"), "category", "product")),
        ],
        plan=_plan(spark, data_dir),
    )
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
    return scanned.select("seq", "month", F.inline(metrics)).select(
        "metric", "seq", "month", "category", "product", "value"
    )


def profit_count_trigger(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """On every ``n``-th record of a month: cumulative profit sum and count, never reset."""
    out = count_trigger(profit_records(spark, data_dir, padded=True), ["month"], "seq", "profit", n,
                        carry=["category", "product"], sum_name="profit_sum", count_name="records",
                        plan=_plan(spark, data_dir))
    return out.select("seq", "month", F.col("first_category").alias("category"),
                      F.col("first_product").alias("product"), "profit_sum", "records")


def profit_tumbling_totals(spark: SparkSession, data_dir: str, size: str = "2 seconds") -> DataFrame:
    """Per month and tumbling window of landing time: first record's category and product,
    profit sum and record count."""
    records = profit_records(spark, data_dir, padded=True, timed=True)
    first = F.min(F.struct(F.col("seq").alias("o"), "category", "product"))
    out = tumbling(records, ["month"], "arrived_at", size, {
        "_first": first,
        "profit_sum": F.sum(F.col("profit").cast("long")),
        "records": F.count(F.lit(1)),
    })
    return out.select("month", "window_start", "window_end", F.col("_first.category").alias("category"),
                      F.col("_first.product").alias("product"), "profit_sum", "records")


def profit_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month text: valid records and their total, smallest, largest and mean profit."""
    return profit_records(spark, data_dir).groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("profit").cast("long")).alias("profit_sum"),
        F.min("profit").alias("profit_min"),
        F.max("profit").alias("profit_max"),
        (F.sum(F.col("profit").cast("long")).cast("double") / F.count(F.lit(1))).alias("avg_profit"),
    )


def run_profit_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table, each running metric to its own text output and the count trigger."""
    parsed = parse_profit_lines(read_feed(spark, data_dir, "profit_lines"), padded=True).withColumn(
        "sale_date", parse_day_month_year("sale_date_text")
    )
    write_typed_and_quarantine(
        parsed, F.col("valid"),
        ["seq", "arrived_at", "sale_date", "month", "category", "product", "profit"], f"{out_dir}/typed",
    )
    metrics = profit_running_aggregates(spark, data_dir)
    fan_out(metrics, [
        lambda df, m=m: write_lines(df.where(F.col("metric") == m),
                                    tuple_text("month", "category", "product", "value"), f"{out_dir}/running_{m}", single_file=True)
        for m in ("sum", "min", "min_by", "max", "max_by")
    ])
    write_lines(profit_running_avg(spark, data_dir), tuple_text("month", "avg_profit"), f"{out_dir}/running_avg",
                single_file=True)
    trigger = profit_count_trigger(spark, data_dir)
    write_rolling_lines(trigger, tuple_text("month", "category", "product", "profit_sum", "records"),
                        f"{out_dir}/count_trigger")


def profit_windows(out_dir: str, checkpoint: str, size: str = "2 seconds", delay: str = "0 seconds") -> LandingWindows:
    """Window totals of profits as text lines ``(month,window_start,category,product,profit_sum,records)``.

    A window is written once the landing time has passed its end by ``delay``, to part files in
    ``bucket=<hour>`` folders. Records that land later still go to ``<out_dir>_late``.
    ``close`` writes the last windows.
    """
    def totals(records: DataFrame) -> DataFrame:
        return records.groupBy("month", "window_start", "window_end").agg(
            F.min(F.struct(F.col("seq").alias("o"), "category", "product")).alias("_first"),
            F.sum(F.col("profit").cast("long")).alias("profit_sum"), F.count(F.lit(1)).alias("records"))

    def write(rows: DataFrame, batch_id: int) -> None:
        line = tuple_text("month", "window_start", F.col("_first.category"), F.col("_first.product"),
                          "profit_sum", "records")
        write_hourly_batch(rows, line, F.col("window_start"), out_dir, batch_id)

    return LandingWindows(size, delay, totals, write, f"{out_dir}_late", checkpoint)


def start_profit_tumbling_stream(spark: SparkSession, source_dir: str, windows: LandingWindows,
                                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Total the profit lines landing in ``source_dir`` in ``windows`` (see ``profit_windows``)."""
    stream = read_feed_stream(spark, source_dir, "profit_lines", max_files_per_trigger)
    records = parse_profit_lines(stream, padded=True).where("valid").select(
        "seq", "arrived_at", "month", "category", "product", "profit")
    return windows.start(records, trigger)


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_PROFIT_STRICT = """
WITH f AS (SELECT seq, arrived_at, string_split(line, ',') AS a FROM profit_lines),
r AS (
  SELECT seq, arrived_at, a[1] AS sale_date_text, a[2] AS month, a[3] AS category, a[4] AS product,
         TRY_CAST(a[5] AS INTEGER) AS profit
  FROM f
  WHERE len(a) >= 5 AND regexp_full_match(a[5], '[+-]?[0-9]+') AND TRY_CAST(a[5] AS INTEGER) IS NOT NULL
)
"""

_PROFIT_PADDED = """
WITH f AS (SELECT seq, arrived_at, string_split(line, ',') AS a FROM profit_lines),
r AS (
  SELECT seq, arrived_at, a[1] AS sale_date_text, a[2] AS month, a[3] AS category, a[4] AS product,
         TRY_CAST(regexp_extract(a[5], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS profit
  FROM f
  WHERE len(a) >= 5 AND regexp_full_match(a[5], '\\s*[+-]?[0-9]+\\s*')
    AND TRY_CAST(regexp_extract(a[5], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) IS NOT NULL
)
"""

_RUN = "OVER (PARTITION BY month ORDER BY seq ROWS UNBOUNDED PRECEDING)"
_FIRST = "OVER (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

PROFIT_TYPED_RECORDS_SQL = _PROFIT_PADDED + """
SELECT seq, arrived_at,
       CASE WHEN regexp_full_match(sale_date_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN TRY_CAST(try_strptime(sale_date_text, '%d-%m-%Y') AS DATE) END AS sale_date,
       month, category, product, profit
FROM r
"""

PROFIT_RUNNING_SUM_SQL = _PROFIT_STRICT + f"""
SELECT seq, month, first_value(category) {_FIRST} AS category, first_value(product) {_FIRST} AS product,
       CAST(SUM(profit) {_RUN} AS BIGINT) AS profit_sum
FROM r
"""

PROFIT_RUNNING_MIN_SQL = _PROFIT_STRICT + f"""
SELECT seq, month, first_value(category) {_FIRST} AS category, first_value(product) {_FIRST} AS product,
       MIN(profit) {_RUN} AS profit_min
FROM r
"""

PROFIT_RUNNING_MAX_SQL = _PROFIT_STRICT + f"""
SELECT seq, month, first_value(category) {_FIRST} AS category, first_value(product) {_FIRST} AS product,
       MAX(profit) {_RUN} AS profit_max
FROM r
"""

PROFIT_RUNNING_MIN_BY_SQL = _PROFIT_STRICT + f"""
, b AS (SELECT seq, month, MIN({{'v': profit, 's': seq, 'c': category, 'p': product}}) {_RUN} AS best FROM r)
SELECT seq, month, best.s AS best_seq, best.c AS category, best.p AS product, best.v AS profit FROM b
"""

PROFIT_RUNNING_MAX_BY_SQL = _PROFIT_STRICT + f"""
, b AS (SELECT seq, month, MAX({{'v': profit, 's': -seq, 'c': category, 'p': product}}) {_RUN} AS best FROM r)
SELECT seq, month, -best.s AS best_seq, best.c AS category, best.p AS product, best.v AS profit FROM b
"""

PROFIT_RUNNING_AVG_SQL = _PROFIT_STRICT + f"""
SELECT seq, month, CAST(SUM(profit) {_RUN} AS DOUBLE) / COUNT(*) {_RUN} AS avg_profit FROM r
"""

PROFIT_RUNNING_AGGREGATES_SQL = _PROFIT_STRICT + f"""
, w AS (
  SELECT seq, month,
         first_value(category) {_FIRST} AS fc, first_value(product) {_FIRST} AS fp,
         CAST(SUM(profit) {_RUN} AS BIGINT) AS s, MIN(profit) {_RUN} AS mn, MAX(profit) {_RUN} AS mx,
         MIN({{'v': profit, 's': seq, 'c': category, 'p': product}}) {_RUN} AS mnb,
         MAX({{'v': profit, 's': -seq, 'c': category, 'p': product}}) {_RUN} AS mxb
  FROM r
)
SELECT 'sum' AS metric, seq, month, fc AS category, fp AS product, s AS value FROM w
UNION ALL SELECT 'min', seq, month, fc, fp, CAST(mn AS BIGINT) FROM w
UNION ALL SELECT 'min_by', seq, month, mnb.c, mnb.p, CAST(mnb.v AS BIGINT) FROM w
UNION ALL SELECT 'max', seq, month, fc, fp, CAST(mx AS BIGINT) FROM w
UNION ALL SELECT 'max_by', seq, month, mxb.c, mxb.p, CAST(mxb.v AS BIGINT) FROM w
"""

PROFIT_COUNT_TRIGGER_SQL = _PROFIT_PADDED + f"""
, w AS (
  SELECT seq, month, first_value(category) {_FIRST} AS category, first_value(product) {_FIRST} AS product,
         CAST(SUM(profit) {_RUN} AS BIGINT) AS profit_sum, COUNT(*) {_RUN} AS records
  FROM r
)
SELECT * FROM w WHERE records % 5 = 0
"""

PROFIT_TUMBLING_TOTALS_SQL = _PROFIT_PADDED + """
, w AS (SELECT *, (epoch_us(arrived_at) // 2000000) * 2000000 AS ws FROM r)
SELECT month, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       arg_min(category, seq) AS category, arg_min(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS records
FROM w GROUP BY month, ws
"""

PROFIT_MONTHLY_TOTALS_SQL = _PROFIT_STRICT + """
SELECT month, COUNT(*) AS records, CAST(SUM(profit) AS BIGINT) AS profit_sum, MIN(profit) AS profit_min,
       MAX(profit) AS profit_max, CAST(SUM(profit) AS DOUBLE) / COUNT(*) AS avg_profit
FROM r GROUP BY month
"""
