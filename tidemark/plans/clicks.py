"""Click feed jobs: landing ingest, US window counts and their extremes, distinct visitors so
far, daily summaries, approximate statistics, user sessions and feed health.

A click line is ``user,network,ip,country,site,seconds``. Delivery is at least once: rows that
share a ``seq`` are copies of one record and count once. Because copies are identical, filters
run before the de-duplication, so only the rows a job needs are shuffled by ``seq``. The site
``www.shopfront.example`` alone holds about a tenth of the feed and users are heavily skewed:
grouped counts aggregate partially before their shuffle, and per-site or per-user running
scans are range-split (see ``cumulative``).

Landing-time windows tile ``arrived_at`` from the epoch and are half-open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import field, field_count, parse_int, split_fields, tuple_text, utc_day
from tidemark.operators import (
    last_instant,
    one_per_seq,
    pick_per_window,
    running_distinct_count,
    sessions,
    top_k_per_group,
    tumbling,
    union_routes,
    watermark_before,
)
from tidemark.plans.common import feed_range_plan
from tidemark.session import ensure_checkpoint_dir, new_work_dir
from tidemark.sinks import write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed

CLICK_FIELDS = ["user", "network", "ip", "country", "site"]


def parse_click_lines(lines: DataFrame, padded_seconds: bool = False) -> DataFrame:
    """Split click lines: ``fields`` (count), the five text fields and ``seconds`` (null when
    missing or not a valid INT)."""
    f = split_fields("line")
    keep = [c for c in ("seq", "arrived_at", "line") if c in lines.columns]
    return lines.select(
        *keep,
        field_count(f).alias("fields"),
        *[field(f, i).alias(name) for i, name in enumerate(CLICK_FIELDS)],
        parse_int(field(f, 5), 32, padded=padded_seconds).alias("seconds"),
    )


def click_records(spark: SparkSession, data_dir: str, padded_seconds: bool = False) -> DataFrame:
    """Every click row split into fields (copies not yet removed)."""
    return parse_click_lines(read_feed(spark, data_dir, "click_lines"), padded_seconds)


def us_clicks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``seq`` and ``columns`` of distinct US visit records: at least five fields, country exactly ``US``.

    Only these columns are compared and shuffled to drop repeated deliveries."""
    clicks = click_records(spark, data_dir).where((F.col("fields") >= 5) & (F.col("country") == "US"))
    return one_per_seq(clicks.select("seq", *columns))


def site_window_counts(us: DataFrame, size: str) -> DataFrame:
    return tumbling(us, ["site"], "arrived_at", size, {"clicks": F.count(F.lit(1))})


def click_site_window_counts(spark: SparkSession, data_dir: str, size: str = "5 milliseconds") -> DataFrame:
    """US visits per site and tumbling window of landing time."""
    return site_window_counts(us_clicks(spark, data_dir, "arrived_at", "site"), size)


def click_late_windows(spark: SparkSession, data_dir: str, size: str = "5 milliseconds") -> DataFrame:
    """Per site and window, the US visits that land after the window has closed.

    Records are handed on in numbered batches. A window is closed for a batch once any record of an
    earlier one arrived at or past the window's end: what a stream without patience would miss. With
    the visits on time they make up ``click_site_window_counts``.
    """
    batches = read_feed(spark, data_dir, "click_batches", ["seq", "batch"]).where("batch is not null")
    records = read_feed(spark, data_dir, "click_lines", ["seq", "arrived_at"]).join(batches, "seq")
    latest = records.groupBy("batch").agg(F.max("arrived_at").alias("latest"))  # a row for each batch
    read_before = watermark_before(latest, "batch", "latest").select("batch", "watermark")
    visits = us_clicks(spark, data_dir, "arrived_at", "site").join(batches, "seq").join(read_before, "batch")
    window = F.window("arrived_at", size)
    late = visits.withColumn("window", window).where(F.col("watermark") >= F.col("window.end"))
    return late.groupBy("site", "window").agg(F.count(F.lit(1)).alias("late_clicks")).select(
        "site", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "late_clicks"
    )


def site_window_avg_time(us: DataFrame, size: str) -> DataFrame:
    timed = us.where((F.col("fields") >= 6) & F.col("seconds").isNotNull())
    out = tumbling(timed, ["site"], "arrived_at", size, {
        "records": F.count(F.lit(1)), "_seconds": F.sum(F.col("seconds").cast("long")),
    })
    # Integer mean, truncated toward zero.
    return out.select("site", "window_start", "window_end", "records",
                      F.expr("_seconds div records").alias("avg_seconds"))


def click_site_window_avg_time(spark: SparkSession, data_dir: str, size: str = "5 milliseconds") -> DataFrame:
    """Truncated integer mean of seconds spent per site and window, over US records with a
    valid seconds field."""
    return site_window_avg_time(us_clicks(spark, data_dir, "arrived_at", "site", "fields", "seconds"), size)


def _nested(us: DataFrame, inner: str, outer: str, keys: list[str], largest: bool) -> DataFrame:
    counts = site_window_counts(us, inner).withColumnRenamed("window_start", "inner_start")
    clicks = F.col("clicks")
    rank = [-clicks if largest else clicks, F.unix_micros("inner_start")]
    if not keys:
        rank.append(F.col("site"))
    payload = ["inner_start", "clicks"] if keys else ["site", "inner_start", "clicks"]
    return pick_per_window(counts, keys, last_instant("window_end"), outer, rank, payload)


def click_site_window_max_count(
    spark: SparkSession, data_dir: str, inner: str = "5 milliseconds", outer: str = "5 milliseconds"
) -> DataFrame:
    """Per site and outer window, the inner window with the most US visits (earliest on ties)."""
    return _nested(us_clicks(spark, data_dir, "arrived_at", "site"), inner, outer, ["site"], largest=True)


def click_site_window_min_count(
    spark: SparkSession, data_dir: str, inner: str = "5 milliseconds", outer: str = "5 milliseconds"
) -> DataFrame:
    """Per site and outer window, the inner window with the fewest US visits (earliest on ties)."""
    return _nested(us_clicks(spark, data_dir, "arrived_at", "site"), inner, outer, ["site"], largest=False)


def click_busiest_site_per_window(
    spark: SparkSession, data_dir: str, inner: str = "5 milliseconds", outer: str = "5 milliseconds"
) -> DataFrame:
    """Per outer window, the site and inner window with the most US visits, comparing sites;
    ties go to the earliest inner window, then the smallest site."""
    out = _nested(us_clicks(spark, data_dir, "arrived_at", "site"), inner, outer, [], largest=True)
    return out.select("window_start", "site", "inner_start", "clicks")


def click_running_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every US visit (in seq order), the distinct raw lines seen so far for its site."""
    us = us_clicks(spark, data_dir, "site", "line")
    plan = feed_range_plan(spark, data_dir, "click_lines", "seq")
    return running_distinct_count(us, ["site"], "seq", "line", "distinct_lines", plan=plan).select(
        "seq", "site", "distinct_lines"
    )


def click_running_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every US visit (in seq order), the distinct user ids seen so far on its site."""
    us = us_clicks(spark, data_dir, "site", "user")
    plan = feed_range_plan(spark, data_dir, "click_lines", "seq")
    return running_distinct_count(us, ["site"], "seq", "user", "distinct_users", plan=plan).select(
        "seq", "site", "distinct_users"
    )


REPORT_COLUMNS = ["arrived_at", "site", "line", "fields", "seconds"]


def click_report(spark: SparkSession, data_dir: str, size: str = "5 milliseconds") -> DataFrame:
    """The whole US click report as one table tagged by ``metric``: window counts, their
    per-site maximum and minimum, truncated mean seconds, and running distinct lines.

    The feed is read once: its distinct US records are kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    us = us_clicks(spark, data_dir, *REPORT_COLUMNS).checkpoint()
    counts = site_window_counts(us, size)
    windowed = {
        "clicks": counts.select("site", "window_start", F.col("clicks").alias("value")),
        "max_clicks": _nested(us, size, size, ["site"], True).select("site", "window_start",
                                                                     F.col("clicks").alias("value")),
        "min_clicks": _nested(us, size, size, ["site"], False).select("site", "window_start",
                                                                      F.col("clicks").alias("value")),
        "avg_seconds": site_window_avg_time(us, size).select("site", "window_start",
                                                             F.col("avg_seconds").alias("value")),
    }
    tagged = union_routes(windowed, "metric").select(
        "metric", "site", "window_start", F.lit(None).cast("long").alias("seq"), "value"
    )
    distinct = running_distinct_count(us.select("seq", "site", "line"), ["site"], "seq", "line", "value")
    lines = distinct.select(F.lit("distinct_lines").alias("metric"), "site",
                            F.lit(None).cast("timestamp").alias("window_start"), "seq", "value")
    return tagged.unionByName(lines)


LANDED_COLUMNS = ["seq", "arrived_at", "user", "network", "ip", "country", "site", "seconds"]


def landed_clicks(clicks: DataFrame) -> DataFrame:
    """Valid distinct records of parsed click rows: six fields and a valid seconds field."""
    valid = clicks.where((F.col("fields") >= 6) & F.col("seconds").isNotNull())
    return one_per_seq(valid.select(*LANDED_COLUMNS))


def click_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed as a typed table of distinct valid records."""
    return landed_clicks(click_records(spark, data_dir))


def click_daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and site, over all countries: visits, distinct users and total seconds."""
    clicks = click_records(spark, data_dir, padded_seconds=True).where(F.col("fields") >= 5)
    clicks = one_per_seq(clicks.select("seq", "arrived_at", "site", "user", "seconds"))
    return clicks.groupBy(utc_day("arrived_at").alias("day"), "site").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("user").alias("users"),
        F.sum(F.col("seconds").cast("long")).alias("seconds_total"),
    )


def click_approx_distinct_users(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Per site: exact visit count and an approximate distinct-user count.

    HyperLogLog++ with relative standard deviation ``relative_error`` (1% by default); its
    sketches merge by register maximum, so the estimate does not depend on how rows are
    partitioned, and each task ships one fixed-size sketch per site.
    """
    clicks = one_per_seq(click_records(spark, data_dir).where(F.col("fields") >= 5).select("seq", "site", "user"))
    return clicks.groupBy("site").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user", relative_error).alias("approx_users"),
    )


def click_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per site: record count and approximate median and 95th percentile of seconds spent.

    The quantile sketch keeps a rank error of at most ``records / accuracy`` positions (0.1% by
    default, a tenth of the 1% allowed); its size grows with ``accuracy``, not with the site's
    record count, and sketches merge across tasks.
    """
    clicks = one_per_seq(
        click_records(spark, data_dir, padded_seconds=True)
        .where((F.col("fields") >= 6) & F.col("seconds").isNotNull())
        .select("seq", "site", "seconds")
    )
    out = clicks.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("seconds", [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select("site", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def click_user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits split into sessions by more than ``gap_minutes`` of landing time."""
    clicks = one_per_seq(
        click_records(spark, data_dir)
        .where((F.col("fields") >= 5) & (F.col("user") != ""))
        .select("seq", "arrived_at", "user", "site")
    )
    plan = feed_range_plan(spark, data_dir, "click_lines", "arrived_at")
    return sessions(clicks, ["user"], "arrived_at", gap_minutes * 60 * 1_000_000,
                    {"clicks": F.count(F.lit(1)), "sites": F.countDistinct("site")}, tiebreak=["seq"], plan=plan)


def click_top_sites_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` sites with the most US visits, ranked (ties by site)."""
    us = us_clicks(spark, data_dir, "arrived_at", "site")
    daily = us.groupBy(utc_day("arrived_at").alias("day"), "site").agg(F.count(F.lit(1)).alias("clicks"))
    top = top_k_per_group(daily, ["day"], [F.col("clicks").desc(), F.col("site").asc()], k, "rank",
                          spread_by=F.col("site"))
    return top.select("day", "rank", "site", "clicks")


def click_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per health class: repeated deliveries, then blank, short, bad seconds, extra
    fields and valid lines (first matching class). The rows add up to the feed's row count."""
    per_seq = read_feed(spark, data_dir, "click_lines", ["seq", "line"]).groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("line").alias("line")
    )
    f = split_fields("line")
    fields = field_count(f)
    reason = (
        F.when(F.col("line").rlike(r"\A\s*\z"), "blank")
        .when(fields < 6, "short")
        .when(parse_int(field(f, 5)).isNull(), "bad_seconds")
        .when(fields > 6, "extra_fields")
        .otherwise("valid")
    )
    classes = per_seq.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    repeats = per_seq.agg(F.sum(F.col("copies") - 1).alias("rows")).select(
        F.lit("repeated_delivery").alias("reason"), "rows"
    )
    return classes.unionByName(repeats).where(F.col("rows") > 0)


def click_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per exact country text, with its trimmed upper-case form and whether
    the text already is that form: it sizes what an exact country filter leaves out."""
    records = one_per_seq(click_records(spark, data_dir).where(F.col("fields") >= 5).select("seq", "country"))
    normalized = F.upper(F.trim(F.col("country")))
    return records.groupBy("country").agg(F.count(F.lit(1)).alias("records")).select(
        "country",
        F.upper(F.trim(F.col("country"))).alias("normalized"),
        (F.col("country") == normalized).alias("exact"),
        "records",
    )


def run_click_report(spark: SparkSession, data_dir: str, out_dir: str, size: str = "5 milliseconds") -> None:
    """Read the feed once into a staged table of distinct US records (in the shared checkpoint
    folder, which also cuts the lineage), then write each metric of the report to its own text
    output, replacing earlier runs."""
    staged = f"{new_work_dir(spark, 'click-report')}/us_clicks"
    us_clicks(spark, data_dir, *REPORT_COLUMNS).write.mode("overwrite").parquet(staged)
    us = spark.read.parquet(staged)
    counts = site_window_counts(us, size)
    write_lines(counts, tuple_text("site", "clicks"), f"{out_dir}/clicks", single_file=True)
    write_lines(_nested(us, size, size, ["site"], True), tuple_text("site", "clicks"), f"{out_dir}/max_clicks",
                single_file=True)
    write_lines(_nested(us, size, size, ["site"], False), tuple_text("site", "clicks"), f"{out_dir}/min_clicks",
                single_file=True)
    write_lines(site_window_avg_time(us, size), tuple_text("site", "avg_seconds"), f"{out_dir}/avg_seconds",
                single_file=True)
    distinct = running_distinct_count(us.select("seq", "site", "line"), ["site"], "seq", "line", "distinct_lines")
    write_lines(distinct, tuple_text("site", "distinct_lines"), f"{out_dir}/distinct_lines")


def run_click_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Load the feed into the typed click table (replacing it) and quarantine bad lines."""
    parsed = one_per_seq(click_records(spark, data_dir))
    valid = (F.col("fields") >= 6) & F.col("seconds").isNotNull()
    write_typed_and_quarantine(parsed, valid, LANDED_COLUMNS, f"{out_dir}/clicks")


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_CLICKS = """
WITH d AS (SELECT DISTINCT seq, arrived_at, line FROM click_lines),
f AS (SELECT seq, arrived_at, line, string_split(line, ',') AS a FROM d),
c AS (
  SELECT seq, arrived_at, line, len(a) AS n, a[1] AS user, a[2] AS network, a[3] AS ip, a[4] AS country,
         a[5] AS site, a[6] AS seconds_text,
         CASE WHEN regexp_full_match(a[6], '[+-]?[0-9]+') THEN TRY_CAST(a[6] AS INTEGER) END AS seconds,
         TRY_CAST(regexp_extract(a[6], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS seconds_padded,
         epoch_us(arrived_at) AS us
  FROM f
),
us AS (SELECT * FROM c WHERE n >= 5 AND country = 'US')
"""

CLICK_SITE_WINDOW_COUNTS_SQL = _CLICKS + """
SELECT site, make_timestamp((us // 5000) * 5000) AS window_start, make_timestamp((us // 5000) * 5000 + 5000) AS window_end,
       COUNT(*) AS clicks
FROM us GROUP BY site, us // 5000
"""

CLICK_LATE_WINDOWS_SQL = _CLICKS + """
, b AS (SELECT batch, MAX(epoch_us(arrived_at)) AS latest FROM click_lines JOIN click_batches USING (seq) GROUP BY batch),
w AS (SELECT batch, MAX(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM b)
SELECT site, make_timestamp((us // 5000) * 5000) AS window_start, make_timestamp((us // 5000) * 5000 + 5000) AS window_end,
       COUNT(*) AS late_clicks
FROM us JOIN click_batches USING (seq) JOIN w USING (batch) WHERE seen >= (us // 5000) * 5000 + 5000
GROUP BY site, us // 5000
"""

CLICK_SITE_WINDOW_AVG_TIME_SQL = _CLICKS + """
, g AS (
  SELECT site, us // 5000 AS w, COUNT(*) AS records, CAST(SUM(seconds) AS BIGINT) AS s
  FROM us WHERE n >= 6 AND seconds IS NOT NULL GROUP BY site, us // 5000
)
SELECT site, make_timestamp(w * 5000) AS window_start, make_timestamp(w * 5000 + 5000) AS window_end, records,
       CAST(CASE WHEN s >= 0 THEN s // records ELSE -((-s) // records) END AS BIGINT) AS avg_seconds
FROM g
"""

_INNER = """
, inner_counts AS (
  SELECT site, (us // 5000) * 5000 AS inner_us, COUNT(*) AS clicks FROM us GROUP BY site, us // 5000
),
nested AS (SELECT *, ((inner_us + 5000 - 1) // 5000) * 5000 AS outer_us FROM inner_counts)
"""

CLICK_SITE_WINDOW_MAX_COUNT_SQL = _CLICKS + _INNER + """
, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site, outer_us ORDER BY clicks DESC, inner_us) AS r FROM nested
)
SELECT site, make_timestamp(outer_us) AS window_start, make_timestamp(inner_us) AS inner_start, clicks
FROM ranked WHERE r = 1
"""

CLICK_SITE_WINDOW_MIN_COUNT_SQL = _CLICKS + _INNER + """
, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site, outer_us ORDER BY clicks ASC, inner_us) AS r FROM nested
)
SELECT site, make_timestamp(outer_us) AS window_start, make_timestamp(inner_us) AS inner_start, clicks
FROM ranked WHERE r = 1
"""

CLICK_BUSIEST_SITE_PER_WINDOW_SQL = _CLICKS + _INNER + """
, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY outer_us ORDER BY clicks DESC, inner_us, site) AS r FROM nested
)
SELECT make_timestamp(outer_us) AS window_start, site, make_timestamp(inner_us) AS inner_start, clicks
FROM ranked WHERE r = 1
"""

_DISTINCT_SO_FAR = """
, firsts AS (SELECT site, {v} AS v, MIN(seq) AS first_seq FROM us GROUP BY site, {v})
SELECT us.seq, us.site,
       CAST(SUM(CASE WHEN us.seq = firsts.first_seq THEN 1 ELSE 0 END)
            OVER (PARTITION BY us.site ORDER BY us.seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS {name}
FROM us JOIN firsts ON us.site = firsts.site AND us.{v} = firsts.v
"""

CLICK_RUNNING_DISTINCT_LINES_SQL = _CLICKS + _DISTINCT_SO_FAR.format(v="line", name="distinct_lines")

CLICK_RUNNING_DISTINCT_USERS_SQL = _CLICKS + _DISTINCT_SO_FAR.format(v="user", name="distinct_users")

CLICK_REPORT_SQL = _CLICKS + _INNER + """
, mx AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY site, outer_us ORDER BY clicks DESC, inner_us) AS r FROM nested),
mn AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY site, outer_us ORDER BY clicks ASC, inner_us) AS r FROM nested),
av AS (
  SELECT site, us // 5000 AS w, COUNT(*) AS records, CAST(SUM(seconds) AS BIGINT) AS s
  FROM us WHERE n >= 6 AND seconds IS NOT NULL GROUP BY site, us // 5000
),
firsts AS (SELECT site, line, MIN(seq) AS first_seq FROM us GROUP BY site, line),
dl AS (
  SELECT us.seq, us.site,
         CAST(SUM(CASE WHEN us.seq = firsts.first_seq THEN 1 ELSE 0 END)
              OVER (PARTITION BY us.site ORDER BY us.seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS v
  FROM us JOIN firsts ON us.site = firsts.site AND us.line = firsts.line
)
SELECT 'clicks' AS metric, site, make_timestamp(inner_us) AS window_start, CAST(NULL AS BIGINT) AS seq,
       clicks AS value FROM inner_counts
UNION ALL SELECT 'max_clicks', site, make_timestamp(outer_us), NULL, clicks FROM mx WHERE r = 1
UNION ALL SELECT 'min_clicks', site, make_timestamp(outer_us), NULL, clicks FROM mn WHERE r = 1
UNION ALL SELECT 'avg_seconds', site, make_timestamp(w * 5000), NULL,
       CAST(CASE WHEN s >= 0 THEN s // records ELSE -((-s) // records) END AS BIGINT) FROM av
UNION ALL SELECT 'distinct_lines', site, NULL, seq, v FROM dl
"""

CLICK_LANDING_INGEST_SQL = _CLICKS + """
SELECT seq, arrived_at, user, network, ip, country, site, seconds FROM c WHERE n >= 6 AND seconds IS NOT NULL
"""

CLICK_DAILY_SITE_SUMMARY_SQL = _CLICKS + """
SELECT CAST(arrived_at AS DATE) AS day, site, COUNT(*) AS clicks, COUNT(DISTINCT user) AS users,
       CAST(SUM(seconds_padded) AS BIGINT) AS seconds_total
FROM c WHERE n >= 5 GROUP BY CAST(arrived_at AS DATE), site
"""

CLICK_TOP_SITES_PER_DAY_SQL = _CLICKS + """
, daily AS (SELECT CAST(arrived_at AS DATE) AS day, site, COUNT(*) AS clicks FROM us GROUP BY 1, 2),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY clicks DESC, site) AS INTEGER) AS rank FROM daily)
SELECT day, rank, site, clicks FROM ranked WHERE rank <= 10
"""

CLICK_USER_SESSIONS_SQL = _CLICKS + """
, u AS (SELECT seq, us, user, site FROM c WHERE n >= 5 AND user <> ''),
o AS (SELECT *, LAG(us) OVER (PARTITION BY user ORDER BY us, seq) AS prev FROM u),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR us - prev > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user, make_timestamp(MIN(us)) AS session_start, make_timestamp(MAX(us) + 1800000000) AS session_end,
       COUNT(*) AS clicks, COUNT(DISTINCT site) AS sites
FROM s GROUP BY user, sid
"""

CLICK_COUNTRY_SPELLINGS_SQL = _CLICKS + """
SELECT country, upper(trim(country)) AS normalized, country = upper(trim(country)) AS exact, COUNT(*) AS records
FROM c WHERE n >= 5 GROUP BY country
"""

CLICK_LINE_QUALITY_REPORT_SQL = """
WITH per_seq AS (SELECT seq, COUNT(*) AS copies, MIN(line) AS line FROM click_lines GROUP BY seq),
f AS (SELECT seq, line, string_split(line, ',') AS a FROM per_seq),
classed AS (
  SELECT CASE
    WHEN regexp_full_match(line, '\\s*') THEN 'blank'
    WHEN len(a) < 6 THEN 'short'
    WHEN NOT regexp_full_match(a[6], '[+-]?[0-9]+') OR TRY_CAST(a[6] AS INTEGER) IS NULL THEN 'bad_seconds'
    WHEN len(a) > 6 THEN 'extra_fields'
    ELSE 'valid' END AS reason
  FROM f
),
u AS (
  SELECT reason, COUNT(*) AS rows FROM classed GROUP BY reason
  UNION ALL SELECT 'repeated_delivery', CAST(SUM(copies - 1) AS BIGINT) FROM per_seq
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM u WHERE rows > 0
"""
