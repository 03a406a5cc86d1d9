"""Cab trip jobs: typed trips, the busiest destination and mean passengers per place or driver.

A cab line is ``cab_id,plate,cab_type,driver,on_trip,pickup,destination,passengers``. A trip is
on-trip when ``on_trip`` equals ``yes`` in any case (no trimming). Passengers are parsed only for
on-trip lines and are 0 otherwise. Place and driver texts are compared exactly.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; ``run_*`` functions also write the
text outputs, replacing the previous run's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import field, field_count, parse_int, split_fields, tuple_text
from tidemark.operators import group_avg, group_sum, top_row_by
from tidemark.sinks import write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed


def parse_cab_lines(lines: DataFrame) -> DataFrame:
    """Typed trip columns for every cab line, with ``valid`` and ``counts`` flags.

    ``valid``: at least seven fields, and for on-trip lines an eighth field that is a valid INT.
    ``counts``: an on-trip line with all eight fields and valid passengers; only these feed the
    passenger statistics.
    """
    f = split_fields("line")
    on_trip = F.coalesce(F.lower(field(f, 4)) == "yes", F.lit(False))
    parsed = parse_int(field(f, 7))
    has_passengers = (field_count(f) >= 8) & parsed.isNotNull()
    valid = (field_count(f) >= 7) & (~on_trip | has_passengers)
    keep = [c for c in ("seq", "line") if c in lines.columns]
    return lines.select(
        *keep,
        field(f, 0).alias("cab_id"),
        field(f, 1).alias("plate"),
        field(f, 2).alias("cab_type"),
        field(f, 3).alias("driver"),
        on_trip.alias("on_trip"),
        field(f, 5).alias("pickup"),
        field(f, 6).alias("destination"),
        F.when(on_trip, parsed).otherwise(F.lit(0)).alias("passengers"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(on_trip & has_passengers, F.lit(False)).alias("counts"),
    )


def counted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-trip records with readable passengers: the input of the passenger statistics."""
    return parse_cab_lines(read_feed(spark, data_dir, "cab_lines", ["line"])).where("counts")


TYPED_COLUMNS = ["seq", "cab_id", "plate", "cab_type", "driver", "on_trip", "pickup", "destination", "passengers"]


def cab_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid cab line as a typed trip record; repeated line texts stay separate rows."""
    parsed = parse_cab_lines(read_feed(spark, data_dir, "cab_lines"))
    return parsed.where("valid").select(*TYPED_COLUMNS)


def cab_top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination that received the most passengers on on-trip records.

    One row (destination, passengers); ties go to the smallest destination text. Sums are
    partial per task before the shuffle, and the top row is a per-partition top-1 and merge.
    """
    totals = group_sum(counted_trips(spark, data_dir), ["destination"], "passengers", "passengers")
    return top_row_by(totals, "passengers", ["destination"])


def cab_avg_passengers_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per on-trip record for each pickup place."""
    return group_avg(counted_trips(spark, data_dir), ["pickup"], "passengers", "avg_passengers")


def cab_avg_passengers_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per on-trip record for each driver name (exact text)."""
    return group_avg(counted_trips(spark, data_dir), ["driver"], "passengers", "avg_passengers")


def cab_driver_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver names written in more than one way (case or spacing), over valid trip records.

    One row per normalised name (lower case, runs of white space made one space, trimmed)
    with two or more exact spellings: the number of spellings and of records. Exact-text
    grouping, as in the passenger statistics, counts these as different drivers.
    """
    trips = cab_typed_trips(spark, data_dir)
    name = F.trim(F.regexp_replace(F.lower(F.col("driver")), r"\s+", " "))
    return (
        trips.groupBy(name.alias("driver_key"))
        .agg(F.countDistinct("driver").alias("spellings"), F.count(F.lit(1)).alias("records"))
        .where(F.col("spellings") >= 2)
    )


def run_cab_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cab outputs below ``out_dir``, replacing earlier runs.

    ``typed`` (valid trips and quarantined lines), ``top_destination``, ``avg_by_pickup`` and
    ``avg_by_driver`` (tuple text lines, one file each).
    """
    parsed = parse_cab_lines(read_feed(spark, data_dir, "cab_lines"))
    write_typed_and_quarantine(parsed, F.col("valid"), TYPED_COLUMNS, f"{out_dir}/typed")
    top = cab_top_destination(spark, data_dir)
    write_lines(top, tuple_text("destination", "passengers"), f"{out_dir}/top_destination", single_file=True)
    pickup = cab_avg_passengers_by_pickup(spark, data_dir)
    write_lines(pickup, tuple_text("pickup", "avg_passengers"), f"{out_dir}/avg_by_pickup", single_file=True)
    driver = cab_avg_passengers_by_driver(spark, data_dir)
    write_lines(driver, tuple_text("driver", "avg_passengers"), f"{out_dir}/avg_by_driver", single_file=True)


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_CAB_COUNTED = """
WITH f AS (SELECT seq, string_split(line, ',') AS a FROM cab_lines),
counted AS (
  SELECT a[4] AS driver, a[6] AS pickup, a[7] AS destination, TRY_CAST(a[8] AS INTEGER) AS passengers
  FROM f
  WHERE len(a) >= 8 AND lower(a[5]) = 'yes'
    AND regexp_full_match(a[8], '[+-]?[0-9]+') AND TRY_CAST(a[8] AS INTEGER) IS NOT NULL
)
"""

CAB_TOP_DESTINATION_SQL = _CAB_COUNTED + """
SELECT destination, CAST(SUM(passengers) AS BIGINT) AS passengers
FROM counted GROUP BY destination
ORDER BY passengers DESC, destination ASC LIMIT 1
"""

CAB_AVG_PASSENGERS_BY_PICKUP_SQL = _CAB_COUNTED + """
SELECT pickup, CAST(SUM(passengers) AS DOUBLE) / COUNT(*) AS avg_passengers FROM counted GROUP BY pickup
"""

CAB_AVG_PASSENGERS_BY_DRIVER_SQL = _CAB_COUNTED + """
SELECT driver, CAST(SUM(passengers) AS DOUBLE) / COUNT(*) AS avg_passengers FROM counted GROUP BY driver
"""

CAB_TYPED_TRIPS_SQL = """
WITH f AS (SELECT seq, string_split(line, ',') AS a FROM cab_lines),
p AS (
  SELECT seq, a, len(a) AS n, coalesce(lower(a[5]) = 'yes', false) AS on_trip,
         CASE WHEN regexp_full_match(a[8], '[+-]?[0-9]+') THEN TRY_CAST(a[8] AS INTEGER) END AS pass
  FROM f
)
SELECT seq, a[1] AS cab_id, a[2] AS plate, a[3] AS cab_type, a[4] AS driver, on_trip,
       a[6] AS pickup, a[7] AS destination,
       CASE WHEN on_trip THEN pass ELSE 0 END AS passengers
FROM p
WHERE n >= 7 AND (NOT on_trip OR (n >= 8 AND pass IS NOT NULL))
"""

CAB_DRIVER_SPELLINGS_SQL = f"""
WITH trips AS ({CAB_TYPED_TRIPS_SQL})
SELECT trim(regexp_replace(lower(driver), '\\s+', ' ', 'g')) AS driver_key,
       COUNT(DISTINCT driver) AS spellings, COUNT(*) AS records
FROM trips GROUP BY 1 HAVING COUNT(DISTINCT driver) >= 2
"""
