"""Integer jobs: typed values, parity routing and the step-until-target iteration.

A number line is valid when the whole line is a valid INT: an optional sign and ASCII digits
within 32 bits. The iteration's seeds accept white space around the number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_int
from tidemark.operators import iterate_until, parity_routes, tag_routes
from tidemark.operators.iterate import IterationResult
from tidemark.sinks import fan_out, write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed


def parse_number_lines(lines: DataFrame, padded: bool = False) -> DataFrame:
    """``seq, line, n, valid`` for every number line."""
    n = parse_int("line", 32, padded=padded)
    return lines.select("seq", "line", n.alias("n"), n.isNotNull().alias("valid"))


def number_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid integer lines as (seq, n)."""
    return parse_number_lines(read_feed(spark, data_dir, "number_lines")).where("valid").select("seq", "n")


def number_parity_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routes in one table: seq, route, n and n_text (set on the even route only)."""
    n, text = F.col("n"), F.lit(None).cast("string")
    return tag_routes(number_typed_values(spark, data_dir), {
        "main": (F.lit(True), ["seq", n, text.alias("n_text")]),
        "even": (n % 2 == 0, ["seq", n, n.cast("string").alias("n_text")]),
        "odd": (n % 2 != 0, ["seq", n, text.alias("n_text")]),
    }).select("seq", "route", "n", "n_text")


def seeds(spark: SparkSession, data_dir: str, modulus: int = 11) -> DataFrame:
    """One seed per valid number line: its non-negative remainder modulo ``modulus``."""
    numbers = parse_number_lines(read_feed(spark, data_dir, "number_lines"), padded=True).where("valid")
    return numbers.select("seq", F.pmod(F.col("n"), F.lit(modulus)).cast("long").alias("value"),
                          F.lit(0).alias("steps"))


def step_to_target(spark: SparkSession, data_dir: str, target: int = 10, max_rounds: int = 20) -> IterationResult:
    """Add 1 to value and steps until value equals ``target``; fails past ``max_rounds``."""
    return iterate_until(
        seeds(spark, data_dir),
        step=lambda df: df.select("seq", (F.col("value") + 1).alias("value"), (F.col("steps") + 1).alias("steps")),
        done=lambda df: F.col("value") == target,
        max_rounds=max_rounds,
    )


def iterate_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed stepped to the target: (seq, value, steps)."""
    return step_to_target(spark, data_dir).finished.select("seq", "value", F.col("steps").cast("int"))


def iterate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate row fed back for another round: (seq, value, steps)."""
    return step_to_target(spark, data_dir).trace.select("seq", "value", F.col("steps").cast("int"))


def run_number_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed numbers (with quarantine), the even and odd routes, and the iteration."""
    parsed = parse_number_lines(read_feed(spark, data_dir, "number_lines"))
    write_typed_and_quarantine(parsed, F.col("valid"), ["seq", "n"], f"{out_dir}/typed")
    fan_out(number_typed_values(spark, data_dir), [
        lambda df: write_lines(parity_routes(df)["even"], F.col("n_text"), f"{out_dir}/even"),
        lambda df: write_lines(parity_routes(df)["odd"], F.col("n").cast("string"), f"{out_dir}/odd"),
    ])
    result = step_to_target(spark, data_dir)
    result.finished.write.mode("overwrite").parquet(f"{out_dir}/iterate_finished")
    result.trace.write.mode("overwrite").parquet(f"{out_dir}/iterate_trace")


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

NUMBER_TYPED_VALUES_SQL = """
SELECT seq, TRY_CAST(line AS INTEGER) AS n FROM number_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
"""

NUMBER_PARITY_ROUTES_SQL = """
WITH v AS (
  SELECT seq, TRY_CAST(line AS INTEGER) AS n FROM number_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
SELECT seq, 'main' AS route, n, CAST(NULL AS VARCHAR) AS n_text FROM v
UNION ALL SELECT seq, 'even', n, CAST(n AS VARCHAR) FROM v WHERE n % 2 = 0
UNION ALL SELECT seq, 'odd', n, CAST(NULL AS VARCHAR) FROM v WHERE n % 2 <> 0
"""

_SEEDS = """
WITH recursive_seed AS (
  SELECT seq, CAST(((TRY_CAST(regexp_extract(line, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) % 11) + 11) % 11 AS BIGINT) AS s
  FROM number_lines
  WHERE regexp_full_match(line, '\\s*[+-]?[0-9]+\\s*')
    AND TRY_CAST(regexp_extract(line, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) IS NOT NULL
)
"""

ITERATE_TO_TARGET_SQL = _SEEDS + """
SELECT seq, CAST(10 AS BIGINT) AS value, CAST(10 - s AS INTEGER) AS steps FROM recursive_seed
"""

ITERATE_TRACE_SQL = _SEEDS + """
SELECT seq, s + i AS value, CAST(i AS INTEGER) AS steps
FROM recursive_seed, range(1, 10) AS r(i)
WHERE s + i < 10
"""
