"""Keyed value jobs: typed values, blocks of ten per key, distinct values so far, user folds.

A keyed line is ``key,value``; both must be valid BIGINT text (optional sign and ASCII digits,
no white space). Within a key, records are ordered by ascending ``seq``. Key ``1`` alone holds
about a tenth of the feed, so every per-key scan here is range-split (see ``cumulative``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (
    block_lists,
    block_reduce,
    block_sums,
    keyed_reduce,
    parse_delimited,
    run_keyed_batch,
    running_distinct_count,
)
from tidemark.operators.stateful import BlockSumProcessor
from tidemark.plans.common import feed_range_plan
from tidemark.sinks import write_lines, write_typed_and_quarantine
from tidemark.sources import read_feed


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """``seq, line, key, value, valid`` for every keyed line."""
    return parse_delimited(lines, [("key", "bigint"), ("value", "bigint")])


def keyed_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid keyed lines as (seq, key, value)."""
    return parse_keyed_lines(read_feed(spark, data_dir, "keyed_values")).where("valid").select("seq", "key", "value")


def keyed_block_sum(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per key, the 64-bit sum of every complete block of ``n`` consecutive values."""
    return block_sums(keyed_typed_values(spark, data_dir), ["key"], "seq", "value", n,
                      plan=feed_range_plan(spark, data_dir, "keyed_values", "seq")).select(
        "key", "block", "block_sum", "last_seq"
    )


def keyed_block_reduce(spark: SparkSession, data_dir: str, n: int = 10, reducer=None) -> DataFrame:
    """Per key, every complete block of ``n`` values folded in order (addition by default)."""
    return block_reduce(keyed_typed_values(spark, data_dir), ["key"], "seq", "value", n, reducer,
                        plan=feed_range_plan(spark, data_dir, "keyed_values", "seq")).select(
        "key", "block", "block_value", "last_seq"
    )


def keyed_block_list(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per key, every complete block of ``n`` values as `` v1 v2 ...`` text with its sum."""
    return block_lists(keyed_typed_values(spark, data_dir), ["key"], "seq", "value", n,
                       plan=feed_range_plan(spark, data_dir, "keyed_values", "seq")).select(
        "key", "block", "values_text", "block_sum"
    )


def keyed_running_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every record, the number of distinct values its key has had so far."""
    values = keyed_typed_values(spark, data_dir)
    return running_distinct_count(values, ["key"], "seq", "value", "distinct_values",
                                  plan=feed_range_plan(spark, data_dir, "keyed_values", "seq")).select(
        "seq", "key", "distinct_values"
    )


USER_FOLD_SCHEMA = "key BIGINT, records BIGINT, value_sum BIGINT, value_min BIGINT, value_max BIGINT"


def sum_count_range(records: pd.DataFrame) -> pd.DataFrame:
    """An associative fold of keyed records: count, sum, smallest and largest value per key.

    Folding folded rows gives the same result as folding the records, which is what lets
    ``keyed_reduce`` fold partially before the shuffle.
    """
    return records.groupby("key", as_index=False, sort=False).agg(
        records=("records", "sum"),
        value_sum=("value_sum", "sum"),
        value_min=("value_min", "min"),
        value_max=("value_max", "max"),
    )


def keyed_user_reduce(spark: SparkSession, data_dir: str, fold=sum_count_range, schema=USER_FOLD_SCHEMA) -> DataFrame:
    """Each key's records folded by an associative function that the caller may supply."""
    values = keyed_typed_values(spark, data_dir)
    records = values.select(
        "key",
        F.lit(1).cast("long").alias("records"),
        F.col("value").alias("value_sum"),
        F.col("value").alias("value_min"),
        F.col("value").alias("value_max"),
    )
    return keyed_reduce(records, ["key"], fold, schema)


def keyed_stateful_emit(spark: SparkSession, data_dir: str, n: int = 10, processor=None) -> DataFrame:
    """A per-key stateful function run record by record in seq order.

    Without a ``processor`` of the caller's, it is the block counter: it keeps a count and a sum per
    key, emits the sum when the count reaches ``n`` and resets, which equals ``keyed_block_sum``.
    """
    processor = processor or BlockSumProcessor("key", "seq", "value", n)
    return run_keyed_batch(keyed_typed_values(spark, data_dir), processor, ["key"], "seq")


def run_keyed_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed values (with quarantine) and the block sums as text lines."""
    parsed = parse_keyed_lines(read_feed(spark, data_dir, "keyed_values"))
    write_typed_and_quarantine(parsed, F.col("valid"), ["seq", "key", "value"], f"{out_dir}/typed")
    write_lines(keyed_block_sum(spark, data_dir), F.col("block_sum").cast("string"), f"{out_dir}/block_sums")


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

_KEYED = """
WITH f AS (SELECT seq, string_split(line, ',') AS a FROM keyed_values),
v AS (
  SELECT seq, TRY_CAST(a[1] AS BIGINT) AS key, TRY_CAST(a[2] AS BIGINT) AS value FROM f
  WHERE len(a) >= 2
    AND regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(a[2], '[+-]?[0-9]+') AND TRY_CAST(a[2] AS BIGINT) IS NOT NULL
),
numbered AS (
  SELECT *, (ROW_NUMBER() OVER (PARTITION BY key ORDER BY seq) - 1) // 10 AS block FROM v
)
"""

KEYED_TYPED_VALUES_SQL = _KEYED + "SELECT seq, key, value FROM v"

KEYED_BLOCK_SUM_SQL = _KEYED + """
SELECT key, block, CAST(SUM(value) AS BIGINT) AS block_sum, MAX(seq) AS last_seq
FROM numbered GROUP BY key, block HAVING COUNT(*) = 10
"""

KEYED_BLOCK_REDUCE_SQL = _KEYED + """
SELECT key, block, CAST(SUM(value) AS BIGINT) AS block_value, MAX(seq) AS last_seq
FROM numbered GROUP BY key, block HAVING COUNT(*) = 10
"""

KEYED_BLOCK_LIST_SQL = _KEYED + """
SELECT key, block, string_agg(' ' || CAST(value AS VARCHAR), '' ORDER BY seq) AS values_text,
       CAST(SUM(value) AS BIGINT) AS block_sum
FROM numbered GROUP BY key, block HAVING COUNT(*) = 10
"""

KEYED_RUNNING_DISTINCT_VALUES_SQL = _KEYED + """,
firsts AS (SELECT key, value, MIN(seq) AS first_seq FROM v GROUP BY key, value)
SELECT v.seq, v.key,
       CAST(SUM(CASE WHEN v.seq = firsts.first_seq THEN 1 ELSE 0 END)
            OVER (PARTITION BY v.key ORDER BY v.seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS distinct_values
FROM v JOIN firsts ON v.key = firsts.key AND v.value = firsts.value
"""

KEYED_USER_REDUCE_SQL = _KEYED + """
SELECT key, COUNT(*) AS records, CAST(SUM(value) AS BIGINT) AS value_sum, MIN(value) AS value_min,
       MAX(value) AS value_max
FROM v GROUP BY key
"""

KEYED_STATEFUL_EMIT_SQL = _KEYED + """
SELECT key, block, CAST(SUM(value) AS BIGINT) AS block_sum, MAX(seq) AS last_seq
FROM numbered GROUP BY key, block HAVING COUNT(*) = 10
"""
