"""Word jobs over name lines: the count of lines starting with ``N`` and its running form.

A line counts when its first character is the capital Latin letter ``N`` (case-sensitive, no
trimming). Lines are not split: each whole line text is one token, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import joined_text
from tidemark.operators import running_count
from tidemark.plans.common import feed_range_plan
from tidemark.sinks import write_lines
from tidemark.sources import read_feed


def starts_with(prefix: str, column: str = "line"):
    """Lines whose text begins with ``prefix`` (case-sensitive)."""
    return F.col(column).startswith(prefix)


def word_count(spark: SparkSession, data_dir: str, prefix: str = "N") -> DataFrame:
    """One row per distinct counted line text: the line (``word``) and how many rows carry it."""
    lines = read_feed(spark, data_dir, "word_lines", ["line"])
    return lines.where(starts_with(prefix)).groupBy(F.col("line").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_running_count_batch(spark: SparkSession, data_dir: str, prefix: str = "N") -> DataFrame:
    """After every counted line, in ascending seq, the count of its text so far."""
    lines = read_feed(spark, data_dir, "word_lines").where(starts_with(prefix))
    words = lines.select("seq", F.col("line").alias("word"))
    plan = feed_range_plan(spark, data_dir, "word_lines", "seq")
    return running_count(words, ["word"], "seq", "count", plan=plan).select("seq", "word", "count")


def run_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``word count`` lines to one file, replacing the previous output."""
    write_lines(word_count(spark, data_dir), joined_text("word", "count"), f"{out_dir}/word_count", single_file=True)


# DuckDB SQL over the feed tables that states each job's result; the tests compare the jobs with it.

WORD_COUNT_SQL = """
SELECT line AS word, COUNT(*) AS count FROM word_lines WHERE starts_with(line, 'N') GROUP BY line
"""

WORD_RUNNING_COUNT_SQL = """
SELECT seq, line AS word, COUNT(*) OVER (PARTITION BY line ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM word_lines WHERE starts_with(line, 'N')
"""
