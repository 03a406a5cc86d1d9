"""Plain text sources and generated sequences.

Text files carry no order of their own; where a job needs one, the batch reader attaches the
file and the position of each line so the order is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read text files as one row per line (column ``value``).

    With ``with_order`` the rows also carry ``source_file`` and ``line_no``, the exact 0-based line
    number in its file. Large files are still read in parts: the lines of each part are counted
    first, and a part's numbers begin after those of the parts before it.
    """
    lines = spark.read.text(path)
    if not with_order:
        return lines
    # Row ids rise by one from line to line within a part, and are the same in both reads.
    lines = lines.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), "value")
    parts = lines.groupBy("source_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    number = F.col("_before") + F.col("_id") - F.col("_first")
    return lines.join(parts, ["source_file", "_start"]).select("source_file", number.alias("line_no"), "value")


def read_text_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read text files landing in ``directory`` as a stream of lines (column ``value``).

    New files are picked up as they land; progress lives in the query checkpoint, so a
    restarted query resumes where it stopped. Run with ``trigger(availableNow=True)`` to read
    what is there and end.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(directory)


def sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The integers ``first`` to ``last`` inclusive, as column ``value`` (BIGINT)."""
    return spark.range(first, last + 1).withColumnRenamed("id", "value")
