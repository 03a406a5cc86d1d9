"""Feed tables: raw lines as the producers sent them, one row per line.

Each feed is a Parquet table ``<name>.parquet`` in a data folder, with the producer's sequence
number ``seq``, the raw ``line`` and, for timed feeds, the landing time ``arrived_at``. Reads
select only the columns a job names, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMAS = {
    "click_lines": "seq BIGINT, arrived_at TIMESTAMP, line STRING",
    "profit_lines": "seq BIGINT, arrived_at TIMESTAMP, line STRING",
    "cab_lines": "seq BIGINT, line STRING",
    "person_lines": "seq BIGINT, line STRING",
    "place_lines": "seq BIGINT, line STRING",
    "word_lines": "seq BIGINT, line STRING",
    "keyed_values": "seq BIGINT, line STRING",
    "tick_lines": "seq BIGINT, line STRING",
    "number_lines": "seq BIGINT, line STRING",
}


def feed_path(data_dir: str, name: str) -> str:
    """Location of feed ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read feed ``name`` from ``data_dir`` as a batch DataFrame of the named columns."""
    df = spark.read.parquet(feed_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    if "arrived_at" in df.columns:
        df = df.withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
    return df


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of feed ``name`` landing in ``source_dir`` as a stream.

    Files and folders are matched by ``<name>*.parquet``, so several feeds can share a landing
    folder and a table may be one file or a folder of part files; new files are picked up as they
    land and progress is kept in the query checkpoint.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")
