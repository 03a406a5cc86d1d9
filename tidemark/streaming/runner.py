"""Helpers for running feed streams to completion and closing their last windows.

Event-time windows close when the watermark passes their end, and the watermark only moves
when newer rows arrive. A finite input therefore leaves its last windows open. A job that knows
its input is complete closes it explicitly: ``close_input`` lands one marker row, far in the
future, in the job's own control folder. The job's stream reads that folder next to the data,
lets the marker advance the watermark, and drops it before any aggregation, so the marker
never reaches an output.

Filters placed after the watermark that do not test the event-time column are pushed below
it by the optimizer, into both sides of the union, where they would drop the marker. So a job
filters and parses its data first, adds the markers of ``control_stream`` afterwards, applies the
watermark, and then only drops the marker (a filter on the event-time column) before its stateful
operators.

The marker must only be landed once every data file has been processed, or it would overtake
data still waiting for a later micro-batch: ``run_and_close`` runs the stream to the end of
what has landed, lands the marker, and runs it once more.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Event time of the end-of-input marker: later than any real event.
END_OF_INPUT = dt.datetime(2999, 1, 1)


def control_stream(spark: SparkSession, control_dir: str, schema) -> DataFrame:
    """Stream of the marker rows landing in ``control_dir``; the folder is created (with an
    empty file) when it does not exist yet."""
    try:
        spark.read.schema(schema).parquet(control_dir)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("append").parquet(control_dir)
    return spark.readStream.schema(schema).parquet(control_dir)


def drop_end_marker(stream: DataFrame, time_column: str) -> DataFrame:
    """Remove marker rows; apply after the watermark so they still advance it.

    The filter tests the event-time column on purpose: a filter on other columns may be
    pushed below the watermark, which would then never see the marker.
    """
    return stream.where(F.col(time_column) < F.lit(END_OF_INPUT))


def close_input(spark: SparkSession, control_dir: str, time_column: str) -> None:
    """Declare the input complete: land one far-future marker row in ``control_dir``.

    The row holds only the event-time column; the job reads the folder with its own schema,
    so every other column of the marker is null.
    """
    marker = spark.createDataFrame([(END_OF_INPUT,)], f"{time_column} TIMESTAMP")
    marker.write.mode("append").parquet(control_dir)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def run_and_close(
    spark: SparkSession, start: Callable[[], StreamingQuery], control_dir: str, time_column: str
) -> None:
    """Process everything landed so far, declare the input complete, and let the stream emit
    its last windows. ``start`` starts the query on its checkpoint with ``availableNow``."""
    run_until_done(start())
    close_input(spark, control_dir, time_column)
    run_until_done(start())
