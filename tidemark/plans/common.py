"""Helpers shared by the feed jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.operators.scan import RangePlan, range_plan
from tidemark.sources import read_feed


def feed_range_plan(spark: SparkSession, data_dir: str, feed: str, column: str) -> RangePlan:
    """Order ranges for running scans, sized from a one-column scan of the raw feed.

    Reading only ``column`` of the raw table costs a fraction of recomputing the parsed,
    de-duplicated rows a job scans; the ranges only need the column's spread and row count.
    """
    return range_plan(read_feed(spark, data_dir, feed, [column]), column)
