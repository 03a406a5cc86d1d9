"""Consecutive blocks of N records per key, folded and reset after each block.

Within a key, records are numbered 1, 2, 3... in ascending ``order`` (a distributed running
count, see ``cumulative``); record i belongs to block ``(i - 1) div n``. Each complete block
becomes one row; an unfinished last block emits nothing. A block never holds more than ``n``
records, so collecting one block's values is bounded by ``n``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import spaced_values
from tidemark.operators.scan import Agg, RangePlan, cumulative


def numbered_blocks(
    df: DataFrame, keys: Sequence[str], order: str, n: int, rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Add ``block`` (0-based) to every record: its block within the key."""
    numbered = cumulative(df, keys, order, [Agg("_block_row", "count")], rows_per_range=rows_per_range, plan=plan)
    return numbered.withColumn("block", F.floor((F.col("_block_row") - 1) / n).cast("long")).drop("_block_row")


def complete_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int,
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """One row per complete block: keys, block, ``block_sum`` (64-bit), ``last_<order>``, and
    ``block_values``, the block's values in order (an array of at most ``n`` values)."""
    blocks = numbered_blocks(df, keys, order, n, rows_per_range, plan)
    grouped = blocks.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_size"),
        F.sum(F.col(value).cast("long")).alias("block_sum"),
        F.max(order).alias(f"last_{order}"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("_items"),
    )
    return (
        grouped.where(F.col("_size") == n)
        .withColumn("block_values", F.transform("_items", lambda item: item["v"]))
        .drop("_size", "_items")
    )


def block_sums(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 10, **kw) -> DataFrame:
    """Per key, the 64-bit sum of each complete block of ``n`` values, with its last order."""
    return complete_blocks(df, keys, order, value, n, **kw).drop("block_values")


def block_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int = 10,
    reducer: Callable[[Column, Column], Column] | None = None,
    **kw,
) -> DataFrame:
    """Per key, each complete block of ``n`` values folded in order by ``reducer``.

    ``reducer(acc, x)`` is a column function such as ``lambda a, b: a + b`` (the default). The
    fold starts from the block's first value. Adds ``block_value``.
    """
    reducer = reducer or (lambda acc, x: acc + x)
    blocks = complete_blocks(df, keys, order, value, n, **kw)
    values = F.col("block_values")
    folded = F.aggregate(F.slice(values, 2, n), F.element_at(values, 1), reducer)
    return blocks.withColumn("block_value", folded).drop("block_values", "block_sum")


def block_lists(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 10, **kw) -> DataFrame:
    """Per key, each complete block of ``n`` values as text, each value preceded by one space
    (`` 0 2 4``), with its 64-bit sum. Adds ``values_text`` and ``block_sum``."""
    blocks = complete_blocks(df, keys, order, value, n, **kw)
    return blocks.withColumn("values_text", spaced_values(F.col("block_values"))).drop("block_values")
