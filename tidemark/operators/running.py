"""Keyed running aggregates that emit one row per input row.

Each function adds columns to every row: the aggregate of its key's rows so far, in ascending
``order`` (a column unique within each key, such as a sequence number). The work is done by
``cumulative``, which spreads hot keys over order ranges.

Conventions follow per-record stream folding:

* ``sum``, ``min`` and ``max`` carry other fields (``carry``) from the key's **first** record;
* ``min_by`` / ``max_by`` return the whole record holding the extreme so far, the earliest
  record winning ties;
* the distinct count counts each value once, from its first occurrence on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, RangePlan, cumulative, range_plan, spread

_FIRST = "_first_record"
_BEST = "_best_record"


def _first_record(order: str, carry: Sequence[str]) -> Agg:
    return Agg(_FIRST, "min", F.struct(F.col(order).alias("_o"), *[F.col(c) for c in carry]))


def _with_carry(df: DataFrame, carry: Sequence[str], prefix: str) -> DataFrame:
    out = df
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col(f"{_FIRST}.{c}"))
    return out.drop(_FIRST)


def running_count(
    df: DataFrame, keys: Sequence[str], order: str, name: str = "count", rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Number of the key's rows so far, this one included."""
    return cumulative(df, keys, order, [Agg(name, "count")], rows_per_range=rows_per_range, plan=plan)


def running_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    kind: str,
    value: str,
    name: str,
    carry: Sequence[str] = (),
    carry_prefix: str = "first_",
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Running ``sum``, ``min`` or ``max`` of ``value``; ``carry`` fields of the first record.

    Sums widen to 64 bits. Carried fields are added as ``<carry_prefix><field>``.
    """
    expr = F.col(value).cast("long") if kind == "sum" else F.col(value)
    aggs = [Agg(name, kind, expr)]
    if carry:
        aggs.append(_first_record(order, carry))
    out = cumulative(df, keys, order, aggs, rows_per_range=rows_per_range, plan=plan)
    return _with_carry(out, carry, carry_prefix) if carry else out


def running_extreme_record(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    payload: Sequence[str],
    largest: bool,
    prefix: str = "best_",
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """The record with the smallest (or largest) ``value`` so far; the earliest wins ties.

    Adds ``<prefix><order>``, ``<prefix><value>`` and ``<prefix><field>`` for each payload
    field. ``order`` must be numeric so ties can be broken toward the earliest record.
    """
    o = F.col(order).cast("long")
    tie = -o if largest else o
    record = F.struct(F.col(value).alias("_v"), tie.alias("_t"), o.alias("_o"), *[F.col(c) for c in payload])
    out = cumulative(df, keys, order, [Agg(_BEST, "max" if largest else "min", record)], rows_per_range=rows_per_range, plan=plan)
    out = out.withColumn(f"{prefix}{order}", F.col(f"{_BEST}._o")).withColumn(f"{prefix}{value}", F.col(f"{_BEST}._v"))
    for c in payload:
        out = out.withColumn(f"{prefix}{c}", F.col(f"{_BEST}.{c}"))
    return out.drop(_BEST)


def running_avg(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "avg",
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Floating-point mean of ``value`` so far: 64-bit sum over the count."""
    out = cumulative(
        df, keys, order,
        [Agg("_run_sum", "sum", F.col(value).cast("long")), Agg("_run_n", "count")],
        rows_per_range=rows_per_range, plan=plan,
    )
    return out.withColumn(name, F.col("_run_sum").cast("double") / F.col("_run_n")).drop("_run_sum", "_run_n")


def first_seen(
    df: DataFrame, keys: Sequence[str], value: Column | str, order: str, name: str = "first_seen", rows: int = 0
) -> DataFrame:
    """Flag (1 or 0) the row where each (keys, value) pair occurs for the first time.

    The first occurrences are found by a grouped minimum of ``order``, which aggregates
    partially before its shuffle, so a frequent value costs no more than a rare one. ``order``
    must be unique within a key: a row is found again by it, with a hash of its value instead of
    the value, which may be a long text. Null values are never flagged.
    ``rows``, about how many there are, lets the number of tasks grow with them.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    code = F.xxhash64("_seen_value").alias("_seen_code")
    staged = df.withColumn("_seen_value", value_col)
    firsts = (
        staged.where(F.col("_seen_value").isNotNull())
        .groupBy(*keys, "_seen_value")
        .agg(F.min(order).alias(order))
        .select(*keys, order, code, F.lit(1).alias(name))
    )
    row = [*keys, order, "_seen_code"]
    joined = spread(staged.select(*df.columns, code), rows, row).join(firsts, on=row, how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0))).drop("_seen_code")


def running_distinct_count(
    df: DataFrame, keys: Sequence[str], order: str, value: Column | str, name: str = "distinct",
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Exact number of distinct ``value`` so far per key, emitted for repeats too."""
    plan = plan or range_plan(df, order, rows_per_range)
    flagged = first_seen(df, keys, value, order, "_first_seen", plan.rows)
    out = cumulative(flagged, keys, order, [Agg(name, "sum", F.col("_first_seen").cast("long"))], rows_per_range=rows_per_range, plan=plan)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")).drop("_first_seen")


def count_trigger(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    every: int,
    carry: Sequence[str] = (),
    sum_name: str = "value_sum",
    count_name: str = "records",
    carry_prefix: str = "first_",
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """On every ``every``-th record of a key, its cumulative sum and count (never reset).

    Carried fields come from the key's first record. Keys with fewer records emit nothing.
    """
    aggs = [Agg(sum_name, "sum", F.col(value).cast("long")), Agg(count_name, "count")]
    if carry:
        aggs.append(_first_record(order, carry))
    out = cumulative(df, keys, order, aggs, rows_per_range=rows_per_range, plan=plan)
    out = out.where(F.col(count_name) % every == 0)
    return _with_carry(out, carry, carry_prefix) if carry else out
