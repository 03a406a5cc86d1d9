"""Per-key running aggregates in a given order, computed in parallel over order ranges.

A running aggregate needs, for every row, the aggregate of all earlier rows of its key. The
textbook plan, ``Window.partitionBy(keys).orderBy(order)``, sends each key to one task, so a key
holding a third of the rows (a hot month, site or user) becomes one long task, and a keyless
scan (a global watermark, keyless sessions) runs in a single partition.

``cumulative`` splits the order axis into ranges of about ``rows_per_range`` rows each. The cuts lie at
quantiles of the order, so neither bursts nor a stray row far from all others unbalance them; only rows
of one order number always stay together. Then:

1. within each (key, range) a window computes the local running aggregate;
2. each (key, range) is reduced to one total row (a small table, one row per key and range);
3. a window over those totals gives, per key, the carry of all earlier ranges;
4. the carry is joined back on (key, range) and combined with the local value.

A keyed scan whose rows fit in one range uses the plain per-key window; a keyless scan is
always cut into ranges, so no plan ever gathers all rows into a single partition.

The data is shuffled once by (key, range), which spreads a hot key over many tasks, plus one
small aggregate. Only associative aggregates are offered (sum, count, min and max, the last
two on any orderable type, including structs for "the record with the smallest value"). When
all rows fit in one range the plain window is used. The number of tasks grows with the rows
(``spread``), so that what one of them sorts does not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_RANGE = 2_000_000
# Session setting that overrides the default range size for every scan of the session.
ROWS_PER_RANGE_CONF = "tidemark.scan.rowsPerRange"

# Rows that a task sorts on average, where the plan knows of more.
ROWS_PER_TASK = 250_000

# Quantiles of the order that a plan knows; more ranges than that are cut evenly between them.
QUANTILES = 4096

_KEY = "_scan_key"
_RANGE = "_scan_range"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column ``name``, ``kind`` in sum/count/min/max."""

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("sum", "count", "min", "max"):
            raise ValueError(f"unsupported running aggregate kind: {self.kind}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"running {self.kind} needs an expression")


def running_sum(name: str, expr: Column) -> Agg:
    return Agg(name, "sum", expr)


def running_count(name: str) -> Agg:
    return Agg(name, "count")


def running_min(name: str, expr: Column) -> Agg:
    return Agg(name, "min", expr)


def running_max(name: str, expr: Column) -> Agg:
    return Agg(name, "max", expr)


def _window_value(agg: Agg, w) -> Column:
    if agg.kind == "sum":
        return F.sum(agg.expr).over(w)
    if agg.kind == "count":
        return F.count(F.lit(1)).over(w)
    if agg.kind == "min":
        return F.min(agg.expr).over(w)
    return F.max(agg.expr).over(w)


def total_of(agg: Agg) -> Column:
    """The aggregate of ``agg`` over a whole group (one range, or one micro-batch)."""
    if agg.kind == "sum":
        return F.sum(agg.expr)
    if agg.kind == "count":
        return F.count(F.lit(1))
    if agg.kind == "min":
        return F.min(agg.expr)
    return F.max(agg.expr)


def _carry(agg: Agg, total: Column, w) -> Column:
    if agg.kind in ("sum", "count"):
        return F.sum(total).over(w)
    if agg.kind == "min":
        return F.min(total).over(w)
    return F.max(total).over(w)


def combine_carry(agg: Agg, local: Column, carry: Column) -> Column:
    """A running value within a range combined with the carry of everything before it."""
    if agg.kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if agg.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(local + carry)
    if agg.kind == "min":
        return F.least(local, carry)
    return F.greatest(local, carry)


def order_number(df: DataFrame, order: str) -> Column:
    """The order column as a 64-bit number, for cutting it into ranges."""
    dtype = df.schema[order].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(order).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(order)).cast("long")
    return F.col(order).cast("long")


def rows_per_range_of(df: DataFrame, rows_per_range: int | None = None) -> int:
    """The range size to use: the argument, else the session setting, else the default."""
    if rows_per_range:
        return int(rows_per_range)
    configured = df.sparkSession.conf.get(ROWS_PER_RANGE_CONF, None)
    return int(configured) if configured else DEFAULT_ROWS_PER_RANGE


@dataclass(frozen=True)
class RangePlan:
    """How many ranges the rows of an order axis need, its quantiles from lowest to highest, and how
    many rows there are."""

    ranges: int
    quantiles: tuple[float, ...] = ()
    rows: int = 0

    def cuts(self, at_least: int = 1) -> list[float]:
        """The order numbers at which all ranges but the first begin."""
        ranges = max(self.ranges, at_least)
        places = np.arange(1, ranges) * (len(self.quantiles) - 1) / ranges
        if not self.quantiles or ranges == 1:
            return []
        cuts = np.unique(np.interp(places, np.arange(len(self.quantiles)), self.quantiles))
        return cuts[cuts > self.quantiles[0]].tolist()


def range_plan(df: DataFrame, order: str, rows_per_range: int | None = None) -> RangePlan:
    """The plan that cuts ``df`` into ranges of about ``rows_per_range`` rows; runs one small job."""
    o = order_number(df, order).cast("double")
    shares = [k / QUANTILES for k in range(QUANTILES + 1)]
    quantiles = F.percentile_approx(o, shares, 10 * QUANTILES)
    row = df.agg(quantiles.alias("quantiles"), F.count(o).alias("n")).first()
    ranges = math.ceil(row["n"] / max(1, rows_per_range_of(df, rows_per_range)))
    return RangePlan(max(1, ranges), tuple(row["quantiles"] or ()), row["n"])


def spread(df: DataFrame, rows: int, columns: Sequence[str]) -> DataFrame:
    """Deal ``df`` by ``columns`` to as many tasks as ``rows`` need; few rows stay where they are.

    A fixed number of shuffle partitions, or one chosen by their compressed size, would let the rows
    that a task sorts grow with the table.
    """
    if rows <= ROWS_PER_TASK or not columns:
        return df
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *columns)


def range_cuts(
    df: DataFrame, keys: Sequence[str], order: str, rows_per_range: int | None, plan: RangePlan | None
) -> list[float]:
    """Where to cut, by ``plan`` or a fresh one. A keyless scan always gets ranges: without, its window
    would gather every row into one partition."""
    plan = plan or range_plan(df, order, rows_per_range)
    return plan.cuts(1 if keys else max(2, df.sparkSession.sparkContext.defaultParallelism))


def with_ranges(df: DataFrame, keys: Sequence[str], order: str, cuts: list[float]) -> tuple[DataFrame, list[str]]:
    """Add the range number (and a struct of the keys) that a range-split scan partitions by;
    returns the frame and the partition columns."""
    number = f"{_RANGE}_order"
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=number, outputCol=_RANGE, handleInvalid="keep")
    staged = bucketizer.transform(df.withColumn(number, order_number(df, order).cast("double"))).drop(number)
    # A whole number, as windows shuffle once more where they are partitioned by a fractional one.
    staged = staged.withColumn(_RANGE, F.col(_RANGE).cast("int"))
    if keys:
        # One struct key: nulls compare equal inside it, so null keys join like any other.
        staged = staged.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    return staged, ([_KEY] if keys else []) + [_RANGE]


def cumulative(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Agg],
    *,
    tiebreak: Sequence[str] = (),
    inclusive: bool = True,
    rows_per_range: int | None = None,
    plan: RangePlan | None = None,
) -> DataFrame:
    """Add running aggregates per key, in ascending ``order`` (then ``tiebreak``).

    With ``inclusive`` each row's value covers the key's rows up to and including it;
    otherwise only the rows before it (an empty prefix gives null, or 0 for a count).
    ``order`` must be numeric, a date or a timestamp; rows tied on the full ordering get an
    arbitrary but consistent order.

    ``plan`` is a ``range_plan`` computed elsewhere, typically on a one-column scan of the raw
    table the rows come from; it saves this function's own statistics pass over ``df``. Any
    plan gives the same result: it only decides how evenly the work is spread.
    """
    keys = list(keys)
    ordering = [F.col(order)] + [F.col(c) for c in tiebreak]
    end = Window.currentRow if inclusive else -1
    plan = plan or range_plan(df, order, rows_per_range)
    cuts = range_cuts(df, keys, order, rows_per_range, plan)

    if not cuts:
        w = Window.partitionBy(*keys).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, end)
        return spread(df, plan.rows, keys).select("*", *[_window_value(a, w).alias(a.name) for a in aggs])

    staged, part_cols = with_ranges(df, keys, order, cuts)

    w_local = Window.partitionBy(*part_cols).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, end)
    local = spread(staged, plan.rows, part_cols).select("*", *[_window_value(a, w_local).alias(f"_l_{a.name}") for a in aggs])

    totals = staged.groupBy(*part_cols).agg(*[total_of(a).alias(f"_t_{a.name}") for a in aggs])
    w_carry = Window.partitionBy(*([_KEY] if keys else [])).orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *part_cols, *[_carry(a, F.col(f"_t_{a.name}"), w_carry).alias(f"_c_{a.name}") for a in aggs]
    )

    joined = local.join(carry, on=part_cols, how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[combine_carry(a, F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}")).alias(a.name) for a in aggs],
    )
    return out
