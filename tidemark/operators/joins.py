"""Equi-joins whose missing sides are padded with a fill text.

All four forms join on one key column and keep repeated keys (they multiply rows). For outer
joins a record without a partner gets ``fill`` (the text ``NULL`` by default) in the other
side's columns; ``fill=None`` keeps real nulls. A full outer join takes the key from whichever
side is present.

The join strategy is left to the optimizer: a side whose size statistics fall below the
broadcast threshold is broadcast, otherwise both sides are shuffled on the key. Adaptive
execution can split a skewed partition only for some join types (not for a full outer join,
nor for the outer side of a left or right join), so hot keys of either side are spread here over
a grid of sub-keys:

* hot keys are estimated from a sample of each side: a key is hot when its sampled count scaled up
  reaches ``hot_rows`` and it has at least ``HOT_SHARE`` of the sampled rows. The share bounds their
  number whatever the table's size, so the list is broadcast to mark rows;
* a key gets a grid with a row for every ``hot_rows`` of its left rows and a column for every
  ``hot_rows`` of its right rows. A left row takes one grid row, by its place in the input so that
  equal rows spread too, and is copied to all columns; a right row takes one column and is copied
  to all grid rows. The join runs on the key and the grid cell;
* every pair meets in exactly one cell. A copy can look unmatched in a cell that got no rows of the
  other side. Copies exist only where the other side has many rows of the key, so unmatched copies
  are always dropped.

The result is the same whichever keys are marked hot; marking only changes the balance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOW = {"inner": "inner", "left": "left", "right": "right", "full": "full"}

# Session settings: the row count that makes a key hot, and the sample fraction used to find hot keys.
HOT_ROWS_CONF = "tidemark.join.hotKeyRows"
SAMPLE_CONF = "tidemark.join.hotKeySample"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_SAMPLE = 0.01
# Share of the rows that a hot key has at least; so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 1e-4


def hot_keys(df: DataFrame, key: str, hot_rows: int, fraction: float) -> dict:
    """Keys of ``df`` estimated (from a ``fraction`` sample) to hold at least ``hot_rows`` rows, and
    ``HOT_SHARE`` of them all, with the number of parts of ``hot_rows`` that their rows make."""
    sample = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=17)
    # The total comes first, then the largest keys: no more of them can have the share.
    counts = sample.rollup(key).agg(F.count(F.lit(1)).alias("n"), F.grouping(key).alias("all"))
    total, *largest = counts.orderBy(F.desc("all"), F.desc("n")).limit(1 + round(1 / HOT_SHARE)).collect() or [None]
    least = max(1, int(hot_rows * fraction), total["n"] * HOT_SHARE if total else 0)
    return {r[key]: max(2, math.ceil(r["n"] / fraction / hot_rows)) for r in largest if r["n"] >= least}


def padded_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    fill: str | None = "NULL",
    hot_rows: int | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``; pad missing partners with ``fill``.

    Output columns: the key, then ``left``'s other columns, then ``right``'s. Keys with at
    least ``hot_rows`` rows on a side (default: session setting ``tidemark.join.hotKeyRows``) are
    spread over sub-keys.
    """
    if how not in _HOW:
        raise ValueError(f"unknown join type: {how}")
    left_cols = [c for c in left.columns if c != key]
    right_cols = [c for c in right.columns if c != key]
    lt = left.withColumn("_left_present", F.lit(True))
    rt = right.withColumn("_right_present", F.lit(True))

    conf = left.sparkSession.conf
    hot_rows = hot_rows or int(conf.get(HOT_ROWS_CONF, None) or DEFAULT_HOT_ROWS)
    fraction = float(conf.get(SAMPLE_CONF, None) or DEFAULT_SAMPLE)
    hot_left, hot_right = (hot_keys(df, key, hot_rows, fraction) for df in (left, right))
    if hot_left or hot_right:
        grids = [(k, hot_left.get(k, 1), hot_right.get(k, 1)) for k in {*hot_left, *hot_right}]
        schema = left.select(key).schema.add("_rows", "integer").add("_columns", "integer")
        grids = F.broadcast(left.sparkSession.createDataFrame(grids, schema))
        lt = _dealt(lt, grids, key, "_rows", "_columns").withColumnRenamed("_copied", "_left_copied")
        rt = _dealt(rt, grids, key, "_columns", "_rows").withColumnRenamed("_copied", "_right_copied")
        joined = lt.join(rt, on=[key, "_rows", "_columns"], how=_HOW[how])
        lost = (F.col("_left_copied") & F.col("_right_present").isNull()) | (
            F.col("_right_copied") & F.col("_left_present").isNull()
        )
        joined = joined.where(~F.coalesce(lost, F.lit(False)))
    else:
        joined = lt.join(rt, on=key, how=_HOW[how])

    def padded(col: str, present: str):
        c = F.col(col)
        if fill is None or how == "inner":
            return c.alias(col)
        return F.when(F.col(present).isNull(), F.lit(fill)).otherwise(c).alias(col)

    return joined.select(
        F.col(key),
        *[padded(c, "_left_present") for c in left_cols],
        *[padded(c, "_right_present") for c in right_cols],
    )


def _dealt(df: DataFrame, grids: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """``df`` with the cell of each row in its key's grid: one place of its ``own`` axis, and a copy
    for each place of the ``other``. ``_copied`` tells rows whose key is hot on the other side."""
    sized = df.join(grids, on=key, how="left")
    place = F.pmod(F.monotonically_increasing_id(), F.coalesce(own, F.lit(1))).cast("int")
    places = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
    copied = F.coalesce(F.col(other) > 1, F.lit(False))
    dealt = sized.withColumns({"_place": place, "_copied": copied}).drop(own)
    return dealt.withColumn(other, F.explode(places)).withColumnRenamed("_place", own)
