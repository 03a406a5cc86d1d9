"""Grouped aggregates, top row and user-supplied associative folds.

Built-in aggregates run partially before the shuffle (map-side combine), so a hot key sends
one partial row per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def group_avg(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg") -> DataFrame:
    """Floating-point mean per key: the 64-bit sum over the count."""
    return df.groupBy(*keys).agg(
        (F.sum(F.col(value).cast("long")).cast("double") / F.count(F.lit(1))).alias(name)
    )


def top_row_by(df: DataFrame, value: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The one row with the largest ``value``; ties go to the smallest ``tiebreak`` values.

    Planned as a per-partition top-1 followed by a merge of one row per partition, with no
    full sort. Empty input gives no rows.
    """
    return df.orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tiebreak]).limit(1)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    rank: Sequence[Column],
    k: int,
    name: str = "rank",
    spread_by: Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``rank`` (ascending sort columns), numbered from 1.

    With ``spread_by`` (a column that tells the rows of a group apart, such as a site) the
    ranking runs in two phases so that a large group is not sorted by one task: first the top
    ``k`` within each (group, hash bucket of ``spread_by``), then the top ``k`` of those
    candidates per group. It is exact when ``rank`` orders the rows of a group totally, since
    every row of a group's top ``k`` is in the top ``k`` of its own bucket.
    """
    from pyspark.sql import Window

    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
        local = Window.partitionBy(*groups, bucket).orderBy(*rank)
        df = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k).drop(
            "_local_rank")
    w = Window.partitionBy(*groups).orderBy(*rank)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def keyed_reduce(
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    max_rows: int = 100_000,
) -> DataFrame:
    """Fold each key's records with a user-supplied associative function.

    ``fold`` receives a pandas frame of records of one or more keys (with the columns of
    ``schema``, key columns included) and returns one folded row per key, with the same
    columns; ``pandas.DataFrame.groupby`` makes it vectorised. Because the fold is
    associative, folding folded rows equals folding the records, so it runs in two phases:

    1. within each input partition, batch by batch, one folded row per key is kept (a hot key
       ships few rows, not all of its rows); beyond ``max_rows`` of them they are passed on;
    2. after a shuffle, each partition's partial rows arrive sorted by key, so a key's row is
       final, and passed on, once the next key begins.

    Memory holds a batch and at most ``max_rows`` folded rows, however many keys there are.
    Records reach ``fold`` in no particular order.
    """
    keys = list(keys)

    def fold_parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            if len(pdf):
                held.append(fold(pdf))
            if sum(map(len, held)) > max_rows:
                folded = fold(pd.concat(held, ignore_index=True))
                held = [folded]
                if 2 * len(folded) > max_rows:
                    yield folded
                    held = []
        if held:
            yield fold(pd.concat(held, ignore_index=True))

    def fold_sorted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unfinished = None
        for pdf in batches:
            if not len(pdf):
                continue
            last = pdf[keys].iloc[-1]
            folded = fold(pdf if unfinished is None else pd.concat([unfinished, pdf], ignore_index=True))
            is_last = (folded[keys].eq(last) | (folded[keys].isna() & last.isna())).all(axis=1)
            unfinished = folded[is_last]
            yield folded[~is_last]
        if unfinished is not None:
            yield unfinished

    partials = df.mapInPandas(fold_parts, schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(fold_sorted, schema)
