"""Multi-output routing: one input, several named outputs selected by predicates.

Each route is a filter and a projection over the same parent DataFrame; a row may go to
several routes. The routes are returned as a dict of DataFrames, or unioned with a ``route``
column when a single table is wanted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_routes(df: DataFrame, routes: Mapping[str, tuple[Column, Sequence[Column]]]) -> dict[str, DataFrame]:
    """``routes`` maps a name to (predicate, output columns); returns one DataFrame per route."""
    return {name: df.where(pred).select(*cols) for name, (pred, cols) in routes.items()}


def union_routes(outputs: Mapping[str, DataFrame], name: str = "route") -> DataFrame:
    """Union routed outputs that share a schema, tagging each row with its route name."""
    frames = [out.select(F.lit(route).alias(name), *out.columns) for route, out in outputs.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def tag_routes(
    df: DataFrame, routes: Mapping[str, tuple[Column, Sequence[Column]]], name: str = "route"
) -> DataFrame:
    """All routes in one table, tagged with their name, from a single pass over ``df``.

    ``routes`` is as for ``split_routes``, but every route has the same columns.
    """
    rows = [F.when(pred, F.struct(F.lit(route).alias(name), *cols)) for route, (pred, cols) in routes.items()]
    return df.select(F.inline(F.filter(F.array(*rows), lambda row: row.isNotNull())))


def parity_routes(df: DataFrame, n: str = "n") -> dict[str, DataFrame]:
    """Every number to ``main``; even numbers to ``even`` as text; odd ones to ``odd`` as integers.

    Odd is ``n % 2 != 0`` (so -3 is odd although ``-3 % 2`` is -1).
    """
    keep = [c for c in df.columns if c != n]
    value = F.col(n)
    return split_routes(
        df,
        {
            "main": (F.lit(True), [*keep, value.alias(n)]),
            "even": (value % 2 == 0, [*keep, value.cast("string").alias(f"{n}_text")]),
            "odd": (value % 2 != 0, [*keep, value.alias(n)]),
        },
    )
