"""Column expressions that lay rows out as text lines.

Text sinks neither quote nor escape. Nulls are written as the text ``NULL`` so that no field
silently disappears (``concat_ws`` alone would skip it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def joined_text(*cols: Column | str, sep: str = " ") -> Column:
    """Fields joined by ``sep``: the line ``a b c`` for a space."""
    return F.concat_ws(sep, *[_as_text(c) for c in cols])


def tuple_text(*cols: Column | str) -> Column:
    """Fields as a tuple line: ``(a,b,c)``; a single column is written bare."""
    if len(cols) == 1:
        return _as_text(cols[0])
    return F.concat(F.lit("("), joined_text(*cols, sep=","), F.lit(")"))


def spaced_values(values: Column) -> Column:
    """An array of numbers as text with one space before each value: `` 0 2 4``."""
    return F.concat_ws("", F.transform(values, lambda v: F.concat(F.lit(" "), v.cast("string"))))
