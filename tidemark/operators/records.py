"""Turning raw delimited lines into typed records, with quarantine of unreadable lines.

``parse_delimited`` splits each line on every comma (empty fields kept), picks fields by
position, parses numeric fields strictly and flags the row ``valid`` when it has enough fields
and every numeric field parsed. Nothing is dropped: callers keep ``valid`` rows and quarantine
the others with their sequence number and raw line. Lines shorter than a field's position give
null for that field; extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.fields import field, field_count, parse_int, split_fields

_NUMERIC_BITS = {"int": 32, "bigint": 64}


def parse_delimited(
    df: DataFrame,
    columns: Sequence[tuple[str | None, str]],
    *,
    line: str = "line",
    min_fields: int | None = None,
    padded: bool = False,
    keep: Sequence[str] = ("seq",),
    valid: str = "valid",
) -> DataFrame:
    """Parse ``line`` into the named fields.

    ``columns`` lists (name, type) per field position, type ``string``, ``int`` or
    ``bigint``; a ``None`` name skips a field. ``min_fields`` defaults to the number of listed
    fields. ``padded`` lets numbers carry surrounding white space. The result holds ``keep``,
    ``line``, the parsed fields and the boolean ``valid``.
    """
    fields = split_fields(line)
    min_fields = len(columns) if min_fields is None else min_fields
    parsed: list[Column] = []
    checks: list[Column] = [field_count(fields) >= min_fields]
    for i, (name, typ) in enumerate(columns):
        if name is None:
            continue
        raw = field(fields, i)
        if typ == "string":
            parsed.append(raw.alias(name))
        else:
            value = parse_int(raw, bits=_NUMERIC_BITS[typ], padded=padded)
            parsed.append(value.alias(name))
            checks.append(value.isNotNull())
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    return df.select(*keep, F.col(line), *parsed, F.coalesce(ok, F.lit(False)).alias(valid))


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per sequence number: repeated deliveries of a record collapse to one.

    Repeated deliveries are identical rows, so whole rows are compared: that needs no sort, as
    choosing one row of each sequence number would. ``seq`` must be among the columns.
    """
    if seq not in df.columns:
        raise ValueError(f"the rows need their sequence number {seq}")
    return df.distinct()
