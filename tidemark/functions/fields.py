"""Column expressions for reading comma-separated feed lines.

Every feed line is split on every comma, keeping empty fields (a trailing comma gives a trailing
empty field). Numbers follow one strict rule: an optional sign and ASCII digits, nothing else,
within the range of the target type. Some jobs also accept white space around the number; they
ask for it with ``padded=True``. Invalid text parses to null, never to an error, so callers can
quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, and nothing around them.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# The same number with optional white space on either side; group 1 is the number.
PADDED_INT_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"

_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Array of the line's comma-separated fields, empty fields kept."""
    return F.split(_col(line), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def field_count(fields: Column) -> Column:
    """Number of fields of a split line."""
    return F.size(fields)


def parse_int(text: Column | str, bits: int = 32, padded: bool = False) -> Column:
    """Strictly parse integer text to INT (bits=32) or BIGINT (bits=64); null when invalid.

    Valid text is an optional sign and ASCII digits whose value fits the type. With
    ``padded=True`` white space around the number is ignored. Decimals, exponents, digit
    separators, hexadecimal and words are invalid.
    """
    text = _col(text)
    target = _TYPES[bits]
    if padded:
        return F.when(
            text.rlike(PADDED_INT_PATTERN),
            F.regexp_extract(text, PADDED_INT_PATTERN, 1).try_cast(target),
        )
    return F.when(text.rlike(INT_PATTERN), text.try_cast(target))


def parse_day_month_year(text: Column | str) -> Column:
    """Date from ``dd-MM-yyyy`` text (two-digit day and month, four-digit year), else null.

    Impossible dates such as 31-02-2025 are null too.
    """
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(text, "dd-MM-yyyy"))


# Largest magnitude of epoch milliseconds whose microseconds still fit in 64 bits.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Timestamp that is ``ms`` milliseconds after 1970-01-01 UTC; null when out of range."""
    ms = _col(ms)
    return F.when(ms.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
