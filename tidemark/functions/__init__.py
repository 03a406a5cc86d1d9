"""Column expressions shared by the operators and jobs."""

from tidemark.functions.fields import (
    INT_PATTERN,
    PADDED_INT_PATTERN,
    epoch_millis_to_timestamp,
    field,
    field_count,
    parse_day_month_year,
    parse_int,
    split_fields,
    utc_day,
)
from tidemark.functions.text import joined_text, spaced_values, tuple_text

__all__ = [
    "INT_PATTERN",
    "PADDED_INT_PATTERN",
    "epoch_millis_to_timestamp",
    "field",
    "field_count",
    "joined_text",
    "parse_day_month_year",
    "parse_int",
    "spaced_values",
    "split_fields",
    "tuple_text",
    "utc_day",
]
