"""Writers for text lines, typed tables, fan-out and rolling stream outputs."""

from tidemark.sinks.text import (
    fan_out,
    fan_out_batches,
    hourly_bucket,
    print_lines,
    start_rolling_text,
    write_hourly_batch,
    write_lines,
    write_rolling_lines,
    write_typed_and_quarantine,
)

__all__ = [
    "fan_out",
    "fan_out_batches",
    "hourly_bucket",
    "print_lines",
    "start_rolling_text",
    "write_hourly_batch",
    "write_lines",
    "write_rolling_lines",
    "write_typed_and_quarantine",
]
