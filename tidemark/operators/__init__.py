"""Reusable DataFrame operators; each takes and returns DataFrames."""

from tidemark.operators.aggregates import (
    group_avg,
    group_sum,
    keyed_reduce,
    top_k_per_group,
    top_row_by,
)
from tidemark.operators.blocks import block_lists, block_reduce, block_sums, complete_blocks, numbered_blocks
from tidemark.operators.iterate import IterationResult, RoundLimitExceeded, iterate_until
from tidemark.operators.joins import (
    padded_join,
)
from tidemark.operators.records import one_per_seq, parse_delimited
from tidemark.operators.routing import parity_routes, split_routes, tag_routes, union_routes
from tidemark.operators.running import (
    count_trigger,
    first_seen,
    running_avg,
    running_count,
    running_distinct_count,
    running_extreme_record,
    running_fold,
)
from tidemark.operators.scan import Agg, cumulative, range_plan
from tidemark.operators.stateful import KeyedProcessor, run_keyed_batch
from tidemark.operators.windows import (
    floor_div,
    last_instant,
    number_sessions,
    pick_per_window,
    sessions,
    sliding,
    tumbling,
    watermark_before,
    window_numbers,
)

__all__ = [
    "Agg",
    "IterationResult",
    "KeyedProcessor",
    "RoundLimitExceeded",
    "block_lists",
    "block_reduce",
    "block_sums",
    "complete_blocks",
    "count_trigger",
    "cumulative",
    "first_seen",
    "group_avg",
    "group_sum",
    "iterate_until",
    "keyed_reduce",
    "floor_div",
    "last_instant",
    "number_sessions",
    "numbered_blocks",
    "one_per_seq",
    "padded_join",
    "parity_routes",
    "parse_delimited",
    "pick_per_window",
    "range_plan",
    "run_keyed_batch",
    "running_avg",
    "running_count",
    "running_distinct_count",
    "running_extreme_record",
    "running_fold",
    "sessions",
    "sliding",
    "split_routes",
    "top_k_per_group",
    "top_row_by",
    "tumbling",
    "tag_routes",
    "union_routes",
    "watermark_before",
    "window_numbers",
]
