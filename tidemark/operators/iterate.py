"""Bounded iteration: apply a step to rows until each meets an exit condition.

Spark plans are acyclic, so the feedback edge of an iterative dataflow becomes a driver-side
loop over DataFrames. Each round steps the unfinished rows, then splits them into finished rows
and rows fed back for another round. Only the small control decision (is anything left?) comes
back to the driver; the rows stay distributed. The unfinished set is checkpointed every round
into the shared checkpoint folder, so the lineage never grows with the number of rounds and a
lost executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


class RoundLimitExceeded(RuntimeError):
    """Raised when rows are still unfinished after the round limit."""


@dataclass
class IterationResult:
    finished: DataFrame
    trace: DataFrame
    rounds: int


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], Column],
    max_rounds: int,
    checkpoint_every: int = 1,
) -> IterationResult:
    """Iterate ``step`` until ``done`` holds for every row.

    Rows already done before any step finish as they are. Each round applies ``step`` to the
    unfinished rows; stepped rows that are done go to ``finished``, the others are recorded in
    ``trace`` and fed back. A row whose condition is null is not done. Raises ``RoundLimitExceeded`` if rows remain after ``max_rounds``.
    """
    ensure_checkpoint_dir(df.sparkSession)

    def is_done(rows: DataFrame) -> Column:
        return F.coalesce(done(rows), F.lit(False))

    finished_parts = [df.where(is_done(df))]
    trace_parts = []
    current = df.where(~is_done(df))
    rounds = 0
    while True:
        current = current.checkpoint(eager=True) if rounds % checkpoint_every == 0 else current
        if current.isEmpty():
            break
        if rounds >= max_rounds:
            raise RoundLimitExceeded(f"rows still unfinished after {max_rounds} rounds")
        stepped = step(current)
        finished_parts.append(stepped.where(is_done(stepped)))
        current = stepped.where(~is_done(stepped))
        trace_parts.append(current)
        rounds += 1
    finished = finished_parts[0]
    for part in finished_parts[1:]:
        finished = finished.unionByName(part)
    trace = trace_parts[0] if trace_parts else current
    for part in trace_parts[1:]:
        trace = trace.unionByName(part)
    return IterationResult(finished=finished, trace=trace, rounds=rounds)
