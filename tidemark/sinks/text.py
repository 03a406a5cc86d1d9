"""Writers for text lines, typed tables and rolling stream outputs.

Outputs replace the previous run's by default (``mode="overwrite"``). ``single_file=True``
funnels the rows through one final shuffle partition so the output is one part file; the rows
upstream of that shuffle stay fully parallel. Use it only for results of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    single_file: bool = False,
    mode: str = "overwrite",
    line_sep: str = "\n",
) -> None:
    """Write one text line per row, with no header, quoting or escaping."""
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).option("lineSep", line_sep).text(path)


def write_rolling_lines(
    df: DataFrame, line: Column, path: str, time: Column | None = None, max_records_per_file: int = 1_000_000
) -> None:
    """Append one text line per row to part files in hourly folders, next to those of earlier runs.

    The hour is that of ``time``, or of the write by default. A part file rolls at
    ``max_records_per_file`` rows; large hours are written by several tasks.
    """
    bucket = hourly_bucket(F.current_timestamp() if time is None else time)
    rows = df.select(line.alias("value"), bucket.alias("bucket")).hint("rebalance", F.col("bucket"))
    rows.write.mode("append").option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket").text(path)


def print_lines(df: DataFrame, line: Column) -> None:
    """Print a text line for every row, holding one partition at a time."""
    for row in df.select(line.alias("value")).toLocalIterator():
        print(row["value"])


def write_typed_and_quarantine(
    parsed: DataFrame,
    valid: Column,
    typed_columns: list[str],
    path: str,
    mode: str = "overwrite",
) -> None:
    """Write valid rows and quarantined raw lines from one computation of ``parsed``.

    Rows land in ``path/status=valid`` (the typed columns only) and ``path/status=quarantine``
    (``seq`` and the raw ``line``). The parsed rows are kept, on disk where memory is short, while
    both are written.
    """
    ok = F.coalesce(valid, F.lit(False))
    fan_out(parsed, [
        lambda df: df.where(ok).select(*typed_columns).write.mode(mode).parquet(f"{path}/status=valid"),
        lambda df: df.where(~ok).select("seq", "line").write.mode(mode).parquet(f"{path}/status=quarantine"),
    ])


def fan_out(df: DataFrame, writers: Iterable[Callable[[DataFrame], None]]) -> None:
    """Send one result to several sinks, computing it once.

    The result is persisted (memory, spilling to disk) for the duration of the writes.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in writers:
            write(cached)
    finally:
        cached.unpersist()


def fan_out_batches(
    stream: DataFrame,
    writers: Iterable[Callable[[DataFrame, int], None]],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
):
    """Send every micro-batch of a stream to several sinks, computing it once per batch.

    Each writer gets the persisted batch and its batch id; writers should replace the output
    of that batch id (for example a ``batch_id=N`` folder written with overwrite) so a batch
    replayed after a failure is not written twice. Returns the started query.
    """
    writers = list(writers)

    def write_all(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(write_all)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_bucket(ts: Column) -> Column:
    """Folder name of the hour that ``ts`` falls in, such as ``2026-03-02--13``."""
    return F.date_format(ts, "yyyy-MM-dd--HH")


def write_hourly_batch(
    rows: DataFrame, line: Column, time: Column, path: str, batch_id: int, max_records_per_file: int = 1_000_000
) -> None:
    """Add a micro-batch's rows as UTF-8 text lines to rolling part files in hourly folders.

    Files lie in ``bucket=<hour>/batch_id=<N>`` folders; a replayed micro-batch replaces its own.
    """
    out = rows.select(line.alias("value"), hourly_bucket(time).alias("bucket"), F.lit(batch_id).alias("batch_id"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "maxRecordsPerFile", str(max_records_per_file)).partitionBy("bucket", "batch_id").text(path)


def start_rolling_text(
    stream: DataFrame,
    line: Column,
    time: Column,
    path: str,
    checkpoint: str,
    max_records_per_file: int = 1_000_000,
    output_mode: str = "append",
    trigger: dict | None = None,
):
    """Append stream rows as UTF-8 text lines to part files in hourly folders.

    Files are final once their micro-batch commits: the file sink and the checkpoint together
    make restarts repeat nothing. A part file rolls at ``max_records_per_file`` rows and at
    every micro-batch. Returns the started query.
    """
    out = stream.select(line.alias("value"), hourly_bucket(time).alias("bucket"))
    writer = (
        out.writeStream.format("text")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy("bucket")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
