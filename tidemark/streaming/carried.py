"""Per-record running aggregates as a restartable stream, computed in parallel within each
micro-batch and carried between micro-batches in a small table.

A stateful per-key function fed one key's rows at a time sends all of a hot key's rows of a
micro-batch to one task. Here each micro-batch (``foreachBatch``) is a batch job instead:

1. the running aggregates of every record within the micro-batch come from the range-split
   scan (``cumulative``), so a hot key is spread over many tasks;
2. each key's totals from earlier micro-batches (the carried table, one row per key) are
   joined in and combined (added for sums and counts, the smaller or larger for minima and
   maxima, which covers "the record with the smallest value" as a minimum over a struct);
3. the micro-batch's per-key totals are merged into the carried table, written as the state
   of this micro-batch.

Outputs and state are written to ``batch_id=N`` folders with overwrite and micro-batch N reads
the state of N - 1, so a replayed micro-batch gives the same rows instead of adding to them.
Records must land in ascending ``order`` across micro-batches, and keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.scan import Agg, combine_carry, cumulative, total_of
from tidemark.operators.stateful import KeyedProcessor, run_keyed_step
from tidemark.sinks import fan_out


class LostState(RuntimeError):
    """Raised when the state carried from the previous micro-batch cannot be read."""


def _carried(spark: SparkSession, state_dir: str, batch_id: int, schema) -> DataFrame | None:
    """The state after micro-batch ``batch_id``; only the first micro-batch starts without any."""
    if batch_id < 0:
        return None
    try:
        return spark.read.schema(schema).parquet(f"{state_dir}/batch_id={batch_id}")
    except AnalysisException as error:
        raise LostState(f"no state of micro-batch {batch_id} in {state_dir}") from error


def start_running_aggregates(
    spark: SparkSession,
    records: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Agg],
    out_dir: str,
    checkpoint: str,
    finish=None,
    trigger: dict | None = None,
    prepare=None,
):
    """After every record of the stream, running aggregates of its key so far (this record
    included), as in ``tidemark.operators.scan.cumulative``. Each micro-batch's rows, with one
    column per aggregate, pass through ``finish`` (a function of a DataFrame, such as a filter
    or projection) before they are written to ``out_dir``. ``prepare``, a function of a DataFrame
    and the micro-batch's id, may change the records before anything is aggregated."""
    keys = list(keys)
    state_dir = f"{checkpoint}/carried"
    finish = finish or (lambda df: df)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch, batch_id) if prepare else batch
        totals = batch.groupBy(*keys).agg(*[total_of(a).alias(f"_t_{a.name}") for a in aggs])
        carried = _carried(spark, state_dir, batch_id - 1, totals.schema)
        local = cumulative(batch, keys, order, [Agg(f"_l_{a.name}", a.kind, a.expr) for a in aggs])
        if carried is None:
            joined = local.select("*", *[F.lit(None).alias(f"_t_{a.name}") for a in aggs])
            merged = totals
        else:
            # One row per key seen so far: broadcast when small, shuffled by key otherwise.
            joined = local.join(carried, on=keys, how="left")
            both = carried.unionByName(totals)
            merged = both.groupBy(*keys).agg(*[_merge(a, F.col(f"_t_{a.name}")).alias(f"_t_{a.name}") for a in aggs])
        rows = joined.select(
            *batch.columns,
            *[combine_carry(a, F.col(f"_l_{a.name}"), F.col(f"_t_{a.name}")).alias(a.name) for a in aggs],
        )
        finish(rows).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        merged.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _merge(agg: Agg, total):
    if agg.kind in ("sum", "count"):
        return F.sum(total)
    return F.min(total) if agg.kind == "min" else F.max(total)


def start_running_counts(
    spark: SparkSession,
    records: DataFrame,
    keys: Sequence[str],
    order: str,
    out_dir: str,
    checkpoint: str,
    name: str = "count",
    trigger: dict | None = None,
):
    """After every record of the stream, the number of records of its key so far (this one
    included), written to ``out_dir`` as the record's columns plus ``name``."""
    return start_running_aggregates(spark, records, keys, order, [Agg(name, "count")], out_dir, checkpoint,
                                    trigger=trigger)


def start_running_distinct(
    spark: SparkSession,
    records: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out_dir: str,
    checkpoint: str,
    name: str = "distinct",
    trigger: dict | None = None,
):
    """After every record of the stream, the number of distinct values of its key so far, written to
    ``out_dir`` as ``order``, the keys and ``name``.

    The values seen are a table of (keys, value) rows that each micro-batch adds its new ones to, so
    neither a key with many values nor a frequent value is held by one task. ``order`` identifies a
    record: repeated deliveries are counted once, in whichever micro-batches they come. Null values
    count as none.
    """
    pair = [*keys, value]
    seen_dir = f"{checkpoint}/seen"

    def earlier(path: str, schema, batch_id: int) -> DataFrame:
        try:
            return spark.read.schema(schema.add("batch_id", "long")).parquet(path).where(F.col("batch_id") < batch_id)
        except AnalysisException as error:
            raise LostState(f"nothing of earlier micro-batches in {path}") from error

    def mark_new(batch: DataFrame, batch_id: int) -> DataFrame:
        batch = batch.dropDuplicates([order])
        if batch_id:
            lowest = batch.agg(F.min(order)).first()[0]
            written = earlier(out_dir, batch.select(order).schema, batch_id).where(F.col(order) >= F.lit(lowest))
            batch = batch.join(written.select(order), order, "left_anti")
        firsts = batch.where(F.col(value).isNotNull()).groupBy(*pair).agg(F.min(order).alias(order))
        if batch_id:
            firsts = firsts.join(earlier(seen_dir, batch.select(*pair).schema, batch_id).select(*pair), pair, "left_anti")
        path = f"{seen_dir}/batch_id={batch_id}"
        firsts.write.mode("overwrite").parquet(path)
        new = spark.read.schema(firsts.schema).parquet(path).withColumn("_new", F.lit(1))
        return batch.join(new, [*pair, order], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))

    count = Agg(name, "sum", F.col("_new").cast("long"))
    return start_running_aggregates(
        spark, records, keys, order, [count], out_dir, checkpoint,
        lambda rows: rows.select(order, *keys, name), trigger, mark_new,
    )


def start_keyed_blocks_carried(
    spark: SparkSession,
    records: DataFrame,
    key: str,
    order: str,
    value: str,
    n: int,
    out_dir: str,
    checkpoint: str,
    finish=None,
    trigger: dict | None = None,
):
    """Consecutive blocks of ``n`` records per key, each emitted once complete.

    The carried state is, per key, the number of blocks already closed and the records of the
    open block (fewer than ``n``). Each micro-batch adds its records to the open ones, numbers
    them with the range-split scan, groups complete blocks (one row per block: ``key``,
    ``block``, ``block_sum``, ``last_<order>`` and ``block_values`` in order) and carries the
    rest. ``finish`` shapes the block rows before they are written.
    """
    finish = finish or (lambda df: df)
    closed_dir = f"{checkpoint}/blocks_closed"
    open_dir = f"{checkpoint}/blocks_open"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key, order, value)
        closed_schema = f"{key} {rows.schema[key].dataType.simpleString()}, closed BIGINT"
        closed = _carried(spark, closed_dir, batch_id - 1, closed_schema)
        still_open = _carried(spark, open_dir, batch_id - 1, rows.schema)
        pending = rows if still_open is None else still_open.unionByName(rows)
        numbered = cumulative(pending, [key], order, [Agg("_n", "count")])
        if closed is not None:
            numbered = numbered.join(closed, on=key, how="left")
        else:
            numbered = numbered.withColumn("closed", F.lit(None).cast("bigint"))
        numbered = numbered.withColumn(
            "block", F.coalesce(F.col("closed"), F.lit(0)) + F.floor((F.col("_n") - 1) / n).cast("long"))
        blocks = numbered.groupBy(key, "block").agg(
            F.count(F.lit(1)).alias("_size"),
            F.sum(F.col(value).cast("long")).alias("block_sum"),
            F.max(order).alias(f"last_{order}"),
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("_items"),
        ).persist()
        try:
            complete = blocks.where(F.col("_size") == n).withColumn(
                "block_values", F.transform("_items", lambda item: item["v"])).drop("_size", "_items")
            finish(complete).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            done = blocks.where(F.col("_size") == n).groupBy(key).agg(F.count(F.lit(1)).alias("_done"))
            base = closed if closed is not None else spark.createDataFrame([], closed_schema)
            updated = base.join(done, on=key, how="full").select(
                key, (F.coalesce("closed", F.lit(0)) + F.coalesce("_done", F.lit(0))).alias("closed"))
            updated.write.mode("overwrite").parquet(f"{closed_dir}/batch_id={batch_id}")
            open_rows = blocks.where(F.col("_size") < n).select(key, F.explode("_items").alias("_i")).select(
                key, F.col("_i.o").alias(order), F.col("_i.v").alias(value))
            open_rows.write.mode("overwrite").parquet(f"{open_dir}/batch_id={batch_id}")
        finally:
            blocks.unpersist()

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_keyed_processor(
    records: DataFrame,
    processor: KeyedProcessor,
    keys: Sequence[str],
    order: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Run a user-supplied per-key function over the stream, and write what it emits to ``out_dir``.

    A key's records are read in order, a batch of rows at a time, after the state that the
    micro-batch before has left, so a key may have more rows than memory holds.
    """
    keys = list(keys)
    state_dir = f"{checkpoint}/keyed_state"

    def each(batch: DataFrame, batch_id: int) -> None:
        schema = StructType([batch.schema[k] for k in keys]).add("state", "string")
        states = _carried(batch.sparkSession, state_dir, batch_id - 1, schema)
        done = run_keyed_step(batch, processor, keys, order, states)
        fan_out(done, [
            lambda df: df.where("emitted is not null").select("emitted.*").write.mode("overwrite").parquet(
                f"{out_dir}/batch_id={batch_id}"),
            lambda df: df.where("carried is not null").select("carried.*").write.mode("overwrite").parquet(
                f"{state_dir}/batch_id={batch_id}"),
        ])

    return (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
