"""User-supplied per-key stateful functions that emit zero or more rows per input record.

A ``KeyedProcessor`` holds per-key state and sees one key's records in ascending order. The
same processor runs on a batch DataFrame and on a stream:

* batch: rows are hash-partitioned by key and sorted by (key, order) within each partition; a task
  then walks the partition's Arrow batches in order, carrying the state of the key at hand from
  batch to batch. Memory holds one batch, never all rows of a key.
* stream (``tidemark.streaming.carried.start_keyed_processor``): every micro-batch does the same,
  with each key's state from the micro-batch before it ahead of the key's records.

Records are dicts of Python values, with None for nulls.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STATE = "_carried_state"


class KeyedProcessor:
    """Per-key stateful record processor.

    Subclasses implement ``initial_state`` (a JSON-serialisable value) and ``process``, which
    takes the state and one record (a dict) and returns the new state and the rows to emit
    (dicts matching ``output_schema``).
    """

    output_schema: str = ""

    def initial_state(self):
        raise NotImplementedError

    def process(self, state, record: dict) -> tuple[object, list[dict]]:
        raise NotImplementedError

    @staticmethod
    def encode(state):
        """The state as a JSON-serialisable value, to be carried between micro-batches."""
        return state


def run_keyed_batch(
    df: DataFrame, processor: KeyedProcessor, keys: Sequence[str], order: str, partitions: int | None = None
) -> DataFrame:
    """Run ``processor`` over a batch DataFrame, each key's records in ascending ``order``."""
    return _run(df.withColumn(_STATE, F.lit(None).cast("string")), processor, keys, order, partitions, False).where(
        "emitted is not null").select("emitted.*")


def run_keyed_step(
    df: DataFrame, processor: KeyedProcessor, keys: Sequence[str], order: str, states: DataFrame | None
) -> DataFrame:
    """Run ``processor`` over more records of keys whose ``states`` (the keys and ``state``) are known.

    Returns rows of two structs, one of them null: ``emitted``, a row of the processor's, and
    ``carried``, a key with its state after its last record.
    """
    rows = df.withColumn(_STATE, F.lit(None).cast("string"))
    if states is not None:
        rows = rows.unionByName(states.withColumnRenamed("state", _STATE), allowMissingColumns=True)
    return _run(rows, processor, keys, order, None, True)


def _run(
    rows: DataFrame, processor: KeyedProcessor, keys: Sequence[str], order: str, partitions: int | None, carry: bool
) -> DataFrame:
    keys = list(keys)
    spread = rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    ordered = spread.sortWithinPartitions(*keys, F.col(_STATE).isNull(), order)  # a key's state comes first
    carried = StructType([rows.schema[k] for k in keys]).add("state", "string")
    schema = StructType().add("emitted", StructType.fromDDL(processor.output_schema)).add("carried", carried)
    arrow_schema = to_arrow_schema(schema)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def left_behind() -> list[dict]:
            if current is None or not carry:
                return []
            encoded = json.dumps(processor.encode(state))
            return [{"carried": dict(zip(keys, current, strict=True), state=encoded)}]

        for batch in batches:
            out: list[dict] = []
            for record in batch.to_pylist():
                earlier = record.pop(_STATE)
                key = tuple(record[k] for k in keys)
                if key != current:
                    out += left_behind()
                    current, state = key, processor.initial_state()
                if earlier is not None:
                    state = json.loads(earlier)
                    continue
                state, emitted = processor.process(state, record)
                out += [{"emitted": row} for row in emitted]
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
        if last := left_behind():
            yield pa.RecordBatch.from_pylist(last, schema=arrow_schema)

    return ordered.mapInArrow(walk, schema)


class BlockSumProcessor(KeyedProcessor):
    """Emits the sum of every block of ``n`` consecutive values of a key, then resets.

    State is the open block's count, sum and block number; an unfinished block emits nothing.
    """

    def __init__(self, key: str, order: str, value: str, n: int = 10):
        self.key, self.order, self.value, self.n = key, order, value, n
        self.output_schema = f"{key} BIGINT, block BIGINT, block_sum BIGINT, last_{order} BIGINT"

    def initial_state(self):
        return {"block": 0, "count": 0, "sum": 0}

    def process(self, state, record):
        state = dict(state)
        state["count"] += 1
        state["sum"] += int(record[self.value])
        if state["count"] < self.n:
            return state, []
        row = {
            self.key: int(record[self.key]),
            "block": state["block"],
            "block_sum": state["sum"],
            f"last_{self.order}": int(record[self.order]),
        }
        return {"block": state["block"] + 1, "count": 0, "sum": 0}, [row]
