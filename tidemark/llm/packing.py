"""Best-fit packing of tokenized documents into training sequences of a fixed length.

The packer works in synchronous rounds. Documents and the gaps of open sequences are range-sorted
by size, every range is swept from large to small and gives each document the smallest gap that
holds it (its successor), documents left without one are matched by rank with the gaps left over
in the ranges above, the gaps shrink, and the next round begins.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import share_encoder, slices
from tidemark.session import ensure_checkpoint_dir

CAPACITY = 4096
END_OF_TEXT = 1

#: Documents and gaps that one task sweeps; the last round begins when all that is left fits one task.
TASK_ROWS = 200_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SWEPT = "kind string, id long, size long, sequence_id long, offset long, rank long"


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, tokenizer_path: str | None = None
) -> DataFrame:
    """One row per piece of each document: its ids and the end id, cut only beyond ``capacity``.

    Columns: ``doc_id, piece, start, length, ids_crc32``. A null text counts as empty, so that
    every row of ``docs`` has at least one piece. Equal rows give equal pieces, once per row.
    """
    encoder = share_encoder(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        for batch in batches:
            keys, rows = iter(batch["doc_id"].to_pylist()), []
            for texts in slices(batch["text"]):
                ids, bounds = encode(texts)
                for begin, stop in itertools.pairwise(bounds.tolist()):
                    tokens, doc_id = ids[begin:stop].tobytes() + end, next(keys)
                    for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at : at + 4 * capacity]
                        rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def best_fit_sweep(
    docs: list[tuple[int, int]], gaps: list[tuple[int, int]], capacity: int, may_open: bool
) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]], list[tuple[int, int]]]:
    """Give each document, in the order given (largest first), the smallest gap that holds it.

    ``docs`` and ``gaps`` are pairs of (size, id). Returns the placed documents as (id, sequence,
    gap size before), the documents without a gap and the gaps left, largest first. With
    ``may_open`` a document without a gap opens a sequence under its own id.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for size, sequence in gaps:
        waiting[size].append(sequence)
    ready: list[tuple[int, int]] = []  # gaps that hold the document at hand, smallest last
    at, placed, left = capacity + 1, [], []
    for size, doc in docs:
        while at > size:
            at -= 1
            ready += [(at, sequence) for sequence in waiting[at]]
            waiting[at] = []
        if ready:
            gap, sequence = ready.pop()
        elif may_open:
            gap, sequence = capacity, doc
        else:
            left.append((size, doc))
            continue
        placed.append((doc, sequence, gap))
        rest = gap - size
        if rest >= size:
            ready.append((rest, sequence))
        elif rest:
            waiting[rest].append(sequence)
    return placed, left, ready + [(s, q) for s in range(at, 0, -1) if s <= capacity for q in waiting[s]]


def _sweep_partition(capacity: int, may_open: bool):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[tuple[int, int]] = []
        gaps: list[tuple[int, int]] = []
        for batch in batches:
            for is_gap, size, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (gaps if is_gap else docs).append((size, key))
        if not docs and not gaps:
            return
        docs.sort(key=lambda x: -x[0])
        floor = min(size for size, _ in docs + gaps)
        placed, left, open_gaps = best_fit_sweep(docs, gaps, capacity, may_open)
        rows = [("placed", doc, None, q, capacity - gap, None) for doc, q, gap in placed]
        rows += [("doc", doc, size, None, None, n) for n, (size, doc) in enumerate(left)]
        # Only gaps of at least the range's smallest size are sure to hold what lower ranges have.
        rows += [("gap", q, s, None, None, n if s >= floor else None) for n, (s, q) in enumerate(open_gaps)]
        columns = list(zip(*rows, strict=True))
        types = [pa.string()] + [pa.int64()] * 5
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["kind", "id", "size", "sequence_id", "offset", "rank"],
        )

    return sweep


def _match_ranges(counts: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Match documents left in a range with the nearest gaps left in the ranges above it.

    ``counts`` has (range, documents left, gaps left) from large sizes to small. Returns runs of
    ranks: (range, first document, after the last, range of the gaps, first gap).
    """
    stack: list[list[int]] = []  # range, gaps still free; they go from the last rank to the first
    runs = []
    for part, docs, gaps in counts:
        at = 0
        while at < docs and stack:
            above, free = stack[-1]
            n = min(docs - at, free)
            runs.append((part, at, at + n, above, free - n))
            at += n
            stack[-1][1] -= n
            if not stack[-1][1]:
                stack.pop()
        if gaps:
            stack.append([part, gaps])
    return runs


def _new_sequences(docs: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Mark (``opens``) the largest documents, as many as their tokens need sequences at least.

    The counts per size are at most ``capacity`` rows. Where only a part of one size is needed,
    a hash of the id picks it.
    """
    sizes = sorted(docs.groupBy("size").count().collect(), reverse=True)
    wanted = max(
        math.ceil(sum(r["size"] * r["count"] for r in sizes) / capacity),
        sum(r["count"] for r in sizes if 2 * r["size"] > capacity),
    )
    limit, share = 0, 0.0
    for r in sizes:
        limit, share = r["size"], min(1.0, wanted / r["count"])
        wanted -= r["count"]
        if wanted <= 0:
            break
    picked = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 20)) < math.ceil(share * (1 << 20))
    return docs.withColumn("opens", (F.col("size") > limit) | ((F.col("size") == limit) & picked))


def pack_lengths(pieces: DataFrame, capacity: int = CAPACITY, task_rows: int = TASK_ROWS) -> DataFrame:
    """Pack rows of (``id``, ``size``) with 1 <= size <= capacity and unique ids.

    Returns (``id``, ``sequence_id``, ``offset``): sequences carry the id of the piece that opened
    them and are filled from offset 0 without holes. Among equal sizes the order is arbitrary.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    docs, gaps, placed = pieces.select("id", "size"), None, []
    stuck, turn = True, 0
    while n_docs := docs.count():
        n_rows = n_docs + (gaps.count() if gaps else 0)
        last = n_rows <= task_rows
        if stuck and not last:
            marked = _new_sequences(docs, capacity, turn).checkpoint()
            opened = marked.where("opens")
            placed.append(opened.selectExpr("id", "id as sequence_id", "0L as offset"))
            new_gaps = opened.select("id", (capacity - F.col("size")).alias("size")).where("size > 0")
            gaps = gaps.unionByName(new_gaps) if gaps else new_gaps
            docs = marked.where("not opens").drop("opens")
        items = docs.select(F.lit(False).alias("gap"), "size", "id")
        if gaps:
            items = items.unionByName(gaps.select(F.lit(True).alias("gap"), "size", "id"))
        if last:
            items = items.coalesce(1)
        else:
            items = items.repartitionByRange(n_rows // task_rows + 2, F.desc("size"), F.desc("gap"), "id")
        swept = items.mapInArrow(_sweep_partition(capacity, may_open=last), _SWEPT)
        swept = swept.withColumn("part", F.spark_partition_id()).checkpoint()
        placed.append(swept.where("kind = 'placed'").select("id", "sequence_id", "offset"))
        docs, gaps, matched = _match_left(spark, swept, capacity)
        stuck, turn = matched is None, turn + 1
        if matched:
            placed.append(matched)
    out = spark.createDataFrame([], "id long, sequence_id long, offset long")
    for part in placed:
        out = out.unionByName(part)
    return out


def _match_left(
    spark: SparkSession, swept: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Pair what the ranges have left by rank; returns documents left, gaps and those placed."""
    docs, gaps = swept.where("kind = 'doc'"), swept.where("kind = 'gap'")
    counts = (
        swept.where("rank is not null")
        .groupBy("part")
        .agg(F.count_if(F.col("kind") == "doc").alias("docs"), F.count_if(F.col("kind") == "gap").alias("gaps"))
    )
    runs = _match_ranges(sorted(tuple(r) for r in counts.collect()))
    if not runs:
        return docs.select("id", "size"), gaps.select("id", "size"), None
    # A run per range or two: far fewer rows than partitions have documents.
    plan = spark.createDataFrame(runs, "part int, first long, after long, gap_part int, gap_first long")
    wanted = (
        docs.select("part", "rank", "id", "size")
        .join(F.broadcast(plan), "part")
        .where("rank >= first and rank < after")
        .select("id", "size", "gap_part", (F.col("gap_first") + F.col("rank") - F.col("first")).alias("gap_rank"))
    )
    free = gaps.where("rank is not null").select(
        F.col("part").alias("gap_part"),
        F.col("rank").alias("gap_rank"),
        F.col("id").alias("sequence_id"),
        F.col("size").alias("free"),
    )
    pairs = wanted.join(free, ["gap_part", "gap_rank"]).drop("gap_part", "gap_rank").checkpoint()
    placed = pairs.select("id", "sequence_id", (capacity - F.col("free")).alias("offset"))
    shrunk = pairs.select(F.col("sequence_id").alias("id"), (F.col("free") - F.col("size")).alias("size"))
    docs = docs.select("id", "size").join(pairs.select("id"), "id", "left_anti")
    others = gaps.select("id", "size").join(shrunk.select("id"), "id", "left_anti")
    return docs, others.unionByName(shrunk.where("size > 0")), placed


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_TEXT,
    tokenizer_path: str | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences as best fit finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null texts are empty documents, repeated rows are packed once each, null ids are kept, other
    columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacity, end_id, tokenizer_path)
    pieces = pieces.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    placed = pack_lengths(pieces.select("id", F.col("length").alias("size")), capacity, task_rows)
    return pieces.join(placed, "id").drop("id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
