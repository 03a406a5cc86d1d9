"""Exact top-k search by inner product over integer vectors, with block-at-a-time pruning.

Vectors are ranges of a similarity order, cut into blocks. A vector is a document whose terms are
its dimensions; a block's bound for a query is the sum, over the dimensions, of the most that any
vector of the block can add. Each query takes the blocks by falling bound, scores them through the
block's own rows, and stops as soon as the next bound is below its k-th score. Whole ranges have
bounds too: a query first searches its most promising range, and after that only those whose bound
reaches the k-th score found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import is_finite
from tidemark.session import ensure_checkpoint_dir

K = 10
SCALE = 1024

#: Vectors per block, vectors per task, and queries per task.
BLOCK_ROWS = 128
TASK_ROWS = 16_384
TASK_QUERIES = 1_024

_FOUND = "query_row long, query_id long, vec_id long, score long"
_SUMMARY = "range int, dim int, top array<double>, bottom array<double>"

#: Stands for a null id inside a task, next to a flag: null ids come last among equal scores.
_NO_ID = 2**63 - 1


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(``row``, ``vec_id``, ``v``): floor(``scale`` * x) of every component, for finite vectors."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(is_finite(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v")
    )


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = np.lexsort((rows, ids, -scores))[:k]
    return scores[first], ids[first], rows[first]


def inner_products(matrix: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """Exact products of whole numbers, none beyond ``reach``; past 64 bits, the nearest such number."""
    if reach < 2.0**53:
        return (matrix.astype(float, copy=False) @ query.astype(float)).astype(np.int64)
    matrix, query = matrix.astype(np.int64), query.astype(np.int64)
    if reach < 2.0**62:
        return matrix @ query
    exact = matrix.astype(object) @ query.astype(object)
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in exact], np.int64)


def search_blocks(
    query: np.ndarray, own_row: int, blocks: list[tuple], top: np.ndarray, bottom: np.ndarray, k: int, least: int = -(2**63)
) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """The ``k`` best (scores, ids) for one query over blocks of (vectors, ids, rows).

    ``top`` and ``bottom`` hold each block's largest and smallest components. Scores below ``least``
    aren't wanted. The third value is the number of blocks that had to be scored, the last the rows.
    """
    as_float = query.astype(float)
    high, low = top * as_float, bottom * as_float
    reach = np.maximum(np.abs(high), np.abs(low)).sum(1)
    bounds = np.maximum(high, low).sum(1) + np.where(reach < 2.0**53, 0.0, reach * 1e-12)  # room for rounding
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    for n, b in enumerate(np.argsort(-bounds, kind="stable")):
        if len(best[0]) == k:
            least = max(least, best[0][-1])
        if bounds[b] < least:
            return best[0], best[1], n, best[2]
        matrix, ids, rows = blocks[b]
        scores = inner_products(matrix, query, reach[b])
        worth = (rows != own_row) & (scores >= least)
        if worth.any():
            joined = (np.concatenate(pair) for pair in zip(best, (scores[worth], ids[worth], rows[worth]), strict=True))
            best = _best(*joined, k)
    return best[0], best[1], len(blocks), best[2]


def _search_task(k: int, block_rows: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values(["place", "vec_id", "row"])
            matrix = np.stack(rows["v"].to_numpy())
            if len(matrix) and max(matrix.max(initial=0), -matrix.min(initial=0).astype(float)) < 2.0**53:
                matrix = matrix.astype(float)  # exact, and faster
            ids, numbers = rows["vec_id"].to_numpy(np.int64), rows["row"].to_numpy()
            nameless = set(rows.loc[rows["no_id"], "row"])
            cuts = [slice(a, a + block_rows) for a in range(0, len(matrix), block_rows)]
            blocks = [(matrix[c], ids[c], numbers[c]) for c in cuts]
            top = np.stack([b[0].max(0) for b in blocks]).astype(float)
            bottom = np.stack([b[0].min(0) for b in blocks]).astype(float)
            asked = zip(*(queries[c] for c in ("row", "vec_id", "no_id", "v", "least")), strict=True)
            for row, vec_id, no_id, query, least in asked:
                scores, found, _, found_rows = search_blocks(query, row, blocks, top, bottom, k, least)
                for score, f, r in zip(scores.tolist(), found.tolist(), found_rows.tolist(), strict=True):
                    out.append((row, None if no_id else vec_id, None if r in nameless else f, score))
        found = pd.DataFrame(out, columns=["query_row", "query_id", "vec_id", "score"], dtype=object)
        return found.astype({"query_id": "Int64", "vec_id": "Int64", "query_row": "int64", "score": "int64"})

    return search


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The largest and smallest components of a partition, which is one range, by dimension count."""
    ends: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for key, rows in batch.groupby(["range", "dim"]):
            matrix = np.stack(rows["v"].to_numpy()).astype(float)
            top, bottom = ends.get(key, (matrix[0], matrix[0]))
            ends[key] = np.maximum(top, matrix.max(0)), np.minimum(bottom, matrix.min(0))
    yield pd.DataFrame([(*key, *pair) for key, pair in ends.items()], columns=["range", "dim", "top", "bottom"])


def range_bounds(asked: DataFrame, summary: DataFrame) -> DataFrame:
    """(``row, range, bound``): the most that a query can score in each range of its length."""
    def product(x, y):
        return x.cast("double") * y

    most = F.zip_with(F.zip_with("v", "top", product), F.zip_with("v", "bottom", product), lambda x, y: F.greatest(x, y))
    bound = F.aggregate(most, F.lit(0.0), lambda total, x: total + x + F.abs(x) * 1e-12)  # room for rounding
    return asked.select("row", "dim", "v").join(F.broadcast(summary), "dim").select("row", "range", bound.alias("bound"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K, task_rows: int = TASK_ROWS) -> DataFrame:
    """The ``k`` largest inner products of every query: ``query_id, rank, vec_id, score``.

    Both sides have ``row`` (unique), ``vec_id`` and ``v`` (integers, no nulls); a row is never its
    own result, but repeated rows are each other's. Ties go to the smaller ``vec_id``, null ids last.
    Vectors of another length than the query's take no part. Products beyond 64 bits count as the
    nearest 64-bit number. Every task searches one range of the vectors for one group of queries.
    """
    n_ranges = vectors.count() // task_rows + 1
    n_groups = queries.count() // TASK_QUERIES + 1
    ids = [F.coalesce("vec_id", F.lit(_NO_ID)).alias("vec_id"), F.col("vec_id").isNull().alias("no_id")]
    size = F.size("v").alias("dim")
    # Vectors with the same dominant component are alike, which keeps the blocks' bounds low.
    parts = F.transform("v", lambda x: x.cast("double"))
    peak = F.array_max(F.transform(parts, F.abs))
    place = F.array_position(parts, peak) - F.array_position(parts, -peak)
    ranged = (
        vectors.select("row", *ids, "v", size, place.alias("place"))
        .repartitionByRange(n_ranges, "dim", "place", "row")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    summary = ranged.select("range", "dim", "v").where("dim > 0").mapInPandas(_summarise, _SUMMARY).checkpoint()
    # Fresh names, as the queries may come from the same table as the vectors.
    asked = queries.select("row", *ids, "v").toDF("row", "vec_id", "no_id", "v")
    asked = asked.select("*", size, F.pmod(F.xxhash64("row"), F.lit(n_groups)).cast("int").alias("group"))
    keys = ["dim", "range", "group"]

    def search(sent: DataFrame) -> DataFrame:
        """Search ranges for the queries sent there (``row, range, least``)."""
        sent = asked.join(sent, "row")
        wanted = ranged.join(sent.select(*keys).distinct().toDF(*keys), ["dim", "range"])
        return sent.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInPandas(_search_task(k, BLOCK_ROWS), _FOUND)

    bounds = range_bounds(asked, summary)
    first = bounds.groupBy("row").agg(F.max_by("range", F.struct("bound", "range")).alias("range"))
    first = first.withColumn("least", F.lit(-(2**63))).checkpoint()
    found = search(first).checkpoint()
    kth = found.groupBy(F.col("query_row").alias("row")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    kth = kth.where(F.col("n") == k).select("row", "worst")
    others = bounds.join(first.select("row", "range"), ["row", "range"], "left_anti").join(kth, "row", "left")
    others = others.where("worst is null or bound >= worst")
    found = found.unionByName(search(others.select("row", "range", F.coalesce("worst", F.lit(-(2**63))).alias("least"))))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    ensure_checkpoint_dir(spark)
    vectors = integer_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).checkpoint()
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
