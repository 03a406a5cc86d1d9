"""Near-duplicate embeddings: all pairs of equal label with a cosine at or above a threshold.

Vectors are quantised to 8-bit integers, and blocks of them are multiplied in tiles. The exact
quantisation error of each vector bounds how far a tile product can be off, so only pairs that may
reach the threshold are recomputed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_member
from tidemark.llm.vectors import is_finite
from tidemark.session import ensure_checkpoint_dir

THRESHOLD = 0.93

#: Vectors on each side of a tile.
BLOCK = 2048

#: Covers rounding in double precision, which the error bounds leave out.
_ROUNDING = 1e-9
_PAIRS_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers of unit vectors, their scales, the lengths they stand for and their errors."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    near = whole * scale[:, None]
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def pairs_above(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Indices of all pairs of unit vectors from ``a`` and ``b`` with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, where x' and y' are the quantised vectors, x*y differs from
    x'*y' by at most |x'||f| + |e||y|, and |y| is 1. The third value is the number of pairs that
    were recomputed.
    """
    (qa, sa, na, ea), (qb, sb, _, eb) = quantise(a), quantise(b)
    # Products of 8-bit integers stay exact in 32-bit floats for up to 1,000 dimensions.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    bound = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb + na[:, None] * eb + ea[:, None]
    i, j = np.nonzero(bound >= threshold - _ROUNDING)
    close = np.zeros(len(i), bool)
    for at in range(0, len(i), _PAIRS_AT_ONCE):
        part = slice(at, at + _PAIRS_AT_ONCE)
        close[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]]) >= threshold
    return i[close], j[close], len(i)


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Some of the links (i, j) among ``n`` places, enough to keep connected what they connect."""
    root, kept = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(i.tolist(), j.tolist(), strict=True):
        a, b = find(x), find(y)
        if a != b:
            root[b] = a
            kept.append((x, y))
    return kept


def _link_tile(threshold: float):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        first, second = tile["i"].iloc[0], tile["j"].iloc[0]
        own = tile["own"].to_numpy()
        a, b = np.flatnonzero(own == first), np.flatnonzero(own == second)
        rows = []
        if len(a) and len(b):
            vectors = np.stack(tile["unit"].to_numpy())
            i, j, _ = pairs_above(vectors[a], vectors[b], threshold)
            i, j = a[i], b[j]
            if first == second:
                i, j = i[i < j], j[i < j]
            node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
            links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
            rows = [(node[x], None, int(links[x])) for x in np.flatnonzero(links)]
            rows += [(node[x], node[y], 0) for x, y in _spanning(i, j, len(tile))]
        return pd.DataFrame(rows, columns=["node", "other", "links"]).astype({"other": "Int64"})

    return link


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Links and groups of every row: ``vec_id, n_links, component_id, kept``.

    Rows link when their labels are equal and not null, their vectors have the same length and
    their cosine is at least ``threshold``. Vectors that are null or zero or hold null or non-finite
    components link with nothing. Equal vectors are compared once and counted as often as they
    occur, repeated ids included. ``component_id`` is the smallest id reachable.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vec = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vec.cast("array<double>").alias("vec"))
    largest = F.array_max(F.transform("vec", lambda x: F.abs(x)))
    able = F.col("label").isNotNull() & is_finite(F.col("vec")) & F.coalesce(largest > 0, F.lit(False))
    rows = rows.select("vec_id", F.when(able, F.struct("label", "vec")).alias("key"))
    nodes = (
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = _tiles(nodes, block).groupBy("label", "dim", "i", "j").applyInPandas(
        _link_tile(threshold), "node long, other long, links long"
    )
    found = found.checkpoint()
    groups = smallest_member(nodes.select("node", "first"), found.where("other is not null").select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        nodes.join(groups, "node")
        .join(links, "node", "left")
        .select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return rows.join(known, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def _tiles(nodes: DataFrame, block: int) -> DataFrame:
    """Cut the vectors of each label into blocks, and send every two blocks to a tile of their own."""
    vec = F.col("key.vec")
    scaled = F.transform(vec, lambda x: x / F.array_max(F.transform(vec, lambda y: F.abs(y))))
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    vectors = nodes.select("node", "copies", "key.label", F.size(vec).alias("dim"), scaled.alias("scaled"))
    vectors = vectors.withColumn("norm", norm(F.col("scaled"))).withColumn("unit", F.transform("scaled", lambda x: x / F.col("norm")))
    sizes = nodes.groupBy("key.label", F.size(vec).alias("dim")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    return (
        vectors.join(sizes, ["label", "dim"])
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "dim", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "own", "node", "copies", "unit")
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
