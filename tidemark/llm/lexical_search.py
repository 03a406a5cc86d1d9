"""Exact ranked search for words, by the best position algorithm.

Documents are dealt in blocks. A block has a list of documents for every term, highest impact first.
A query reads its lists from the top; each new document is looked up in all of them at once, which also
marks its places there. The best position of a list is the last one up to which every place has been
seen. No unseen document can score more than the impacts at the best positions add up to, so reading
stops when that is below the k-th best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_words import byte_words
from tidemark.llm.tokens import slices
from tidemark.session import new_work_dir

#: Terms are runs of ASCII letters, digits and everything beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Pairs of a query and a term that one pass over the documents answers, about; more take more passes.
PAIRS_PER_PASS = 1_000_000

#: Entries of the lists that a task holds at a time.
BLOCK_ENTRIES = 1 << 21

#: Places read from each list first; every further step reads twice as many.
FIRST_STEP = 16


def _query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: (``item_id``, ``term``)."""
    ids = queries.select("item_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = byte_words(batch["text"], SEPARATORS)
            rows = np.repeat(np.arange(len(batch)), np.diff(found.bounds))
            yield pa.record_batch([batch["item_id"].take(pa.array(rows)), found.words], names=["item_id", "term"])

    return queries.select("item_id", F.col("text").cast("string")).mapInArrow(read, ids.schema.add("term", "binary")).distinct()


def _entries(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Each document that has terms at all, with its length and those of ``terms`` that it has, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                words = byte_words(texts, SEPARATORS)
                which = pc.fill_null(pc.index_in(words.words, shared.value), -1).to_numpy().astype(np.int64)
                length = np.diff(words.bounds)
                pairs = (np.repeat(np.arange(len(texts)), length) * len(shared.value) + which)[which >= 0]
                pairs, times = np.unique(pairs, return_counts=True)
                text, term = np.divmod(pairs, max(1, len(shared.value)))
                ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, times)]
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(length, pa.int64()), *lists]
                at += len(texts)
                yield pa.record_batch(columns, names=["doc_id", "n", "terms", "times"]).filter(pa.array(length > 0))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>")


class ImpactLists:
    """A block of documents with the impact of each term, by document and in lists by term."""

    def __init__(self, bounds: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.bounds, self.term, self.impact = bounds, term, impact
        order = np.lexsort((-impact, term))
        self.listed = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]  # the document at each place
        self.listed_impact = impact[order]
        self.place = np.empty(len(order), np.int64)  # where each entry of a document is in the lists
        self.place[order] = np.arange(len(order))
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.wanted = np.zeros(n_terms, bool)

    def search(self, terms: np.ndarray, k: int, kth: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of this block, with all that are among its ``k`` best and reach ``kth``."""
        begin, end = self.lists[terms], self.lists[terms + 1]
        begin, end = begin[end > begin], end[end > begin]
        best, read = begin.copy(), begin.copy()
        seen, known = np.zeros(len(self.place), bool), np.zeros(len(self.bounds) - 1, bool)
        docs, scores, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], FIRST_STEP
        self.wanted[terms] = True
        while len(begin):
            until = np.minimum(read + step, end)
            found = np.concatenate([self.listed[a:b] for a, b in zip(read.tolist(), until.tolist(), strict=True)])
            found = np.unique(found[~known[found]])
            known[found] = True
            docs.append(found)
            scores.append(self._look_up(found, seen))
            read, step = until, step * 2
            for n, (a, b) in enumerate(zip(best.tolist(), end.tolist(), strict=True)):
                while a < b and seen[a]:
                    gap = np.flatnonzero(~seen[a : a + 4 * step])
                    a += int(gap[0]) if len(gap) else min(4 * step, b - a)
                best[n] = min(a, b)
            # At the end of a list nothing unseen has its term.
            most = self.listed_impact[best[best < end] - 1].sum()
            score = np.concatenate(scores)
            if len(score) >= k:
                kth = max(kth, int(np.partition(score, -k)[-k]))
            if most < kth or (best == end).all():
                break
        self.wanted[terms] = False
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        return docs[scores >= kth], scores[scores >= kth]

    def _look_up(self, docs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The scores of ``docs``; marks their places in the lists of the wanted terms."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(sizes)
        entries = np.repeat(self.bounds[docs] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        wanted = self.wanted[self.term[entries]]
        seen[self.place[entries[wanted]]] = True
        sums = np.concatenate(([0], np.cumsum(np.where(wanted, self.impact[entries], 0))))
        return sums[ends] - sums[ends - sizes]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def lexical_top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``queries`` has ``item_id, text``. Terms are lower-cased in A-Z
    only. All numbers but a term's weight are whole. With N documents that have terms, L terms in all
    of them, n in this one, df documents with the term and tf occurrences in this one, a term adds
    ``weight * (10**9 * tf // (1000 * tf + 8 * m))``, where ``m = 10 + 90 * n * N // L`` and
    ``weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.

    Only scores above 0 are returned; equal ones are ranked by ``doc_id``, null ids last. Repeated rows
    are documents of their own. Null and empty texts match nothing. Query rows with one ``item_id``
    (null included) are one query with the terms of all. Without documents or terms there are no rows.

    Queries are answered in as many passes over the documents as their number needs. Documents are
    read once for each pass and their matches kept in the shared folder, as frequencies have to be
    known before anything can be scored.
    """
    pairs = _query_terms(queries).checkpoint()
    passes = -(-pairs.count() // PAIRS_PER_PASS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    out = docs.sparkSession.createDataFrame([], queries.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for n in range(passes):
        out = out.unionByName(_one_pass(docs, pairs.where(part == n), k))
    return out


def _one_pass(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    table = pairs.toArrow()  # bounded by PAIRS_PER_PASS
    terms = pc.unique(table["term"])
    items = pc.unique(table["item_id"])
    query = pc.index_in(table["item_id"], items).to_numpy()
    which = pc.index_in(table["term"], terms).to_numpy().astype(np.int64)
    wanted = [which[query == n] for n in range(len(items))]

    folder = new_work_dir(spark, "term-entries")
    _entries(docs, terms).write.option("compression", "zstd").parquet(folder)
    entries = spark.read.schema("doc_id long, n long, terms array<int>, times array<int>").parquet(folder)
    n_docs, n_words = entries.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(terms), np.int64)
    for r in entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term
        having[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        for block in _blocks(batches):
            n, times = block["n"].to_numpy(), block["times"].flatten().to_numpy().astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(block["terms"]).to_numpy())))
            term = block["terms"].flatten().to_numpy()
            size = np.repeat(10 + 90 * n * n_docs // n_words, np.diff(bounds))
            impact = weights[term] * (10**9 * times // (1000 * times + 8 * size))
            lists = ImpactLists(bounds, term, impact, len(weights))
            ids = block["doc_id"].fill_null(_NO_ID).to_numpy()
            for q, terms in enumerate(wanted):
                old_ids, old_scores = best[q]
                kth = int(old_scores[-1]) if len(old_scores) == k else 1
                docs, scores = lists.search(terms, k, kth)
                if len(docs):
                    best[q] = _best(np.concatenate((old_ids, ids[docs])), np.concatenate((old_scores, scores)), k)
        found = np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in best)])
        scores = np.concatenate([np.empty(0, np.int64), *(s for _, s in best)])
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.record_batch([pa.array(query, pa.int32()), pa.array(found, mask=found == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    found = entries.mapInArrow(search, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    numbered = pa.table({"item_id": items, "query": pa.array(range(len(items)), pa.int32())})
    return ranked.join(F.broadcast(spark.createDataFrame(numbered)), "query").select("item_id", "rank", "doc_id", "score")


_NO_ID = (1 << 63) - 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they hold about ``BLOCK_ENTRIES`` entries."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= BLOCK_ENTRIES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a corpus has of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return lexical_top_k(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
