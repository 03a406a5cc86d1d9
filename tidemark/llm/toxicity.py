"""Toxicity scores from character n-grams: a linear classifier on naive Bayes log-count ratios.

A text has each n-gram of its words once, however often it occurs. N-grams are scaled by how much
commoner they are in toxic than in other training texts, and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices
from tidemark.llm.words import distinct_words
from tidemark.session import ensure_checkpoint_dir

#: N-gram lengths; a word's n-grams include the spaces around it.
LENGTHS = (4, 5)

#: N-grams are hashed to this many places.
BUCKETS = 1 << 20

#: Labelled texts of each class that the classifier is fitted on, at most (picked by a hash).
TEXTS_PER_CLASS = 4000

#: N-grams in fewer training texts, or about as common in both classes, carry no weight.
LEAST_TEXTS = 4
LEAST_RATIO = 1.0


def ngrams_by_text(texts: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of (text, hashed n-gram), in order; with ``weights`` only n-grams that have one."""
    words = distinct_words(texts)
    chars, is_space, owner = words.chars.astype(np.uint64), words.chars == 32, words.word_of()
    grams, owners = [], []
    for n in LENGTHS:
        count = len(chars) - n + 1
        if count <= 0:
            continue
        code, inner = np.full(count, n, np.uint64), np.zeros(count, bool)
        for k in range(n):
            code = (code ^ chars[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            if 0 < k < n - 1:
                inner |= is_space[k : k + count]
        gram = (code >> np.uint64(20)).astype(np.int64) % BUCKETS
        keep = ~inner if weights is None else ~inner & (weights[gram] != 0)
        grams.append(gram[keep])
        owners.append(owner[1 : count + 1][keep])
    gram, owner = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (grams, owners))
    order = np.argsort(owner, kind="stable")
    gram, sizes = gram[order], np.bincount(owner, minlength=len(words.spaces))
    starts = np.cumsum(sizes) - sizes
    # Give every place in the texts the n-grams of its word.
    per_place = sizes[words.which]
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    first = np.repeat(starts[words.which] - (np.cumsum(per_place) - per_place), per_place)
    pairs = np.repeat(text, per_place) * BUCKETS + gram[first + np.arange(len(first))]
    return np.divmod(np.unique(pairs), BUCKETS)


@dataclass
class ToxicityModel:
    """Weights per hashed n-gram, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        text, gram = ngrams_by_text(texts, self.weights)
        sums = self.bias + np.bincount(text, self.weights[gram], len(texts))
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def ratios(counts: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Naive Bayes log-count ratios of n-grams: how much commoner each is in toxic texts.

    ``counts`` has the other and the toxic texts with each n-gram, ``texts`` how many there are of
    both. N-grams that are too rare or about as common in both get 0, and with it no weight.
    """
    other, toxic = ((1 + side) / (2 + size) for side, size in zip(counts, texts, strict=True))
    ratio = np.log(toxic / other)
    ratio[(counts.sum(0) < LEAST_TEXTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
    return ratio


def fit(
    text: np.ndarray, gram: np.ndarray, toxic: np.ndarray, ratio: np.ndarray, rounds: int = 300, penalty: float = 1e-3
) -> ToxicityModel:
    """Fit on distinct (text, n-gram) pairs whose n-gram has a ratio, and the label of each text."""
    toxic, used = toxic.astype(float), np.flatnonzero(ratio)
    column, value = np.searchsorted(used, gram), ratio[gram]
    # Gradient steps with a rate per weight, each class counting half.
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weight, bias, seen, seen_bias = np.zeros(len(used)), 0.0, np.full(len(used), 1e-8), 1e-8
    for _ in range(rounds):
        sums = bias + np.bincount(text, weight[column] * value, len(toxic))
        error = (1 / (1 + np.exp(-np.clip(sums, -500, 500))) - toxic) * share
        slope = np.bincount(column, error[text] * value, len(used)) + penalty * weight
        seen, seen_bias = seen + slope**2, seen_bias + error.sum() ** 2
        weight -= 0.1 * slope / np.sqrt(seen)
        bias -= 0.1 * error.sum() / np.sqrt(seen_bias)
    weights = np.zeros(BUCKETS)
    weights[used] = weight * ratio[used]
    return ToxicityModel(weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on at most about ``texts_per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out, and repeated rows count once.
    The sample is picked by a hash of the id, so its size has a bound whatever the table's. N-grams
    are counted on the executors; the driver gets only those that can carry a weight. Without labelled
    texts of both classes every score is 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, texts_per_class / counts.get(1, 1)).otherwise(texts_per_class / counts.get(0, 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    ensure_checkpoint_dir(docs.sparkSession)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic, at = batch["toxic"].to_numpy(), 0
            for texts in slices(batch["text"]):
                text, gram = ngrams_by_text(texts)
                for side in (0, 1):
                    found[side] += np.bincount(gram[toxic[at + text] == side], minlength=BUCKETS)
                at += len(texts)
        gram = np.flatnonzero(found.any(0))
        yield pa.record_batch([pa.array(gram), *map(pa.array, found[:, gram])], names=["gram", "other", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    grams = sample.mapInArrow(count, "gram long, other long, toxic long").groupBy("gram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    common = grams.where(F.col("other") + F.col("toxic") >= LEAST_TEXTS).toPandas()  # at most a row per place
    table = np.zeros((2, BUCKETS), np.int64)
    table[:, common["gram"]] = common["other"], common["toxic"]
    ratio = ratios(table, (sizes[0], sizes[1]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for texts in slices(batch["text"]):
                text, gram = ngrams_by_text(texts, ratio)
                parts = np.split(gram.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
                grams += [p.tobytes() for p in parts[: len(texts)]]
            yield pa.record_batch([pa.array(grams, pa.binary()), batch["toxic"]], names=["grams", "toxic"])

    rows = sample.mapInArrow(read, "grams binary, toxic int").collect()
    grams = [np.frombuffer(r["grams"], np.int32) for r in rows]
    text = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    return fit(text, np.concatenate([*grams, np.empty(0, np.int32)]), np.array([r["toxic"] for r in rows], int), ratio)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row and its ``toxicity`` (0 to 1).

    Null texts count as empty, and equal texts get equal scores. To keep columns of any name, pass
    them as one struct.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col("text").alias("scored_text"))
    kept = rows.drop("scored_text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(texts) for texts in slices(batch["scored_text"])]
            scores = pa.array(np.concatenate([*scores, np.empty(0)]))
            yield pa.record_batch([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "toxicity"])

    return rows.mapInArrow(score, kept.schema.add("toxicity", "double"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose id's checksum falls into the fold kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels.

    Columns: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5 on).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held = held_out(F.col("doc_id"), 5, 0)
    model = train_toxicity(docs, labels.where(~held))
    return score_toxicity(docs, model, "doc_id", held.alias("held_out")).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
