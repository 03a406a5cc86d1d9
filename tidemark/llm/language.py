"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of characters given up to four before them in the same word. N-grams
are packed into 60-bit numbers and kept in sorted arrays, one row of log-probabilities for all
languages. A text gets the language with the lowest cross-entropy per character, unless even that
is beyond what texts of the language have.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices
from tidemark.llm.toxicity import held_out
from tidemark.llm.words import Words, distinct_words

UNKNOWN = "und"
ORDER = 5

#: Documents of each language that its model is fitted on, at most (picked by a hash of the id).
TEXTS_PER_LANGUAGE = 2000

#: The part of them that sets the limit of each language instead, and the room above what it shows.
CALIBRATION_PART = 0.2
SPARE_ENTROPY = 1.0

#: How fast a language's probability falls with its cross-entropy.
SHARPNESS = 10.0

_BITS = 12
_DISCOUNT = 0.75


@functools.cache
def _letter_codes() -> np.ndarray:
    """12-bit codes by code point: letters by themselves, everything else alike, spaces apart."""
    codes = np.array([2 + c % 4093 if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64)
    codes[32] = 4095
    return codes


def ngram_keys(words: Words) -> np.ndarray:
    """The longest n-gram ending at each character after the first space, as packed numbers."""
    codes = _letter_codes()[words.chars]
    place = np.arange(len(codes))
    began = np.maximum.accumulate(np.where(words.chars == 32, place, 0))
    age = place[1:] - began[:-1]  # characters since the space before the word
    keys = codes[1:].copy()
    for k in range(1, ORDER):
        before = np.zeros(len(keys), np.int64)
        before[k - 1 :] = codes[: len(codes) - k]
        keys |= np.where(age >= k, before, 0) << (_BITS * k)
    return keys


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class LanguageModels:
    """For each order the n-grams with their log-probabilities and the contexts with their weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of every n-gram's last character, a column for each language."""
        if not order:
            return np.full((len(keys), len(self.languages)), -_BITS * np.log(2))
        grams, values = self.grams[order - 1]
        at, known = _find(grams, keys)
        out = values[at] if len(grams) else np.zeros((len(keys), len(self.languages)))
        if not known.all():
            rest = keys[~known]
            lower = self.log_probabilities(rest & ((1 << (_BITS * (order - 1))) - 1), order - 1)
            contexts, weights = self.contexts[order - 1]
            at, seen = _find(contexts, rest >> _BITS)
            if len(contexts):
                lower = lower + np.where(seen[:, None], weights[at], 0.0)
            out[~known] = lower
        return out

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Cross-entropy per character of each text in each language; 0 for texts without words."""
        words = distinct_words(texts)
        if not len(words.which) or not self.languages:
            return np.zeros((len(texts), len(self.languages)))
        starts = words.spaces[:-1]
        sums = np.add.reduceat(self.log_probabilities(ngram_keys(words)), starts, axis=0)
        length = words.per_text(np.diff(words.spaces).astype(float))
        return -words.per_text(sums) / np.maximum(length, 1)[:, None]


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts (``lang, gram, n``) of the longest n-grams."""
    languages = sorted(counts["lang"].unique())
    grams, which = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    table = np.zeros((len(grams), len(languages)))
    table[which, np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
    tables = [(grams, table)]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before them
        lower, which = np.unique(grams & ((1 << (_BITS * order)) - 1), return_inverse=True)
        before = np.zeros((len(lower), len(languages)))
        np.add.at(before, which, table > 0)
        grams, table = lower, before
        tables.insert(0, (grams, table))
    models = LanguageModels(languages, [], [], np.full(len(languages), np.inf))
    for order, (grams, table) in enumerate(tables, 1):
        contexts, which = np.unique(grams >> _BITS, return_inverse=True)
        total, followers = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, which, table)
        np.add.at(followers, which, table > 0)
        weight = np.where(total > 0, _DISCOUNT * followers / np.maximum(total, 1), 1.0)
        lower = np.exp(models.log_probabilities(grams & ((1 << (_BITS * (order - 1))) - 1), order - 1))
        own = np.maximum(table - _DISCOUNT, 0) / np.maximum(total, 1)[which]
        models.grams.append((grams, np.log(own + weight[which] * lower)))
        models.contexts.append((contexts, np.log(weight)))
    return models


def train_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fit a model for every non-null ``lang`` of ``docs``, on a bounded sample of whole texts each.

    Without any, there are no models, and ``identify`` names no language and rejects no letters.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)).alias("place")
    known = known.select("text", F.col("lang").cast("string").alias("lang"), place)
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("least")).collect()  # a row for each language
    if not sizes:
        return LanguageModels([], [], [], np.empty(0))
    by_lang = {r["lang"]: (min(1.0, texts_per_language / r["n"]), r["least"]) for r in sizes}
    rate, least = (F.create_map(*(F.lit(x) for lang, v in by_lang.items() for x in (lang, v[i])))[F.col("lang")] for i in (0, 1))
    # The first text of a language always trains its model, so that none is lost to calibration.
    is_first = F.col("place") == least
    sample = known.where((F.col("place") < rate) | is_first)
    sample = sample.withColumn("calibrates", (F.col("place") >= rate * (1 - CALIBRATION_PART)) & ~is_first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    words = distinct_words(texts)
                    if len(words.which):
                        times = np.bincount(words.which, minlength=len(words.spaces) - 1)
                        grams, which = np.unique(ngram_keys(words), return_inverse=True)
                        n = np.bincount(which, np.repeat(times, np.diff(words.spaces))).astype(np.int64)
                        yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    counted = sample.where("not calibrates").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    models = fit_models(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    shown = identify(sample.where("calibrates"), models, "lang").where("lang = language").groupBy("language")
    for r in shown.agg(F.max("entropy").alias("most")).collect():
        models.limits[models.languages.index(r["language"])] = r["most"] + SPARE_ENTROPY
    return models


def identify(docs: DataFrame, models: LanguageModels, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row with ``language, confidence, entropy, rejected``.

    Texts that are null or have no letter are ``und`` with confidence 0, and rejected. So are texts
    whose cross-entropy is beyond the limit of their best language, which they still name. Ties go
    to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(*keep, F.col("text").alias("scored_text"))
    kept = rows.drop("scored_text")
    added = {"language": "string", "confidence": "double", "entropy": "double", "rejected": "boolean"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            scores = [models.cross_entropies(texts) for texts in slices(batch["scored_text"])]
            scores = np.concatenate([*scores, np.empty((0, len(models.languages)))])
            letters = pc.fill_null(pc.match_substring_regex(batch["scored_text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            if not models.languages:  # a single unknown language, without a limit
                scores = np.zeros((len(scores), 1))
            best, lowest = scores.argmin(1), scores.min(1)
            confidence = 1 / np.exp(SHARPNESS * (lowest[:, None] - scores)).sum(1)
            columns = [
                pa.array(names[np.where(letters, best, -1)], pa.string()),
                pa.array(np.where(letters, confidence, 0.0)),
                pa.array(lowest),
                pa.array(~letters | (lowest > np.append(models.limits, np.inf)[best])),
            ]
            yield pa.record_batch([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *added])

    schema = kept.schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(judge, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them.

    Columns: ``doc_id, held_out, lang_pred, score, rejected``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = held_out(F.col("doc_id"), 4, 2)
    models = train_languages(docs.where(~held & F.col("doc_id").isNotNull()))
    return identify(docs, models, "doc_id", held.alias("held_out")).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "rejected"
    )
