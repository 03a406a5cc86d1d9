"""Phrases whose words keep company more often than chance, mined as Toivonen does.

A sample proposes which phrases are frequent. One pass over all texts counts their negative border:
phrases that were not proposed, but whose parts one word shorter all were. Where the border turns out to
be frequent, longer phrases may be too. Another pass counts what was proposed, what of the border is
frequent, and what may be frequent by the words it counts itself, so that afterwards the border is closed.

The border is much larger than what is frequent, and nearly all of it is rare. So its pass counts nothing
but short hash codes, and no text leaves its tasks. All results are counts by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_words import byte_words
from tidemark.llm.tokens import slices
from tidemark.operators import top_k_per_group
from tidemark.session import ensure_checkpoint_dir

UNKNOWN = "und"
LEAST_COUNT = 100
LONGEST = 5

#: Words are separated by these, and phrases never go across the second kind.
SPACES = b"\x20\x09"
STOPS = b".,;:!?\x0a\x0b\x0c\x0d"

#: The part of all documents that proposes phrases, and the part of the expected count that suffices there.
#: Repeated words within one text nearly always fail some border, so a lower count would save no pass.
SAMPLE_PART = 1 / 8
SAMPLE_SLACK = 0.7

#: Bytes of text whose phrases a task holds at a time.
_TEXT_AT_ONCE = 4 << 20

#: Length of the hash codes that phrases are counted by. Phrases that share one are counted together, and
#: by name if that makes them frequent.
CODE_BITS = 40

#: Places of the filter that stands for a set of phrases. It never misses one; a full filter has more
#: phrases counted than needed, which changes no result.
FILTER_BITS = 26

_IS_STOP = np.isin(np.arange(256), list(STOPS))

_BY_CODE = "code long, n long"
_BY_NAME = "lang string, phrase string, n long"


@dataclass
class PhraseFilter:
    """A set of phrases by their hash codes, of fixed size."""

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame | None = None) -> PhraseFilter:
        """The filter of the phrases' ``code``."""
        bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        if phrases:
            place = F.shiftright("code", CODE_BITS - FILTER_BITS)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
            found = phrases.groupBy(F.shiftright(place, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toPandas()
            bits[found["place"]] = found["bits"]
        return cls(bits.view(np.uint64))

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        return PhraseFilter(self.bits | other.bits)

    def has(self, codes: np.ndarray) -> np.ndarray:
        places = codes >> np.uint64(CODE_BITS - FILTER_BITS)
        return (self.bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def _hashes(words: list[bytes | str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def count_phrases(
    texts: pa.Array, langs: pa.Array, proposed: PhraseFilter, found: PhraseFilter | None = None, only: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that may be frequent as far as the filters tell.

    Without ``found``, the border of what is ``proposed`` is counted, as (``code, n``): single words, and
    phrases whose two parts one word shorter are proposed, unless they are proposed themselves. With
    ``only``, just phrases of that many words are counted.

    With ``found``, the filter of what is proposed or was frequent in the border, phrases are counted by
    name, as (``lang, phrase, n``): those found, and those that were not in reach of the border, but whose
    parts are being counted now. A phrase of no words stands for all words.
    """
    words = byte_words(texts, SPACES + STOPS)
    size = len(words.words)
    coded, langs = words.words.dictionary_encode(), langs.dictionary_encode()
    word, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False)
    lang, names = np.repeat(langs.indices.to_numpy(), np.diff(words.bounds)).astype(np.int64), langs.dictionary
    if found:
        yield _by_name(names, [b""] * len(names), np.bincount(lang, minlength=len(names)))

    # Whether each word belongs together with the next one.
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    stops = np.cumsum(_IS_STOP[words.data], dtype=np.int32)[words.begins]
    joined = (np.diff(text) == 0) & (np.diff(stops) == 0)
    single = _mix(_hashes(vocabulary)[word] ^ _hashes(names.to_pylist())[lang])
    # Of the phrases of n words that begin at each place:
    codes, whole, reached, named = single, np.ones(size, bool), np.ones(size, bool), np.zeros(size, bool)
    line, begins = b"", None
    for n in range(1, min(only or LONGEST, size) + 1):
        if n > 1:
            whole = whole[:-1] & joined[n - 2 :]
            reached = whole & is_proposed[:-1] & is_proposed[1:]
            named = whole & named[:-1] & named[1:]
            codes = _mix(codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[n - 1 :])
        short = codes >> np.uint64(64 - CODE_BITS)
        is_proposed = proposed.has(short)
        if not found:
            if only in (None, n):
                yield _by_code(short[reached & ~is_proposed])
            continue
        named = np.where(reached, found.has(short), named)
        at = np.flatnonzero(named)
        if not len(at):
            continue
        ids = lang[at] * len(vocabulary) + word[at]
        for k in range(1, n):  # a number for each distinct phrase, one word longer each time
            ids = np.unique(ids, return_inverse=True)[1] * len(vocabulary) + word[at + k]
        _, first, times = np.unique(ids, return_index=True, return_counts=True)
        first = at[first]
        line, begins = (line, begins) if line else _in_line(words.words)
        spans = zip(begins[first].tolist(), (begins[first + n] - 1).tolist(), strict=True)
        yield _by_name(names.take(pa.array(lang[first])), [line[a:b] for a, b in spans], times)


def _by_name(langs: pa.Array, phrases: list[bytes], times: np.ndarray) -> pa.RecordBatch:
    columns = [langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times.astype(np.int64))]
    return pa.record_batch(columns, names=["lang", "phrase", "n"])


def _by_code(codes: np.ndarray) -> pa.RecordBatch:
    codes, times = np.unique(codes, return_counts=True)
    return pa.record_batch([pa.array(codes.astype(np.int64)), pa.array(times.astype(np.int64))], names=["code", "n"])


def _in_line(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """The words with a space behind each, and where each begins, with the end of all."""
    begins = np.zeros(len(words) + 1, np.int64)
    np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1, out=begins[1:])
    letters = np.ones(begins[-1], bool)
    letters[begins[1:] - 1] = False
    line = np.full(begins[-1], 32, np.uint8)
    line[letters] = np.frombuffer(words.buffers()[2], np.uint8)
    return line.tobytes(), begins


def _counted(docs: DataFrame, schema: str, *filters: PhraseFilter | int | None) -> DataFrame:
    """What ``count_phrases`` counts in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], _TEXT_AT_ONCE):
                yield from count_phrases(texts, batch["lang"].slice(at, len(texts)), *shared.value)
                at += len(texts)

    counts = docs.mapInArrow(count, schema)
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("n").alias("n"))


def with_frequent_border(docs: DataFrame, least: int, proposed: PhraseFilter, only: int | None = None) -> PhraseFilter:
    """What is proposed, and what of its border occurs ``least`` times (``only``: phrases of so many words)."""
    border = _counted(docs, _BY_CODE, proposed, None, only)
    return proposed | PhraseFilter.of(border.where(F.col("n") >= least))


def propose(sample: DataFrame, least: int) -> PhraseFilter:
    """The phrases with ``least`` occurrences in the sample, found one word longer each time."""
    proposed = PhraseFilter.of()
    for words in range(1, LONGEST + 1):
        proposed = with_frequent_border(sample, least, proposed, words)
    return proposed


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, sample_part: float = SAMPLE_PART) -> DataFrame:
    """Every phrase of up to five words with at least ``least`` occurrences: ``lang, phrase, words, n``.

    Counts are exact and for each ``lang`` by itself; the row of no words has the number of all words.
    The sample only decides how much is counted on the way.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    sample = rows.sample(sample_part, seed=1).checkpoint()
    proposed = propose(sample, max(2, int(least * sample_part * SAMPLE_SLACK)))
    found = with_frequent_border(rows, least, proposed)
    counts = _counted(rows, _BY_NAME, proposed, found)
    frequent = counts.where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()
    words = F.when(F.col("phrase") == "", 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1)
    return frequent.select("lang", "phrase", words.alias("words"), "n")


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT, absorbed_percent: int = 100, sample_part: float = SAMPLE_PART) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to five words occurs ``a`` times, at least ``least``. Cut in two, its parts occur
    ``l`` and ``r`` times; the cut with the lowest ``score = 1000 * a * n // (l * r)`` counts, the first
    of equal ones, where ``n`` is the number of all words. Phrases inside a longer one that is frequent
    too and has ``absorbed_percent`` of their occurrences are dropped. The first ``most`` are returned,
    by score, then ``a`` (both falling), then phrase.

    ``docs`` has ``text`` and ``lang``. A-Z are lower-cased, words are separated by spaces and tabs, and
    no phrase goes across ``.,;:!?`` or the end of a line. Null texts are empty, a null ``lang`` is
    ``und``, repeated rows count each, and an empty table gives no rows.
    """
    frequent = frequent_phrases(docs, least, sample_part)
    known = frequent.where("words > 0").select("lang", "phrase", F.col("n").alias("times"))
    totals = frequent.where("words = 0").select("lang", "n")
    phrases = frequent.where("words > 1").withColumnRenamed("n", "a")

    # A longer phrase has all that it absorbs inside one of its two parts that are a word shorter.
    head = F.expr("substring_index(phrase, ' ', words - 1)")
    tail = F.expr("substring_index(phrase, ' ', 1 - words)")
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(head, tail)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < absorbed_percent * F.col("a"))
    )

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    big = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"(1000 * {big('a')} * {big('n')}) div ({big('l')} * {big('r')})")
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    scored = lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(scored, ["lang"], order, most, spread_by=F.col("phrase"))
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
