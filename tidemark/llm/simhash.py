"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Two fingerprints that differ in at most three bits agree in at least five of their eight bytes.
An inverted index lists fingerprints by bytes at fixed positions; fingerprints that meet in a list
have their shared positional bytes counted, pairs below the guaranteed five are dropped, and the
bit distance of the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_member
from tidemark.llm.numbered import with_row_numbers
from tidemark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Fingerprints compared in one task at a time; longer lists are cut into blocks that meet in pairs.
BLOCK = 4096

_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; zero where there are no words.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and a bit is set when
    it is set in over half of the XXH64 hashes of the word shingles, repeats included. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1))
    spans = zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``bits``) for every row; ``bits`` holds the fingerprint as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.array([simhash(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(signs.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, bits long")


def _lists(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions that index a fingerprint, so that close fingerprints share a list.

    With up to three bits apart five bytes agree, so three of them lie in the same half: the
    threes of each half suffice.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees matches for up to 3 differing bits")
    return [p for half in (range(4), range(4, 8)) for p in combinations(half, 3)]


def _spanning_links(signs: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between close fingerprints, just enough to connect all that are reachable."""
    links, left = [], np.unique(signs)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            sign = queue.pop()
            apart = left ^ sign
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(apart[near].view(np.uint64)) <= max_bits
            found = left[near]
            links += [(int(sign), other) for other in found.tolist()]
            queue += list(found)
            left = left[~near]
    return links


def close_fingerprints(signs: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``bits`` at most ``max_bits`` apart."""
    keys = F.array(
        *(
            F.struct(F.lit(n).alias("positions"), F.col("bits").bitwiseAND(F.lit(_mask(p))).alias("bytes"))
            for n, p in enumerate(_lists(max_bits))
        )
    )
    entries = signs.select("bits", F.inline(keys))
    key = ["positions", "bytes"]
    long = entries.groupBy(*key).count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    tiles = (
        entries.join(long, key, "left")
        .withColumn("own", F.pmod(F.xxhash64("bits"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("bits").alias("signs"))
        .where("size(signs) > 1")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for row in batch["signs"] for x in _spanning_links(row.values.to_numpy(), max_bits)]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return tiles.select("signs").mapInArrow(link, "a long, b long")


def _mask(places: tuple[int, ...]) -> int:
    """All bits of the bytes at these places, as a signed number."""
    return int.from_bytes(bytes(255 * (p in places) for p in range(8)), "little", signed=True)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates of every row: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits``
    differing bits. Equal fingerprints are one node of the links, however many rows have them.
    Null and blank texts have fingerprint zero and are linked like any other; rows with a null id
    belong to their group but never name it, unless it has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signs = fingerprints(docs, shingle_words).checkpoint()
    nodes = signs.groupBy(F.col("bits").alias("node")).agg(F.min("doc_id").alias("first")).checkpoint()
    links = close_fingerprints(nodes.select(F.col("node").alias("bits")), max_bits)
    groups = smallest_member(nodes, links).withColumnRenamed("node", "bits")
    return signs.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` less all but the first of each group.

    Null, blank and repeated texts are grouped as in ``near_duplicates``, so one of each stays. All
    columns are kept, whatever their names; ids need not be unique or known.
    """
    numbered = with_row_numbers(docs.select(F.struct("*").alias("document")), "row")
    rows = numbered.select(F.col("row").alias("doc_id"), "document.text")
    kept = near_duplicates(rows, shingle_words, max_bits).where("doc_id = component_id")
    return numbered.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
