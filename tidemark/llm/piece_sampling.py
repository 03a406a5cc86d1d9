"""Sampled SentencePiece segmentations that can be repeated, and lossless decoding.

The pieces that fit a text form a lattice. A forward pass sums the weights of all segmentations
up to every byte, and a backward pass draws pieces from the end, each in proportion to what leads
up to it. The random numbers come from the row's key and the word's place, so a text under the same
key always gets the same segmentation. No piece goes on across a space that follows other text, so
the lattice falls apart into words, and each distinct word of a batch needs one forward pass.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import slices

#: Weight of a piece is its rank to the power of minus this; larger values prefer common pieces.
SHARPNESS = 0.5

#: Log-weight of the bytes of letters that no piece has.
_BYTE_WEIGHT = -25.0
#: Bytes of text whose lattice is held at a time.
_LATTICE_BYTES = 3 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def default_pieces() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _scramble(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers, one for each given number."""
    x = x * _MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Samples segmentations over the pieces of a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self._bytes = np.zeros(256, np.int64)
        self._text: dict[int, bytes] = {}
        found: dict[bytes, tuple[int, float]] = {}
        for i in ids:
            shown = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self._bytes[int(shown[1:-1], 16)] = i
                self._text[i] = bytes([int(shown[1:-1], 16)])
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                text = self._text[i] = shown.replace("▁", " ").encode()
                if b" " not in text[1:]:  # runs of spaces are segmented space by space
                    found[text] = (i, -sharpness * np.log(i + 1))
        #: For each length the sorted codes of all beginnings of pieces, with the id and the weight of
        #: those that are pieces themselves; the others have the id -1.
        self._pieces: list[tuple[np.ndarray, ...]] = []
        for n in range(1, max(map(len, found)) + 1):
            beginnings = {text[:n] for text in found if len(text) >= n}
            rows = sorted((_code(text), *found.get(text, (-1, 0.0))) for text in beginnings)
            self._pieces.append(tuple(np.array(x) for x in zip(*rows, strict=True)))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join([self._text[i] for i in ids])[1:].decode("utf-8", "surrogatepass")

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts in a row, and where each text's begin; null texts have none."""
        fields = pc.split_pattern(texts, " ")
        coded = pc.fill_null(fields, pa.scalar([], fields.type)).flatten().dictionary_encode()
        sizes = pc.fill_null(pc.list_value_length(fields), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        which, bounds = coded.indices.to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
        if not len(which):
            return np.empty(0, np.int64), bounds
        words = [b" " + w.encode() for w in coded.dictionary.to_pylist()]
        ends = np.cumsum([len(w) for w in words])
        lattice = self._forward(np.frombuffer(b"".join(words), np.uint8), ends)
        place = np.arange(len(which)) - np.repeat(bounds[:-1], sizes)
        seeds = _scramble(np.repeat(_scramble(keys.astype(np.uint64)), sizes) + place.astype(np.uint64))
        ids, counts = _backward(lattice, ends[which], np.concatenate(([0], ends))[which], seeds)
        return ids, np.concatenate(([0], np.cumsum(counts)))[bounds]

    def _forward(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """The lattice: edges grouped by the place they end at, with the chance to come by each.

        Returns where each edge begins, its piece, the running sum of the chances of its group, and
        the first edge of the group of every place.
        """
        starts = np.concatenate(([0], ends[:-1]))
        word_start = np.repeat(starts, ends - starts)
        room = np.repeat(ends, ends - starts) - np.arange(len(text))  # bytes left in the word
        letter = np.select([text < 0x80, text < 0xC0, text < 0xE0, text < 0xF0], [1, 0, 2, 3], 4)
        lonely = np.ones(len(text), bool)  # bytes of letters that are no piece
        found = []
        here, code = np.flatnonzero(letter), np.zeros(np.count_nonzero(letter), np.uint64)
        for n, (codes, ids, weight) in enumerate(self._pieces, 1):
            fits = room[here] >= n
            here, code = here[fits], code[fits]
            code = (code ^ text[here + n - 1]) * _MIX
            code ^= code >> np.uint64(32)
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            fits = codes[at] == code
            here, code, at = here[fits], code[fits], at[fits]
            whole = ids[at] >= 0
            begin, at = here[whole], at[whole]
            found.append((begin, np.full(len(begin), n), ids[at], weight[at]))
            if n <= 4:
                for k in range(n):
                    lonely[begin[letter[begin] == n] + k] = False
        alone = np.flatnonzero(lonely)
        found.append((alone, np.ones(len(alone), int), self._bytes[text[alone]], np.full(len(alone), _BYTE_WEIGHT)))
        begin, length, piece, weight = map(np.concatenate, zip(*found, strict=True))
        end = begin + length
        # Places at the same distance from their word's start are worked out together, and at each
        # place the longest piece comes first.
        depth = end - word_start[begin]
        order = np.argsort((depth << 38) | (end << 8) | (255 - length))
        begin, end, piece, weight, depth = (x[order] for x in (begin, end, piece, weight, depth))
        first = np.flatnonzero(np.diff(end, prepend=-1))
        group_sizes = np.diff(first, append=len(end))
        # The sum at a word's end is also stored where the next word starts, which counts as 0.
        inside = begin != word_start[begin]
        before, share = np.zeros(len(text) + 1), np.empty(len(begin))
        levels = np.flatnonzero(np.diff(depth[first], prepend=0))
        for a, b in zip(levels, [*levels[1:], len(first)], strict=True):
            edges = slice(first[a], first[b] if b < len(first) else len(begin))
            groups, sizes = first[a:b] - first[a], group_sizes[a:b]
            sums = weight[edges] + before[begin[edges]] * inside[edges]
            most = np.maximum.reduceat(sums, groups)
            part = np.exp(sums - np.repeat(most, sizes))
            whole = np.add.reduceat(part, groups)
            before[end[first[a:b]]] = most + np.log(whole)
            share[edges] = part / np.repeat(whole, sizes)
        runs = np.cumsum(share)
        runs -= np.repeat(runs[first] - share[first], group_sizes)
        runs[first + group_sizes - 1] = 2  # the last edge takes what rounding leaves
        group = np.zeros(len(text) + 1, np.int64)
        group[end[first]] = first
        return begin, piece, runs, group


def _code(text: bytes) -> int:
    code = 0
    for byte in text:
        code = (code ^ byte) * int(_MIX) & 0xFFFFFFFFFFFFFFFF
        code ^= code >> 32
    return code


def _backward(
    lattice: tuple[np.ndarray, ...], at: np.ndarray, starts: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Draw pieces for all words at once, from their ends; returns ids in order and ids per word."""
    begin, piece, runs, group = lattice
    word, drawn = np.arange(len(at)), []
    while len(word):
        seeds = _scramble(seeds + np.uint64(1))
        chance = (seeds >> np.uint64(11)).astype(np.float64) / 2**53
        edge = group[at]
        missed = np.flatnonzero(runs[edge] <= chance)
        while len(missed):
            edge[missed] += 1
            missed = missed[runs[edge[missed]] <= chance[missed]]
        drawn.append((word, piece[edge]))
        at = begin[edge]
        going = at > starts
        word, at, starts, seeds = word[going], at[going], starts[going], seeds[going]
    counts = np.zeros(len(drawn[0][0]), np.int64)
    for word, _ in drawn:
        counts[word] += 1
    ids, places = np.empty(counts.sum(), np.int64), np.cumsum(counts)
    for step, (word, ids_drawn) in enumerate(drawn, 1):
        ids[places[word] - step] = ids_drawn
    return ids, counts


@functools.lru_cache(maxsize=2)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(model, sharpness)


def sample_pieces(docs: DataFrame, model_path: str | None = None, sharpness: float = SHARPNESS, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every whole text: ``doc_id, ids, n_pieces``.

    The seed of a row is its ``doc_id`` and ``seed``; equal rows get equal ids, and rows with a null
    id share a seed. A null text has null ids; an empty text is the one space that every text is
    given in front.
    """
    with open(model_path or default_pieces(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model.value, sharpness)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], _LATTICE_BYTES):
                doc_ids = batch["doc_id"].slice(at, len(texts))
                keys = batch["key"].slice(at, len(texts)).to_numpy()
                at += len(texts)
                ids, bounds = sampler.encode(texts, keys)
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()), mask=texts.is_null()
                )
                yield pa.record_batch([doc_ids, lists], names=["doc_id", "ids"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    pieces = rows.mapInArrow(encode, docs.select("doc_id").schema.add("ids", T.ArrayType(T.IntegerType())))
    return pieces.withColumn("n_pieces", F.size("ids"))


def decode_pieces(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """The texts behind ``ids``, exactly as they were encoded: the other columns and ``text``."""
    with open(model_path or default_pieces(), "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    others = rows.drop("ids", "text")
    names = [*others.columns, "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = _sampler(model.value, SHARPNESS).decode
        for batch in batches:
            texts = [ids.as_py() if not ids.is_valid else decode_one(ids.as_py()) for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], names=names)

    return rows.select(*names[:-1], "ids").mapInArrow(decode, others.schema.add("text", "string"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of all documents."""
    return sample_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
