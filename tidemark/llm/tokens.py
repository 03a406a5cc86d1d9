"""Exact, fast token ids for word-based tokenizers.

A tokenizer that drops white space and never joins text across it gives a text the ids of its
space-separated chunks, one after another. So each distinct chunk of a batch is encoded once, and
the tokenizer's own model runs only on words that are new to the worker.
"""

from __future__ import annotations

import functools
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 600_000

#: The word pattern of the tokenizer file, for text that is already in lower case.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

#: Texts with these go through the tokenizer as a whole: separators that only Arrow splits at, and
#: the beginning of special tokens.
_UNUSUAL = r"[\x1c-\x1f]|<\|"

#: Characters of text that are encoded at a time.
_SLICE_BYTES = 8 << 20


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary of a byte-level model.

    Printable Latin-1 characters stand for their own byte; the others are numbered from 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + n for n, b in enumerate(others)}


def slices(texts: pa.Array, most_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into consecutive parts of about ``most_bytes``, of one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(at, to - at)
        at = to


class WordEncoder:
    """Ids of whole texts without special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._find_words = regex.compile(WORD_PATTERN).findall
        self._words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (and the last end).

        A null text has no ids.
        """
        texts = pc.fill_null(texts, "")
        unusual = np.flatnonzero(pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False))
        if len(unusual):
            return self._encode_one_by_one(texts, set(unusual.tolist()))
        chunks = pc.utf8_split_whitespace(pc.ascii_lower(texts))
        coded = chunks.flatten().dictionary_encode()
        known = [self._encode_chunk(c) for c in coded.dictionary.to_pylist()]
        if len(self._words) > REMEMBERED:
            self._words.clear()
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(known), "<u4")
        which = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        from_place = np.repeat(starts[which] - ends[:-1], sizes[which])
        bounds = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        return ids[from_place + np.arange(ends[-1])], ends[bounds]

    def _encode_one_by_one(self, texts: pa.Array, unusual: set[int]) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
            if i in unusual
            else self.encode(texts.slice(i, 1))[0]
            for i in range(len(texts))
        ]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            if chunk.isalpha():
                return self._encode_word(chunk)
        elif "Σ" in chunk:  # Python lowers it by its place in the word, the tokenizer does not
            chunk = self._tokenizer.normalizer.normalize_str(chunk)
        else:
            chunk = unicodedata.normalize("NFC", chunk).lower()
        return b"".join(map(self._encode_word, self._find_words(chunk)))

    def _encode_word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            letters = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self._letters)
            found = [t.id for t in self._merge(letters)]
            ids = self._words[word] = struct.pack(f"<{len(found)}I", *found)
        return ids


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def share_encoder(spark: SparkSession, tokenizer_path: str | None = None):
    """A function for use inside tasks that returns the worker's encoder.

    The tokenizer file (about 2 MB) is read once here and sent to the executors, which need no
    copy of it.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: _encoder(definition.value)
