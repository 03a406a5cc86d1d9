"""Words of many texts at once, cut at bytes rather than characters.

Separators are ASCII, so no letter of several bytes is ever cut. Only A-Z are lower-cased.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class ByteWords:
    """All words of some texts, one after another."""

    words: pa.Array  # of bytes
    bounds: np.ndarray  # where the words of each text begin, and the last end
    begins: np.ndarray  # the byte at which each word begins, counted over all texts
    data: np.ndarray  # those bytes


@functools.cache
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each byte in lower case, and whether it belongs to words."""
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return lower, ~np.isin(np.arange(256), list(separators))


def byte_words(texts: pa.Array, separators: bytes) -> ByteWords:
    """The longest runs of bytes without ``separators`` in each text; null texts have none."""
    lower, is_word = _tables(separators)
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    text_bytes = texts.buffers()[2]
    data = np.frombuffer(text_bytes, np.uint8)[offsets[0] : offsets[-1]] if text_bytes else np.empty(0, np.uint8)
    edges = offsets - offsets[0]
    inside = is_word[data]
    after = np.zeros(len(data) + 1, bool)  # whether a word may go on from the byte before
    after[1:] = inside
    after[edges] = False
    begins = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[:-1] = inside
    before[edges] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    places = np.zeros(len(begins) + 1, np.int32)
    np.cumsum(ends - begins, out=places[1:])
    letters = lower[data[inside]]
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return ByteWords(words, np.searchsorted(begins, edges), begins, data)
