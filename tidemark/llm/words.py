"""Distinct words of a batch of texts, as arrays of characters.

Scores that are sums over words need each distinct word of a batch only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The lower-cased, space-separated words of some texts."""

    chars: np.ndarray  # the distinct words as code points, with a space before, between and after
    spaces: np.ndarray  # where those spaces are; word n lies between spaces n and n + 1
    which: np.ndarray  # the distinct word at each place of the texts
    bounds: np.ndarray  # where the places of each text begin, and the last end

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of a value (or row of values) per distinct word."""
        sums = np.cumsum(values[self.which], axis=0, dtype=np.float64)
        return np.diff(np.concatenate((np.zeros_like(sums[:1]) if len(sums) else np.zeros((1, *values.shape[1:])), sums))[self.bounds], axis=0)

    def word_of(self) -> np.ndarray:
        """The word that each character belongs to; a space belongs to the word that it ends."""
        return np.repeat(np.arange(-1, len(self.spaces)), np.diff(self.spaces + 1, prepend=0, append=len(self.chars)))


def distinct_words(texts: pa.Array) -> Words:
    """Split texts (null: empty) into words and keep each distinct word once."""
    pieces = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = pieces.flatten().dictionary_encode()
    joined = f" {' '.join(coded.dictionary.to_pylist())} " if len(coded.dictionary) else " "
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    return Words(chars, np.flatnonzero(chars == 32), coded.indices.to_numpy(), bounds)
