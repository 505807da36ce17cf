"""NumPy representations of text for vectorised processing on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 * 1024
SLICE_ROWS = 4096

_SEGMENTS_PER_CHUNK = 32 * 1024


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of whole texts to keep memory use independent of batch size.

    A text larger than ``max_bytes`` gets its own slice. Nulls become empty strings.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + SLICE_ROWS)
        yield texts[start:stop]
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Characters(NamedTuple):
    """Concatenated code points of lower-cased texts, each padded with a space on both sides."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(code_points, np.cumsum([0, *map(len, padded)]))

    def satisfy(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a ``numpy.strings`` predicate to every character."""
        alphabet = np.arange(self.points.max(initial=0) + 1, dtype=np.uint32).view("U1")
        return predicate(alphabet).take(self.points)


def _hash_segments(code_points: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Hash each segment between consecutive ``bounds``, yielding chunks of limited size."""
    for start in range(0, len(bounds) - 1, _SEGMENTS_PER_CHUNK):
        chunk = bounds[start : start + _SEGMENTS_PER_CHUNK + 1]
        lengths = np.diff(chunk)
        offsets = np.arange(chunk[0], chunk[-1]) - np.repeat(chunk[:-1], lengths)
        terms = (
            splitmix64(np.arange(lengths.max())).take(offsets)
            * code_points[chunk[0] : chunk[-1]]
        )
        yield splitmix64(np.add.reduceat(terms, chunk[:-1] - chunk[0]))


class Words(NamedTuple):
    """Word hashes in document order, with each word's text index and code point offsets."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_symbols: bool = False) -> "Words":
        """Tokenise texts into lower-cased alphanumeric runs and, optionally, runs of symbols."""
        characters = Characters.of(texts)
        char_types = characters.satisfy(np.strings.isalnum).astype(np.int8)
        if with_symbols:
            char_types += ~characters.satisfy(np.strings.isspace)
        bounds = np.append(
            np.flatnonzero(np.diff(char_types, prepend=np.int8(-1))), len(char_types)
        )
        hashes = np.concatenate(list(_hash_segments(characters.points, bounds)))
        word_idx = np.flatnonzero(char_types[bounds[:-1]])
        hashes = hashes[word_idx]
        starts = bounds[word_idx]
        lengths = bounds[word_idx + 1] - bounds[word_idx]
        words_per_text = np.diff(np.searchsorted(starts, characters.offsets))
        text_idx = np.repeat(np.arange(len(texts)), words_per_text)
        starts = starts - characters.offsets[text_idx] - 1
        return cls(hashes, text_idx, starts, starts + lengths)

    def bigrams(self) -> "Words":
        """Return the hashed bigrams of adjacent words within each text."""
        same_text = self.text[:-1] == self.text[1:]
        hashes = splitmix64(3 * self.hashes[:-1] + self.hashes[1:])
        return Words(
            hashes[same_text],
            self.text[1:][same_text],
            self.start[:-1][same_text],
            self.end[1:][same_text],
        )
