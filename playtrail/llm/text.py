"""Texts as NumPy arrays of characters and word hashes, for use inside tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks of this size keep the working arrays in the processor's cache.
CHUNK_BYTES = 1 << 17
# What a text counts for besides its length, which bounds the number of texts in a chunk.
_BYTES_PER_TEXT = 32

SEPARATOR = 0
_CODE_POINT_BITS = 21


class RaggedArray(NamedTuple):
    """Rows of unequal length, end to end. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where rows of these lengths begin if laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into spans whose sizes add up to at most ``limit`` plus their first item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)] if len(sizes) else [])


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of non-null texts, each of about ``limit`` bytes. No text is cut."""
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT
    return (texts[start:end] for start, end in split_by_size(sizes, limit))


@cache
def letter_alphabet() -> np.ndarray:
    """A symbol for each code point: letters and marks in lower case; all else separates words."""
    alphabet = np.full(sys.maxunicode + 1, SEPARATOR, np.uint32)
    for character in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(character)[0] in "LM":
            alphabet[ord(character)] = ord(character.lower()[0])
    return alphabet


@cache
def visible_alphabet() -> np.ndarray:
    """A symbol for each code point: A to Z in lower case; only ASCII white space separates."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[list(b" \t\n\v\f\r")] = SEPARATOR
    return alphabet


def encode_symbols(texts: pa.Array, alphabet: np.ndarray) -> RaggedArray:
    """Each text as a separator and then its symbols. One more separator follows the last text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    decoded = [text.decode(errors="surrogateescape") for text in encoded]
    code_points = f" {' '.join(decoded)} ".encode("utf-32-le", errors="surrogatepass")
    symbols = alphabet[np.frombuffer(code_points, "<u4")]
    return RaggedArray.of_lengths(symbols, [len(text) + 1 for text in decoded])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one, with the SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_words(
    texts: pa.Array, alphabet: np.ndarray, stems: Sequence[int | None] = (None,)
) -> RaggedArray:
    """For each text's words, a 64-bit hash of their first so many symbols, or for None of all.

    A word's hash is the sum of a random number for each pair of symbol and place in the word, so
    one running sum yields the hashes of all words and of all their beginnings.
    """
    symbols, text_starts = encode_symbols(texts, alphabet)
    in_word = symbols != SEPARATOR
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty((len(starts), len(stems)), np.uint64)
    # A very long text takes several turns, which keeps the wide arrays short.
    for first, end in split_by_size(ends - starts, CHUNK_BYTES):
        span = slice(starts[first], ends[end - 1])
        lengths = ends[first:end] - starts[first:end]
        letters = symbols[span].compress(in_word[span])
        firsts = lengths_to_offsets(lengths)[:-1]
        places = np.arange(len(letters)) - np.repeat(firsts, lengths)
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(
            splitmix64((places << _CODE_POINT_BITS | letters).view(np.uint64)),
            out=sums[1:],
        )
        for column, stem in enumerate(stems):
            taken = lengths if stem is None else np.minimum(lengths, stem)
            hashes[first:end, column] = sums[firsts + taken] - sums[firsts]
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))
