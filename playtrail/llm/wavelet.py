"""Wavelet matrix used to store a shard of token ids.

See "The wavelet matrix: An efficient wavelet tree for large alphabets" (Information Systems, 2015).
Ids are encoded by frequency rank, so a shard needs only enough bit planes for its distinct ids, and
the high-order planes are sparse and compress well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from playtrail.llm.text import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector. Cumulative block counts let rank and select read a single block."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self._blocks = packed.reshape(-1, _BLOCK_BYTES)
        self._length = length
        ones = lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(axis=1)
        )
        self._before_block = (np.arange(len(ones)) * _BLOCK_BITS - ones, ones)
        self.zeros = length - int(ones[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(self._blocks, count=self._length).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._blocks.ravel()[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each of the given positions."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        unique_blocks, inverse = np.unique(block_ids, return_inverse=True)
        bits = np.unpackbits(self._blocks[unique_blocks], axis=1)
        local_ranks = np.cumsum(bits, axis=1, dtype=np.uint16) - bits
        return self._before_block[1][block_ids] + local_ranks[inverse, bit_offsets]

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self._before_block[bit]
        block_ids = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_ids, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self._blocks[unique_blocks]) == bit)
        match_starts = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        bit_offsets = (
            matches[match_starts[inverse] + ranks - block_ranks[block_ids]]
            % _BLOCK_BITS
        )
        return block_ids * _BLOCK_BITS + bit_offsets


@dataclass(frozen=True, eq=False)
class WaveletMatrix:
    """A sequence of ``length`` ids that supports access, counting and search without unpacking.

    An id's code is its index in ``alphabet``. Each plane in ``packed`` holds one bit of every code,
    most significant first. Between planes, codes are stably partitioned by that bit, zeros first.
    """

    alphabet: np.ndarray
    packed: bytes | memoryview
    length: int

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code[ids]

        plane_bytes = (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BYTES
        planes = []
        for shift in reversed(range(_code_bits(alphabet))):
            bits = (codes & (1 << shift)) != 0
            planes.append(np.packbits(bits).tobytes().ljust(plane_bytes, b"\0"))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(np.int32), b"".join(planes), len(ids))

    def decode(self) -> np.ndarray:
        """Return all token ids in their original order."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack()
            partitioned_codes = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned_codes[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned_codes[plane.zeros :] | (
                1 << shift
            )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.access(positions)
            codes = codes << 1 | bits
            positions = _next_plane_positions(plane, positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        lower, upper = self._interval(
            token_id, start, self.length if stop is None else stop
        )
        return int(upper - lower)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._interval(token_id, 0, self.length))
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    @cached_property
    def _planes(self) -> list[BitPlane]:
        rows = np.frombuffer(self.packed, np.uint8).reshape(
            _code_bits(self.alphabet), -1
        )
        return [BitPlane(row, self.length) for row in rows]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs of a token's code, or an empty list if it is absent."""
        shifts = np.arange(len(self._planes))[::-1]
        codes = np.flatnonzero(self.alphabet == token_id)
        return list(zip(self._planes, (codes[:, None] >> shifts & 1).ravel().tolist()))

    def _interval(self, token_id: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in a span to their contiguous interval after the last plane."""
        path = self._path(token_id)
        bounds = np.array([start, stop] if path else [0, 0])
        for plane, bit in path:
            bounds = _next_plane_positions(plane, bounds, bit)
        return bounds


def _code_bits(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


def _next_plane_positions(
    plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
) -> np.ndarray:
    """Map the positions of codes with the given bits to their positions in the next plane."""
    ones = plane.rank(positions)
    return np.where(bits, plane.zeros + ones, positions - ones)
