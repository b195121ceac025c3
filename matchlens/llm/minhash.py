"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlens.llm.batches import sizes_to_offsets, concat_ranges, mix_bits, split_words

# Number of standard deviations an estimate must fall below the threshold for a pair to be pruned.
SAFETY_MARGIN = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * band_rows`` permutations over shingles of ``words`` words.

    A signature keeps the low ``bits`` bits of each minimum. With the defaults, the probability that a pair shares
    no LSH band is 3e-7 at similarity 0.85 and 6e-5 at similarity 0.8.
    """

    words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8.")

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

        Only A to Z are lower-cased. A text shorter than the shingle size has one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        pad_width = self.words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        window_hashes = padded[: len(padded) - pad_width]
        for position in range(1, self.words):
            window_hashes = (
                window_hashes * _HASH_MULTIPLIER
                + padded[position : position + len(window_hashes)]
            )
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - pad_width, np.minimum(lengths, 1))
        shingles = mix_bits(
            window_hashes[
                concat_ranges(
                    words.offsets[:-1] + pad_width * np.arange(len(texts)), counts
                )
            ]
        )
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], sizes_to_offsets(is_new)[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash under each permutation, or zeros for an empty set."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        multipliers = (
            mix_bits(
                np.arange(self.size, dtype=np.uint64) + np.uint64(self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        minima = np.zeros((self.size, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minima, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return minima.T

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each band of each set, seeded by band index to avoid cross-band collisions."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix_bits(keys) + minima[:, row :: self.band_rows]
        return mix_bits(keys).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's minima into 64-bit words."""
        fields_per_word = 64 // self.bits
        low_bits = np.pad(
            minima & ((1 << self.bits) - 1), ((0, 0), (0, -self.size % fields_per_word))
        ).astype(np.uint64)
        fields = low_bits.reshape(len(minima), -1, fields_per_word) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(fields, axis=2)

    def similarity(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the number of differing fields, correcting for random collisions."""
        diff_bits = signature ^ others
        field_mask = (1 << self.bits) - 1
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        lsb_mask = np.uint64((2**64 - 1) // field_mask)
        match_rate = 1 - np.bitwise_count(diff_bits & lsb_mask).sum(axis=-1) / self.size
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(self, similarity: float) -> float:
        """Return the estimate below which a pair's true similarity is almost certainly less than ``similarity``."""
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * similarity
        return similarity - SAFETY_MARGIN * math.sqrt(
            match_rate * (1 - match_rate) / self.size
        ) / (1 - collision_prob)
