"""Word shingling, Order MinHash sketches (Marçais et al., 2019) and sequence alignment for batches of texts."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldline.llm.words import (
    Words,
    hash_values,
    mixed,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    hash_sliding_windows,
)

_EDGE_PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_MATRIX_CELLS = 1 << 22
_STRIP_ROWS = 256
_NARROW_BAND = 16


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash per word, ignoring case and surrounding punctuation, and the offsets of each text."""
    words = Words.of(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)
    normalized = pc.if_else(pc.equal(trimmed, ""), words.vocabulary, trimmed)
    return hash_values(normalized).astype(np.uint32)[words.codes], words.offsets


def min_required_matches(n_left, n_right, threshold: float):
    """Return the unrounded match count at which ``matches / (n_left + n_right - matches)`` reaches the threshold.

    A small epsilon is subtracted to allow for floating-point error.
    """
    return threshold * (n_left + n_right) / (1 + threshold) - 1e-9


@dataclass(frozen=True)
class Shingles:
    """Hashes of all ``width``-word shingles, concatenated across texts. A text shorter than ``width`` is one shingle."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, offsets: np.ndarray, width: int) -> "Shingles":
        sizes = np.diff(offsets)
        padded_offsets = sizes_to_offsets(np.maximum(sizes, width))
        padded = np.zeros(padded_offsets[-1], np.uint32)
        padded[concat_ranges(padded_offsets[:-1], sizes)] = words
        return cls(
            hash_sliding_windows(padded, padded_offsets, width)[0],
            sizes_to_offsets(np.maximum(sizes - width + 1, 1)),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def labelled(self) -> np.ndarray:
        """Shingle hashes combined with their occurrence index, making them unique within each text."""
        keys = self.hashes ^ mixed(parent_indices(self.offsets))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order])) + 1
        occurrence_indices = np.empty(len(keys), np.uint64)
        occurrence_indices[order] = concat_ranges(
            0, np.diff(group_starts, prepend=0, append=len(keys))
        )
        return mixed(self.hashes + occurrence_indices)

    def sketches(self, n_sketches: int, length: int, seed: int) -> np.ndarray:
        """Return Order MinHash sketches with shape ``(n_texts, n_sketches)``.

        Each sketch hashes the ``length`` lowest-ranked shingles under one permutation, in text order.
        """
        positions = np.arange(len(self.hashes), dtype=np.uint64)
        sketches = np.tile(
            mixed(
                mixed(np.full(n_sketches, seed))
                + np.arange(n_sketches, dtype=np.uint64)
            ),
            (len(self.sizes), 1),
        )
        for sketch in sketches.T:
            # Pack the rank into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
            ranked = (
                self.labelled * (sketch[0] | np.uint64(1)) & _HIGH_32_BITS_MASK
                | positions
            )
            min_positions = np.empty((length, len(sketch)), np.int64)
            for selected in min_positions:
                selected[:] = (
                    np.minimum.reduceat(ranked, self.offsets[:-1]) & ~_HIGH_32_BITS_MASK
                )
                ranked[selected] |= _HIGH_32_BITS_MASK
            for selected in np.sort(min_positions, axis=0):
                sketch[:] = mixed(sketch ^ self.hashes[selected])
        return sketches

    def links(
        self, left_indices: np.ndarray, right_indices: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the similar pairs between two sets of texts, skipping already connected pairs."""
        min_matches = min_required_matches(
            self.sizes[left_indices, None], self.sizes[right_indices], threshold
        )
        candidate_mask = (
            self._overlap_bounds(left_indices, right_indices) >= min_matches
        )
        component = np.arange(len(self.sizes))
        for left, is_candidate in zip(left_indices, candidate_mask):
            for right in right_indices[
                is_candidate & (component[right_indices] != component[left])
            ]:
                if component[right] != component[left] and self._are_similar(
                    left, right, threshold
                ):
                    component[component == component[right]] = component[left]
                    yield left, right

    def _overlap_bounds(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the number of labelled shingles shared by each pair of texts.

        The bound is exact unless shingles collide in the same matrix column.
        """
        _, shingle_ids, n_texts = np.unique(
            self.labelled, return_inverse=True, return_counts=True
        )
        is_shared = n_texts > 1
        width = max(min(_MATRIX_CELLS // len(self.sizes), int(is_shared.sum())), 1)
        flat_indices = (
            parent_indices(self.offsets) * width
            + np.cumsum(is_shared)[shingle_ids] % width
        )[is_shared[shingle_ids]]
        counts = (
            np.bincount(flat_indices, minlength=len(self.sizes) * width)
            .reshape(-1, width)
            .astype(np.float32)
        )
        return counts[left_indices] @ np.sign(counts[right_indices]).T

    def _are_similar(self, one: int, other: int, threshold: float) -> bool:
        shorter, longer = sorted(
            (self.hashes[self.offsets[i] : self.offsets[i + 1]] for i in (one, other)),
            key=len,
        )
        min_matches = math.ceil(
            min_required_matches(len(shorter), len(longer), threshold)
        )
        # An alignment with enough matches skips at most `max_skips` shingles of the shorter text, so that band is wide enough.
        max_skips = len(shorter) - min_matches
        bands = sorted({min(_NARROW_BAND, max_skips), max_skips})
        return max_skips >= 0 and any(
            banded_lcs_length(shorter, longer, band) >= min_matches for band in bands
        )


def banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the longest common subsequence (LCS) length within about ``band`` diagonals of the corner diagonals.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): each row of the LCS table is one integer, with a zero
    bit wherever the value increases. Rows are processed in strips, each limited to the columns inside the band.
    """
    upper_band = len(longer) - len(shorter) + band
    prefix_matches = row_bits = left = right = 0
    for strip_start in range(0, len(shorter), _STRIP_ROWS):
        start = max(strip_start - band, 0)
        stop = min(strip_start + _STRIP_ROWS + upper_band, len(longer))
        shift = start - left
        prefix_matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        column_mask = (1 << (stop - start)) - 1
        row_bits = row_bits >> shift | column_mask >> (right - start) << (right - start)
        left, right = start, stop
        for match_mask in np.packbits(
            shorter[strip_start : strip_start + _STRIP_ROWS, None]
            == longer[start:stop],
            axis=1,
            bitorder="little",
        ):
            matched_bits = row_bits & int.from_bytes(match_mask, "little")
            row_bits = (
                (row_bits + matched_bits) | (row_bits - matched_bits)
            ) & column_mask
    return prefix_matches + right - left - row_bits.bit_count()
