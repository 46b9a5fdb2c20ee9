"""Blockwise suffix sorting with a difference cover, after Kärkkäinen (2007).

The suffix array is built one bucket at a time, so it is never fully held in memory. Suffix
comparisons read at most ``PERIOD`` bytes: for any two positions, some shift smaller than ``PERIOD``
maps both into the *difference cover sample*. Sampled suffixes are ranked in advance, so comparing
their ranks breaks a tie of any length in constant time.
"""

from collections.abc import Iterator

import numpy as np

from patronage.llm.arrays import change_mask, sizes_to_offsets, chunk_slices

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SIZE = 2**16
# Number of leading bytes used to range-partition suffixes into buckets.
BUCKET_PREFIX = 2

_WORD_BYTES = 8


class SuffixSorter:
    """Sorts selected suffixes of a text, storing the text and one rank per sampled position."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        padded = np.append(text, np.zeros(PERIOD + _WORD_BYTES, np.uint8))
        # Overlapping 8-byte views, read as big-endian integers to preserve lexicographic order.
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, ">u8", padded, strides=(1,)
        )

        in_cover = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
        self._place_in_cover = in_cover.cumsum() - 1
        shifted_in_cover = in_cover[
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
        ]
        self._shifts = (
            shifted_in_cover[:, None, :] & shifted_in_cover[None, :, :]
        ).argmax(axis=2)
        self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given distinct positions in buckets of about ``size``.

        Suffixes with the same first ``BUCKET_PREFIX`` bytes are always in the same bucket.
        """
        prefixes = self._bytes_at(suffixes, BUCKET_PREFIX).astype(np.int32)
        for bucket in chunk_slices(sizes_to_offsets(np.bincount(prefixes)), size):
            bucket_suffixes = suffixes[
                (prefixes >= bucket.start) & (prefixes < bucket.stop)
            ]
            if len(bucket_suffixes):
                order = self._sort_by_period(bucket_suffixes)
                self._break_long_ties(order)
                yield order.positions

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes has a common prefix of ``length`` bytes.

        Every suffix must be at least ``length`` bytes long.
        """
        matching = np.arange(len(left))
        for depth in range(0, length, _WORD_BYTES):
            width = min(_WORD_BYTES, length - depth)
            left_bytes, right_bytes = (
                self._bytes_at(side[matching] + depth, width) for side in (left, right)
            )
            matching = matching[left_bytes == right_bytes]
        has_common_prefix = np.zeros(len(left), bool)
        has_common_prefix[matching] = True
        return has_common_prefix

    def _bytes_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        return self._words[positions] >> np.uint64(8 * (_WORD_BYTES - width))

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % PERIOD]
        )

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling: if ``i`` is sampled, so is ``i + PERIOD``."""
        sample = np.add.outer(
            np.arange(0, self._length + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._sort_by_period(sample[sample < self._length])
        # Ranks decrease past the end of the text, so the shorter of two tied suffixes sorts first.
        self._ranks = (self._length - sample).astype(np.int32)
        prefix_length = PERIOD
        while True:
            self._ranks[self._sample_index(order.positions)] = order.ranks()
            if not len(tied := order.tied()):
                return
            shifted = tied + prefix_length
            keys = self._length - shifted
            in_bounds = shifted < self._length
            keys[in_bounds] = self._ranks[self._sample_index(shifted[in_bounds])]
            order.refine(keys - keys.min())
            prefix_length *= 2

    def _sort_by_period(self, positions: np.ndarray) -> "_PartialOrder":
        order, depth = _PartialOrder(positions), 0
        while depth < PERIOD and len(tied := order.tied()):
            width = min(order.spare_bits() // 8, PERIOD - depth)
            order.refine(self._bytes_at(tied + depth, width))
            depth += width
        return order

    def _break_long_ties(self, order: "_PartialOrder") -> None:
        """Quicksort all tied groups at once, comparing against each pivot by sample rank."""
        rng = np.random.default_rng(0)
        while len(tied := order.tied()):
            pivots = order.pivots(rng)
            shifts = self._shifts[tied % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._ranks[self._sample_index(side + shifts)]
                for side in (tied, pivots)
            )
            order.refine(np.sign(ranks - pivot_ranks) + 1)


class _PartialOrder:
    """Partially sorted positions whose tied groups are refined by successive sort keys."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.int64)
        self._starts_group = np.arange(len(positions)) == 0
        self._open = np.arange(len(positions))
        self._groups = np.zeros(len(positions), np.uint64)

    def tied(self) -> np.ndarray:
        """Return the positions that are still tied."""
        return self.positions[self._open]

    def ranks(self) -> np.ndarray:
        """Return the 1-based dense rank of each position, in sorted order."""
        return self._starts_group.cumsum()

    def spare_bits(self) -> int:
        """Return the bits left for a sort key packed into a 64-bit word with its group id."""
        return 64 - int(self._groups[-1]).bit_length()

    def pivots(self, rng: np.random.Generator) -> np.ndarray:
        """Pick a random pivot per group and return it for each tied position."""
        group_starts = np.flatnonzero(self._starts_group[self._open])
        pivot_indices = rng.integers(
            group_starts, np.append(group_starts[1:], len(self._open))
        )
        return self.tied()[pivot_indices][self._groups]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys``, which holds one non-negative key per ``tied`` position."""
        packed = (self._groups << np.uint64(min(self.spare_bits(), 63))) | keys.astype(
            np.uint64
        )
        order = np.argsort(packed)
        self.positions[self._open] = self.tied()[order]
        is_group_start = change_mask(packed[order])
        self._starts_group[self._open] = is_group_start
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        self._open = self._open[still_tied]
        self._groups = (is_group_start[still_tied].cumsum() - 1).astype(np.uint64)
