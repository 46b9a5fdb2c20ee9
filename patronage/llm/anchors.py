"""Anchors (minimizers): keys that group identical substrings without emitting a hash per position.

The anchor of a *window*, a fixed-length string, is the minimum hash of its n-grams, where n is a
third of the window length. It depends only on the window's bytes, so equal windows have equal
anchors. Adjacent windows usually share an anchor, so a text splits into *runs*: about one per
35 bytes for 100-byte windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from patronage.llm.arrays import change_mask, concat_ranges, find_row_indices

# The anchor never changes in periodic text, so runs are capped at this many windows.
MAX_RUN_LENGTH = 1024
# Number of windows hashed per chunk, sized to fit the CPU cache.
WINDOWS_AT_ONCE = 2**15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of ``windows`` consecutive windows, beginning at ``start`` in the text of ``row``.

    ``recurs`` marks runs whose anchor occurs more than once; only these can have internal repeats.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Runs":
        return Runs(*(field[selector] for field in self))


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Split a ragged array of texts into runs. Each ``length``-byte window is in exactly one."""
    change_positions, anchors = _find_anchor_changes(data, length)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(
        np.concatenate([change_positions[change_mask(anchors)], offsets, ends])
    )
    bounds = bounds[change_mask(bounds)]
    row = find_row_indices(offsets, bounds[:-1])
    within_text = bounds[:-1] < ends[row]
    row = row[within_text]
    starts = bounds[:-1][within_text]
    windows = np.diff(bounds)[within_text]
    change_indices = find_row_indices(change_positions, starts)
    recurs = change_indices != find_row_indices(change_positions, starts + windows - 1)

    split_counts = -(-windows // MAX_RUN_LENGTH)
    split_offsets = (
        concat_ranges(np.zeros_like(split_counts), split_counts) * MAX_RUN_LENGTH
    )
    runs = Runs(row, starts - offsets[row], windows, anchors[change_indices], recurs)
    runs = runs.where(np.repeat(np.arange(len(split_counts)), split_counts))
    windows = np.minimum(runs.windows - split_offsets, MAX_RUN_LENGTH)
    return runs._replace(start=runs.start + split_offsets, windows=windows)


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows where the leftmost minimizer changes position."""
    ngram_size = max(1, length // 3)
    positions = np.arange(WINDOWS_AT_ONCE + length, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        hashes = data[start : start + WINDOWS_AT_ONCE + length - 1] + np.uint64(1)
        for step in _doubling_steps(ngram_size):
            hashes = (
                hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * step))
            ) ^ hashes[step:]
        hashes *= _HASH_MULTIPLIER
        # Pack the position into the low bits, so the minimum also gives the argmin.
        minima = (hashes & ~position_mask) | positions[: len(hashes)]
        for step in _doubling_steps(length - ngram_size + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        change_positions = np.flatnonzero(change_mask(minima))
        anchor_positions = (minima[change_positions] & position_mask).astype(np.int64)
        chunk_results.append(
            (
                start + change_positions,
                start + anchor_positions,
                hashes[anchor_positions],
            )
        )
    change_positions, anchor_positions, hashes = map(
        np.concatenate, zip(*chunk_results)
    )
    changed = change_mask(anchor_positions)
    # 48 bits compress better in a shuffle, and a collision only means sorting a few extra suffixes.
    anchors = (hashes[changed] * _HASH_MULTIPLIER) & ~np.uint64(0xFFFF)
    return change_positions[changed], anchors.view(np.int64)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from 1 to ``length`` by doubling."""
    width = 1
    while width < length:
        yield (step := min(width, length - width))
        width += step
