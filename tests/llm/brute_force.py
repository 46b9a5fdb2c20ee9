"""Brute-force reference implementations of the deduplication operators."""

import numpy as np
from xxhash import xxh64_intdigest


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component."""
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            components[current_id := stack.pop()] = root_id
            stack += [
                other_id
                for other_id in fingerprints
                if other_id not in components
                and (fingerprints[current_id] ^ fingerprints[other_id]).bit_count()
                <= max_distance
            ]
    return components


def find_duplicate_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    """Map each document ID to the maximal byte spans covered by previously seen windows."""
    seen_windows, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) not in seen_windows:
                seen_windows.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + window_size)
            else:
                spans.append((start, start + window_size))
        spans_by_doc[doc_id] = spans
    return spans_by_doc


def get_retained_segments(
    text: str | None, duplicate_spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    segments = []
    offset = 0
    for start, end in duplicate_spans:
        segments.append(data[offset:start])
        offset = end
    return [*segments, data[offset:]]
