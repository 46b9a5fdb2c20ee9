"""NumPy and Arrow helpers for vectorized text processing.

A *ragged* array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each flat position in a ragged array."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values each; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(find_row_indices(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array, without copying the bytes."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return ``texts[row][start:start + size]`` for each of ``rows``."""
    data, offsets = ragged_bytes(texts)
    positions = offsets[rows] + starts
    base_offset = positions.min(initial=len(data))
    buffer = data[base_offset : (positions + sizes).max(initial=0)].tobytes()
    positions = positions - base_offset
    bounds = zip(positions.tolist(), (positions + sizes).tolist())
    return pa.array([buffer[start:end] for start, end in bounds], pa.binary())


def iter_text_chunks(batches: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """Chunk batches of texts so memory usage scales with ``limit`` bytes, not the batch size."""
    for texts in batches:
        for row_slice in chunk_slices(ragged_bytes(texts)[1], limit):
            yield texts[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` to about ``limit`` bytes, never splitting a key's rows."""
    buffered, new_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        new_bytes += batch.nbytes
        if new_bytes >= limit:
            block = pa.concat_batches(buffered)
            last_key_start = np.flatnonzero(
                change_mask(*(block[name].to_numpy() for name in key))
            )[-1]
            buffered, new_bytes = [block[last_key_start:]], 0
            if last_key_start:
                yield block[:last_key_start]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(
    char_codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over every character, calling it only once per distinct code point."""
    seen = np.zeros(int(char_codes.max(initial=0)) + 1, bool)
    seen[char_codes] = True
    lookup_table = np.zeros(len(seen), dtype)
    lookup_table[seen] = [func(chr(code)) for code in np.flatnonzero(seen)]
    return lookup_table[char_codes]
