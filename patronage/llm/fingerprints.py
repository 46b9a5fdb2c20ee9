"""Lempel-Ziv phrase fingerprints, based on Raff and Nicholas (KDD 2017).

Text is parsed as in LZ compression: each phrase starts where the previous one ended and is the
shortest string not yet in the dictionary. Texts that compress well together share many phrases.
The smallest phrase hashes form a fixed-size signature (a bottom-k sketch) used to estimate the
Jaccard similarity of two phrase sets. This is language-agnostic and needs no tokenizer or shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    lower,
    lpad,
    sort_array,
    transform,
    when,
)

from patronage.llm.arrays import change_mask
from patronage.llm.columns import to_utf8

SIGNATURE_SIZE = 128
# As in a compressor, reset the dictionary after this many input bytes to bound memory usage.
DICTIONARY_BYTES = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15


def with_signature(
    docs: DataFrame,
    text: str = "text",
    output: str = "signature",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the ``size`` smallest 31-bit phrase hashes of each full text, in ascending order.

    Texts with fewer phrases keep all their hashes. Null text is treated as empty and gets an empty
    signature. Identical texts get identical signatures. Duplicate rows and null ids are preserved,
    empty input produces empty output, and an existing ``output`` column is overwritten.
    """

    @arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [signature(value.as_py(), size) for value in texts], pa.list_(pa.int32())
        )

    return docs.withColumn(output, compute_signatures(to_utf8(text)))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their signatures.

    The estimate is the fraction of the union's ``size`` smallest hashes found in both signatures,
    with a standard error of at most ``0.5 / sqrt(size)``. Two empty texts have similarity 1. The
    result is null if either signature is null.
    """
    min_hashes = F.slice(sort_array(array_union(left, right)), 1, size)
    shared_hashes = array_intersect(min_hashes, array_intersect(left, right))
    sample_size = array_size(min_hashes)
    return when(sample_size == 0, 1.0).otherwise(
        array_size(shared_hashes) / sample_size
    )


def signature_to_hex(hashes: Column | str) -> Column:
    """Format a signature as a string with eight hex digits per hash."""
    return lower(array_join(transform(hashes, lambda x: lpad(F.hex(x), 8, "0")), ""))


def signature(text: bytes, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Compute the signature of a single text."""
    min_hashes = np.empty(0, np.int32)
    for start in range(0, len(text), DICTIONARY_BYTES):
        hashes = phrase_hashes(parse(text[start : start + DICTIONARY_BYTES]))
        hashes = np.sort(np.concatenate([min_hashes, hashes]))
        min_hashes = hashes[change_mask(hashes)][:size]
    return min_hashes


def parse(text: bytes) -> np.ndarray:
    """Return the text's phrase dictionary in insertion order, ignoring a duplicate final phrase.

    Each phrase extends an earlier phrase by one byte, encoded as ``256 * prefix_index + byte``.
    Indices start at 1, with 0 reserved for the empty phrase.
    """
    dictionary = {}
    get_or_insert = dictionary.setdefault
    prefix_code = 0
    next_code = 256
    for byte in text:
        prefix_code = get_or_insert(prefix_code + byte, next_code)
        if prefix_code == next_code:
            prefix_code = 0
            next_code += 256
    return np.fromiter(dictionary, np.int64, len(dictionary))


def phrase_hashes(dictionary: np.ndarray) -> np.ndarray:
    """Compute a 31-bit polynomial hash of each phrase's bytes using pointer doubling."""
    entries = np.concatenate([[0], dictionary])
    ancestors = entries >> 8
    hashes = (entries & 255).astype(np.uint64) + 1
    power = _HASH_BASE
    hashes[0] = 0
    while ancestors.any():
        hashes += hashes[ancestors] * np.uint64(power)
        ancestors = ancestors[ancestors]
        power = power**2 % 2**64
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
    return (hashes[1:] >> 33).astype(np.int32)
