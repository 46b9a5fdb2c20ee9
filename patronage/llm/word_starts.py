"""Vectorized word boundary detection matching the byte-level pre-tokenizer.

A word is a run of letters, digits or other symbols, each with an optional leading space;
a run of whitespace; or an English contraction suffix.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.arrays import change_mask, code_points, map_characters

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example of each non-whitespace character class: letter, digit and other symbol.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


def word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word in concatenated UTF-8 texts."""
    is_lead_byte = (data & 0xC0) != 0x80
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    # Pad with empty texts so that lookaheads stay in bounds.
    padding = max(map(len, CONTRACTIONS)) + 1
    is_text_start = np.append(is_text_start[:-1][is_lead_byte], [True] * padding)
    codes = code_points(str(data, "utf-8") + "\0" * padding)
    classes = _classify_characters(codes)

    starts = change_mask(classes)
    is_whitespace = classes == _WHITESPACE_CLASS
    ends_whitespace_run = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    starts[:-1] |= ends_whitespace_run
    starts[1:] &= ~(ends_whitespace_run & (codes[:-1] == ord(" ")))
    starts |= is_text_start

    apostrophes = np.flatnonzero(starts & (codes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (codes[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True

    byte_mask = np.zeros(len(data), bool)
    byte_mask[is_lead_byte] = starts[:-padding]
    return byte_mask


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    """Classify code points using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        matches = [
            len(pre_tokenize(example + character)) == 1 for example in _CLASS_EXAMPLES
        ]
        return matches.index(True) if any(matches) else _WHITESPACE_CLASS

    return map_characters(codes, classify, np.uint8)
