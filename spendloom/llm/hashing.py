"""Vectorised 64-bit hashing of words and n-grams for batches of text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import (
    sliding_uint64_view,
    concat_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)

_SPACE = ord(" ")
_ASCII_LOWER = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range ``data[start:end]``."""
    view = sliding_uint64_view(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (view[positions] & BYTE_MASKS[np.minimum(remaining, 8)])
            ^ (remaining.view(np.uint64) * GOLDEN_RATIO_64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    tail_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * concat_ranges(
        1, n_tail_chunks
    )
    tail_hashes = hash_chunks(
        tail_starts, np.repeat(ends[long_spans], n_tail_chunks) - tail_starts
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes


def find_word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of space-delimited words."""
    is_word_byte = np.frombuffer(b" " + data + b" ", np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return boundaries[0::2], boundaries[1::2]


def _hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_text_bytes(texts, b" ")
    data = data.translate(translation_table)
    starts, ends = find_word_spans(data)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and row offsets of tokens split on ASCII whitespace, with A-Z lowercased."""
    return _hash_words(texts, _ASCII_LOWER)


def hash_alphanumeric_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and row offsets of lowercased Unicode alphanumeric tokens."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]+", " "
    )
    return _hash_words(normalised, _PUNCTUATION_TO_SPACE)


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Rabin-Karp hash of every full sliding window of ``window_size`` token hashes."""
    n_windows = max(0, len(tokens) - window_size + 1)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset : offset + n_windows]
    return hashes
