"""Byte-level BPE tokenization of text columns, using a published merge ranks file."""

import base64
import os
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from spendloom.llm.arrays import (
    to_binary_array,
    concat_text_bytes,
    lengths_to_offsets,
    run_offsets,
    take_rows,
)

# Pre-tokenization regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Bytes that cannot start a whitespace character: printable ASCII and most UTF-8 lead bytes.
_IS_WORD_START_BYTE = np.array(
    [b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)

# Longer inputs without a word boundary overflow the stack of the tokenizer's regex engine.
_MAX_ENCODE_LENGTH = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which are also the token ids. The next unused id is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_RANKS`` under ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as ranks_file:
            entries = map(bytes.split, ranks_file)
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """The token id appended to every document, also used for padding."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer without special tokens, so input text cannot inject end-of-text."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class ColumnEncoder:
    """Tokenizes a batch of texts, running BPE only once per distinct word.

    ``SPLIT_PATTERN`` always splits before the space that precedes a word, so pre-splitting there
    does not change the token ids. Only segments of over 90,000 characters without such a boundary
    are split elsewhere, which is still lossless.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = partial(
            vocabulary.encoding().encode_to_numpy, disallowed_special=()
        )
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )
        self._dtype = vocabulary.dtype
        self._end_of_text = vocabulary.end_of_text

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with end-of-text after each text, and the per-text offsets."""
        data, offsets = concat_text_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        ids, id_offsets = take_rows(ids, id_offsets, np.asarray(words.indices))
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        ids_with_eot = np.insert(ids, id_offsets[1:], self._end_of_text)
        return ids_with_eot, id_offsets + np.arange(len(id_offsets))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated segments, since the tokenizer re-splits most of them itself."""
        data, offsets = concat_text_bytes(words)
        is_boundary = ~_word_start_mask(data)[offsets]
        is_boundary[run_offsets(offsets[:-1] // (_MAX_ENCODE_LENGTH // 10))] = True
        segments = (
            data[start:end].decode()
            for start, end in pairwise(offsets[is_boundary].tolist())
        )
        encoded = [
            self._encode(text[pos : pos + _MAX_ENCODE_LENGTH])
            for text in segments
            for pos in range(0, len(text), _MAX_ENCODE_LENGTH)
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded]).astype(self._dtype)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` that is true at each space preceding a word."""
    byte_values = np.frombuffer(data + b"  ", np.uint8)
    mask = byte_values[:-1] == ord(" ")
    space_indices = np.flatnonzero(mask)
    mask[space_indices] = _IS_WORD_START_BYTE[byte_values[space_indices + 1]]
    return mask
