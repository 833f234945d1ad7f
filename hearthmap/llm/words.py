"""Vectorised word tokenization and n-gram hashing for batches of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from hearthmap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    ragged_range,
)

# Word separators: either ASCII whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The ASCII-lowercased words of a batch, indexed consecutively. Text i has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_offsets = get_bytes_and_offsets(texts)
        translation_table = bytes(
            _SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        self._spaced = data.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(self._spaced, np.uint8)[: len(data) + 1] != _SPACE
        prev_in_word = np.roll(in_word, 1)
        is_boundary = in_word != prev_in_word
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_word)
        self.lengths = np.flatnonzero(is_boundary & prev_in_word) - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        word_bytes = np.frombuffer(self._spaced.translate(None, b" "), np.uint8)
        return binary_array(word_bytes, lengths_to_offsets(self.lengths))

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self._starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads() + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_blocks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_blocks)
            block_offsets = 8 * ragged_range(1, n_blocks)
            tail_blocks = self._load(
                self._starts[word_indices] + block_offsets,
                self.lengths[word_indices] - block_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_blocks ^ mix64(block_offsets.astype(np.uint64))),
                lengths_to_offsets(n_blocks)[:-1],
            )
        return hashes

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self._spaced) - 7, "<u8", self._spaced, strides=(1,)
        )
        return sliding_windows[positions] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of the ``size``-word n-gram starting at each word, truncated at the end of the array."""
    hashes = word_hashes.copy()
    for shift in range(1, min(size, len(hashes))):
        hashes[:-shift] *= _HASH_MULTIPLIER
        hashes[:-shift] += word_hashes[shift:]
    return mix64(hashes)
