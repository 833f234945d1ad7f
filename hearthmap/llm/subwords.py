"""Subword tokenization with a cache, so each distinct chunk of text is encoded once.

A subword tokenizer never merges across certain character pairs. Splitting a corpus at those pairs yields short, mostly
repeated chunks, and the token ids of a text are exactly the concatenated ids of its chunks.
"""

import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from hearthmap.llm.arrays import binary_array, lengths_to_offsets, get_bytes_and_offsets

# These limits cap each worker's cache at about 100 MB.
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_BYTES = 32

# The last two UTF-8 bytes of each non-ASCII whitespace character. Older Unicode versions treat U+180E as whitespace.
_WIDE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace() or code == 0x180E
]
_WIDE_SPACE_ENDS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def find_split_positions(data: np.ndarray, can_split: np.ndarray) -> np.ndarray:
    """Return the positions i where ``can_split[data[i - 1], data[i]]`` is true."""
    return (
        np.flatnonzero(
            can_split.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        + 1
    )


class ChunkCache:
    """Caches the token ids that ``encode`` returns for each chunk, as little-endian uint32 values."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids_of_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-chunk offsets for a binary column of chunks."""
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        chunk_ids = list(map(self._known.get, unique_chunks))
        if cache_misses := [i for i, ids in enumerate(chunk_ids) if ids is None]:
            for i, ids in zip(
                cache_misses, self._encode([unique_chunks[i] for i in cache_misses])
            ):
                chunk_ids[i] = ids
                if len(unique_chunks[i]) <= _MAX_CACHED_BYTES:
                    self._known[unique_chunks[i]] = ids
        if len(self._known) > _MAX_CACHED_CHUNKS:
            # Frequent chunks tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - _MAX_CACHED_CHUNKS * 3 // 4):
                self._known.popitem()
        data, offsets = get_bytes_and_offsets(
            pa.array(chunk_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view("<u4"), offsets // 4

    def ids_of_texts(
        self, data: np.ndarray, offsets: np.ndarray, split_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks at ``split_positions`` and return the token ids and per-text offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_positions] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = self.ids_of_chunks(binary_array(data, boundaries))
        return ids, chunk_offsets[boundaries.searchsorted(offsets)]


class JsonTokenizer:
    """Wraps a ``tokenizers`` tokenizer loaded from its JSON definition. Does not add special tokens.

    Plain byte-level BPE is encoded in cached chunks. Any other tokenizer encodes one whole text at a time.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]

        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_bpe = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )
        self._cache = ChunkCache(
            self._encode_together if is_plain_bpe else self._encode_apart
        )
        self._ends_space = np.isin(np.arange(1 << 16), _WIDE_SPACE_ENDS)
        self._can_cut = np.zeros((256, 256), bool)
        if is_plain_bpe:
            # The pre-tokenizer regex always splits between a word and whitespace, and after alphanumerics before punctuation.
            alphanumeric = (string.ascii_letters + string.digits).encode()
            self._can_cut[0x21:, list(b" \t\n\r")] = True
            self._can_cut[
                np.ix_(list(alphanumeric), list(string.punctuation.encode()))
            ] = True
            for token in added_tokens.values():
                for pair in pairwise(token.content.encode()):
                    self._can_cut[pair] = False

    def __reduce__(self):
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        split_positions = find_split_positions(data, self._can_cut)
        follows_space = self._ends_space[
            data[split_positions - 2].astype(np.uint16) << 8 | data[split_positions - 1]
        ]
        return self._cache.ids_of_texts(data, offsets, split_positions[~follows_space])

    def _encode_together(self, chunks: list[bytes]) -> list[bytes]:
        words = list(map(bytes.decode, chunks))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets(list(map(len, chunks)))
        )
        return binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    def _encode_apart(self, texts: list[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
