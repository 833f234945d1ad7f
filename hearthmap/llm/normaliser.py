"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from hearthmap.llm.arrays import ragged_range, find_run_starts

SPACE_MARK = "▁".encode()

# Protobuf field numbers in the model file and in its trainer and normaliser specs.
TRAINER, NORMALISER = 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK = 3, 24, 35
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5

_SPACE = ord(" ")


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += length
            yield field_number, message[pos - length : pos]


def parse_model_section(model: bytes, section: int) -> dict:
    """Parse one section of a model file into a dict keyed by field number."""
    return dict(
        iter_protobuf_fields(
            b"".join(
                value
                for field_number, value in iter_protobuf_fields(model)
                if field_number == section
            )
        )
    )


def disable_normalisation(model: bytes) -> bytes:
    """Return a copy of the model for pre-normalised text. Appended protobuf fields override earlier ones."""
    overrides = bytes(
        [
            CHARACTER_MAP << 3 | 2,
            0,
            ADD_DUMMY_PREFIX << 3,
            0,
            REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([NORMALISER << 3 | 2, len(overrides)]) + overrides


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie mapping byte strings to replacement offsets."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._offset = units >> 10 << (units >> 6 & 8)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte length of the longest match at each start (0 if none) and its replacement's offset and length.

        The trie traversal is vectorised over all starts, and each one stops at the first byte with no transition.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            byte = data.take(positions, mode="clip")
            has_transition = (positions < len(data)) & (
                self._label[node ^ byte] == byte
            )
            active = active[has_transition]
            child = (node ^ byte)[has_transition]
            depth = depth + 1
            node = child ^ self._offset[child]
            is_terminal = self._ends_rule[child]
            (
                match_lengths[active[is_terminal]],
                replacement_offsets[active[is_terminal]],
            ) = (depth, self._value[node[is_terminal]])
        return (
            match_lengths,
            replacement_offsets,
            self._terminators[self._terminators.searchsorted(replacement_offsets)]
            - replacement_offsets,
        )


class Normaliser:
    """Normalises text according to a model's settings. ``protected`` pieces are never rewritten."""

    def __init__(
        self,
        settings: dict,
        space_as_suffix: bool = False,
        protected: Sequence[bytes] = (),
    ):
        self._map = (
            CharacterMap(settings[CHARACTER_MAP])
            if settings.get(CHARACTER_MAP)
            else None
        )
        self._squeeze = bool(settings.get(REMOVE_EXTRA_SPACES, True))
        self._space = SPACE_MARK if settings.get(ESCAPE_SPACES, True) else b" "
        dummy_space = self._space if settings.get(ADD_DUMMY_PREFIX, True) else b""
        self._prefix, self._suffix = (
            (b"", dummy_space) if space_as_suffix else (dummy_space, b"")
        )
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8, returning the result and the source offset of each output byte and of its end."""
        data, alignment, content_start = self._rewrite(source)
        if content_start == len(source):
            return b"", np.zeros(1, np.int32)
        if self._squeeze:
            # Strip a replacement's leading spaces if it follows a space or is at the start of the text.
            run_starts = find_run_starts(alignment)
            last_non_space = np.maximum.accumulate(
                np.where(data == _SPACE, -2, np.arange(len(data)))
            )
            keep_mask = (
                last_non_space
                >= np.repeat(run_starts, np.diff(run_starts, append=len(data))) - 1
            )
            data = data[keep_mask]
            alignment = alignment[keep_mask]
        text = self._prefix + data.tobytes().replace(b" ", self._space)
        escaped_alignment = np.repeat(
            alignment, np.where(data == _SPACE, len(self._space), 1)
        )
        alignment = np.concatenate(
            [
                np.full(len(self._prefix), content_start),
                escaped_alignment,
                [len(source)],
            ],
            dtype=np.int32,
        )
        end = len(text)
        while self._squeeze and text.endswith(self._space, 0, end):
            end -= len(self._space)
        if self._suffix:
            return text[:end] + self._suffix, np.pad(
                alignment[: end + 1], (0, len(self._suffix)), "edge"
            )
        return text[:end], alignment[: end + 1]

    def _rewrite(self, source: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules left to right, taking the longest match at each position.

        Return the rewritten bytes, their source offsets, and the source offset after any leading spaces to be stripped.
        """
        data = buffer = np.frombuffer(source, np.uint8)
        starts = buffer_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = output_lengths = np.diff(starts, append=len(data))
        if self._map or self._protected:
            input_lengths = char_widths.copy()
            buffer_offsets = starts.copy()
            output_lengths = char_widths.copy()
            if self._map:
                match_lengths, replacement_offsets, replacement_lengths = (
                    self._map.longest_rules(data, starts)
                )
                matched = match_lengths > 0
                buffer = np.concatenate([data, self._map.replacements])
                (
                    input_lengths[matched],
                    buffer_offsets[matched],
                    output_lengths[matched],
                ) = (
                    match_lengths[matched],
                    len(data) + replacement_offsets[matched],
                    replacement_lengths[matched],
                )
            for match in self._protected.finditer(source) if self._protected else ():
                i = starts.searchsorted(match.start())
                input_lengths[i], buffer_offsets[i], output_lengths[i] = (
                    len(match[1]),
                    match.start(),
                    len(match[1]),
                )
            is_reachable = np.ones(len(starts), bool)
            for i in np.flatnonzero(input_lengths > char_widths):
                if is_reachable[i]:
                    is_reachable[
                        i + 1 : starts.searchsorted(starts[i] + input_lengths[i])
                    ] = False
            starts = starts[is_reachable]
            buffer_offsets = buffer_offsets[is_reachable]
            output_lengths = output_lengths[is_reachable]
            data = buffer[ragged_range(buffer_offsets, output_lengths)]
        content_start = 0
        if self._squeeze:
            content_start = starts[
                (output_lengths != 1) | (buffer[buffer_offsets] != _SPACE)
            ].min(initial=len(source))
        return data, np.repeat(starts.astype(np.int32), output_lengths), content_start
