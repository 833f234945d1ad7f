"""SentencePiece encoding and decoding, with each encoded piece mapped to its byte offsets in the original text."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from hearthmap.llm import normaliser as spec
from hearthmap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
    offsets_to_row_indices,
)
from hearthmap.llm.documents import repartition_small_corpus, text_or_empty
from hearthmap.llm.subwords import ChunkCache, find_split_positions
from hearthmap.llm.tasks import Shared, map_slices

# Model protobuf field numbers (pieces, piece text, piece type) and enum values (user-defined piece, BPE model).
_PIECES = 1
_TEXT = 1
_TYPE = 3
_USER_DEFINED = 4
_BPE = 2


class PieceModel:
    """A SentencePiece model loaded from its serialised bytes.

    This class normalises the text itself to keep its alignment with the source. The library then segments the
    normalised text, and the piece lengths are mapped through the alignment to source offsets.
    """

    def __init__(self, model: bytes):
        self._model = model
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=spec.disable_normalisation(model)
        )
        self.size, self.begin_id, self.end_id = (
            len(self._decoder),
            self._decoder.bos_id(),
            self._decoder.eos_id(),
        )
        trainer_spec = spec.parse_model_section(model, spec.TRAINER)
        pieces = [
            dict(spec.iter_protobuf_fields(value))
            for field, value in spec.iter_protobuf_fields(model)
            if field == _PIECES
        ]
        self._normaliser = spec.Normaliser(
            spec.parse_model_section(model, spec.NORMALISER),
            bool(trainer_spec.get(spec.SPACE_AS_SUFFIX)),
            [piece[_TEXT] for piece in pieces if piece.get(_TYPE) == _USER_DEFINED],
        )
        self._piece_bytes = np.array(
            [
                1 if self._decoder.is_byte(i) else len(piece[_TEXT])
                for i, piece in enumerate(pieces)
            ]
        )
        self._has_byte_fallback = bool(trainer_spec.get(spec.BYTE_FALLBACK))
        self._chunks = ChunkCache(self._segment)

        # BPE cannot merge across two bytes that are never adjacent in any piece, so it is safe to split there.
        # Other models segment each text without splitting.
        self._can_cut = np.full(
            (256, 256),
            trainer_spec.get(spec.MODEL_TYPE) == _BPE and self._has_byte_fallback,
        )
        self._can_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece[_TEXT])}:
            self._can_cut[pair] = False

    def __reduce__(self):
        return type(self), (self._model,)

    def encode(
        self, texts: pa.Array, add_ends: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, their per-text bounds, and the source offsets (n + 1 for a text of n ids)."""
        source, bounds = get_bytes_and_offsets(texts)
        normalised = [
            self._normaliser.normalise(source[start:end].tobytes())
            for start, end in pairwise(bounds.tolist())
        ]
        data = np.frombuffer(b"".join(text for text, _ in normalised), np.uint8)
        text_bounds = lengths_to_offsets([len(text) for text, _ in normalised])
        ids, bounds = self._chunks.ids_of_texts(
            data, text_bounds, find_split_positions(data, self._can_cut)
        )

        ids = ids.astype(np.int32)
        lengths = self._piece_bytes.take(ids, mode="clip")
        unk_indices = np.flatnonzero(ids >= self.size)
        lengths[unk_indices], ids[unk_indices] = (
            ids[unk_indices] - self.size,
            self._decoder.unk_id(),
        )
        alignment = np.concatenate([text_alignment for _, text_alignment in normalised])
        shift = np.arange(len(bounds))
        piece_starts = alignment[
            lengths_to_offsets(lengths)[:-1] + offsets_to_row_indices(bounds)
        ]
        text_starts = alignment[(text_bounds + shift)[:-1]]
        text_ends = alignment[(text_bounds + shift)[1:] - 1]
        if not add_ends:
            return ids, bounds, np.insert(piece_starts, bounds[1:], text_ends)
        insert_positions = np.stack([bounds[:-1], bounds[1:], bounds[1:]], axis=1)
        ids = np.insert(
            ids,
            insert_positions[:, :2].ravel(),
            np.tile([self.begin_id, self.end_id], len(texts)),
        )
        return (
            ids,
            bounds + 2 * shift,
            np.insert(
                piece_starts,
                insert_positions.ravel(),
                np.stack([text_starts, text_ends, text_ends], axis=1).ravel(),
            ),
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        return [
            self._decoder.decode(ids[start:end].tolist())
            for start, end in pairwise(bounds.tolist())
        ]

    def _segment(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks as packed ids. Unknown pieces vary in length, so they are encoded as vocabulary size + length."""
        encoded = self._segmenter.encode(chunks, num_threads=1)
        if not self._has_byte_fallback:
            unk_id = self._decoder.unk_id()
            for chunk, ids in zip(chunks, encoded):
                if unk_id in ids:
                    pieces = zip(ids, self._segmenter.encode_as_pieces(chunk.decode()))
                    ids[:] = [
                        self.size + len(text.encode()) if id_ == unk_id else id_
                        for id_, text in pieces
                    ]
        id_lists = pa.array(encoded, pa.list_(pa.uint32()))
        return (
            binary_array(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    add_ends: bool = True,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise documents as the SentencePiece library does, returning ``doc_id``, ``n_tokens``, ``ids`` and ``offsets``.

    Piece i covers the UTF-8 bytes ``offsets[i]:offsets[i + 1]`` of the original text. When a character maps to several
    pieces, the last covers its bytes and the others have empty spans, as do the BOS and EOS ids added by ``add_ends``.
    A null or empty text yields only those two ids. Invalid UTF-8 is replaced with U+FFFD before encoding.

    With ``packed``, ids and offsets are binary columns of little-endian unsigned 32-bit integers instead of arrays.
    ``round_trip`` adds ``decoded``, the text decoded from the ids, and ``lossless``, whether it equals the input.
    """
    model = PieceModel(Path(model_file).read_bytes())
    if add_ends and min(model.begin_id, model.end_id) < 0:
        raise ValueError(f"{model_file} has no begin and end ids")
    shared_model = Shared(docs.sparkSession, model)
    to_column = binary_array if packed else list_array

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, bounds, offsets = shared_model.value.encode(batch["text"], add_ends)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "ids": to_column(ids, bounds),
            "offsets": to_column(offsets, bounds + np.arange(len(bounds))),
        }
        if round_trip:
            columns["decoded"] = shared_model.value.decode(ids, bounds)
            columns["lossless"] = [
                decoded == text
                for decoded, text in zip(columns["decoded"], batch["text"].to_pylist())
            ]
        return columns

    column_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, n_tokens bigint, ids {column_type}, offsets {column_type}"
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_slices(
        repartition_small_corpus(texts),
        encode_batch,
        schema + ", decoded string, lossless boolean" * round_trip,
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` array, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    model = PieceModel(Path(model_file).read_bytes())
    shared_model = Shared(df.sparkSession, model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return pa.array(
            shared_model.value.decode(id_lists.flatten().to_numpy(), bounds),
            pa.string(),
        )

    valid_ids = expr(
        f"cast(coalesce(filter(ids, id -> id BETWEEN 0 AND {model.size - 1}), array()) AS array<int>)"
    )
    return df.select(col("doc_id").cast("bigint"), decode(valid_ids).alias("text"))
