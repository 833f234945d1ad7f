from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hearthmap.llm import normaliser as spec
from hearthmap.llm.jobs import PIECE_MODEL, read_table, sentencepiece_round_trip
from hearthmap.llm.pieces import PieceModel, decode_pieces, encode_pieces
from hearthmap.llm.subwords import tokenizer_path
from tests.llm.support import collect_row_counts, make_edge_case_rows, table

MODEL_FILE = tokenizer_path(PIECE_MODEL)
FRAGMENTS = [
    *"ae1.;' \t\r\n\x00\x01▁éＡﬁ㍿🦆̣́ ¨​ｶﾞ각",
    "  ",
    " the",
    "<s>",
    "가",
    "Ａ-Ｂ",
]


def field(field_number: int, value: int | bytes) -> bytes:
    """Serialise one protobuf field, always encoding lengths as three-byte varints."""
    if isinstance(value, int):
        return bytes([field_number << 3 & 0x7F | 0x80, field_number >> 4, value])
    size = len(value)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + value
    )


@cache
def variant(name: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load the base model with the named overrides, as both a PieceModel and a reference SentencePieceProcessor."""
    nfkc_fields = dict(
        spec.iter_protobuf_fields(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        )
    )
    char_map_override = field(
        spec.NORMALISER, field(spec.CHARACTER_MAP, nfkc_fields[spec.CHARACTER_MAP])
    )
    whitespace_override = char_map_override + field(
        spec.NORMALISER, field(spec.REMOVE_EXTRA_SPACES, 1)
    )
    overrides = {
        "as given": b"",
        "character map": char_map_override,
        "extra spaces removed": whitespace_override,
        "no dummy prefix": whitespace_override
        + field(spec.NORMALISER, field(spec.ADD_DUMMY_PREFIX, 0)),
        "space as suffix": whitespace_override
        + field(spec.TRAINER, field(spec.SPACE_AS_SUFFIX, 1)),
        "unigram with a user's piece": char_map_override
        + field(spec.TRAINER, field(spec.MODEL_TYPE, 1))
        + field(1, field(1, "Ａ-Ｂ".encode()) + field(3, 4)),
        "no byte fallback": field(spec.TRAINER, field(spec.BYTE_FALLBACK, 0)),
    }
    model_proto = Path(MODEL_FILE).read_bytes()
    if name == "no byte fallback":
        model_proto = b"".join(
            field(*entry)
            for entry in spec.iter_protobuf_fields(model_proto)
            if entry[0] != 1 or b"<0x" not in entry[1]
        )
    return PieceModel(model_proto + overrides[name]), SentencePieceProcessor(
        model_proto=model_proto + overrides[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "as given",
        "character map",
        "extra spaces removed",
        "no dummy prefix",
        "space as suffix",
        "unigram with a user's piece",
        "no byte fallback",
    ],
)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_and_offsets_match_sentencepiece(name, texts):
    model, reference = variant(name)
    ids, bounds, offsets = model.encode(pa.array(texts), add_ends=False)
    for i, (text, (start, end)) in enumerate(zip(texts, pairwise(bounds))):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert ids[start:end].tolist() == expected["ids"]
        assert (
            list(pairwise(offsets[start + i : end + i + 1].tolist()))
            == expected["offsets"]
        )


def test_edge_cases_round_trip_and_offsets_cover_full_text(spark):
    rows = make_edge_case_rows("Two  spaces, é and 🦆")
    reference = variant("as given")[1]
    encoded_df = encode_pieces(table(spark, rows), MODEL_FILE, round_trip=True)
    for (doc_id, text), row in zip(rows, encoded_df.collect(), strict=True):
        assert (row.doc_id, row.decoded, row.lossless) == (doc_id, text or "", True)
        assert row.ids == reference.encode(
            text or "", add_bos=True, add_eos=True
        ) and row.n_tokens == len(row.ids)
        assert len(row.offsets) == row.n_tokens + 1 and row.offsets == sorted(
            row.offsets
        )
        assert (
            row.offsets[:2] == [0, 0]
            and row.offsets[-2:] == [len(row.decoded.encode())] * 2
        )
    assert collect_row_counts(decode_pieces(encoded_df, MODEL_FILE)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_invalid_and_empty_input(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff' AS string) AS text")
    assert (
        encode_pieces(invalid_utf8_df, MODEL_FILE, round_trip=True).first().decoded
        == "a�"
    )
    (valid_id,) = variant("as given")[1].encode("the")
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, valid_id, 10**6])],
        "doc_id bigint, ids array<bigint>",
    )
    assert dict(decode_pieces(ids_df, MODEL_FILE).collect()) == {1: "", 2: "the"}
    assert (
        decode_pieces(encode_pieces(table(spark, []), MODEL_FILE), MODEL_FILE).count()
        == 0
    )


def test_round_trip_job_checksums_match_sentencepiece(spark, folders):
    reference = variant("as given")[1]
    docs_df = read_table(spark, folders["odd"], "documents")
    for row in (
        sentencepiece_round_trip(spark, folders["odd"])
        .join(docs_df, "doc_id", "right")
        .collect()
    ):
        ids = reference.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
        )
        assert row.decoded_sha256 == sha256(reference.decode(ids).encode()).hexdigest()
