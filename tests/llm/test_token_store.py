import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthmap.llm import subwords
from hearthmap.llm.jobs import BYTE_TOKENIZER, read_table, token_store_round_trip
from hearthmap.llm.subwords import ChunkCache, JsonTokenizer, tokenizer_path
from hearthmap.llm.token_store import TokenStore, write_tokens
from tests.llm.support import make_edge_case_rows, generate_text, table

FRAGMENTS = [
    *"asT1.'|< \t\r\n\v\x00\x1c\x85\xa0  　éà🦆",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = BYTE_TOKENIZER) -> tuple[JsonTokenizer, Tokenizer]:
    reference = Tokenizer.from_file(tokenizer_path(name))
    return JsonTokenizer(reference.to_str()), reference


def encode_with_reference_tokenizer(
    text: str | None, name: str = BYTE_TOKENIZER
) -> list[int]:
    return tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    ids, bounds = tokenizers(name)[0].encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


def test_full_cache_evicts_chunks_and_returns_correct_ids(monkeypatch):
    monkeypatch.setattr(subwords, "_MAX_CACHED_CHUNKS", 8)
    cache_misses = []
    chunk_cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks)
        or [int(chunk).to_bytes(4, "little") for chunk in chunks]
    )
    for _ in range(2):
        assert chunk_cache.ids_of_chunks(pa.array([b"%d" % n for n in range(20)]))[
            0
        ].tolist() == list(range(20))
    assert len(cache_misses) == 20 + 14


def test_edge_cases_round_trip_in_order_and_skewed_doc_id_spans_shards(spark, tmp_path):
    rows = (
        make_edge_case_rows("Some <|endoftext|> text")
        + [(7, generate_text(5, n)) for n in range(60)]
        + [(n, "x") for n in range(20)]
    )
    store = write_tokens(
        table(spark, rows),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        end_id=70_000,
        n_shards=6,
    )
    actual = store.read().orderBy("start").collect()
    expected = Counter(
        (doc_id, (*encode_with_reference_tokenizer(text), 70_000))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert store.index.filter("doc_id = 7").select("file").distinct().count() > 2
    assert [row.ids for row in store.read("doc_id = 900").collect()] == [[70_000]]


def test_job_stores_reference_ids_and_zstd_dictionary_saves_space_and_is_validated(
    spark, folders, tmp_path
):
    actual = (
        token_store_round_trip(spark, folders["odd"], str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    docs = sorted(
        read_table(spark, folders["odd"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_arrays = [
        np.array([*encode_with_reference_tokenizer(text), 0], "<u4") for _, text in docs
    ]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    assert actual == [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, start_offsets, token_arrays)
    ]

    store = TokenStore(spark, str(tmp_path))
    size_without_dictionary = sum(
        len(zstandard.compress(ids.astype("<u2").tobytes()))
        for ids in token_arrays
        if len(ids) < 500
    )
    assert (
        store.index.filter("n_tokens < 500").groupBy().sum("length").first()[0]
        < 0.85 * size_without_dictionary
    )
    (tmp_path / "dictionary.bin").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_tokens(table(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER))
        .read()
        .count()
        == 0
    )
