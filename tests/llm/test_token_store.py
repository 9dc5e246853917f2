"""Tests that token files store the exact tokenizer output and support random access."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offblock.errors import TableStateError
from offblock.llm import queries, tokenizing
from offblock.llm.token_file import (
    CorruptFileError,
    TokenFileReader,
    TokenFileWriter,
    bits_for,
    pack,
    unpack,
)
from offblock.llm.token_store import TokenStore
from offblock.llm.tokenizing import Encoder, default_tokenizer_file, encoder_for
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "a",
    "é",
    "語",
    "7",
    "'s",
    "'",
    "!",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer_and_round_trips(bits):
    for count in (0, 1, 8, 77):
        ids = np.random.default_rng(count).integers(0, 2**bits, count).astype(np.uint32)
        packed_int = sum(int(value) << bits * i for i, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert list(map(bits_for, (0, 1, 2, 31_999, 50_256, 65_536))) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_range_read_loads_only_required_blocks_and_detects_corruption():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, bits=9, block_ids=50)
    writer.add(np.array([4, 9]), np.arange(420, dtype=np.uint32), np.array([20, 400]))
    writer.finish()
    # Deliberately corrupt the first block.
    reader = TokenFileReader(io.BytesIO(b"\xff" + stream.getvalue()[1:]))
    assert reader.tokens(75, 999).tolist() == list(range(75, 420))
    with pytest.raises(CorruptFileError, match="Block 0"):
        reader.tokens(49, 51)
    with pytest.raises(CorruptFileError, match="does not end"):
        TokenFileReader(io.BytesIO(stream.getvalue()[:-1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_splitting_and_caching_preserve_token_ids(encode, texts):
    assert encode_texts(encoder_for(default_tokenizer_file()), texts) == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    path = str(Path(default_tokenizer_file()).with_name(name))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoder = Encoder(path)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == [enc.ids for enc in expected]
    )


def test_token_files_store_all_documents_in_id_order(
    spark, corpus_dir, texts, encode, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.packed_token_ids(spark, corpus_dir).collect()) == expected


def test_random_access_with_duplicates_and_missing_keys(
    make_docs, encode, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = documents([f"text number {n} " * n for n in range(40)])
    docs = make_docs([*rows, rows[7], {"doc_id": None, "text": "left out"}])
    path = str(tmp_path / "a store")
    store = TokenStore.write(
        docs, path, default_tokenizer_file(), end_id=70_000, block_ids=16
    )
    expected_rows = sorted([*rows, rows[7]], key=lambda row: row["doc_id"])
    expected_tokens = [
        token for row in expected_rows for token in (*encode(row["text"]), 70_000)
    ]

    assert store.manifest().count() > 1
    assert store.tokens(13, len(expected_tokens) - 5).tolist() == expected_tokens[13:-5]
    assert store.document(31).tolist() == [*encode(rows[31]["text"]), 70_000]
    with pytest.raises(KeyError):
        store.document(40)
    with pytest.raises(TableStateError):
        TokenStore.write(docs, path, default_tokenizer_file(), end_id=2)

    Path(path, "tokens-of-a-lost-attempt.bits").write_bytes(b"unfinished")
    assert store.read().count() == len(expected_rows)
