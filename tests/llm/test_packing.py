"""Test that sequence packing preserves tokens, meets bin constraints and matches brute force."""

import itertools
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from tokenizers import Tokenizer

from offblock.llm import queries
from offblock.llm.packing import assemble_sequences, best_fit, pack_documents
from offblock.llm.token_store import TokenStore
from offblock.llm.tokenizing import default_tokenizer_file, token_count
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows

BITMASKS = st.sampled_from([0, 1, 2, 4, 2**70])
ITEMS = st.lists(st.tuples(st.integers(0, 10), BITMASKS, BITMASKS), min_size=1)


def assert_valid_bins(pieces: list, capacity: int, max_per_source: int) -> None:
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, end = itertools.accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        assert [piece.bin_offset for piece in bin_pieces] == offsets
        assert end <= capacity
        for column, limit in (("cluster", 1), ("source", max_per_source)):
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit


def count_tokens_per_copy(pieces: list) -> dict:
    """Return token counts per ``(doc_id, copy)``, asserting each copy's pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.token_start == token_counts[piece.doc_id, piece.copy]
        token_counts[piece.doc_id, piece.copy] += piece.n_tokens
    return dict(token_counts)


@given(ITEMS, st.sampled_from([1, 2, None]))
def test_best_fit_matches_brute_force(items, max_per_source):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= 10
            and not any(item[2] & cluster for item in bin_items)
            and sum(bool(item[1] & source) for item in bin_items) != max_per_source
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert best_fit(*zip(*items), 10, max_per_source) == expected


def test_packed_sequences_preserves_all_tokens(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    ]
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    assert count_tokens_per_copy(pieces) == {
        (n, 0): len(encoding) + 1 for n, encoding in zip(texts, encodings)
    }
    assert_valid_bins(pieces, queries.SEQUENCE_TOKENS, queries.PIECES_PER_SOURCE)


def test_assembled_sequences_decode_to_original_texts(make_docs, tmp_path):
    rows = documents([*EDGE_CASE_TEXTS[:-2], "long text " * 50])
    tokenizer_file = default_tokenizer_file()
    docs_df = make_docs(rows + rows)
    pieces_df = pack_documents(
        docs_df, token_count(docs_df, tokenizer_file) + 1, col("doc_id"), capacity=16
    )
    store = TokenStore.write(docs_df, str(tmp_path), tokenizer_file, end_id=2)
    bins = {
        row.bin_id: row for row in assemble_sequences(pieces_df, store.read()).collect()
    }

    restored = defaultdict(list)
    for piece in pieces_df.orderBy("piece").collect():
        ids, starts = (
            np.frombuffer(bins[piece.bin_id].ids, "<u4"),
            bins[piece.bin_id].starts,
        )
        span = np.split(ids, starts[1:])[starts.index(piece.bin_offset)]
        restored[piece.doc_id, piece.copy] += span.tolist()
    decode = Tokenizer.from_file(tokenizer_file).decode
    assert {
        key: decode(ids[:-1], skip_special_tokens=False)
        for key, ids in restored.items()
    } == {(row["doc_id"], copy): row["text"] or "" for row in rows for copy in (0, 1)}


def test_grouped_packing_adds_at_most_one_percent_more_bins_on_skewed_data(spark):
    n = col("id")
    docs_df = spark.range(9000).select(
        "id", when(n % 3 == 0, 0).otherwise(n % 17).alias("source")
    )
    size = pmod(xxhash64(n), lit(130))
    cluster = when(n % 3 == 1, 0).otherwise(n)
    grouped_df, repartitioned_df, ungrouped_df = (
        pack_documents(df, size, cluster, 100, 2, key="id", group_pieces=group_pieces)
        for df, group_pieces in (
            (docs_df, 4096),
            (docs_df.repartition(3), 4096),
            (docs_df, 20_000),
        )
    )
    assert_valid_bins(grouped_df.collect(), 100, 2)
    num_bins, baseline_bins = (
        df.select("bin_id").distinct().count() for df in (grouped_df, ungrouped_df)
    )
    assert num_bins <= 1.01 * baseline_bins
    assert_same_rows(grouped_df, repartitioned_df)


def test_packing_handles_nulls_duplicates_and_negative_sizes(spark):
    rows = [(1, 25, "s", "c")] * 2 + [(None, 4, None, None)] * 2
    rows += [(2, None, "s", "d"), (3, -1, "s", "e")]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, size int, source string, cluster string"
    )
    pieces = pack_documents(docs_df, col("size"), col("cluster"), 10, 1).collect()
    assert_valid_bins(pieces, 10, 1)
    expected = {
        (1, 0): 25,
        (1, 1): 25,
        (None, 0): 4,
        (None, 1): 4,
        (2, 0): 0,
        (3, 0): 0,
    }
    assert count_tokens_per_copy(pieces) == expected
