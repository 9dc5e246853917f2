"""Test language model scores against a reference PPM with explicit exclusion, and against SQL."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import context_trie, queries
from offblock.llm.ppm import PpmModel, adaptive_scores
from offblock.llm.unigram import UnigramModel
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.plain import assign_fold, split_words
from tests.support.compare import assert_same_rows


def extract_context_symbol_pairs(
    text: str | None, order: int
) -> list[tuple[bytes, int]]:
    stream = b"\xff" * order + b" ".join(split_words(text)) + b"\xff"
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


def reference_probability(
    trie: dict, escape: str, context: bytes, symbol: int
) -> float:
    discount, escape_weight = {"C": (0, 1), "D": (0.5, 0.5)}[escape]
    escape_prob, excluded = 1.0, set()
    for counts in filter(
        None, (trie.get(context[start:]) for start in range(len(context) + 1))
    ):
        weights = {
            sym: n - discount for sym, n in counts.items() if sym not in excluded
        }
        total = sum(weights.values()) + escape_weight * len(counts)
        if symbol in weights:
            return escape_prob * weights[symbol] / total
        escape_prob *= escape_weight * len(counts) / total
        excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


def reference_adaptive_ppm(text: str | None, order: int, escape: str) -> float:
    trie, log_prob = defaultdict(Counter), 0.0
    for context, symbol in extract_context_symbol_pairs(text, order):
        log_prob += math.log10(reference_probability(trie, escape, context, symbol))
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    return log_prob


def reference_ppm(training: list, order: int, escape: str):
    trie = defaultdict(Counter)
    counts = Counter(
        pair for text in training for pair in extract_context_symbol_pairs(text, order)
    )
    for (context, symbol), n in counts.items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += n
    return lambda text: sum(
        n * math.log10(reference_probability(trie, escape, *pair))
        for pair, n in Counter(extract_context_symbol_pairs(text, order)).items()
    )


@pytest.mark.parametrize(
    ("order", "escape", "broadcast"),
    [(5, "D", 300), (4, "C", 0), (2, "D", 10**6), (0, "C", 5)],
)
def test_scores_are_independent_of_broadcast_size(make_docs, order, escape, broadcast):
    rng = random.Random(order)
    training = [None, *(generate_text(rng, 60) for _ in range(30))]
    rows = documents([*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(10))])
    rows += [rows[-1], {"doc_id": None, "text": "kalo mi"}]
    model = PpmModel.fit(make_docs(documents(training)), order, escape)
    scores = model.score(make_docs(rows), broadcast_grams=broadcast).collect()

    reference_score = reference_ppm(training, order, escape)
    assert len(scores) == len(rows)
    expected = {row["doc_id"]: reference_score(row["text"]) for row in rows}
    assert {row.doc_id: row.log10_probability for row in scores} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("escape", context_trie.ESCAPES)
def test_symbol_probabilities_sum_to_one_per_context(escape):
    pairs = extract_context_symbol_pairs(generate_text(random.Random(1), 300), 3)
    packed = [
        int.from_bytes(context, "big") * 256 + symbol for context, symbol in pairs
    ]
    ngrams, counts = np.unique(packed, return_counts=True)
    levels = context_trie.build_levels([], ngrams, counts, 3, escape)
    for context in (b" ka", b"zka", b"zzz"):
        candidates = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert (
            10 ** context_trie.log10_probabilities(levels, candidates)
        ).sum() == pytest.approx(1)


def test_untrained_model_assigns_uniform_probabilities(make_docs):
    empty_df = make_docs([])
    docs = make_docs(documents(["ab c", None]))
    scores = PpmModel.fit(empty_df).score(docs).orderBy("doc_id").collect()
    assert [(row.n_symbols, round(row.bits_per_symbol, 9)) for row in scores] == [
        (5, 8),
        (1, 8),
    ]
    assert sorted(UnigramModel.fit(empty_df).score(docs).collect()) == [
        (0, 3, 0, 0),
        (1, 1, 0, 0),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_words_over_broadcast_limit_fall_back_to_join(make_docs):
    rng = random.Random(2)
    docs = make_docs(
        documents([*EDGE_CASE_TEXTS, *(generate_text(rng, 50) for _ in range(20))])
    )
    model = UnigramModel.fit(docs.filter("doc_id % 2 = 0"))
    assert_same_rows(model.score(docs, broadcast_words=10), model.score(docs))


def test_query_fits_on_training_split_and_scores_all_documents(
    spark, corpus_dir, texts
):
    result = queries.ppm_scores(spark, corpus_dir).cache()
    train_ids = [doc_id for doc_id in texts if assign_fold(doc_id, 10)]
    with duckdb.connect() as conn:
        ids = pa.array(texts.keys(), pa.int64())
        text_array = pa.array(texts.values(), pa.string())
        conn.register("documents", pa.table({"doc_id": ids, "text": text_array}))
        conn.register("training", pa.table({"doc_id": pa.array(train_ids, pa.int64())}))
        expected = conn.sql(queries.UNIGRAM_SCORES_SQL).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)

    reference_score = reference_ppm([texts[doc_id] for doc_id in train_ids], 5, "D")
    held_out = {
        doc_id: reference_score(texts[doc_id])
        for doc_id in texts.keys() - set(train_ids)
    }
    scores = result.filter("held_out").select("doc_id", "score")
    assert dict(scores.collect()) == pytest.approx(held_out)
    result.unpersist()


@pytest.mark.parametrize(("order", "escape"), [(5, "D"), (2, "C"), (0, "D")])
def test_adaptive_scores_match_incrementally_updated_trie(make_docs, order, escape):
    rng = random.Random(order)
    rows = documents([*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(10))])
    rows += [rows[-1], {"doc_id": None, "text": "kalo mi"}]
    scores = adaptive_scores(make_docs(rows), order, escape).collect()
    assert len(scores) == len(rows)
    expected = {
        row["doc_id"]: reference_adaptive_ppm(row["text"], order, escape)
        for row in rows
    }
    assert {row.doc_id: row.log10_probability for row in scores} == pytest.approx(
        expected
    )
    assert adaptive_scores(make_docs([]), order, escape).isEmpty()


@pytest.mark.parametrize("training", [EDGE_CASE_TEXTS[:-2], []])
def test_save_load_round_trip_preserves_scores(spark, make_docs, tmp_path, training):
    model = PpmModel.fit(make_docs(documents(training)), order=4, escape="C")
    model.save(str(tmp_path))
    docs = make_docs(documents(["two small words", None]))
    assert_same_rows(PpmModel.load(spark, str(tmp_path)).score(docs), model.score(docs))
