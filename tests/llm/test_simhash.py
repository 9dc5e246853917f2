"""Test SimHash grouping against an all-pairs reference, along with its supporting algorithms."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql.functions import col

from offblock.llm import queries
from offblock.llm.anchors import cheapest_covering, split_into_segments
from offblock.llm.components import connected_components
from offblock.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    simhash_groups,
)
from tests.llm.made_up import documents, generate_text
from tests.llm.plain import find_connected_components, split_words


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def reference_groups(hashes: dict[int, int], distance: int = 4) -> dict[int, int]:
    pairs = itertools.combinations(hashes, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= distance
    )
    return find_connected_components(hashes, edges)


def test_query_matches_brute_force(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_duplicates(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, None), (4, 2), (0, None), (3, None), (7, 3)]
)
def test_matches_pairs_at_hamming_threshold_but_not_above(spark, distance, segments):
    rng, fingerprints = random.Random(distance), {}
    for pair in range(400):
        value = rng.getrandbits(64)
        flip_mask = sum(
            2**bit for bit in rng.sample(range(64), distance + (pair % 4 == 0))
        )
        fingerprints.update(
            {2 * pair: value - 2**63, 2 * pair + 1: (value ^ flip_mask) - 2**63}
        )
    df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    actual = fingerprint_groups(df, distance, segments).select("doc_id", "component_id")
    assert dict(actual.collect()) == reference_groups(fingerprints, distance)


def test_candidate_anchors_equal_codewords_within_radius_plus_distance(spark):
    segment = split_into_segments(15, 8)[0]
    value = col("id")
    rows = (
        spark.range(256)
        .select(value, segment.home(value), segment.in_reach(value))
        .collect()
    )
    codewords = {anchor for _, anchor, _ in rows}
    assert len(codewords) == 32
    for bits, anchor, candidates in rows:
        assert (bits ^ anchor // 64).bit_count() <= 1
        assert sorted(candidates) == sorted(
            a for a in codewords if (bits ^ a // 64).bit_count() <= 2
        )


def test_larger_corpus_uses_longer_covering_codes():
    lengths = [
        [seg.length for seg in cheapest_covering(4, size)] for size in (10**6, 10**10)
    ]
    assert lengths == [[22, 21, 21], [32, 32]]


@pytest.mark.usefixtures("nothing_is_small")
def test_tiles_hot_buckets_of_exact_and_near_duplicates(make_docs):
    rng = random.Random(5)
    base = generate_text(rng, 150)
    near_duplicates = [
        f"{base} {generate_text(rng, rng.randint(1, 9))}" for _ in range(200)
    ]
    rows = documents(
        [
            *near_duplicates,
            *[generate_text(rng, 30)] * 200,
            *(generate_text(rng, 30) for _ in range(200)),
        ]
    )
    expected = reference_groups(
        {row["doc_id"]: reference_fingerprint(row["text"], 3) for row in rows}
    )
    actual = simhash_groups(make_docs(rows), shingle_words=3, tile_side=16)
    assert dict(actual.select("doc_id", "component_id").collect()) == expected


def test_deduplication_keeps_one_full_row_per_group(make_docs):
    rows = documents(["a b c d e", "A  b c\nd e", None, "", "other words"])
    docs = make_docs([*rows, rows[0], rows[4], {"doc_id": None, "text": "no key"}])
    expected = docs.filter("doc_id IN (0, 2, 4)").distinct()
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(expected.collect())


@pytest.mark.usefixtures("nothing_is_small")
def test_connected_components_merge_across_many_small_tasks(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(-200, 200)]
    star = [(5000, n) for n in range(4800, 5200)]
    random_graph = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)
    ]
    edges = [(a, b) for a, b in chain + star + random_graph if a != b]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (7, 7), (None, 9000)], "a long, b long"
    )
    actual = connected_components(edges_df, links_per_task=120).rows.collect()
    assert sorted(actual) == sorted(
        find_connected_components(itertools.chain(*edges), edges).items()
    )
