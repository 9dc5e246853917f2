"""Tests that shards are balanced, contiguous Hilbert curve ranges that enable data skipping."""

import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, exp, expr, lit, shiftright, when

from offblock.llm import queries
from offblock.llm.hilbert import hilbert_index
from offblock.llm.sharding import assign_shards, shard_bounds, write_shards
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows, get_executed_plan


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    ordered = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert sum(sizes) == len(rows)
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in ordered] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a.curve_index <= b.curve_index for a, b in itertools.pairwise(ordered))


@pytest.mark.parametrize(
    ("axes", "bits"), [(1, 5), (2, 5), (3, 4), (4, 3), (5, 2), (6, 2)]
)
def test_hilbert_curve_is_continuous_and_fills_subcubes_sequentially(spark, axes, bits):
    coordinates = [shiftright("id", axis * bits) % 2**bits for axis in range(axes)]
    grid = spark.range(2 ** (axes * bits)).select(
        hilbert_index(coordinates, bits), *coordinates
    )
    path = np.array(sorted(grid.collect()))
    assert path[:, 0].tolist() == list(range(len(path)))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        subcubes = (path[:, 1:] >> level).reshape(-1, 2 ** (axes * level), axes)
        assert (subcubes == subcubes[:, :1]).all()


def test_query_shards_all_documents_without_python_udfs(spark, corpus_dir, texts):
    result = queries.hilbert_shards(spark, corpus_dir)
    rows = result.collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(body) + 1, zlib.crc32(body)) for doc_id, body in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert_balanced_contiguous_shards(rows, queries.SHARDS)
    assert not re.search("Python|Arrow", get_executed_plan(result))


def test_selective_filter_on_either_skewed_dimension_prunes_most_shards(spark):
    x = exp(col("id") % 64)
    y = date_add(lit("2020-01-01"), expr("int(id div 64)"))
    grid = spark.range(4096).select("id", x.alias("x"), y.alias("y"))
    bounds = shard_bounds(
        assign_shards(grid, ["x", "y"], 16, key="id"), ["x", "y"]
    ).collect()
    for point in grid.filter("id % 585 = 0").collect():
        assert sum(row.min_x <= point.x <= row.max_x for row in bounds) == 4
        assert sum(row.min_y <= point.y <= row.max_y for row in bounds) == 4


@pytest.mark.usefixtures("nothing_is_small")
def test_splits_hot_cell_independently_of_input_partitioning(spark):
    value = when(col("id") % 2 == 0, 5).when(col("id") % 7 > 0, col("id") % 300)
    df = spark.range(3001).select(
        "id", value.alias("x"), lit(None).cast("int").alias("y")
    )
    first, second = (
        assign_shards(src, ["x", "y"], 7, key="id") for src in (df, df.repartition(3))
    )
    assert_balanced_contiguous_shards(first.collect(), 7)
    assert_same_rows(first, second)


def test_shard_weights_are_within_max_row_weight_of_mean(spark):
    weight = when(col("id") % 50 > 0, col("id") % 97)
    df = spark.range(2000).select("id", weight.alias("bytes"))
    assigned = assign_shards(df, ["bytes"], 9, key="id", weight="bytes")
    totals = np.array(
        [total for _, total in assigned.groupBy("shard").sum("bytes").collect()]
    )
    assert len(totals) == 9
    assert np.abs(totals - totals.mean()).max() <= 96


def test_write_shards_preserves_duplicates_and_null_keys(spark, make_docs, tmp_path):
    rows = documents(EDGE_CASE_TEXTS)
    docs = make_docs([*rows, *rows[:5], {"doc_id": None, "text": "no key"}])
    assigned = assign_shards(docs.drop("text"), ["source", "lang"], 4)
    assert_balanced_contiguous_shards(assigned.collect(), 4)
    write_shards(docs, assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.drop("shard", "slot"), docs.drop("shard"))
    assert {row.shard for row in written.collect()} == {0, 1, 2, 3}
