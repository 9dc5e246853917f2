"""Scalability tests for broadcast thresholds, skew handling and physical plans."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, repeat, spark_partition_id, when

from offblock import scratch
from offblock.errors import ConfigurationError
from offblock.operators.lookups import estimate_salt_buckets, join_lookup, salted_join
from offblock.operators.ranking import running_totals
from offblock.queries import airports, feature_tables, ingest, reports
from tests.support.compare import assert_same_rows, get_executed_plan


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key on half the rows, plus null and unmatched keys."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 101 != 0, row_id % 1100)
    return spark.range(0, 60_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, how):
    salted_df = salted_join(skewed, dimension, ["key"], how)
    assert_same_rows(salted_df, skewed.join(dimension, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_is_distributed_across_partitions(configure, skewed, dimension):
    configure("spark.sql.shuffle.partitions", 32)
    assert largest_task_share(skewed.join(dimension, "key", "left")) > 0.5
    assert (
        largest_task_share(
            join_lookup(skewed, scratch.checkpoint_and_measure(dimension), ["key"])
        )
        < 0.15
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_partitions_are_safe_to_recompute(skewed, dimension):
    joined_df = salted_join(skewed, dimension, ["key"], "left")
    deterministic_level = (
        joined_df._jdf.queryExecution().toRdd().outputDeterministicLevel()
    )
    assert deterministic_level.toString() != "INDETERMINATE"


def test_salted_join_handles_mixed_int_and_bigint_keys(skewed, dimension):
    int_key_df = skewed.select(col("key").cast("int"))
    salted_df = salted_join(int_key_df, dimension, ["key"], "inner")
    assert_same_rows(salted_df, int_key_df.join(dimension, "key"))


def test_uniform_keys_are_not_salted(spark):
    uniform_df = spark.range(100_000).select((col("id") % 50).alias("key"))
    assert estimate_salt_buckets(uniform_df, ["key"]) == {}


def test_lookup_is_broadcast_only_within_size_threshold(configure, skewed, dimension):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    oversized_df = dimension.withColumn(
        "note", repeat(md5(col("key").cast("string")), 10)
    )
    joined_df = join_lookup(skewed, scratch.checkpoint_and_measure(dimension), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert not scratch.checkpoint_and_measure(oversized_df).is_small


@pytest.mark.usefixtures("nothing_is_small")
def test_running_totals_for_skewed_group_are_distributed_and_exact(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    row_id = col("id")
    mostly_null_key = when(row_id % 100 == 0, "rare").alias("group")
    df = spark.range(20_000).select(
        row_id, mostly_null_key, (row_id % 7).alias("amount")
    )
    totals_df = running_totals(
        scratch.checkpoint_and_measure(df), [desc("id")], {"sum": "amount"}, ["group"]
    )

    group_window = Window.partitionBy("group")
    expected_df = df.withColumns(
        {
            "sum": F.sum("amount").over(group_window.orderBy(desc("id"))),
            "sum_final": F.sum("amount").over(group_window),
        }
    )
    assert_same_rows(totals_df, expected_df)
    assert largest_task_share(totals_df.filter("sum >= 0")) < 0.2


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("4096", 4096), ("10485760b", 10 * 2**20), ("2GB", 2**31)],
)
def test_broadcast_threshold_parses_size_units(spark, configure, setting, size):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert scratch.get_broadcast_threshold(spark) == size


def make_fake_cluster_session(
    monkeypatch, default_fs: str, settings: dict
) -> SimpleNamespace:
    monkeypatch.setattr(scratch, "qualified", lambda _, path: default_fs + path)
    monkeypatch.setattr(scratch, "remove_at_exit", mock.Mock())
    context = mock.Mock(master="yarn", **{"sparkUser.return_value": "ops"})
    context.getCheckpointDir.side_effect = [None, "made-by-spark", "made-by-spark"]
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize(
    ("settings", "root"),
    [
        ({"spark.checkpoint.dir": "hdfs:/shared"}, "hdfs:/shared"),
        ({}, "hdfs:/tmp/offblock-ops"),
    ],
)
def test_scratch_dir_is_resolved_from_session(monkeypatch, settings, root):
    session = make_fake_cluster_session(monkeypatch, "hdfs:", settings)
    assert scratch.get_scratch_dir(session) == "made-by-spark"
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)
    scratch.remove_at_exit.assert_called_once_with(session, "made-by-spark")


def test_local_scratch_dir_fallback_raises_on_cluster(monkeypatch):
    with pytest.raises(ConfigurationError, match=r"spark\.checkpoint\.dir"):
        scratch.get_scratch_dir(make_fake_cluster_session(monkeypatch, "file:", {}))


def test_feature_table_avoids_shuffle_joins_and_python_udfs(spark, sample_dir):
    plan = get_executed_plan(feature_tables.full_feature_table(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_filters_do_not_duplicate_line_parsing(spark, sample_dir):
    assert (
        get_executed_plan(ingest.rejected_lines(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [ingest.typed_flight_lines, feature_tables.full_feature_vectors]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    generated_code = debug.codegenString(result_df._jdf.queryExecution().executedPlan())
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(reports.most_delayed_origins(spark, sample_dir))
    assert "ReadSchema: struct<origin:string,dep_delay:double>" in plan
    assert "PushedFilters: [Or(IsNull(dep_delay)" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_airports_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(airports.top_airports(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_congestion_counts_use_single_scan(spark, sample_dir):
    assert (
        get_executed_plan(airports.congestion_counts(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )
