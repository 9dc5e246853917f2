"""Tests that splits and resampling are correctly distributed and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from offblock.errors import MissingClassError
from offblock.operators import sampling
from offblock.plans.holdout import split_and_balance
from offblock.queries import sampling as queries
from offblock.queries.feature_tables import FULL_FEATURE_TABLE_SQL
from offblock.queries.ingest import CSV_INGEST_SQL
from offblock.queries.inputs import stage_records
from offblock.queries.row_features import DELAY_LABEL_SQL
from tests.support.brute_force import assert_binomial, assert_poisson
from tests.support.compare import assert_same_rows, run_sql


def make_labelled_rows(spark, on_time: int, delayed: int, num_partitions: int = 3):
    df = spark.range(0, on_time + delayed, numPartitions=num_partitions)
    return df.withColumn("delayed", (col("id") < delayed).cast("int"))


def test_dev_main_split_assigns_each_line_exactly_once(spark, awkward_dir):
    split_df = queries.dev_main_split(spark, awkward_dir)
    assert_same_rows(
        split_df.select("line_no"), run_sql(awkward_dir, CSV_INGEST_SQL).select([0])
    )
    sizes = Counter(row.part for row in split_df.collect())
    assert dict(queries.dev_main_sizes(spark, awkward_dir).collect()) == sizes
    assert_binomial(sizes["dev"], sizes["dev"] + sizes["main"], 0.2)


def test_train_test_split_is_uniform_across_id_ranges(spark, sample_dir):
    splits = queries.train_test_split(spark, sample_dir).toArrow().to_pandas()
    assert splits.flight_id.is_unique
    assert dict(queries.train_test_sizes(spark, sample_dir).collect()) == Counter(
        splits.part
    )
    for group_key in (splits.flight_id // 5000, splits.flight_id % 8):
        for _, group in splits.groupby(group_key):
            assert_binomial((group.part == "train").sum(), len(group), 0.7)


def test_train_test_split_is_independent_of_dev_sample(spark):
    dev_df = spark.range(100_000).where(sampling.in_dev_sample("id"))
    assert_binomial(
        dev_df.where(sampling.in_training("id")).count(), dev_df.count(), 0.7
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed=42) -> set:
        split_df = sampling.train_test_split(df, "id", seed=seed)
        return set(
            sampling.with_oversampling_counts(split_df, "id", seed=seed).collect()
        )

    df = make_labelled_rows(spark, 800, 200)
    assert collect_sample(df) == collect_sample(
        df.repartition(7).sortWithinPartitions(desc("id"))
    )
    assert collect_sample(df) != collect_sample(df, seed=43)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_minority_oversampling_counts_are_poisson(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.oversample_minority(spark, data_dir)
    labels = run_sql(data_dir, DELAY_LABEL_SQL).select(["flight_id", "delayed"])
    assert_same_rows(result_df.drop("copies"), labels)

    pdf = result_df.toArrow().to_pandas()
    majority, minority = (pdf.copies[pdf.delayed == label].tolist() for label in (0, 1))
    assert set(majority) == {1}
    assert_poisson(minority, len(majority) / len(minority))


def test_balanced_flights_match_oversampling_counts(spark, awkward_dir):
    copies_df = queries.oversample_minority(spark, awkward_dir).select(
        "flight_id", "copies"
    )
    balanced_rows = queries.balanced_flights(spark, awkward_dir).collect()
    assert Counter(row.flight_id for row in balanced_rows) == Counter(
        dict(copies_df.collect())
    )


@pytest.mark.parametrize(
    ("on_time", "delayed", "minority"), [(500, 500, 0), (300, 900_000, 0)]
)
def test_oversamples_on_time_class_at_equal_and_extreme_ratios(
    spark, on_time, delayed, minority
):
    counts_df = sampling.with_oversampling_counts(
        make_labelled_rows(spark, on_time, delayed), "id"
    )
    minority_df = counts_df.where(col("delayed") == minority)
    assert_poisson([row.copies for row in minority_df.collect()], delayed / on_time)
    assert counts_df.where(
        (col("delayed") != minority) & (col("copies") != 1)
    ).isEmpty()


def test_large_copy_counts_are_chunked_and_fully_exploded(spark):
    df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1000), (4, 2500)], "id int, copies int"
    )
    assert [row.copies for row in sampling.chunk_copies(df).collect()] == [
        1,
        *[1000] * 3,
        500,
    ]
    counts_by_id = Counter(row.id for row in sampling.explode_copies(df).collect())
    assert counts_by_id == {2: 1, 3: 1000, 4: 2500}


@pytest.mark.parametrize("mean", [1.0, 3.84, 800.0, 1e7])
def test_poisson_cdf_has_expected_mean(mean):
    min_count, cdf = sampling.build_poisson_cdf(mean)
    assert cdf == sorted(set(cdf))
    assert min_count + math.fsum(1 - prob for prob in cdf) == pytest.approx(
        mean, rel=1e-8
    )


@pytest.mark.parametrize(("on_time", "delayed"), [(5, 0), (0, 5), (0, 0)])
def test_balancing_with_missing_class_raises(spark, on_time, delayed):
    with pytest.raises(
        MissingClassError, match=f"{on_time} on-time and {delayed} delayed"
    ):
        sampling.balance_classes(make_labelled_rows(spark, on_time, delayed), "id")


def test_only_training_minority_class_is_resampled(spark, sample_dir):
    result_df = queries.balanced_training_set(spark, sample_dir)
    expected = run_sql(sample_dir, FULL_FEATURE_TABLE_SQL).select(
        ["line_no", "delayed"]
    )
    assert_same_rows(result_df.select("line_no", "delayed"), expected)

    pdf = result_df.toArrow().to_pandas()
    for _, class_pdf in pdf.groupby("delayed"):
        assert_binomial((class_pdf.part == "train").sum(), len(class_pdf), 0.7)
    train_mask = pdf.part == "train"
    resampled_mask = train_mask & (pdf.delayed == 1)
    assert set(pdf.copies[~resampled_mask]) == {1}
    assert_poisson(
        pdf.copies[resampled_mask].tolist(), train_mask.sum() / resampled_mask.sum() - 1
    )


def test_balanced_split_returns_train_and_test_sets(spark, awkward_dir):
    split = split_and_balance(stage_records(spark, awkward_dir))
    rows = split.rows.collect()
    for part, part_df in (("train", split.train()), ("test", split.test())):
        expected = Counter(
            {row.line_no: row.copies for row in rows if row.part == part}
        )
        assert Counter(row.line_no for row in part_df.collect()) == expected
    assert split.train().columns == split.test().columns
