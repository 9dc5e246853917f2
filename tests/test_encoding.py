"""Test categorical encoding and feature vectors, using MLlib as the reference where possible."""

import pytest
from pyspark.ml import Pipeline

from offblock.operators.categories import CODES, Dictionaries
from offblock.operators.vectors import with_indexed_vectors, with_one_hot_vectors
from offblock.queries.inputs import planned_flights, read_usable_flights
from tests.support.mllib import build_one_hot_stages


@pytest.fixture(scope="module")
def letters(spark):
    rows = [(airline, 2.5, 10 if airline == "c" else 1) for airline in "zzzbbaac"]
    return spark.createDataFrame(rows, "airline string, distance double, copies int")


@pytest.fixture(scope="module")
def with_unseen(spark):
    rows = [(airline, 2.5) for airline in "abcz?"]
    return spark.createDataFrame(rows, "airline string, distance double")


def numbers(encoded_df) -> dict[str, int]:
    return {row.airline: row.airline_idx for row in encoded_df.collect()}


def test_unseen_categories_are_kept_or_skipped(letters, with_unseen):
    dictionaries = Dictionaries.fit(letters, ["airline"])
    known_indices = {"z": 0, "a": 1, "b": 2, "c": 3}
    assert numbers(dictionaries.encode(with_unseen, "keep")) == {
        **known_indices,
        "?": 4,
    }
    assert numbers(dictionaries.encode(with_unseen, "skip")) == known_indices


def test_categories_are_indexed_by_weighted_frequency(letters):
    dictionaries = Dictionaries.fit(letters, ["airline"], weight="copies")
    assert numbers(dictionaries.encode(letters, "skip")) == {
        "c": 0,
        "z": 1,
        "a": 2,
        "b": 3,
    }


def test_unseen_category_is_one_hot_encoded_as_zeros(letters, with_unseen):
    encoded_df = with_one_hot_vectors(
        with_unseen, Dictionaries.fit(letters, ["airline"]), ["distance"]
    )
    vectors = {
        row.airline: row.features.toArray().tolist() for row in encoded_df.collect()
    }
    assert vectors["c"] == [0, 0, 0, 1, 2.5]
    assert vectors["?"] == [0, 0, 0, 0, 2.5]


def test_categorical_features_have_nominal_metadata(letters):
    encoded_df = with_indexed_vectors(
        letters, Dictionaries.fit(letters, ["airline"]), ["distance"]
    )
    assert encoded_df.schema["features"].metadata["ml_attr"]["attrs"] == {
        "nominal": [{"idx": 0, "name": "airline_idx", "num_vals": 4}],
        "numeric": [{"idx": 1, "name": "distance"}],
    }


def test_one_hot_vectors_match_mllib_pipeline(spark, sample_dir):
    history_df = read_usable_flights(spark, sample_dir)
    planned_df = planned_flights(spark, sample_dir)
    expected_df = (
        Pipeline(stages=build_one_hot_stages()).fit(history_df).transform(planned_df)
    )
    actual_df = with_one_hot_vectors(planned_df, Dictionaries.fit(history_df, CODES))

    def collect_features_by_flight(df) -> dict:
        return dict(df.select("flight_id", "features").collect())

    assert collect_features_by_flight(actual_df) == collect_features_by_flight(
        expected_df
    )
