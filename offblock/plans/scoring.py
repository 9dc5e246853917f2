"""Train a delay model on a flight file and use it to score planned flights."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.errors import TableStateError
from offblock.filesystem import exists, read_json, write_json
from offblock.operators.airports import BusyAirports
from offblock.operators.categories import (
    CODES,
    CODES_AND_TIME_BIN,
    Dictionaries,
    index_column,
)
from offblock.operators.delay_means import DelayHistory
from offblock.operators.outcomes import prediction
from offblock.operators.ridge import LogisticWeights, fit_ridge
from offblock.operators.sampling import require_both_classes
from offblock.operators.vectors import with_indexed_vectors
from offblock.plans.features import (
    FULL_NUMERIC_FEATURES,
    FlightStatistics,
    build_full_feature_table,
    compute_full_statistics,
    build_planned_feature_table,
    require_float_range,
    stage_model_input,
)
from offblock.scratch import checkpoint_and_measure
from offblock.settings import DEFAULTS, Settings
from offblock.sources.committed import VersionLog

_CATEGORY_SLOTS = tuple(map(index_column, CODES_AND_TIME_BIN))


@dataclass(frozen=True)
class RidgeModel:
    """A ridge logistic regression model and its feature encoding."""

    dictionaries: Dictionaries
    numbers: tuple[str, ...]
    classifier: LogisticWeights

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        numeric_cols: tuple[str, ...] = FULL_NUMERIC_FEATURES,
        key: str = "line_no",
    ) -> "RidgeModel":
        """Fit on labelled features without class balancing, so scores stay calibrated."""
        class_balance = require_both_classes(features_df)
        dictionaries = Dictionaries.fit(features_df, CODES_AND_TIME_BIN)
        vectors_df = with_indexed_vectors(features_df, dictionaries, numeric_cols)
        feature_cols = [*_CATEGORY_SLOTS, *numeric_cols]
        class_counts = {0: class_balance.count_0, 1: class_balance.count_1}
        return cls(
            dictionaries,
            numeric_cols,
            fit_ridge(vectors_df, feature_cols, key, class_counts),
        )

    def vectors(self, features_df: DataFrame) -> DataFrame:
        """Assemble feature vectors, dropping rows with categories unseen during training."""
        return with_indexed_vectors(features_df, self.dictionaries, self.numbers)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column, dropping rows that cannot be encoded."""
        score = self.classifier.probability([*_CATEGORY_SLOTS, *self.numbers])
        return self.vectors(features_df).withColumn("score", score)


@dataclass(frozen=True)
class DelayScorer:
    """Statistics and model for scoring planned flights, fitted on historical data only."""

    statistics: FlightStatistics
    model: RidgeModel

    @classmethod
    def train(
        cls, records_df: DataFrame, settings: Settings = DEFAULTS
    ) -> "DelayScorer":
        """Fit the lookups, category dictionaries and classifier on all usable records."""
        statistics = compute_full_statistics(records_df, settings)
        features_df = stage_model_input(
            build_full_feature_table(records_df, settings, statistics)
        )
        return cls(statistics, RidgeModel.fit(features_df))

    def score(self, planned_df: DataFrame) -> DataFrame:
        """Predict the delay probability of each planned flight that the model can encode."""
        features_df = build_planned_feature_table(planned_df, self.statistics)
        require_float_range(features_df, "flight_id")
        return self.model.score(features_df).select(
            "flight_id",
            *CODES,
            col("score").alias("prob_delay"),
            prediction(col("score")).alias("prediction"),
        )

    def save(self, path: str) -> None:
        """Write the lookups and model as a new version and commit it atomically."""
        delays = self.statistics.delays
        dictionaries = self.model.dictionaries
        spark = dictionaries.index.sparkSession
        with VersionLog(spark, path).writing("scorer") as version_dir:
            delays.origins.rows.write.parquet(f"{version_dir}/origin_delays")
            delays.routes.rows.write.parquet(f"{version_dir}/route_delays")
            dictionaries.index.write.parquet(f"{version_dir}/categories")
            write_json(
                spark,
                f"{version_dir}/congestion.json",
                self.statistics.airports.congestion,
            )
            write_json(
                spark, f"{version_dir}/classifier.json", asdict(self.model.classifier)
            )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a committed model version exists under ``path``."""
        return VersionLog(spark, path).latest() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayScorer":
        """Load the latest version stored under ``path``."""
        version_dir = VersionLog(spark, path).latest()
        if version_dir is None:
            raise TableStateError(f"No model is stored at {path}.")
        delays = DelayHistory(
            origins=checkpoint_and_measure(
                spark.read.parquet(f"{version_dir}/origin_delays")
            ),
            routes=checkpoint_and_measure(
                spark.read.parquet(f"{version_dir}/route_delays")
            ),
        )
        airports = BusyAirports(read_json(spark, f"{version_dir}/congestion.json"))
        model = RidgeModel(
            Dictionaries.from_index(
                spark.read.parquet(f"{version_dir}/categories"), CODES_AND_TIME_BIN
            ),
            FULL_NUMERIC_FEATURES,
            _load_classifier(spark, version_dir),
        )
        return cls(FlightStatistics(delays, airports), model)


def _load_classifier(spark: SparkSession, version_dir: str) -> LogisticWeights:
    """Load weights from JSON, falling back to the MLlib model stored by older versions."""
    if exists(spark, f"{version_dir}/classifier.json"):
        return LogisticWeights(**read_json(spark, f"{version_dir}/classifier.json"))
    return LogisticWeights.of(LogisticRegressionModel.load(f"{version_dir}/classifier"))
