"""Baseline job: fit a plain logistic regression on a development sample of the file."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from offblock.operators import outcomes, roc, sampling
from offblock.operators.categories import CODES, Dictionaries
from offblock.operators.classifiers import fit_baseline_logistic, with_score
from offblock.operators.ingest import data_lines
from offblock.operators.row_features import LABEL, with_label
from offblock.operators.vectors import with_one_hot_vectors
from offblock.plans.features import (
    BASELINE_NUMERIC_FEATURES,
    build_baseline_feature_table,
    filter_baseline_records,
    stage_model_input,
)
from offblock.scratch import stage
from offblock.settings import DEFAULTS, Settings
from offblock.sources.flight_file import read_records

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class BaselineRun:
    """A fitted baseline. All output tables share the same sample, split and model.

    Attributes:
        lines: One record per data line, with ``part`` set to 'dev' or 'main'.
        parts: Only the ``part`` column, from the source that is cheapest to scan.
        scored: The test rows with their unrounded ``score``.
    """

    settings: Settings
    lines: DataFrame
    parts: DataFrame
    model: LogisticRegressionModel
    scored: DataFrame

    def sample_sizes(self) -> DataFrame:
        """Count the data lines in the dev and main splits, including malformed lines."""
        return sampling.split_sizes(self.parts).orderBy("part")

    def predictions(self) -> DataFrame:
        """Return the test flights with their delay probability, prediction and label."""
        return outcomes.format_predictions(self.scored, ["line_no", *CODES])

    def preview(self, n: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``n`` predictions in file order."""
        return self.predictions().orderBy("line_no").limit(n)

    def confusion_matrix(self) -> DataFrame:
        """Count the test flights by label and prediction."""
        return outcomes.confusion_matrix(self.scored).orderBy(LABEL, "prediction")

    def all_flights(self) -> DataFrame:
        """Return every flight in the file with its ``part``. Only 'test' rows have a prediction."""
        settings = self.settings
        in_training = sampling.in_training(
            "line_no", settings.train_fraction, settings.seed
        )
        in_main = col("part") == "main"
        flights = with_label(
            filter_baseline_records(self.lines), settings.delay_threshold
        )
        unscored = flights.filter(in_main | in_training).select(
            "line_no",
            when(in_main, "main").otherwise("train").alias("part"),
            "airline",
            col(LABEL).cast("float"),
        )
        predictions = outcomes.format_predictions(
            self.scored, ["line_no", "part", *CODES]
        )
        return predictions.unionByName(unscored, allowMissingColumns=True)

    def report(self) -> DataFrame:
        """Return one row with sample sizes, confusion counts and test AUC to four decimals."""
        sizes = self.parts.agg(
            count("*").alias("data_lines"),
            *(
                count_if(col("part") == part).alias(f"{part}_lines")
                for part in ("dev", "main")
            ),
        )
        metrics = roc.compute_model_metrics(roc.score_counts(self.scored)).select(
            col("rows_scored").alias("test_rows"),
            *outcomes.CONFUSION_CELLS,
            F.round("auc", 4).alias("auc"),
        )
        combined = sizes.unionByName(metrics, allowMissingColumns=True)
        return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def fit_baseline(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    line_numbers: DataFrame | None = None,
) -> BaselineRun:
    """Build features on a sample of the lines, train on 70% (by default) and score the rest.

    If ``records`` is reparsed on every pass, also pass the data lines' ``line_numbers`` so that
    lines can be counted without parsing them.
    """
    parsed = data_lines(records)
    lines, lines_to_count = (
        sampling.dev_main_split(df, "line_no", settings.dev_fraction, settings.seed)
        for df in (parsed, parsed if line_numbers is None else line_numbers)
    )
    sample = stage(lines.filter(col("part") == "dev"), "baseline-sample")
    features = stage_model_input(build_baseline_feature_table(sample, settings))
    split_df = sampling.train_test_split(
        features, "line_no", settings.train_fraction, settings.seed
    )
    train, test = (split_df.filter(col("part") == part) for part in ("train", "test"))
    sampling.require_both_classes(train)

    dictionaries = Dictionaries.fit(train, CODES)
    model = fit_baseline_logistic(
        with_one_hot_vectors(train, dictionaries, BASELINE_NUMERIC_FEATURES)
    )
    scored = with_score(
        model, with_one_hot_vectors(test, dictionaries, BASELINE_NUMERIC_FEATURES)
    )
    staged_scores = stage(
        scored.select("line_no", "part", *CODES, LABEL, "score"), "baseline-scores"
    )
    return BaselineRun(
        settings, lines, lines_to_count.select("part"), model, staged_scores
    )


def run_baseline(
    spark: SparkSession,
    csv_path: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> BaselineRun:
    """Run the baseline job on a flight CSV file."""
    return fit_baseline(read_records(spark, csv_path, strict), settings)
