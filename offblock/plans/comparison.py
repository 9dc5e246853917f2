"""Main job: compare three classifier families on a single holdout split of the whole file."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.operators import roc
from offblock.operators.grids import (
    MODEL_KEY_COLUMNS,
    GRID_POINT_COLUMNS,
    BoostedGrid,
    ForestGrid,
    Grid,
    LogisticGrid,
    Trial,
)
from offblock.operators.leaderboards import HEADLINE_METRICS, with_family_rank
from offblock.operators.outcomes import CONFUSION_CELLS
from offblock.parallel import run_in_parallel
from offblock.plans.holdout import Holdout, prepare_holdout
from offblock.scratch import checkpoint
from offblock.settings import DEFAULTS, Settings
from offblock.sources.flight_file import read_records

# Schedule the slowest family first so faster fits can use executors left idle by the slow ones.
ALL_GRIDS = (BoostedGrid(), ForestGrid(), LogisticGrid())


@dataclass(frozen=True)
class Comparison:
    """Test results with one row per grid point, ranked by AUC within each family."""

    grids: Sequence[Grid]
    results: DataFrame

    def leaderboard(self, family: str) -> DataFrame:
        """Return one family's results with named hyperparameter columns, best AUC first."""
        grid = {grid.family: grid for grid in self.grids}[family]
        param_cols = []
        for column, (name, values) in zip(GRID_POINT_COLUMNS, grid.settings.items()):
            is_integer = all(isinstance(value, int) for value in values)
            param_cols.append(
                col(column).cast("int" if is_integer else "double").alias(name)
            )
        ordered = self.results.filter(col("model_family") == family).orderBy(
            "family_rank"
        )
        return ordered.select(*param_cols, *CONFUSION_CELLS, *HEADLINE_METRICS)


def search_grids(
    holdout: Holdout, grids: Sequence[Grid] = ALL_GRIDS, settings: Settings = DEFAULTS
) -> Comparison:
    """Fit every grid point on the balanced training set and evaluate it on the test set.

    Each model scores the test set once, and all metrics are derived from the counts per score.
    Cross-validation is not used because oversampled copies of a row would leak across folds.
    """
    spark = holdout.test.sparkSession

    def count_scores(trial: Trial) -> DataFrame:
        # Truncate the lineage so the fitted models are not serialised into downstream tasks.
        return checkpoint(
            roc.score_counts(trial(holdout.training, holdout.test), MODEL_KEY_COLUMNS)
        )

    def build_zero_counts(grid: Grid) -> DataFrame:
        """Build placeholder rows so every model is reported even if no test row can be scored."""
        models = spark.range(1).select(
            grid.rows_per_model(dict.fromkeys(grid.points, lit(-1.0)))
        )
        return models.withColumns({"negatives": lit(0), "positives": lit(0)})

    trials = [trial for grid in grids for trial in grid.trials()]
    counts = run_in_parallel(spark, count_scores, trials, settings.parallel_fits)
    all_counts = reduce(
        DataFrame.unionByName, [*counts, *map(build_zero_counts, grids)]
    )
    results = with_family_rank(
        roc.compute_model_metrics(all_counts, MODEL_KEY_COLUMNS), GRID_POINT_COLUMNS
    ).select(*MODEL_KEY_COLUMNS, "family_rank", *CONFUSION_CELLS, *HEADLINE_METRICS)
    return Comparison(grids, checkpoint(results).orderBy("model_family", "family_rank"))


def compare_models(
    records: DataFrame, grids: Sequence[Grid] = ALL_GRIDS, settings: Settings = DEFAULTS
) -> Comparison:
    """Prepare the holdout split once and run every grid search on it."""
    return search_grids(prepare_holdout(records, settings), grids, settings)


def run_comparison(
    spark: SparkSession,
    csv_path: str,
    grids: Sequence[Grid] = ALL_GRIDS,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> Comparison:
    """Run the main job on a flight CSV file."""
    return compare_models(read_records(spark, csv_path, strict), grids, settings)
