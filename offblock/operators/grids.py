"""Hyperparameter grids for each classifier family."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from offblock.operators import classifiers
from offblock.operators.classifiers import TrainingSet
from offblock.operators.row_features import LABEL

# The columns that identify a model in a grid search.
GRID_POINT_COLUMNS = ("setting_a", "setting_b")
MODEL_KEY_COLUMNS = ("model_family", *GRID_POINT_COLUMNS)

GridPoint = tuple[float, float]

# Trains one or more models and returns the test rows, scored once per model.
Trial = Callable[[TrainingSet, DataFrame], DataFrame]


class Grid(ABC):
    """An exhaustive search grid over two hyperparameters of one model family."""

    family: ClassVar[str]

    @property
    def settings(self) -> dict[str, tuple]:
        """The values of both hyperparameters by name, in grid point order."""
        return asdict(self)

    @property
    def points(self) -> list[GridPoint]:
        return list(product(*self.settings.values()))

    @abstractmethod
    def trials(self) -> list[Trial]:
        """Return independent trials that cover every grid point, longest-running first."""

    def rows_per_model(self, scores: Mapping[GridPoint, Column]) -> Column:
        """Return a generator column with one row of model key and ``score`` per grid point."""
        structs = []
        for point, score in scores.items():
            values = (self.family, *map(float, point))
            key_cols = [
                lit(value).alias(column)
                for column, value in zip(MODEL_KEY_COLUMNS, values)
            ]
            structs.append(struct(*key_cols, score.alias("score")))
        return inline(array(*structs))


@dataclass(frozen=True)
class LogisticGrid(Grid):
    """Logistic regression grid over regularization strength and L1 ratio."""

    family: ClassVar[str] = "logistic"
    reg_param: tuple[float, ...] = (0.01, 0.1)
    elastic_net_param: tuple[float, ...] = (0.0, 0.5)

    def trials(self) -> list[Trial]:
        return [
            partial(self._try_point, point)
            for point in sorted(self.points, reverse=True)
        ]

    def _try_point(
        self, point: GridPoint, training: TrainingSet, test: DataFrame
    ) -> DataFrame:
        scored = classifiers.with_score(
            classifiers.fit_logistic(training, *point), test
        )
        return scored.select(LABEL, self.rows_per_model({point: col("score")}))


@dataclass(frozen=True)
class ForestGrid(Grid):
    """Random forest grid over tree count and maximum depth.

    Forests with the same tree count share their upper levels. Each tree count uses its own
    bootstrap samples.
    """

    family: ClassVar[str] = "forest"
    num_trees: tuple[int, ...] = (50, 100)
    max_depth: tuple[int, ...] = (5, 10)

    def trials(self) -> list[Trial]:
        return [
            partial(self._try_size, size)
            for size in sorted(self.num_trees, reverse=True)
        ]

    def _try_size(
        self, num_trees: int, training: TrainingSet, test: DataFrame
    ) -> DataFrame:
        score_cols = {depth: f"score_{depth}" for depth in self.max_depth}
        test = classifiers.with_forest_scores(training, num_trees, score_cols, test)
        scores = {(num_trees, depth): col(name) for depth, name in score_cols.items()}
        return test.select(LABEL, self.rows_per_model(scores))


@dataclass(frozen=True)
class BoostedGrid(Grid):
    """Gradient-boosted tree grid over tree count and maximum depth.

    Boosting only appends trees, so each smaller ensemble is an exact prefix of the largest.
    """

    family: ClassVar[str] = "boosted"
    max_iter: tuple[int, ...] = (50, 100)
    max_depth: tuple[int, ...] = (3, 5)

    def trials(self) -> list[Trial]:
        return [
            partial(self._try_depth, depth)
            for depth in sorted(self.max_depth, reverse=True)
        ]

    def _try_depth(
        self, depth: int, training: TrainingSet, test: DataFrame
    ) -> DataFrame:
        model = classifiers.fit_boosted(training, max(self.max_iter), depth)
        for num_trees in self.max_iter:
            test = classifiers.with_score_of_first_trees(
                model, num_trees, test, f"score_{num_trees}"
            )
        scores = {
            (num_trees, depth): col(f"score_{num_trees}") for num_trees in self.max_iter
        }
        return test.select(LABEL, self.rows_per_model(scores))
