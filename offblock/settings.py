"""User-configurable settings for the end-to-end jobs."""

from dataclasses import dataclass, field

from offblock.errors import ConfigurationError
from offblock.functions.departure import DELAY_THRESHOLD_MINUTES
from offblock.functions.draws import DEFAULT_SEED
from offblock.operators.airports import NUM_TOP_AIRPORTS
from offblock.operators.sampling import DEV_FRACTION, TRAIN_FRACTION
from offblock.parallel import DEFAULT_PARALLELISM

TRAINING_TASKS = 32


def _setting(default: float, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Settings shared by the feature, training and scoring jobs."""

    delay_threshold: float = _setting(
        DELAY_THRESHOLD_MINUTES, "minutes that count as delayed"
    )
    kept_airports: int = _setting(
        NUM_TOP_AIRPORTS, "origins, and destinations, that keep their code"
    )
    dev_fraction: float = _setting(
        DEV_FRACTION, "share of the lines on which the baseline works"
    )
    train_fraction: float = _setting(
        TRAIN_FRACTION, "share of the rows on which models train"
    )
    seed: int = _setting(
        DEFAULT_SEED, "seed of all splits, resampling and tree learners"
    )
    parallel_fits: int = _setting(
        DEFAULT_PARALLELISM, "fits at once, each caching its own input"
    )
    training_tasks: int = _setting(
        TRAINING_TASKS,
        "tasks per pass of a fit, as far as each gets 25,000 to a million rows; "
        "like the seed, it decides which rows the trees sample",
    )

    def __post_init__(self) -> None:
        for name in ("dev_fraction", "train_fraction"):
            if not 0 < getattr(self, name) <= 1:
                raise ConfigurationError(f"{name} must be above 0 and at most 1.")
        for name in ("kept_airports", "parallel_fits", "training_tasks"):
            if getattr(self, name) < 1:
                raise ConfigurationError(f"{name} must be at least 1.")


DEFAULTS = Settings()
