"""Exceptions for expected job failures."""


class OffblockError(Exception):
    """Base exception that lets callers distinguish invalid input from a bug."""


class ConfigurationError(OffblockError):
    """A job or Spark session setting is missing or out of range."""


class MalformedFileError(OffblockError, ValueError):
    """A line's departure delay could not be parsed in strict mode."""


class MissingClassError(OffblockError, ValueError):
    """The training set is empty or contains only one class (on time or delayed)."""


class FeatureRangeError(OffblockError, ValueError):
    """A feature value exceeds the float32 range used for model input."""


class TableStateError(OffblockError):
    """A stored table is missing, or a concurrent writer modified it during an update."""


class ConvergenceError(OffblockError):
    """Model fitting did not converge."""
