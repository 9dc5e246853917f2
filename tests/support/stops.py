"""Fault injection: crash a job after its data is written but before it is committed."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from offblock.filesystem import create_marker


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_before_commit(number: int):
    """Allow the first ``number - 1`` commits, then raise ``SimulatedCrash`` instead of the next."""
    attempts = count(1)

    def create_marker_or_crash(spark, path, text):
        if next(attempts) == number:
            raise SimulatedCrash("stopped on purpose")
        return create_marker(spark, path, text)

    with mock.patch("offblock.sources.committed.create_marker", create_marker_or_crash):
        yield
