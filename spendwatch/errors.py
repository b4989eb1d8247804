"""Exceptions that abort a job and surface the failure to the scheduler."""

from collections.abc import Iterator
from contextlib import contextmanager


class LoadError(RuntimeError):
    """A load was rejected or failed to complete. Previously published tables are unaffected."""


class ConcurrentWriteError(LoadError):
    """Another writer committed to the same store first."""


@contextmanager
def as_load_error(message: str) -> Iterator[None]:
    """Wrap failures in ``LoadError``, chaining the cause, so callers handle one exception type."""
    try:
        yield
    except LoadError:
        raise
    except Exception as exc:
        raise LoadError(message) from exc
