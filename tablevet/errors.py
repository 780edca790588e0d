"""Library exceptions and helpers for handling Spark errors."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class MissingColumnError(LookupError):
    """A configured column is not in the table."""


class ColumnClashError(ValueError):
    """An input column name collides with a reserved output column name."""


class TableLoadError(RuntimeError):
    """No data could be loaded for checking, so the run aborts without a report."""


class UnreadableTableError(TableLoadError):
    """The table, or an object referenced by its scope filters, cannot be read."""


class EmptyScopeError(TableLoadError):
    """No rows are in scope. Raised so that empty input is not reported as passing."""

    def __str__(self) -> str:
        return "No row is in scope"


class AuditError(RuntimeError):
    """Written rows failed their audit and were not made visible to readers."""


# Exceptions caused by bad query input, as opposed to bugs in the calling code.
QUERY_EXCEPTIONS = (MissingColumnError, PySparkException, Py4JJavaError)


class QueryErrorCapture:
    """Context manager that suppresses a query failure and stores it in ``error``.

    Job cancellations propagate so that they still abort the run.
    """

    error: Exception | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, kind: type | None, error: Exception | None, traceback: object
    ) -> bool:
        self.error = error
        return isinstance(
            error, QUERY_EXCEPTIONS
        ) and "[SPARK_JOB_CANCELLED]" not in str(error)


@contextmanager
def reading(purpose: str) -> Iterator[None]:
    """Re-raise a query failure in a pre-check step as ``UnreadableTableError``."""
    with QueryErrorCapture() as capture:
        yield
    if capture.error is not None:
        message = f"Cannot {purpose}: {format_error(capture.error)}"
        raise UnreadableTableError(message) from capture.error


def format_error(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
