"""Exceptions raised when a job's inputs are missing or invalid."""

from collections.abc import Iterable


class JobError(Exception):
    """Base class for errors the user can fix; the message describes the cause."""


class MissingInputError(JobError, FileNotFoundError):
    """A table, file or saved model is missing or incomplete."""


class UnusableDataError(JobError, ValueError):
    """An input exists, but its data cannot produce a meaningful result."""


class MissingColumnsError(UnusableDataError):
    """An input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, input_name: str, missing: list[str]):
        super().__init__(
            f"Required columns are absent from {input_name}: {', '.join(missing)}"
        )
        self.missing = missing


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Validate required columns and report all missing ones, since Spark would report only the first."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(input_name, missing)
