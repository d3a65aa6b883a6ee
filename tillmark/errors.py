"""User-facing exceptions for problems with a job's input or output."""

from collections.abc import Iterable


class JobError(Exception):
    """Base class for job failures with a user-facing message."""


class MissingInputError(JobError, FileNotFoundError):
    """A required table, directory or model does not exist."""


class OutputExistsError(JobError, FileExistsError):
    """An output location contains files that the job must not overwrite."""


class MissingColumnsError(JobError, ValueError):
    """An input is missing required columns."""


class MixedRunsError(JobError):
    """Saved tables that must describe the same data come from different runs."""


class InsufficientTrainingDataError(JobError, ValueError):
    """The training data is insufficient to fit the requested model."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"Missing from {input_name}: {', '.join(missing)}")
