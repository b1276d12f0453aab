"""Exceptions for errors that the user can fix."""


class JobError(Exception):
    """Raised when a job can't run with the given inputs, options or configuration."""


class MissingTableError(JobError):
    """Raised when a required input table is missing from the data directory."""
