"""Exceptions that abort a job before it publishes incorrect data."""


class PipelineError(Exception):
    """Base class for errors raised explicitly by this library."""


class EmptyStageError(PipelineError):
    """A required stage's output is missing or empty."""


class SchemaError(PipelineError):
    """An input is missing required columns."""


class VerificationError(PipelineError):
    """The data read back does not match the data written."""


class AmbiguousMergeError(PipelineError):
    """Multiple source rows match the same target row in a merge."""


class IncompleteBackfillError(PipelineError):
    """A backfill reached its attempt limit before enough months succeeded."""
