"""Exceptions raised by the library."""


class RuleViolationError(ValueError):
    """A row failed validation in strict mode, so the job aborted without making changes."""


class ConcurrentCommitError(RuntimeError):
    """Another writer modified the warehouse after this writer opened it."""


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""


class SkippedCancellationsError(RuntimeError):
    """A job that applies cancellations ran on tables where an earlier job skipped some of them."""
