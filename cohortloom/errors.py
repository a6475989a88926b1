"""Exceptions for job-level errors, as distinct from Spark failures."""


class SpecError(ValueError):
    """A job spec or an operator argument is invalid."""


class UnknownColumnError(SpecError):
    """A referenced column does not exist in the table."""


class RepeatedKeyError(ValueError):
    """A table that requires unique keys contains duplicates."""


class ConvergenceError(RuntimeError):
    """A model fit did not converge within the iteration limit."""
