"""Exceptions raised when a job's input or configuration is invalid."""


class BarloomError(Exception):
    """Base class for all expected job errors."""


class ConfigError(BarloomError):
    """A configuration value or argument is invalid."""


class SchemaError(BarloomError):
    """Columns are missing, unexpected, ambiguous or of the wrong type."""


class EmptyInputError(BarloomError):
    """The input has fewer files or rows than required."""


class QualityGateError(BarloomError):
    """A failed data quality check blocks publishing."""


class InvalidDataError(BarloomError):
    """Rows violate a validation rule that the caller chose to enforce."""


class AlreadyRecordedError(BarloomError):
    """The ID already exists in a write-once ledger."""


def require(condition: bool, message: str) -> None:
    """Fail fast with a ``ConfigError`` if a precondition is not met."""
    if not condition:
        raise ConfigError(message)
