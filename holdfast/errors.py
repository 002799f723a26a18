"""Exceptions that callers can handle."""


class HoldfastError(ValueError):
    """Base exception for invalid job input or configuration."""


class SchemaMismatchError(HoldfastError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class MissingClassError(HoldfastError):
    """Raised when the training data does not contain both retained and churned customers."""


class EmptyModelError(HoldfastError):
    """Raised when a saved model is empty and cannot be used for scoring."""


class TooManyRowsError(HoldfastError):
    """Raised when a configuration table, such as rules or coefficients, exceeds its row limit."""
