"""Exceptions that abort a job."""


class MissingInputError(LookupError):
    """Raised when a required table, column or model artefact is missing."""


class DataQualityError(ValueError):
    """Raised when data violates a constraint that downstream stages rely on."""
