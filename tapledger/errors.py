"""Custom exceptions raised by tapledger jobs."""


class TapledgerError(Exception):
    """Base class for all tapledger exceptions."""


class ConfigurationError(TapledgerError, ValueError):
    """A setting is missing or invalid."""


class MissingTableError(TapledgerError, ValueError):
    """A required table has not been published, or was only partially published."""


class IncompleteExtractionError(TapledgerError):
    """Feeds or pages failed and partial landing is not allowed."""


class ReconciliationError(TapledgerError):
    """Row counts do not reconcile across layers."""
