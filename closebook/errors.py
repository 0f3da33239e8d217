"""Custom exceptions raised by the library."""


class ClosebookError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(ClosebookError):
    """Raised when an input is missing required columns or headers."""


class HistoryError(ClosebookError):
    """Raised when a requested historical state is no longer available in the inputs."""


class StoreError(ClosebookError):
    """Raised when a store cannot serve a read or accept a commit."""


class PublishBlockedError(ClosebookError):
    """Raised on an attempt to publish metrics that failed validation or were never validated."""

    def __init__(self, reasons: dict[str, str]):
        self.reasons = reasons
        details = "; ".join(
            f"{metric} ({reason})" for metric, reason in reasons.items()
        )
        super().__init__(f"Withheld from publication: {details}")
