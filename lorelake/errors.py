"""Exceptions raised explicitly by jobs."""


class GateError(RuntimeError):
    """An input or result failed a data quality check."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same location first; the job is safe to retry."""


def require(condition: bool, message: str) -> None:
    """Raise a :class:`GateError` with ``message`` if ``condition`` is false."""
    if not condition:
        raise GateError(message)
