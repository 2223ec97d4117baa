"""Job argument validation, so that invalid values fail before any work is done."""


class ArgumentError(ValueError):
    """Raised when an argument has an invalid value."""


def require_positive(**values: int | None) -> None:
    """Raise `ArgumentError` if any value is less than 1. None values are skipped."""
    for name, value in values.items():
        if value is not None and value < 1:
            raise ArgumentError(f"{name} must be at least 1, not {value}.")


def require_fraction(**values: float) -> None:
    """Raise `ArgumentError` if any value is not strictly between 0 and 1."""
    for name, value in values.items():
        if not 0 < value < 1:
            raise ArgumentError(f"{name} must lie between 0 and 1, not {value}.")
