"""Re-delivery policy: which field to stamp and how long to delay the second copy."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from echopost.functions.documents import parse_json_pointer

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def millis(span: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return span // timedelta(milliseconds=1)


def to_interval_string(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and triggers."""
    return f"{millis(span)} milliseconds"


def epoch_ms(moment: str) -> int:
    """Convert an ISO 8601 timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(moment)
    return millis(parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH)


def now_ms() -> int:
    """Return the current wall-clock time in epoch milliseconds."""
    return millis(datetime.now(UTC) - _EPOCH)


@dataclass(frozen=True)
class Policy:
    """Configuration for a re-delivery service.

    Attributes:
        wait: Delay between a record's creation and its second copy.
        pointer: JSON pointer (RFC 6901) to the field that is set in both copies.
        value: The JSON value assigned to that field.
    """

    wait: timedelta = timedelta(minutes=1)
    pointer: str = "/inputs/second"
    value: Any = "Y"

    def __post_init__(self) -> None:
        if self.wait < timedelta(0):
            raise ValueError(f"the wait cannot be negative: {self.wait}")
        parse_json_pointer(self.pointer)

    @property
    def wait_ms(self) -> int:
        return millis(self.wait)


DEFAULT_POLICY = Policy()
