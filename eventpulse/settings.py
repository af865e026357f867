"""Settings and defaults shared by the reports and streaming queries."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

DEFAULT_LIMIT = 10
DEFAULT_LOOKBACK_MINUTES = 30
DEFAULT_WINDOW = "1 minute"

# The dashboard's lookback slider ranges from one step up to the longest lookback.
LOOKBACK_STEP_MINUTES = 5
LONGEST_LOOKBACK_MINUTES = 120


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def wall_clock() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Lookback:
    """The time range of a report: windows that start at most `minutes` before `present`.

    There is no upper bound, so events with future timestamps due to clock skew are included.
    `minutes=0` falls back to the default.
    """

    present: datetime
    minutes: int = DEFAULT_LOOKBACK_MINUTES

    def __post_init__(self) -> None:
        if self.length < timedelta(0):
            raise ValueError(
                f"a lookback cannot be negative, got {self.minutes} minutes"
            )

    @property
    def length(self) -> timedelta:
        return timedelta(minutes=self.minutes or DEFAULT_LOOKBACK_MINUTES)

    @property
    def start(self) -> datetime:
        return utc(self.present) - self.length

    @property
    def midpoint(self) -> datetime:
        return utc(self.present) - self.length / 2


@dataclass(frozen=True)
class StreamSettings:
    """Window duration, allowed lateness and trigger interval for a streaming query.

    With `trigger=None`, the query processes all available data and then stops.
    """

    window: str = DEFAULT_WINDOW
    lateness: str = "2 minutes"
    trigger: str | None = "30 seconds"


BACKLOG_SETTINGS = StreamSettings(trigger=None)
