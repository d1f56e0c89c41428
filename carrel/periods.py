"""Reporting periods and date utilities.

The library system stores local timestamps without a time zone, so all values here are naive ``datetime`` objects.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

DateLike = datetime | date | str

_US_DATE_FORMATS = ("%m-%d-%Y", "%m/%d/%Y")


def to_datetime(moment: DateLike) -> datetime:
    """Convert a datetime, date (at midnight), or ISO, ``MM-dd-yyyy`` or ``MM/dd/yyyy`` string to a naive datetime."""
    if isinstance(moment, str):
        moment = _parse_datetime(moment.strip())
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is not None:
        raise ValueError(f"times are local and carry no zone, got {moment.isoformat()}")
    return moment


def _parse_datetime(text: str) -> datetime:
    for date_format in _US_DATE_FORMATS:
        try:
            return datetime.strptime(text, date_format)
        except ValueError:
            continue
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        raise ValueError(
            f"{text!r} is not an ISO, MM-dd-yyyy or MM/dd/yyyy date"
        ) from None


def month_start(moment: DateLike, offset: int = 0) -> datetime:
    """Return midnight on the first day of the month ``offset`` months from ``moment``."""
    moment = to_datetime(moment)
    year, month = divmod(moment.year * 12 + moment.month - 1 + offset, 12)
    return datetime(year, month + 1, 1)


def shift_datetime(
    moment: DateLike,
    *,
    years: int = 0,
    months: int = 0,
    days: int = 0,
    seconds: int = 0,
) -> datetime:
    """Add a calendar offset. Year and month shifts preserve the time of day and clamp the day in shorter months."""
    moment = to_datetime(moment)
    target = month_start(moment, 12 * years + months)
    day = min(moment.day, monthrange(target.year, target.month)[1])
    return moment.replace(year=target.year, month=target.month, day=day) + timedelta(
        days, seconds
    )


@dataclass(frozen=True, init=False)
class Period:
    """A half-open interval ``[start, end)``, so adjacent periods have no overlaps or gaps."""

    start: datetime
    end: datetime

    def __init__(self, start: DateLike, end: DateLike):
        object.__setattr__(self, "start", to_datetime(start))
        object.__setattr__(self, "end", to_datetime(end))
        if self.end < self.start:
            raise ValueError(
                f"the period starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def through(cls, start: DateLike, last: DateLike) -> Period:
        """Return the period from ``start`` to ``last``, inclusive."""
        validated = cls(start, last)
        return cls(validated.start, validated.end + timedelta.resolution)

    @classmethod
    def since(cls, start: DateLike) -> Period:
        """Return an open-ended period beginning at ``start``."""
        return cls(start, datetime.max)

    @classmethod
    def trailing(cls, as_of: DateLike, months: int) -> Period:
        """Return the trailing window of ``months`` months ending at ``as_of``, with both bounds inclusive."""
        return cls.through(shift_datetime(as_of, months=-months), as_of)

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def previous_month(cls, as_of: DateLike) -> Period:
        """Return the last complete calendar month before ``as_of``."""
        return cls(month_start(as_of, -1), month_start(as_of))

    @classmethod
    def previous_half_year(cls, as_of: DateLike) -> Period:
        """Return the last complete half-year (January-June or July-December) before ``as_of``."""
        months_into_half = (to_datetime(as_of).month - 1) % 6
        return cls(
            month_start(as_of, -months_into_half - 6),
            month_start(as_of, -months_into_half),
        )

    @classmethod
    def previous_year(cls, as_of: DateLike) -> Period:
        """Return the last complete calendar year before ``as_of``."""
        return cls.year(to_datetime(as_of).year - 1)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a ``START..END`` range or a four-digit year."""
        if len(text) == 4 and text.isdecimal():
            return cls.year(int(text))
        start, separator, end = text.partition("..")
        if not separator:
            raise ValueError(f"{text!r} is not a period; write START..END or a year")
        return cls(start, end)

    @property
    def months(self) -> tuple[str, str]:
        """The first and last months that overlap the period, formatted as ``yyyyMM``."""
        last = max(self.start, self.end - timedelta.resolution)
        return (
            f"{self.start.year:04d}{self.start.month:02d}",
            f"{last.year:04d}{last.month:02d}",
        )

    @property
    def label(self) -> str:
        """``202412`` for a period within one month, ``202407_202412`` for a longer one."""
        first, last = self.months
        return first if first == last else f"{first}_{last}"
