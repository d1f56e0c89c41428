"""Date and time expressions for timezone-naive timestamps (``TIMESTAMP_NTZ``).

All are independent of the session time zone: a timestamp that falls in a daylight-saving gap
of that zone is formatted and subtracted exactly as stored.
"""

from carrel.functions import Sql, literal
from carrel.periods import DateLike, to_datetime


def timestamp_literal(value: DateLike) -> Sql:
    """Convert a datetime, date or string to a timestamp literal."""
    return literal(to_datetime(value))


def us_day_text(time: Sql) -> Sql:
    """Format the date as ``MM/dd/yyyy``."""
    return f"date_format(date({time}), 'MM/dd/yyyy')"


def iso_day_text(time: Sql) -> Sql:
    """Format the date as ``yyyy-MM-dd``."""
    return f"string(date({time}))"


def iso_second_text(time: Sql) -> Sql:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"substring_index(string({time}), '.', 1)"


def month_label(time: Sql) -> Sql:
    """Format the month as ``yyyyMM``."""
    return _format_year_month(time, f"month({time})")


def half_year_label(time: Sql) -> Sql:
    """The half-year as its first and last month, such as ``202407_202412``."""
    first_month = f"if(month({time}) <= 6, 1, 7)"
    return f"concat({_format_year_month(time, first_month)}, '_', {_format_year_month(time, f'{first_month} + 5')})"


def month_index(time: Sql) -> Sql:
    """Return a sequential month index. Subtracting two indexes gives the number of month boundaries crossed."""
    return f"(year({time}) * 12 + month({time}))"


def epoch_hour(time: Sql) -> Sql:
    """Return the number of whole hours since the Unix epoch."""
    return f"(unix_date(date({time})) * 24L + hour({time}))"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"bigint({end} - {start})"


def _format_year_month(time: Sql, month: Sql) -> Sql:
    return f"lpad(string(year({time}) * 100 + {month}), 6, '0')"
