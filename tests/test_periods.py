"""Tests for periods and calendar arithmetic."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings, strategies

from carrel.periods import Period, month_start, shift_datetime, to_datetime
from tests.support import parse_ts


@pytest.mark.parametrize(
    "moment",
    [
        "2023-10-17",
        "10-17-2023",
        "10/17/2023",
        " 2023-10-17T00:00 ",
        date(2023, 10, 17),
    ],
)
def test_to_datetime_parses_supported_formats(moment):
    assert to_datetime(moment) == datetime(2023, 10, 17)


@pytest.mark.parametrize(
    "moment", ["17/10/2023", "yesterday", "", "2023-10-17T00:00+02:00"]
)
def test_to_datetime_rejects_unsupported_formats_and_timezones(moment):
    with pytest.raises(ValueError):
        to_datetime(moment)


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period("2024-02-01", "2024-01-01")


@pytest.mark.parametrize(
    ("as_of", "month", "half_year"),
    [
        ("2024-01-01", "202312", "202307_202312"),
        ("2024-02-29", "202401", "202307_202312"),
        ("2024-03-31", "202402", "202307_202312"),
        ("2024-06-30 23:59:59", "202405", "202307_202312"),
        ("2024-07-01", "202406", "202401_202406"),
        ("2024-12-31", "202411", "202401_202406"),
    ],
)
def test_previous_period_labels(as_of, month, half_year):
    assert Period.previous_month(as_of).label == month
    assert Period.previous_half_year(as_of).label == half_year


@settings(database=None, deadline=None)
@given(strategies.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)))
def test_consecutive_periods_are_contiguous(as_of):
    for get_previous_period in (
        Period.previous_month,
        Period.previous_half_year,
        Period.previous_year,
    ):
        latest = get_previous_period(as_of)
        assert latest.end <= as_of
        assert get_previous_period(latest.start).end == latest.start


def test_shift_datetime_preserves_time_and_clamps_day():
    assert shift_datetime("2024-03-31 12:30", months=-1) == parse_ts("2024-02-29 12:30")
    assert shift_datetime("2024-02-29", years=-3) == parse_ts("2021-02-28")
    assert shift_datetime(month_start("2025-01-15"), days=-2, seconds=-1) == parse_ts(
        "2024-12-29 23:59:59"
    )


def test_trailing_period_includes_both_endpoints():
    period = Period.trailing("2025-01-15 12:00", months=2)
    assert (period.start, period.end) == (
        parse_ts("2024-11-15 12:00"),
        parse_ts("2025-01-15 12:00") + timedelta(microseconds=1),
    )


def test_period_parse():
    assert (
        Period.parse("2024")
        == Period.parse("01/01/2024..2025-01-01")
        == Period.year(2024)
    )
    with pytest.raises(ValueError, match="not a period"):
        Period.parse("2024-01-01")
