"""Expressions for timezone-naive timestamps, independent of the session time zone and daylight saving time."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    substring,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

from ticketloom.functions.text import strip

Time = Column | str

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Accepted spreadsheet timestamp patterns, each mapped to a replacement that puts it in year-month-day order.
TIME_FORMATS = {
    r"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)": "$1 $2",
    r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)": "$3-$1-$2 $4:00",
}
_EPOCH_MILLISECONDS = r"\d{12,13}"


def parse_time(cell: Column, formats: Mapping[str, str] = TIME_FORMATS) -> Column:
    """Parse a string or numeric cell as a timestamp with second precision; null for malformed or invalid dates."""
    text = strip(cell.cast("string"))
    epoch_seconds = floor(text.try_cast("bigint") / 1000)
    from_epoch = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=epoch_seconds
    )
    parsed = when(text.rlike(rf"\A{_EPOCH_MILLISECONDS}\z"), from_epoch)
    for pattern, replacement in formats.items():
        normalized = regexp_replace(text, pattern, replacement)
        matches_format = text.rlike(rf"\A(?:{pattern})\z") & ~normalized.startswith(
            "0000"
        )
        parsed = parsed.when(matches_format, normalized.try_cast("timestamp_ntz"))
    return parsed


def month_start(timestamp: Time) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Time) -> Column:
    """Format the month as yyyy-MM."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def truncate_to_hour(timestamp: Time) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def weekday_number(timestamp: Time) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name for an ISO weekday number."""
    return get(lit(list(WEEKDAYS)), iso_weekday - 1)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the calendar columns that reports group by. All are null for a null timestamp."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "time_of_day": substring(timestamp.cast("string"), 12, 8),
        "weekday": weekday_name(weekday_number(timestamp)),
        "month_start": month_start(timestamp),
    }
