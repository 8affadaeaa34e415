"""Parse and format timestamps. Legacy timestamps have no time zone, and none is applied here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, regexp_replace, struct, substring

_YEAR = r"((?!0000)\d{4})"
_ISO_DAY = rf"{_YEAR}-(\d\d)-(\d\d)"
_DAY_FIRST = rf"(\d\d?)([/-])(\d\d?)\5{_YEAR}"
_TIME = r"([ T]\d\d:\d\d(?::\d\d)?)?"
_ANY_DATE = rf"(?s)\A(?:(?:{_ISO_DAY}|{_DAY_FIRST}){_TIME}|.*)\z"
# Year, month, day and time of whichever format matched; the other format's groups are empty.
_ISO_REPLACEMENT = "$1$7-$2$6-$3$4$8"


def parse_mixed_date(text: Column | str) -> Column:
    """Parse yyyy-MM-dd, d/M/yyyy or d-M-yyyy with an optional time, detecting the format per value.

    Years 1 to 9999 are supported. Invalid dates and any other text return null.
    """
    return regexp_replace(text, _ANY_DATE, _ISO_REPLACEMENT).try_cast("timestamp_ntz")


def parse_mixed_date_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`parse_mixed_date`, for use inside a SQL lambda."""
    return f"try_cast(regexp_replace({text}, r'{_ANY_DATE}', '{_ISO_REPLACEMENT}') AS timestamp_ntz)"


def moment(value: datetime, months_before: int = 0) -> Column:
    """Return a timestamp literal, optionally shifted back by ``months_before`` months."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat(' ')}' - INTERVAL '{months_before:d}' MONTH"
    )


def format_iso_seconds(time: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(col(time).cast("string"), 1, 19)


def format_day_first_minutes(time: str) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``, returning an empty string for null.

    ``date_format`` is slower and converts through the session time zone, which shifts timestamps
    that fall in a daylight saving time gap.
    """
    widths = {"day": 2, "month": 2, "year": 4, "hour": 2, "minute": 2}
    day, month, year, hour, minute = (
        f"lpad({part}({time}), {width}, '0')" for part, width in widths.items()
    )
    return expr(
        f"nvl(concat({day}, '/', {month}, '/', {year}, ' ', {hour}, ':', {minute}), '')"
    )


def newest_first(time: str) -> Column:
    """Return an ascending sort key that orders timestamps newest first, with nulls last."""
    return expr(
        f"nvl(TIMESTAMP_NTZ '1970-01-01 00:00:00' - {time}, INTERVAL '100000000' DAY)"
    )


def oldest_first(time: str) -> Column:
    """Return an ascending sort key that orders timestamps oldest first, with nulls last."""
    return struct(isnull(time).alias("undated"), time)
