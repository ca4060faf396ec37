"""Flight date parsing and calendar attributes. All expressions are independent of the session time zone."""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.holidays import is_federal_holiday

Period = tuple[date, date]
"""An inclusive (start, end) date range."""

# The two summer quarters that the warehouse covers by default.
COVERED_PERIODS = (
    (date(2022, 7, 1), date(2022, 9, 30)),
    (date(2023, 7, 1), date(2023, 9, 30)),
)

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_DATE_FIELD = re.compile("|".join(_DATE_FIELD_PATTERNS))


def parse_flight_date(
    text: Column | str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a date with the first matching numeric format, ignoring padding and a trailing time. Null if invalid.

    A single regex normalizes every format to year-month-day. Trying Spark's date parsers in sequence
    would throw a JVM exception for each row that doesn't match the first format.
    """
    if not formats or any(
        sorted(token[0] for token in _DATE_FIELD.findall(fmt)) != [*"Mdy"]
        for fmt in formats
    ):
        raise ValueError(
            f"each date format needs yyyy, M or MM, and d or dd, once each: {list(formats)}"
        )
    fields = [token[0] for fmt in formats for token in _DATE_FIELD.findall(fmt)]
    formats_regex = _DATE_FIELD.sub(
        lambda match: f"({_DATE_FIELD_PATTERNS[match[0]]})",
        "|".join(map(re.escape, formats)),
    )
    # Capture groups of non-matching formats are empty, so text that matches no format becomes "--".
    replacement = "-".join(
        "".join(
            f"${group}"
            for group, field in enumerate(fields, start=1)
            if field == target_field
        )
        for target_field in "yMd"
    )
    pattern = rf"(?sU)\A(?:\s*+(?:{formats_regex})(?: .*+|\s*+\z)|.*+)"
    return F.regexp_replace(text, pattern, replacement).try_cast("date")


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(day))


# Expressions that derive each date dimension attribute from the date. All are null for a null date.
CALENDAR_ATTRIBUTES: Mapping[str, Callable[[Column], Column]] = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day_of_week": day_name,
    "is_weekend": lambda day: is_weekend(day).cast("int"),
    "is_us_holiday": lambda day: is_federal_holiday(day).cast("int"),
}


def in_periods(day: Column, periods: Sequence[Period]) -> Column:
    """Check whether the date falls in any of the periods. Null for a null date."""
    return reduce(or_, (day.between(start, end) for start, end in periods))


def local_hour_index(day: Column | str, hour: Column) -> Column:
    """Return the local wall-clock hours since the epoch, treating every day as 24 hours."""
    return F.unix_date(day).cast("bigint") * 24 + hour
