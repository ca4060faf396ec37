"""Rule-based US federal holidays, so dates in any year can be classified without a join."""

from calendar import FRIDAY, MONDAY, THURSDAY
from collections import defaultdict
from datetime import MINYEAR, date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Holiday(NamedTuple):
    """A holiday on a fixed ``day`` of its month, or on the first ``weekday`` on or after that day."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    since: int = MINYEAR


# The legal public holidays of 5 U.S.C. 6103. A third Monday is the first Monday on or after the 15th.
FEDERAL_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Martin Luther King Jr. Day", 1, 15, MONDAY),
    Holiday("Washington's Birthday", 2, 15, MONDAY),
    Holiday("Memorial Day", 5, 25, MONDAY),
    Holiday("Juneteenth", 6, 19, since=2021),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, MONDAY),
    Holiday("Columbus Day", 10, 8, MONDAY),
    Holiday("Veterans Day", 11, 11),
    Holiday("Thanksgiving Day", 11, 22, THURSDAY),
    Holiday("Christmas Day", 12, 25),
)
_REFERENCE_YEAR = 2001


class HolidayOccurrence(NamedTuple):
    """A month, day and weekday, encoded as a :func:`day_signature`, on which a holiday falls or is observed."""

    signature: int
    holiday_name: str
    observed: bool
    since: int


def list_holiday_occurrences() -> list[HolidayOccurrence]:
    """List every possible holiday occurrence. Weekend holidays are also observed on the nearest workday."""
    occurrences = []
    for holiday in FEDERAL_HOLIDAYS:
        # Each variant is (day offset from holiday.day, weekday of that date, whether it is an observed date).
        if holiday.weekday is None:
            variants = [
                *((0, weekday, False) for weekday in range(7)),
                (-1, FRIDAY, True),
                (1, MONDAY, True),
            ]
        else:
            variants = [(day_offset, holiday.weekday, False) for day_offset in range(7)]
        for day_offset, weekday, observed in variants:
            day = date(_REFERENCE_YEAR, holiday.month, holiday.day) + timedelta(
                day_offset
            )
            occurrences.append(
                HolidayOccurrence(
                    _encode_day_signature(day.month, day.day, weekday),
                    holiday.name,
                    observed,
                    holiday.since,
                )
            )
    return occurrences


def day_signature(day: Column) -> Column:
    """Encode a date's month, day and weekday as one integer. With the year, this determines holiday status."""
    return _encode_day_signature(F.month(day), F.dayofmonth(day), F.weekday(day))


def is_federal_holiday(day: Column) -> Column:
    """Check whether the date is an actual or observed holiday. Null for a null date."""
    signatures_by_start_year = defaultdict(list)
    for occurrence in list_holiday_occurrences():
        signatures_by_start_year[occurrence.since].append(occurrence.signature)
    signature, year = day_signature(day), F.year(day)
    return reduce(
        or_,
        (
            signature.isin(signatures) & (year >= start_year)
            for start_year, signatures in signatures_by_start_year.items()
        ),
    )


def _encode_day_signature(
    month: Column | int, day: Column | int, weekday: Column | int
) -> Column | int:
    return month * 1000 + day * 10 + weekday
