"""Derived columns for flight records. Numeric arguments must not contain NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.numbers import percent

# An arrival counts as delayed when it is more than this many minutes late.
ON_TIME_MINUTES = 15
# The four six-hour blocks of the day, starting at midnight.
TIME_BLOCKS = ("Night", "Morning", "Afternoon", "Evening")
# Maps on-time reporting cancellation codes to their reasons.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def departure_hour(hhmm: Column | str) -> Column:
    """Extract the hour (0-23) from a scheduled HHMM time. Null and 24xx map to hour 0 of the same date."""
    hour = F.floor(F.coalesce(hhmm, F.lit(0)) / 100)
    return (
        F.when((hour < 0) | (hour == 24), 0)
        .otherwise(F.least(hour, F.lit(23)))
        .cast("int")
    )


def time_block(hour: Column) -> Column:
    """Map an hour (0-23) to its time block."""
    return F.get(F.lit(list(TIME_BLOCKS)), (hour / 6).cast("int"))


def as_flag(value: Column) -> Column:
    """Return 1 if the value's integer part is non-zero, otherwise 0 (including for null)."""
    return F.when(F.abs(value) >= 1, 1).otherwise(0)


def elapsed_time(
    arr_delay: Column, scheduled_minutes: Column, dep_delay: Column
) -> Column:
    """Compute actual gate-to-gate minutes as the scheduled duration plus the delay added en route."""
    return arr_delay + scheduled_minutes - dep_delay


def cancellation_reason(code: Column) -> Column:
    """Map a cancellation code to its reason. Null unless the code matches exactly."""
    return F.coalesce(
        *(
            F.when(code == reason_code, reason)
            for reason_code, reason in CANCELLATION_REASONS.items()
        )
    )


def is_delayed(cancelled: Column, arr_delay: Column) -> Column:
    """Return 1 if the arrival is late, 0 if on time and null if cancelled. A null arrival delay counts as on time."""
    return F.when(cancelled == 0, F.when(arr_delay > ON_TIME_MINUTES, 1).otherwise(0))


def count_flagged(flag_col: str) -> Column:
    """Aggregate function: count the rows whose 0/1 flag is set."""
    return F.count_if(F.col(flag_col) == 1)


def delayed_pct() -> Column:
    """Aggregate function: return the percentage of delayed flights among rows with a non-null ``is_delayed``."""
    return percent(count_flagged("is_delayed"), F.count("is_delayed"))
