"""Validation errors that fail an entire flight file. An unknown airport only rejects the affected row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.rows import flag_unmatched
from flightmart.schemas import HOUR_KEY
from flightmart.warehouse.facts import flag_unknown_airports
from flightmart.weather.matching import departure_key_hash, join_weather

VIOLATIONS = (
    "bad_date",
    "unknown_airline",
    "long_cancellation_code",
    "weather_overflow",
)


def filter_overflowing_hours(departure_weather: DataFrame) -> DataFrame:
    """Return the hours whose readings overflow the fact table's column types. Validation needs only these."""
    return departure_weather.where("overflows").select(*HOUR_KEY, "overflows")


def flag_violations(
    cleaned_flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    overflowing_hours: DataFrame,
) -> DataFrame:
    """Return each row with its ``hour`` key hash, a ``rejected`` flag and a flag for each of :data:`VIOLATIONS`.

    An invalid date is flagged on any row. The other violations apply only to rows that are not rejected.
    """
    flagged = flag_unknown_airports(cleaned_flights, airports)
    flagged = flag_unmatched(
        flagged, "airline_code", airlines, "airline_code", "airline_unknown"
    )
    is_accepted = ~F.col("rejected")
    return join_weather(flagged, overflowing_hours).select(
        "source_file",
        "line_no",
        departure_key_hash().alias("hour"),
        "rejected",
        F.isnull("flight_date").alias("bad_date"),
        (is_accepted & F.isnotnull("airline_code") & F.col("airline_unknown")).alias(
            "unknown_airline"
        ),
        (is_accepted & (F.length("cancellation_code") > 1).eqNullSafe(True)).alias(
            "long_cancellation_code"
        ),
        (is_accepted & F.isnotnull("overflows")).alias("weather_overflow"),
    )


def list_violations(flagged: DataFrame) -> DataFrame:
    """Unpivot the violation flags into one row per source line and ``violation``."""
    violation_names = F.array(*(F.when(F.col(name), name) for name in VIOLATIONS))
    return flagged.select(
        "source_file", "line_no", F.explode(violation_names).alias("violation")
    ).where("violation is not null")
