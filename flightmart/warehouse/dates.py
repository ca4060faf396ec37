"""The date dimension: dates that have flights, with calendar attributes and holidays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import (
    CALENDAR_ATTRIBUTES,
    DATE_FORMATS,
    parse_flight_date,
)
from flightmart.functions.holidays import day_signature, list_holiday_occurrences
from flightmart.operators.rows import flag_unmatched, create_literal_df
from flightmart.warehouse.census import FlightKeyCounts

_OCCURRENCE_COLUMNS = {
    "signature": "int",
    "holiday_name": "string",
    "observed": "boolean",
    "since": "int",
}


def parse_flight_dates(
    key_counts: FlightKeyCounts, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add the parsed ``flight_date`` to the raw date counts. It is null for unparseable values."""
    return key_counts.dates.withColumn(
        "flight_date", parse_flight_date("fl_date", formats)
    )


def unreadable_dates(
    key_counts: FlightKeyCounts, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each null or unparseable date value per file, with its line count and first line number."""
    return (
        parse_flight_dates(key_counts, formats)
        .where("flight_date is null")
        .drop("flight_date")
    )


def build_dim_date(dates: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Build the date dimension, with one row per distinct non-null ``flight_date``.

    Uses US federal holidays unless a custom calendar with a ``holiday_date`` column is provided.
    """
    flight_date = F.col("flight_date")
    distinct_dates = dates.select(flight_date).dropna().distinct()
    dim_date = distinct_dates.withColumns(
        {name: derive(flight_date) for name, derive in CALENDAR_ATTRIBUTES.items()}
    )
    if holidays is None:
        return dim_date
    flagged = flag_unmatched(
        dim_date, "flight_date", holidays, "holiday_date", "is_ordinary"
    )
    return flagged.withColumn(
        "is_us_holiday", (~F.col("is_ordinary")).cast("int")
    ).drop("is_ordinary")


def extend_dates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append incoming dates that are not already stored, flagged by ``is_new``. Stored rows are not updated."""
    new_dates = incoming.join(stored, "flight_date", "left_anti")
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        new_dates.withColumn("is_new", F.lit(True))
    )


def build_holiday_calendar(dates: DataFrame) -> DataFrame:
    """Return the actual and observed federal holidays for every year present in ``flight_date``."""
    year = F.col("year")
    dates_in_year = F.sequence(
        F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    )
    holiday_date = F.col("holiday_date")
    holidays = create_literal_df(
        dates.sparkSession, list_holiday_occurrences(), _OCCURRENCE_COLUMNS
    )
    return (
        dates.select(F.year("flight_date").alias("year"))
        .distinct()
        .select(year, F.explode(dates_in_year).alias("holiday_date"))
        .join(
            holidays,
            (day_signature(holiday_date) == F.col("signature"))
            & (year >= F.col("since")),
        )
        .select(holiday_date, "holiday_name", "observed")
    )
