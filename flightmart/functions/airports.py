"""Predicates that select the airport directory rows usable by the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.numbers import nan_to_null
from flightmart.functions.text import strip

# The United States, Puerto Rico, the US Virgin Islands and the Northern Mariana Islands.
COUNTRIES = ("US", "PR", "VI", "MP")


def in_countries(countries: Sequence[str] = COUNTRIES) -> Column:
    """Check whether the airport is in one of the given countries. Never null."""
    return F.col("iso_country").isNotNull() & F.col("iso_country").isin(*countries)


def in_scope(countries: Sequence[str] = COUNTRIES) -> Column:
    """Check whether the airport is in one of the given countries and has a non-blank IATA code. Never null."""
    return (
        in_countries(countries)
        & F.col("iata_code").isNotNull()
        & (strip("iata_code") != "")
    )


def has_coordinates() -> Column:
    """Check that neither latitude nor longitude is null or NaN."""
    return (
        nan_to_null("latitude_deg").isNotNull()
        & nan_to_null("longitude_deg").isNotNull()
    )
