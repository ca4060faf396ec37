"""The airport dimension: airports that appear in flight records, have coordinates and are in a covered country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.airports import (
    COUNTRIES,
    in_countries,
    in_scope,
    has_coordinates,
)
from flightmart.functions.text import city_name, normalize_code, state_code
from flightmart.operators.geo import assign_timezone
from flightmart.operators.rows import (
    conform_to_schema,
    alias_columns,
    join_old_and_new,
    stack_rows,
)
from flightmart.schemas import DIM_AIRPORT
from flightmart.warehouse.census import FlightKeyCounts

_DETAIL_COLUMNS = (
    "airport_name",
    "iso_region",
    "latitude_deg",
    "longitude_deg",
    "airport_type",
)


def filter_usable_airports(
    directory: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return the codes that qualify for the dimension once a flight uses them. May contain duplicates."""
    usable = directory.where(in_scope(countries) & has_coordinates())
    return usable.select(normalize_code("iata_code").alias("airport_code"))


def get_flight_airports(key_counts: FlightKeyCounts) -> DataFrame:
    """Return each origin or destination airport with its ``flights`` count and the ``city`` of its first departure.

    Flight files only include the origin city, so ``city`` is null for airports with no departures.
    """
    origin = normalize_code("origin")
    dest = normalize_code("dest")
    departure = F.struct("source_file", "first_line_no", "origin_city_name")
    # Count a flight only once if its origin and destination are the same.
    arrival_count = F.when(origin == dest, 0).otherwise(F.col("lines"))
    endpoints = stack_rows(
        [
            {"airport_code": origin, "flights": F.col("lines"), "departure": departure},
            {"airport_code": dest, "flights": arrival_count, "departure": F.lit(None)},
        ]
    )
    return (
        key_counts.routes.select(endpoints)
        .where("airport_code is not null")
        .groupBy("airport_code")
        .agg(
            F.sum("flights").alias("flights"),
            city_name(F.min("departure")["origin_city_name"]).alias("city"),
        )
    )


def build_airport_candidates(
    key_counts: FlightKeyCounts,
    directory: DataFrame,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Return each airport in the flight records with its first usable directory row or a rejection ``reason``."""
    is_usable = in_countries(countries) & has_coordinates()
    directory_by_code = (
        directory.withColumn("airport_code", normalize_code("iata_code"))
        .where("airport_code != ''")
        .groupBy("airport_code")
        .agg(
            F.min_by(
                F.struct(*_DETAIL_COLUMNS), F.when(is_usable, F.col("line_no"))
            ).alias("details"),
            F.count_if(is_usable).alias("usable_rows"),
            F.bool_or(in_countries(countries)).alias("is_covered"),
        )
    )
    reason = (
        F.when(F.col("usable_rows").isNull(), "not_listed")
        .when(~F.col("is_covered"), "other_country")
        .when(F.col("usable_rows") == 0, "no_coordinates")
    )
    return (
        get_flight_airports(key_counts)
        .join(directory_by_code, "airport_code", "left")
        .select(
            "airport_code",
            "flights",
            "city",
            "details.*",
            "usable_rows",
            reason.alias("reason"),
        )
    )


def build_dim_airport(candidates: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the airport dimension from the valid candidates, adding state and time zone.

    Airports outside every time zone polygon are retained.
    """
    airports = assign_timezone(candidates.where("reason is null"), zones).withColumns(
        {
            "state": state_code("iso_region"),
            "latitude": F.col("latitude_deg"),
            "longitude": F.col("longitude_deg"),
        }
    )
    return conform_to_schema(airports, DIM_AIRPORT.columns)


def dropped_airports(candidates: DataFrame) -> DataFrame:
    """Return the rejected candidates with the reason and the number of affected flights."""
    return candidates.where("reason is not null").select(
        F.lit("airport").alias("dimension"),
        F.col("airport_code").alias("code"),
        "reason",
        "flights",
    )


def merge_airports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert airports and label each row's ``change`` type. No rows are deleted.

    Incoming attributes take precedence, except that a non-null stored city is preserved, because a new batch
    may contain only arrivals for that airport.
    """
    latest = F.coalesce("new", "old")
    attributes = {name: latest[name] for name in DIM_AIRPORT.columns}
    attributes["city"] = F.coalesce("old.city", "new.city")
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("refreshed")
    )
    return join_old_and_new(stored, incoming, "airport_code").select(
        *alias_columns(attributes), change_type.alias("change")
    )
