"""The hourly weather table, keyed by airport, local date and local hour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import nan_to_null
from flightmart.functions.text import normalize_code
from flightmart.functions.weather import weather_category_id
from flightmart.operators.rows import (
    conform_to_schema,
    find_duplicate_keys,
    keep_first,
    without_nan,
)
from flightmart.schemas import HOUR_KEY, READING_COLUMNS, WEATHER_HOURLY
from flightmart.sources.table import Table, by_month, with_buckets
from flightmart.weather.responses import flatten_weather, parse_responses

# An hourly observation with its lineage: the weather file line where it first appeared, and the response
# and position that supplied its current readings. Either may be null.
REVISED_HOURS_SCHEMA = {
    **{name: WEATHER_HOURLY[name] for name in (*HOUR_KEY, *READING_COLUMNS, "line_no")},
    "response_id": "bigint",
    "position": "int",
}


def clean_hours(weather: DataFrame) -> DataFrame:
    """Normalize airport codes and replace NaN with null, keeping all rows."""
    airport_code = normalize_code("airport_iata").alias("airport_iata")
    return without_nan(
        weather.select(
            airport_code, "obs_date", "obs_hour", *READING_COLUMNS, "line_no"
        )
    )


def deduplicate_hours(weather: DataFrame) -> DataFrame:
    """Keep the file's first row per airport and hour. Loads use this so the weather join can't duplicate flights."""
    return keep_first(clean_hours(weather), HOUR_KEY, "line_no")


def classify_hours(weather: DataFrame) -> DataFrame:
    """Deduplicate by airport and hour, and add ``weather_category_id``."""
    category_id = weather_category_id(F.col("weathercode")).alias("weather_category_id")
    return deduplicate_hours(weather).select(*HOUR_KEY, *READING_COLUMNS, category_id)


def find_duplicate_hours(weather: DataFrame) -> DataFrame:
    """Return duplicate airport-hour keys, with their first line number and whether their readings conflict."""
    conflict_flags = [
        (F.min(name) != F.max(name)).eqNullSafe(True)
        | F.count(name).between(1, F.count("*") - 1)
        for name in READING_COLUMNS
    ]
    return find_duplicate_keys(
        clean_hours(weather),
        HOUR_KEY,
        F.min("line_no").alias("first_line_no"),
        F.greatest(*conflict_flags).alias("conflicting"),
    )


def extent(weather: DataFrame) -> DataFrame:
    """Return a one-row summary of the date range, the count of distinct raw airport codes and the WMO codes."""
    return weather.agg(extent_agg().alias("extent")).select("extent.*")


def extent_agg() -> Column:
    """Return an aggregate expression that computes the :func:`extent` summary as a struct."""
    return F.struct(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("airport_iata").alias("airports"),
        F.sort_array(
            F.collect_set(nan_to_null("weathercode").try_cast("bigint"))
        ).alias("weather_codes"),
    )


def create_weather_table(
    table: Table,
    weather: DataFrame | None = None,
    partitioning: Callable[[str], str] = by_month,
    airport_buckets: int = 1,
) -> None:
    """Create the table with :data:`REVISED_HOURS_SCHEMA` if missing, and overwrite it with ``weather`` if given."""
    table.create(
        REVISED_HOURS_SCHEMA,
        with_buckets(partitioning("obs_date"), "airport_iata", airport_buckets),
    )
    if weather is not None:
        table.replace(
            deduplicate_hours(weather).withColumns(
                {"response_id": F.lit(None), "position": F.lit(None)}
            )
        )


def upsert_responses(table: Table, responses: DataFrame) -> None:
    """Upsert downloaded observations in one commit, rewriting only the affected partitions.

    The latest response takes precedence regardless of arrival order, so upserts are idempotent and order-independent.
    """
    upsert_hours(table, flatten_weather(parse_responses(responses)))


def upsert_hours(table: Table, flattened: DataFrame) -> None:
    """Upsert responses that are already flattened; see :func:`upsert_responses`."""
    updates = flattened.withColumns(
        {"airport_iata": normalize_code("airport_iata"), "line_no": F.lit(None)}
    )
    table.merge(
        conform_to_schema(updates, REVISED_HOURS_SCHEMA), _merge_latest_revisions
    )


def classify_hour_changes(observations: DataFrame) -> DataFrame:
    """Label each upserted observation as ``inserted``, ``replaced`` or ``kept`` relative to the weather file."""
    change_type = (
        F.when(F.col("response_id").isNull(), "kept")
        .when(F.col("line_no").isNull(), "inserted")
        .otherwise("replaced")
    )
    return observations.select(
        *HOUR_KEY, *READING_COLUMNS, "response_id", change_type.alias("change")
    )


def _merge_latest_revisions(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    # Rows from the weather file have a null response_id, so they rank below every downloaded row.
    recency = F.struct("response_id", -F.col("position"))
    latest_revision = F.max_by(
        F.struct(*READING_COLUMNS, "response_id", "position"), recency
    )
    return (
        stored.unionByName(downloaded)
        .groupBy(*HOUR_KEY)
        .agg(latest_revision.alias("winner"), F.min("line_no").alias("line_no"))
        .select(*HOUR_KEY, "winner.*", "line_no")
    )
