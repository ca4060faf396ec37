"""The fact table: one row per flight between two known airports, enriched with departure weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import DATE_FORMATS, parse_flight_date
from flightmart.functions.flights import (
    as_flag,
    cancellation_reason,
    departure_hour,
    elapsed_time,
    is_delayed,
    time_block,
)
from flightmart.functions.text import normalize_code, strip
from flightmart.functions.weather import weather_category_id
from flightmart.operators.numbering import number_rows
from flightmart.operators.rows import flag_unmatched, alias_columns, without_nan
from flightmart.operators.skew import sample_keys_agg, find_hot_keys_from_groups
from flightmart.schemas import DELAY_CAUSES, FACT_FLIGHTS, HOUR_KEY
from flightmart.sources.scratch import ScratchDir
from flightmart.weather.hourly import deduplicate_hours
from flightmart.weather.matching import busy_hours, departure_key_hash, join_weather

# Maps each weather measure in the fact table to its source column.
WEATHER_MEASURES = {
    "temperature_c": "temperature_2m",
    "precipitation_mm": "precipitation",
    "windspeed_kmh": "windspeed_10m",
}
# Facts are numbered and written in blocks of consecutive lines, so that no single task processes a whole file.
BLOCK_KEY = ("source_file", "block")
BLOCK_LINES = 2**16
# Sparse line numbers can produce one block per line, so block sizes are summed in regions of this many blocks.
REGION_BLOCKS = 2**18


def clean_flights(
    flights: DataFrame,
    date_formats: Sequence[str] = DATE_FORMATS,
    carry: Sequence[str] = (),
    dates: DataFrame | None = None,
) -> DataFrame:
    """Normalize raw flight records and derive the fact columns. No rows are dropped.

    Args:
        carry: raw columns to pass through to the output.
        dates: lookup table with one row per ``fl_date`` and its ``flight_date``, used instead of parsing.
    """
    dep_hour = departure_hour("crs_dep_time")
    cancelled = as_flag(F.col("cancelled"))
    derived = _derived_columns(dep_hour, cancelled)
    if dates is None:
        flight_date = parse_flight_date("fl_date", date_formats)
    else:
        flights = flights.join(dates, "fl_date", "left")
        flight_date = dates["flight_date"]
    return without_nan(flights).select(
        "source_file",
        "line_no",
        normalize_code("op_unique_carrier").alias("airline_code"),
        normalize_code("origin").alias("origin_airport_code"),
        normalize_code("dest").alias("dest_airport_code"),
        flight_date.alias("flight_date"),
        "arr_delay",
        "dep_delay",
        *(F.coalesce(cause, F.lit(0.0)).alias(cause) for cause in DELAY_CAUSES),
        "taxi_out",
        "taxi_in",
        derived["elapsed_time"].alias("elapsed_time"),
        "crs_elapsed_time",
        "air_time",
        "distance",
        dep_hour.alias("dep_hour"),
        derived["time_block"].alias("time_block"),
        cancelled.alias("cancelled"),
        strip("cancellation_code").alias("cancellation_code"),
        cancellation_reason(F.col("cancellation_code")).alias("cancellation_reason"),
        as_flag(F.col("diverted")).alias("diverted"),
        derived["is_delayed"].alias("is_delayed"),
        *carry,
    )


def flag_unknown_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_unknown``, ``dest_unknown`` and ``rejected`` (either is true). Null codes count as unknown."""
    for role in ("origin", "dest"):
        flights = flag_unmatched(
            flights, f"{role}_airport_code", airports, "airport_code", f"{role}_unknown"
        )
    return flights.withColumn(
        "rejected", F.col("origin_unknown") | F.col("dest_unknown")
    )


def filter_accepted_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the cleaned flights whose origin and destination are both in ``airports``, which may have duplicates.

    With a semi join, Spark can only broadcast the airports, even if column pruning makes the flights look small.
    """
    known_codes = airports.select(F.col("airport_code").alias("_known"))
    for role in ("origin", "dest"):
        flights = flights.join(
            known_codes, F.col(f"{role}_airport_code") == F.col("_known"), "left_semi"
        )
    return flights


def build_departure_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to the first row per airport and hour, then apply :func:`to_fact_weather`."""
    return to_fact_weather(deduplicate_hours(weather))


def to_fact_weather(hourly_weather: DataFrame) -> DataFrame:
    """Convert hourly readings to the fact table's weather columns.

    A reading that overflows its target type becomes null, and the row is flagged in ``overflows``.
    """
    schema = FACT_FLIGHTS.columns
    measures = {
        name: F.col(reading).try_cast(schema[name])
        for name, reading in WEATHER_MEASURES.items()
    }
    overflow_flags = [
        F.isnotnull(reading) & measures[name].isNull()
        for name, reading in WEATHER_MEASURES.items()
    ]
    category_id = weather_category_id(F.col("weathercode")).alias("weather_category_id")
    return hourly_weather.select(
        *HOUR_KEY,
        category_id,
        *alias_columns(measures),
        F.greatest(*overflow_flags).alias("overflows"),
    )


def enrich_flights(
    flights: DataFrame, airports: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Left join the accepted flights to the output of :func:`build_departure_weather`, without assigning IDs."""
    return join_weather(
        filter_accepted_flights(flights, airports),
        hourly_weather,
        busy=busy_hours(flights),
    )


def line_block(lines_per_block: int = BLOCK_LINES) -> Column:
    """Return the index of the ``block`` that a line belongs to within its file."""
    return F.floor(F.col("line_no") / lines_per_block).alias("block")


def assign_flight_ids(
    facts: DataFrame, block: Column, block_sizes: DataFrame, first_id: int = 1
) -> DataFrame:
    """Assign consecutive IDs ordered by file name and line number, given the ``rows`` count per :data:`BLOCK_KEY`.

    Derived columns are computed after the IDs are assigned, to keep them out of the shuffle.
    """
    region = F.struct("source_file", F.floor(F.col("block") / REGION_BLOCKS))
    numbered = number_rows(
        facts.select("*", block),
        "flight_id",
        BLOCK_KEY,
        "line_no",
        first_id,
        sizes=block_sizes,
        region=region,
    )
    derived = _derived_columns(F.col("dep_hour"), F.col("cancelled"))
    return numbered.withColumns(derived).select(*FACT_FLIGHTS.columns, "line_no")


def build_fact_flights(
    flights: DataFrame,
    airports: DataFrame,
    hourly_weather: DataFrame,
    scratch: ScratchDir,
    first_id: int = 1,
) -> DataFrame:
    """Build fact rows with IDs from cleaned flights.

    One initial pass over a few columns computes the block sizes and detects skewed weather join keys.
    """
    accepted = filter_accepted_flights(flights, airports)
    aggs = F.count("*").alias("rows"), sample_keys_agg(
        departure_key_hash(), "line_no"
    ).alias("hours")
    block_stats = scratch.keep(accepted.groupBy("source_file", line_block()).agg(*aggs))
    enriched = join_weather(
        accepted,
        hourly_weather,
        busy=find_hot_keys_from_groups(block_stats, "hours", "rows"),
    )
    return assign_flight_ids(enriched, line_block(), block_stats, first_id)


def _derived_columns(dep_hour: Column, cancelled: Column) -> dict[str, Column]:
    return {
        "elapsed_time": elapsed_time(
            F.col("arr_delay"), F.col("crs_elapsed_time"), F.col("dep_delay")
        ),
        "time_block": time_block(dep_hour),
        "is_delayed": is_delayed(cancelled, F.col("arr_delay")),
    }
