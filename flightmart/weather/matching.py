"""Join flights to weather on origin airport and scheduled departure hour. Both sides use local time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import local_hour_index, parse_flight_date
from flightmart.functions.flights import departure_hour
from flightmart.functions.text import normalize_code
from flightmart.operators.numbering import summarize_runs
from flightmart.operators.skew import find_hot_keys, salted_join
from flightmart.schemas import HOUR_KEY, READING_COLUMNS
from flightmart.weather.hourly import clean_hours

# Maps the flight join key columns (departure airport, date and hour) to their names in the weather table.
DEPARTURE_KEY = dict(
    zip(("origin_airport_code", "flight_date", "dep_hour"), HOUR_KEY, strict=True)
)
MATCH_COLUMNS = ("source_file", "line_no", "weather_line_no", *READING_COLUMNS)


def departures(flights: DataFrame) -> DataFrame:
    """Select each raw flight's source file, line number and :data:`DEPARTURE_KEY`."""
    return flights.select(
        "source_file",
        "line_no",
        normalize_code("origin").alias("origin_airport_code"),
        parse_flight_date("fl_date").alias("flight_date"),
        departure_hour("crs_dep_time").alias("dep_hour"),
    )


def departure_key_hash() -> Column:
    """Return a hash of a flight's :data:`DEPARTURE_KEY`."""
    return F.xxhash64(*DEPARTURE_KEY)


def busy_hours(flights: DataFrame) -> list[int]:
    """Return hashes of the hot keys: :data:`DEPARTURE_KEY` values that account for a large share of flights."""
    return find_hot_keys(flights, departure_key_hash())


def join_weather(
    flights: DataFrame,
    weather: DataFrame,
    how: str = "left",
    busy: Sequence[int] = (),
    salt_by: str = "line_no",
) -> DataFrame:
    """Join flights to hourly weather on :data:`DEPARTURE_KEY`, adding the non-key weather columns.

    Hot keys in ``busy`` (see :func:`busy_hours`) are salted. Milder skew is left to adaptive query execution,
    which can only split a join when both sides come directly from a shuffle. Combining date and hour into one
    join key forces that shuffle even when the weather has just been deduplicated.
    """
    same_hour = local_hour_index("flight_date", F.col("dep_hour")) == local_hour_index(
        "obs_date", F.col("obs_hour")
    )
    on = (F.col("origin_airport_code") == F.col("airport_iata")) & same_hour
    if not busy:
        return flights.join(weather, on, how).drop(*HOUR_KEY)
    left_is_hot, right_is_hot = (
        F.xxhash64(*key).isin(*busy) for key in (DEPARTURE_KEY, HOUR_KEY)
    )
    joined = salted_join(
        flights,
        weather,
        on,
        how,
        left_is_hot=left_is_hot,
        right_is_hot=right_is_hot,
        by=salt_by,
    )
    return joined.drop(*HOUR_KEY)


def join_all_weather_matches(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each raw flight to all weather rows for its departure. Unmatched flights appear once, with nulls.

    Spark can split only the left side of a skewed left join, and here either side may have duplicate keys. It can
    split both sides of an inner join, so this uses one and unions the result with the unmatched flights.
    """
    departure_keys = departures(flights)
    observations = clean_hours(weather).withColumnRenamed("line_no", "weather_line_no")
    hot_keys = busy_hours(departure_keys)
    matched = join_weather(departure_keys, observations, "inner", hot_keys)
    unmatched = join_weather(
        departure_keys, observations.select(*HOUR_KEY).distinct(), "left_anti", hot_keys
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *MATCH_COLUMNS
    )


def build_backfill_plan(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each airport's ranges of consecutive days on which at least one departure has no weather row."""
    daily_gaps = (
        departures(flights)
        .withColumnsRenamed(DEPARTURE_KEY)
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("flights"))
        .dropna()
        .join(
            clean_hours(weather).select(*HOUR_KEY).distinct(),
            list(HOUR_KEY),
            "left_anti",
        )
        .groupBy("airport_iata", "obs_date")
        .agg(F.count("*").alias("missing_hours"), F.sum("flights").alias("flights"))
    )
    return summarize_runs(
        daily_gaps,
        ["airport_iata"],
        F.unix_date("obs_date"),
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.sum("missing_hours").alias("missing_hours"),
        F.sum("flights").alias("flights"),
    )
