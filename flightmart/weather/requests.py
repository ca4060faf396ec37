"""Plan weather requests by airport and date range. Downloading is left to the caller."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airports import COUNTRIES, in_countries
from flightmart.functions.dates import Period, parse_flight_date
from flightmart.functions.text import strip_us_prefix
from flightmart.operators.geo import assign_timezone
from flightmart.operators.rows import keep_first, without_nan
from flightmart.schemas import MATCHED_AIRPORTS
from flightmart.sources.dataset import read_tables

DEFAULT_TIMEZONE = "America/New_York"


def distinct_airport_codes(flights: DataFrame) -> DataFrame:
    """Return the distinct origin and destination codes as ``iata_code``, without normalizing them."""
    return (
        flights.select(F.explode(F.array("origin", "dest")).alias("iata_code"))
        .dropna()
        .distinct()
    )


def match_airports(
    flights: DataFrame,
    directory: DataFrame,
    zones: DataFrame,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Return the first directory row per airport in ``flights``, with state and time zone. Codes must match exactly."""
    referenced_airports = directory.where(
        in_countries(countries) & (F.col("iata_code") != "")
    ).join(distinct_airport_codes(flights), "iata_code", "left_semi")
    deduplicated = without_nan(
        keep_first(referenced_airports, ["iata_code"], "line_no")
    )
    airports = assign_timezone(
        deduplicated.withColumn("state", strip_us_prefix("iso_region")), zones
    )
    return airports.select(*MATCHED_AIRPORTS)


def matched_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_airports` on the input tables in ``data_dir``."""
    return match_airports(
        *read_tables(
            spark, data_dir, "flight_records", "airport_directory", "zone_polygons"
        )
    )


def flight_date_range(flights: DataFrame) -> Column:
    """Return one range spanning all flight dates for :func:`build_weather_requests`, or null if no date is valid."""
    flight_date = parse_flight_date("fl_date")
    date_range = F.struct(
        F.min(flight_date).alias("start_date"), F.max(flight_date).alias("end_date")
    )
    return (
        flights.select("fl_date")
        .distinct()
        .agg(F.when(F.count(flight_date) > 0, F.array(date_range)))
        .scalar()
    )


def fixed_date_ranges(periods: Sequence[Period]) -> Column:
    """Convert ``periods`` to an array of literal date ranges for :func:`build_weather_requests`."""
    return F.array(
        *(
            F.struct(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
            for start, end in periods
        )
    )


def build_weather_requests(
    airports: DataFrame, date_ranges: Column, default_timezone: str | None = None
) -> DataFrame:
    """Build one request per matched airport and date range.

    The archive API needs a time zone to return local times. Airports without one use ``default_timezone``, or are
    skipped if there is no default.
    """
    return airports.select(
        F.col("iata_code").alias("airport_iata"),
        F.inline(date_ranges),
        "latitude_deg",
        "longitude_deg",
        F.coalesce("timezone", F.lit(default_timezone)).alias("timezone"),
    ).where("timezone is not null")
