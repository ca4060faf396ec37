"""Queries on weather data and downloads. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.dates import COVERED_PERIODS
from flightmart.sources.dataset import read_table, read_tables
from flightmart.sources.scratch import new_temp_path
from flightmart.sources.table import Table
from flightmart.weather import hourly, matching, requests, responses


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one request per matched airport with a time zone, covering the full range of flight dates."""
    date_ranges = requests.flight_date_range(
        read_table(spark, data_dir, "flight_records")
    )
    return requests.build_weather_requests(
        requests.matched_airports(spark, data_dir), date_ranges
    )


def weather_request_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one request per matched airport and covered quarter, falling back to the default time zone."""
    airports = requests.matched_airports(spark, data_dir)
    quarters = requests.fixed_date_ranges(COVERED_PERIODS)
    return requests.build_weather_requests(
        airports, quarters, requests.DEFAULT_TIMEZONE
    )


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved responses to one row per response and hour."""
    raw_responses = read_table(spark, data_dir, "weather_responses")
    return responses.flatten_weather(
        responses.parse_responses(responses.deduplicate_responses(raw_responses))
    )


def weather_response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved responses that need a retry, with their failure reasons."""
    return responses.get_failed_responses(
        responses.parse_responses(read_table(spark, data_dir, "weather_responses"))
    )


def weather_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first weather row per airport and hour, with its category."""
    return hourly.classify_hours(read_table(spark, data_dir, "weather_hourly"))


def weather_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather file's duplicate airport-hour keys and whether their readings conflict."""
    return hourly.find_duplicate_hours(read_table(spark, data_dir, "weather_hourly"))


def weather_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather file's date range, airport count and weather codes."""
    return hourly.extent(read_table(spark, data_dir, "weather_hourly"))


def weather_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather file into a table, upsert the saved responses, and return each row with its change type."""
    weather, raw_responses = read_tables(
        spark, data_dir, "weather_hourly", "weather_responses"
    )
    table = Table(spark, new_temp_path(spark, "weather"))
    hourly.create_weather_table(table, weather)
    hourly.upsert_responses(table, raw_responses)
    return hourly.classify_hour_changes(table.read())


def flight_weather_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw flight to all weather rows for its departure, exposing missing and duplicate matches."""
    return matching.join_all_weather_matches(
        *read_tables(spark, data_dir, "flight_records", "weather_hourly")
    )


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill so that every flight has a weather row."""
    return matching.build_backfill_plan(
        *read_tables(spark, data_dir, "flight_records", "weather_hourly")
    )
