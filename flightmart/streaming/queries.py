"""Streaming jobs that run to completion over a directory of input tables. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.schemas import HOUR_KEY, READING_COLUMNS
from flightmart.sources.dataset import read_table
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import new_temp_path
from flightmart.sources.table import Table
from flightmart.streaming.monitors import (
    start_unknown_airport_monitor,
    start_daily_delays,
)
from flightmart.streaming.runner import read_table_stream
from flightmart.streaming.weather import start_weather_matching, start_weather_upsert
from flightmart.weather.matching import MATCH_COLUMNS


def stream_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delay metrics per airline from a stream of flight records."""
    table = Table(spark, new_temp_path(spark, "daily-delays"))
    start_daily_delays(
        read_table_stream(spark, data_dir, "flight_records"), table
    ).awaitTermination()
    return table.read()


def stream_unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airport codes in a stream of flight records that are missing from the stored dimension."""
    table = Table(spark, new_temp_path(spark, "unknown-airports"))
    flights = read_table_stream(spark, data_dir, "flight_records")
    start_unknown_airport_monitor(
        flights, read_table(spark, data_dir, "stored_airports"), table
    ).awaitTermination()
    return table.read()


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of weather responses and return the latest record per airport and hour."""
    table = Table(spark, new_temp_path(spark, "weather"))
    responses = read_table_stream(spark, data_dir, "weather_responses")
    start_weather_upsert(
        responses, table, ReportStore(spark, new_temp_path(spark, "reports"))
    ).awaitTermination()
    return table.read().select(*HOUR_KEY, *READING_COLUMNS, "response_id")


def stream_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to its departure weather, reading both inputs as streams."""
    table = Table(spark, new_temp_path(spark, "flight-weather"))
    flights, weather = (
        read_table_stream(spark, data_dir, name)
        for name in ("flight_records", "weather_hourly")
    )
    start_weather_matching(flights, weather, table).awaitTermination()
    return table.read().select(*MATCH_COLUMNS)
