"""Build the hourly weather file used by the load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.operators.rows import conform_to_schema, keep_first
from flightmart.schemas import WEATHER_HOURLY
from flightmart.sources.dataset import read_tables
from flightmart.sources.delimited import export_csv, read_delimited
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir
from flightmart.weather.requests import (
    matched_airports,
    flight_date_range,
    build_weather_requests,
)
from flightmart.weather.responses import (
    flatten_weather,
    latest_response_order,
    parse_responses,
    get_failed_responses,
)

WEATHER_FILE_SCHEMA = {
    name: sql_type for name, sql_type in WEATHER_HOURLY.items() if name != "line_no"
}


def prepare_weather(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Match airports, build their weather requests, flatten the saved responses, and return the exported weather.

    Exports are written to ``matched_airports`` and ``weather_hourly`` under ``output_dir``. Failed responses and
    airports skipped for a missing time zone are written to its ``reports`` and never fail the job.
    """
    flights, responses = read_tables(
        spark, source_dir, "flight_records", "weather_responses"
    )
    weather_path = f"{output_dir}/weather_hourly"
    with ScratchDir(spark) as scratch:
        airports, parsed_responses = run_concurrently(
            spark,
            lambda: scratch.keep(matched_airports(spark, source_dir)),
            lambda: scratch.keep(parse_responses(responses)),
        )
        hours = select_requested_hours(
            parsed_responses,
            build_weather_requests(airports, flight_date_range(flights)),
        )
        run_concurrently(
            spark,
            lambda: export_airports(airports, output_dir),
            lambda: export_csv(hours, weather_path),
            lambda: _get_reports(spark, output_dir).publish(
                {"failed_responses": get_failed_responses(parsed_responses)}
            ),
        )
    return read_delimited(spark, weather_path, WEATHER_FILE_SCHEMA, missing=[""])


def select_requested_hours(
    parsed_responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the latest downloaded record for each airport and hour covered by a request."""
    requested_ranges = requests.select(
        F.col("airport_iata").alias("asked_for"), "start_date", "end_date"
    )
    join_condition = F.expr(
        "airport_iata = asked_for and obs_date between start_date and end_date"
    )
    hours = flatten_weather(parsed_responses).join(
        requested_ranges, join_condition, "left_semi"
    )
    return conform_to_schema(
        keep_first(
            hours, ["airport_iata", "observation_datetime"], latest_response_order()
        ),
        WEATHER_FILE_SCHEMA,
    )


def export_airports(airports: DataFrame, output_dir: str) -> None:
    """Export the matched airports, and report those without a time zone."""
    spark = airports.sparkSession
    run_concurrently(
        spark,
        lambda: export_csv(airports, f"{output_dir}/matched_airports"),
        lambda: _get_reports(spark, output_dir).publish(
            {"airports_without_zone": airports.where("timezone is null")}
        ),
    )


def _get_reports(spark: SparkSession, output_dir: str) -> ReportStore:
    return ReportStore(spark, f"{output_dir}/reports")
