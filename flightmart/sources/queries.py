"""Queries that read source files. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.dataset import read_table
from flightmart.sources.delimited import export_csv, read_weather
from flightmart.sources.flight_files import parse_flight_lines
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir, new_temp_path


def flight_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flight files with differing headers into one typed table, and report files with missing columns."""
    files = parse_flight_lines(
        read_table(spark, data_dir, "flight_csv_lines"), ScratchDir(spark)
    )
    ReportStore(spark, new_temp_path(spark, "reports")).publish(
        {"incomplete_files": files.incomplete_files()}
    )
    return files.flights()


def flight_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each flight file for schema drift and malformed records, and flag whether it can be loaded."""
    return parse_flight_lines(
        read_table(spark, data_dir, "flight_csv_lines"), ScratchDir(spark)
    ).checks()


def weather_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly weather as CSV and read it back with the reader that loads use."""
    path = new_temp_path(spark, "weather-csv")
    export_csv(read_table(spark, data_dir, "weather_hourly"), path)
    return read_weather(spark, path)
