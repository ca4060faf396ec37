"""Input datasets for a load and their source locations."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.operators.rows import create_literal_df
from flightmart.schemas import WEATHER_HOURLY
from flightmart.sources.dataset import read_tables, table_path
from flightmart.sources.delimited import (
    read_airline_directory,
    read_airport_directory,
    read_weather,
)
from flightmart.sources.flight_files import list_flight_files, read_flight_files
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir, write_and_read
from flightmart.sources.zones import read_zones


@dataclass(frozen=True)
class Lookups:
    """Reference data: airline and airport directories, time zone polygons, hourly weather and optional holidays."""

    airlines: DataFrame
    airports: DataFrame
    zones: DataFrame
    weather: DataFrame
    holidays: DataFrame | None = None


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the lookup tables from a directory of Parquet tables."""
    table_names = (
        "airline_directory",
        "airport_directory",
        "zone_polygons",
        "weather_hourly",
    )
    return Lookups(*read_tables(spark, data_dir, *table_names))


@dataclass(frozen=True)
class SourceFiles:
    """Paths to the raw source files.

    Attributes:
        flights: the landing directory; files that match ``pattern`` are read as flight files.
        airlines: the caret-delimited airline directory.
        airports: the airport directory as CSV.
        zones: the time zone polygons, as Parquet or newline-delimited GeoJSON.
        weather: the hourly weather as CSV, such as the weather job's export; None if not yet available.
    """

    flights: str
    airlines: str
    airports: str
    zones: str
    weather: str | None
    pattern: str = "*.csv"

    def read_lookups(self, spark: SparkSession) -> Lookups:
        return Lookups(
            read_airline_directory(spark, self.airlines),
            read_airport_directory(spark, self.airports),
            read_zones(spark, self.zones),
            (
                read_weather(spark, self.weather)
                if self.weather
                else create_literal_df(spark, [], WEATHER_HOURLY)
            ),
        )


def convert_sources(spark: SparkSession, sources: SourceFiles, data_dir: str) -> None:
    """Convert the raw files to new Parquet tables, so downstream queries and jobs do not have to parse them again.

    Flight files with a missing column or a malformed number are reported under ``reports`` in ``data_dir``.
    """
    lookups = sources.read_lookups(spark)
    file_names = list_flight_files(spark, sources.flights, sources.pattern)
    with ScratchDir(spark) as scratch:
        files = read_flight_files(sources.flights, file_names, scratch)
        ReportStore(spark, f"{data_dir}/reports").publish(
            {"unreadable_files": files.checks().where("not readable")}
        )
        tables = {
            "flight_records": files.flights().withColumnRenamed(
                "file_name", "source_file"
            ),
            "airline_directory": lookups.airlines,
            "airport_directory": lookups.airports,
            "zone_polygons": lookups.zones,
            "weather_hourly": lookups.weather,
        }
        run_concurrently(
            spark,
            *(
                partial(write_and_read, df, table_path(data_dir, name))
                for name, df in tables.items()
            ),
        )
