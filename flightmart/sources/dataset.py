"""Read from a directory of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flightmart import schemas

TABLES = {
    # Raw inputs. ``line_no`` is the row's position in its source file and is used as the ordering tiebreaker.
    "flight_records": schemas.FLIGHT_RECORDS,
    "flight_csv_lines": schemas.FLIGHT_LINES,
    "airline_directory": schemas.AIRLINE_DIRECTORY,
    "airport_directory": schemas.AIRPORT_DIRECTORY,
    "zone_polygons": schemas.ZONE_POLYGONS,
    "weather_hourly": schemas.WEATHER_HOURLY,
    "weather_responses": schemas.WEATHER_RESPONSES,
    # Existing warehouse tables from previous loads.
    "stored_flights": schemas.FACT_FLIGHTS.columns,
    "stored_airlines": schemas.DIM_AIRLINE.columns,
    "stored_airports": schemas.DIM_AIRPORT.columns,
    "load_log": schemas.LOAD_LOG.columns,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`TABLES` with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
