"""Queries that build or inspect parts of the warehouse. Each takes a SparkSession and a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.flights import delayed_pct
from flightmart.operators.geo import assign_timezone
from flightmart.schemas import FACT_FLIGHTS
from flightmart.sources.dataset import read_table, read_tables
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse import facts, ledger
from flightmart.warehouse.airlines import (
    build_dim_airline,
    deduplicate_airline_directory,
)
from flightmart.warehouse.airports import get_flight_airports, filter_usable_airports
from flightmart.warehouse.census import lazy_key_counts
from flightmart.warehouse.dates import parse_flight_dates, build_holiday_calendar
from flightmart.warehouse.star import StarSchema
from flightmart.warehouse.store import Warehouse


def flight_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw flight and derive its date, hour, elapsed time, cancellation reason and delay flag."""
    return facts.clean_flights(read_table(spark, data_dir, "flight_records"))


def fact_flights_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact rows for all raw flights between known airports, without validation, and read them back."""
    table = Warehouse(spark).facts
    table.create(FACT_FLIGHTS.columns, FACT_FLIGHTS.partition_by)
    with ScratchDir(spark) as scratch:
        table.replace_partitions(
            facts.build_fact_flights(*_read_fact_inputs(spark, data_dir), scratch),
            rebalance=False,
        )
    return table.read()


def airline_weather_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight count, arrival delay and percentage delayed by airline and weather from the raw inputs."""
    star = StarSchema(
        facts.enrich_flights(*_read_fact_inputs(spark, data_dir)),
        airlines=build_dim_airline(
            deduplicate_airline_directory(
                read_table(spark, data_dir, "airline_directory")
            )
        ),
    )
    group_columns = ["airline_code", "airline_name", "weather_category"]
    return (
        star.view(group_columns, carry=["arr_delay", "is_delayed"])
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("flights"),
            F.sum("arr_delay").alias("arr_delay"),
            delayed_pct().alias("delayed_pct"),
        )
    )


def airports_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin or destination airport code in the raw flights, with its flight count and city."""
    return get_flight_airports(
        lazy_key_counts(read_table(spark, data_dir, "flight_records"))
    )


def airport_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone for each row of the airport directory."""
    airports = assign_timezone(
        *read_tables(spark, data_dir, "airport_directory", "zone_polygons")
    )
    return airports.select("line_no", "iata_code", "timezone")


def federal_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US federal holidays, including observed dates, for the years that have flights."""
    return build_holiday_calendar(
        parse_flight_dates(
            lazy_key_counts(read_table(spark, data_dir, "flight_records"))
        )
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered files that the next load will process, with their load order."""
    return ledger.build_load_queue(
        *read_tables(spark, data_dir, "flight_records", "load_log")
    )


def ledger_mark_loaded(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Mark every delivered file as loaded at the given time, and return the updated ledger."""
    table = Warehouse(spark).adopt(data_dir).ledger
    files = ledger.list_delivered_files(read_table(spark, data_dir, "flight_records"))
    table.replace(ledger.mark_loaded(table.read(), files, now))
    return table.read()


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the stored facts to find partially loaded, duplicated or missing files."""
    return ledger.reconcile(*read_tables(spark, data_dir, "load_log", "stored_flights"))


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing warehouse tables, then list all tables with a ``created`` flag."""
    warehouse = Warehouse(spark).adopt(data_dir)
    created = warehouse.create()
    if recreated := warehouse.create():
        raise RuntimeError(
            f"{', '.join(recreated)} did not persist in {warehouse.path}"
        )
    return warehouse.inventory().select(
        "table_name",
        F.col("table_name").isin(created).alias("created"),
        "row_count",
        "column_count",
    )


def _read_fact_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    flights, directory, weather = read_tables(
        spark, data_dir, "flight_records", "airport_directory", "weather_hourly"
    )
    return (
        facts.clean_flights(flights),
        filter_usable_airports(directory),
        facts.build_departure_weather(weather),
    )
