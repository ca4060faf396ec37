"""Job entry points. Each reads a directory of tables and writes to a new path under the shared directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans.daily import refresh_warehouse
from flightmart.plans.dimensions import DimensionLoader, load_dim_weather
from flightmart.plans.load import load_from_tables
from flightmart.plans.prepare_weather import export_airports, prepare_weather
from flightmart.plans.profile_inputs import profile_inputs
from flightmart.plans.quarantine import (
    add_missing_airports,
    replay_quarantine,
    store_or_quarantine,
)
from flightmart.plans.restate import restate_weather
from flightmart.quality.audit import audit_warehouse
from flightmart.schemas import DIM_AIRPORT, FACT_FLIGHTS
from flightmart.sources.dataset import read_table, read_tables, table_path
from flightmart.sources.scratch import ScratchDir, new_temp_path
from flightmart.sources.table import Table
from flightmart.warehouse.census import lazy_key_counts
from flightmart.warehouse.ledger import filter_pending_flights
from flightmart.warehouse.store import Warehouse
from flightmart.weather.hourly import create_weather_table, upsert_responses
from flightmart.weather.requests import matched_airports


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into an empty warehouse, stopping at the first invalid file, and return the fact table."""
    return _load_warehouse(Warehouse(spark), data_dir).facts.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files into the existing tables and return the full fact table."""
    warehouse = Warehouse(spark).adopt(data_dir)
    warehouse.restore_dates()
    return _load_warehouse(warehouse, data_dir).facts.read()


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on the existing tables and return the cube with each cell's previous flight count."""
    warehouse = Warehouse(spark).adopt(data_dir)
    return refresh_warehouse(
        spark, data_dir, warehouse.path, warehouse.cube.path
    ).cube_with_previous_flights()


def fact_weather_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved weather responses, restate the existing facts, and return each fact with its ``change``."""
    weather, responses = read_tables(
        spark, data_dir, "weather_hourly", "weather_responses"
    )
    warehouse = Warehouse(spark).adopt(data_dir)
    with ScratchDir(spark) as scratch:
        weather_table = Table(spark, f"{scratch.path}/weather")
        create_weather_table(weather_table, weather)
        upsert_responses(weather_table, responses)
        changes = restate_weather(warehouse, weather_table.read())
    return warehouse.facts.read().join(
        changes.select("flight_id", "change"), "flight_id"
    )


def rejected_flights_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights against the existing airport dimension, add missing airports, and replay quarantined rows.

    Each flight's ``outcome`` is ``loaded`` (first pass), ``replayed``, or ``waiting`` (airport still unknown).
    """
    flights, directory, zones, weather = read_tables(
        spark,
        data_dir,
        "flight_records",
        "airport_directory",
        "zone_polygons",
        "weather_hourly",
    )
    warehouse = Warehouse(spark)
    warehouse.airports.create(
        DIM_AIRPORT.columns, adopt=table_path(data_dir, "stored_airports")
    )
    warehouse.create(trace_lines=True)
    store_or_quarantine(warehouse, flights, weather)
    outcome = F.when(
        F.col("flight_id") <= warehouse.last_flight_id(), "loaded"
    ).otherwise("replayed")
    add_missing_airports(warehouse, directory, zones)
    replay_quarantine(warehouse, weather)
    quarantined = warehouse.quarantine.read().withColumn("outcome", F.lit("waiting"))
    flights = (
        warehouse.facts.read()
        .withColumn("outcome", outcome)
        .unionByName(quarantined, allowMissingColumns=True)
    )
    return flights.select(*FACT_FLIGHTS.columns, "line_no", "outcome")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, then evaluate all 34 audit rules on the resulting warehouse."""
    results = audit_warehouse(spark, _load_warehouse(Warehouse(spark), data_dir).path)
    return results.select("rule", "table_name", "value", "passed", "all_passed")


def dim_airline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension from all flights and return the written table."""
    with _create_overwrite_loader(spark, data_dir) as loader:
        loader.load_airlines(read_table(spark, data_dir, "airline_directory"))
    return loader.warehouse.airlines.read()


def dim_airport_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension from all flights and return the written table."""
    with _create_overwrite_loader(spark, data_dir) as loader:
        loader.load_airports(
            *read_tables(spark, data_dir, "airport_directory", "zone_polygons")
        )
    return loader.warehouse.airports.read()


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from all flights and return the written table."""
    with _create_overwrite_loader(spark, data_dir) as loader:
        loader.load_dates()
    return loader.warehouse.dates.read()


def dim_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather dimension and return it with the number of existing facts that reference each category."""
    warehouse = Warehouse(spark)
    load_dim_weather(warehouse)
    by_category = read_table(spark, data_dir, "stored_flights").groupBy(
        F.col("weather_category_id").alias("category_id")
    )
    counts = by_category.agg(F.count("*").alias("flights"))
    return (
        warehouse.weather.read()
        .join(counts, "category_id", "left")
        .fillna({"flights": 0})
        .orderBy("category_id")
    )


def dim_airline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge airlines from pending files into the existing dimension and return each row's change type."""
    return _create_merge_loader(spark, data_dir).load_airlines(
        read_table(spark, data_dir, "airline_directory")
    )


def dim_airport_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge airports from pending files into the existing dimension and return each row's change type."""
    directory, zones = read_tables(
        spark, data_dir, "airport_directory", "zone_polygons"
    )
    return _create_merge_loader(spark, data_dir).load_airports(directory, zones)


def dim_date_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension from existing facts, add dates from pending files, and flag the new ones."""
    loader = _create_merge_loader(spark, data_dir)
    loader.warehouse.restore_dates()
    return loader.load_dates()


def airport_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the directory rows for airports used by flights, enriched with state and time zone."""
    airports = ScratchDir(spark).keep(matched_airports(spark, data_dir))
    export_airports(airports, new_temp_path(spark, "airports"))
    return airports


def weather_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly weather file from the saved responses and return its contents."""
    return prepare_weather(spark, data_dir, new_temp_path(spark, "weather"))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports on the matched airports and the weather file, and return their column profiles."""
    return profile_inputs(spark, data_dir, new_temp_path(spark, "profile"))


def _load_warehouse(warehouse: Warehouse, data_dir: str) -> Warehouse:
    load_from_tables(warehouse.spark, data_dir, warehouse.path)
    return warehouse


@contextmanager
def _create_overwrite_loader(
    spark: SparkSession, data_dir: str
) -> Iterator[DimensionLoader]:
    key_counts = lazy_key_counts(read_table(spark, data_dir, "flight_records"))
    with ScratchDir(spark) as scratch:
        yield DimensionLoader(Warehouse(spark), key_counts, scratch, keep_stored=False)


def _create_merge_loader(spark: SparkSession, data_dir: str) -> DimensionLoader:
    warehouse = Warehouse(spark).adopt(data_dir)
    pending = filter_pending_flights(
        read_table(spark, data_dir, "flight_records"), warehouse.ledger.read()
    )
    return DimensionLoader(warehouse, lazy_key_counts(pending), ScratchDir(spark))
