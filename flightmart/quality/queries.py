"""Audit and profiling queries. Each takes a Spark session and a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators import profiling
from flightmart.quality import audit, batches, constraints, violations
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FLIGHT_FIELDS,
    READING_COLUMNS,
)
from flightmart.sources.dataset import read_table, read_tables
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir, new_temp_path
from flightmart.warehouse import airlines, airports, dates, facts
from flightmart.warehouse.census import lazy_key_counts
from flightmart.warehouse.ledger import list_delivered_files
from flightmart.warehouse.star import read_star_schema
from flightmart.weather.requests import matched_airports

_RULE_COLUMNS = ("rule", "table_name", "value", "passed")


def audit_dimension_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate audit rules 1 to 18 on the stored dimensions."""
    return audit.check_dimensions(read_star_schema(spark, data_dir)).select(
        *_RULE_COLUMNS
    )


def audit_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate audit rules 19 to 34 on the stored facts."""
    return audit.check_facts(read_star_schema(spark, data_dir)).select(*_RULE_COLUMNS)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts whose foreign keys match no dimension row, with the role and key value."""
    return audit.find_orphan_rows(read_star_schema(spark, data_dir))


def fact_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored facts against primary key, foreign key, not-null, length and precision constraints."""
    star = read_star_schema(spark, data_dir)
    dimensions = {
        spec.name: star.members(spec)
        for spec in (DIM_AIRLINE, DIM_AIRPORT, DIM_WEATHER)
    }
    return constraints.check_constraints(star.facts, FACT_FLIGHTS, dimensions)


def audit_airport_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well an airport dimension built from the raw flights would cover their airport codes."""
    flights, directory, zones = read_tables(
        spark, data_dir, "flight_records", "airport_directory", "zone_polygons"
    )
    candidates = ScratchDir(spark).keep(
        airports.build_airport_candidates(lazy_key_counts(flights), directory)
    )
    return batches.airport_warnings(
        candidates, airports.build_dim_airport(candidates, zones)
    )


def audit_fact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected rows, weather coverage, delay rate and missing arrival delays per flight file."""
    flights, weather = read_tables(spark, data_dir, "flight_records", "weather_hourly")
    departure_weather = facts.build_departure_weather(weather)
    enriched = facts.enrich_flights(
        facts.clean_flights(flights),
        _read_usable_airports(spark, data_dir),
        departure_weather,
    )
    return batches.compute_fact_warnings(list_delivered_files(flights), enriched)


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that would cause their file to fail to load, one row per violation."""
    flights, directory, weather = read_tables(
        spark, data_dir, "flight_records", "airline_directory", "weather_hourly"
    )
    # Materialize the few overflowing hours so Spark knows they are small and can avoid shuffling the flights.
    overflowing_hours = ScratchDir(spark).keep(
        violations.filter_overflowing_hours(facts.build_departure_weather(weather))
    )
    dim_airline = airlines.build_dim_airline(
        airlines.deduplicate_airline_directory(directory)
    )
    cleaned_flights = facts.clean_flights(flights)
    known_airports = _read_usable_airports(spark, data_dir)
    return violations.list_violations(
        violations.flag_violations(
            cleaned_flights, dim_airline, known_airports, overflowing_hours
        )
    )


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with an unknown origin or destination, and publish per-file reports of counts and codes."""
    flights = read_table(spark, data_dir, "flight_records")
    known_airports = _read_usable_airports(spark, data_dir)
    with ScratchDir(spark) as scratch:
        route_counts = scratch.keep(lazy_key_counts(flights).routes)
        ReportStore(spark, new_temp_path(spark, "reports")).publish(
            {
                "rejected_per_file": batches.rejected_per_file(
                    route_counts, known_airports
                ),
                "unknown_airport_codes": batches.unknown_airport_codes(
                    route_counts, known_airports
                ),
            }
        )
    return batches.find_rejected_lines(flights, known_airports)


def rejected_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport codes that cause rejections, per file and role, with the first affected line number."""
    key_counts = lazy_key_counts(read_table(spark, data_dir, "flight_records"))
    return batches.unknown_airport_codes(
        key_counts.routes, _read_usable_airports(spark, data_dir)
    )


def unreadable_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date values in each flight file, with the first affected line number."""
    return dates.unreadable_dates(
        lazy_key_counts(read_table(spark, data_dir, "flight_records"))
    )


def dropped_dimension_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline and airport codes excluded from the dimensions, with the reason and affected flight count."""
    flights, airline_directory, airport_directory = read_tables(
        spark, data_dir, "flight_records", "airline_directory", "airport_directory"
    )
    key_counts = lazy_key_counts(flights)
    return airlines.dropped_airlines(
        airlines.build_airline_candidates(key_counts, airline_directory)
    ).unionByName(
        airports.dropped_airports(
            airports.build_airport_candidates(key_counts, airport_directory)
        )
    )


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled flights that are duplicated within a file or across files."""
    return batches.find_duplicate_flights(read_table(spark, data_dir, "flight_records"))


def flight_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each source column per flight file."""
    flights = read_table(spark, data_dir, "flight_records")
    return profiling.column_coverage(flights, list(FLIGHT_FIELDS), by=["source_file"])


def approx_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, approximate distinct count and approximate quartiles for each flight measure."""
    measures = [
        name for name, sql_type in FLIGHT_FIELDS.items() if sql_type == "double"
    ]
    return profiling.estimate_numeric(
        read_table(spark, data_dir, "flight_records"), measures
    )


def weather_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the weather file."""
    return profiling.preview(read_table(spark, data_dir, "weather_hourly"), ["line_no"])


def weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the four weather reading columns."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "weather_hourly"),
        READING_COLUMNS,
        ScratchDir(spark),
    )


def airport_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports used by flights, by type and by time zone, most frequent first."""
    counts = profiling.value_counts(
        matched_airports(spark, data_dir), ["airport_type", "timezone"]
    )
    return counts.withColumnRenamed("frequency", "airports")


def _read_usable_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.filter_usable_airports(
        read_table(spark, data_dir, "airport_directory")
    )
