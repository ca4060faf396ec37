"""The airline dimension: carriers that appear in flight records, with names from the airline directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import normalize_code, strip
from flightmart.operators.rows import conform_to_schema, keep_first, join_old_and_new
from flightmart.schemas import DIM_AIRLINE
from flightmart.warehouse.census import FlightKeyCounts

MAX_CODE_LENGTH = 2


def deduplicate_airline_directory(directory: DataFrame) -> DataFrame:
    """Return the first entry with a non-null name for each code, with a rejection ``reason`` if it is invalid."""
    entries = directory.dropna(subset=["iata_code", "airline_name"]).select(
        normalize_code("iata_code").alias("airline_code"),
        strip("airline_name").alias("airline_name"),
        "line_no",
    )
    too_long = F.length("airline_code") > MAX_CODE_LENGTH
    reason = F.when(too_long, "code_too_long").when(
        F.col("airline_name") == "", "blank_name"
    )
    return (
        keep_first(entries, ["airline_code"], "line_no")
        .drop("line_no")
        .withColumn("reason", reason)
    )


def build_airline_candidates(
    key_counts: FlightKeyCounts, directory: DataFrame
) -> DataFrame:
    """Return each carrier in the flight records with its ``flights`` count, name and any rejection ``reason``."""
    carrier_counts = (
        key_counts.carriers.where("op_unique_carrier is not null")
        .groupBy(normalize_code("op_unique_carrier").alias("airline_code"))
        .agg(F.sum("lines").alias("flights"))
    )
    reason = F.when(F.col("airline_name").isNull(), "not_listed").otherwise(
        F.col("reason")
    )
    return carrier_counts.join(
        deduplicate_airline_directory(directory), "airline_code", "left"
    ).withColumn("reason", reason)


def build_dim_airline(candidates: DataFrame) -> DataFrame:
    """Build the airline dimension from the valid candidates or deduplicated directory entries."""
    return conform_to_schema(candidates.where("reason is null"), DIM_AIRLINE.columns)


def dropped_airlines(candidates: DataFrame) -> DataFrame:
    """Return the rejected candidates with the reason and the number of affected flights."""
    return candidates.where("reason is not null").select(
        F.lit("airline").alias("dimension"),
        F.col("airline_code").alias("code"),
        "reason",
        "flights",
    )


def merge_airlines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert airlines and label each row's ``change`` type. Incoming names take precedence; no rows are deleted."""
    old_name = F.col("old.airline_name")
    new_name = F.col("new.airline_name")
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(old_name == new_name, "unchanged")
        .otherwise("updated")
    )
    return join_old_and_new(stored, incoming, "airline_code").select(
        "airline_code",
        F.coalesce(new_name, old_name).alias("airline_name"),
        change_type.alias("change"),
    )
