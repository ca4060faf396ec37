"""Cube queries. Each takes a SparkSession and the directory containing the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.cube.measures import MEASURES
from flightmart.cube.members import list_members
from flightmart.cube.requests import (
    DATE_HIERARCHY,
    CubeRequest,
    cube_grouping_sets,
    evaluate_request,
    rollup_grouping_sets,
)
from flightmart.cube.storage import ROLE_KEY, process_cube
from flightmart.functions.flights import TIME_BLOCKS
from flightmart.functions.numbers import total
from flightmart.schemas import DIM_DATE
from flightmart.sources.scratch import ScratchDir, new_temp_path
from flightmart.sources.table import Table
from flightmart.warehouse.star import read_star_schema

WEEKEND_DELAYS = CubeRequest(
    by=["year", "origin_state", "weather_category"],
    measures=["flights", "dep_delay", "arr_delay", "weather_delay"],
    where={"is_weekend": 1, "dest_type": ["large_airport", "medium_airport"]},
    levels=[
        ["year", "origin_state", "weather_category"],
        ["year", "weather_category"],
        ["year"],
        [],
    ],
)
ADVERSE_DEPARTURES = CubeRequest(
    by=["airline_name", "dest_state"],
    where={"year": 2023, "is_adverse": 1, "origin_type": "large_airport"},
)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row denormalized with its airline, origin, destination, date and weather attributes."""
    airport_attributes = (
        "name",
        "city",
        "state",
        "timezone",
        "type",
        "latitude",
        "longitude",
    )
    attributes = [
        "airline_name",
        *(
            f"{role}_{name}"
            for role in ("origin", "dest")
            for name in airport_attributes
        ),
        *DIM_DATE.columns,
        "dep_hour",
        "time_block",
        "weather_category",
        "is_adverse",
    ]
    denormalized_df = read_star_schema(spark, data_dir).view(
        attributes, carry=["flight_id", "arr_delay"]
    )
    return denormalized_df.select("flight_id", *attributes, "arr_delay")


def cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand total of every measure as exactly one row."""
    return evaluate_request(read_star_schema(spark, data_dir), CubeRequest())


def cube_ad_hoc_query(
    spark: SparkSession, data_dir: str, request: CubeRequest = WEEKEND_DELAYS
) -> DataFrame:
    """Evaluate any request. Defaults to weekend delays into larger airports by year, origin state and weather."""
    return evaluate_request(read_star_schema(spark, data_dir), request)


def cube_slice(
    spark: SparkSession, data_dir: str, request: CubeRequest = ADVERSE_DEPARTURES
) -> DataFrame:
    """Slice the cube. Defaults to 2023 adverse-weather departures from large airports by airline and destination state."""
    return evaluate_request(read_star_schema(spark, data_dir), request)


def cube_date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all measures at each ``level`` from grand total to month. Facts with a null date form their own groups."""
    request = CubeRequest(
        by=DATE_HIERARCHY, levels=rollup_grouping_sets(DATE_HIERARCHY)
    )
    level = (
        F.when(F.col("all_year"), "all")
        .when(F.col("all_quarter"), "year")
        .when(F.col("all_month"), "quarter")
        .otherwise("month")
    )
    return evaluate_request(read_star_schema(spark, data_dir), request).select(
        level.alias("level"), *DATE_HIERARCHY, *MEASURES
    )


def cube_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by airline, weather category and time block, with every subtotal and the grand total."""
    group_cols = ["airline_code", "weather_category", "time_block"]
    flag_renames = {
        "all_airline_code": "all_airlines",
        "all_weather_category": "all_weather",
        "all_time_block": "all_blocks",
    }
    cells_df = evaluate_request(
        read_star_schema(spark, data_dir),
        CubeRequest(by=group_cols, levels=cube_grouping_sets(group_cols)),
    )
    return cells_df.withColumnsRenamed(flag_renames)


def cube_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and delay by state pair, with subtotals per origin state and per destination state."""
    group_cols = ["origin_state", "dest_state"]
    measures = ["flights", "arr_delay", "dep_delay", "distance"]
    request = CubeRequest(
        by=group_cols,
        measures=measures,
        levels=[group_cols, ["origin_state"], ["dest_state"]],
    )
    level = (
        F.when(F.col("all_dest_state"), "origin")
        .when(F.col("all_origin_state"), "dest")
        .otherwise("pair")
    )
    return evaluate_request(read_star_schema(spark, data_dir), request).select(
        level.alias("level"), *group_cols, *measures
    )


def cube_time_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and departure delay by month and weekday across all years, pivoted on time block."""
    request = CubeRequest(
        by=["month", "day_of_week", "time_block"], measures=["flights", "dep_delay"]
    )
    block_conditions = {
        block.lower(): F.col("time_block") == block for block in TIME_BLOCKS
    }
    return (
        evaluate_request(read_star_schema(spark, data_dir), request)
        .groupBy("month", "day_of_week")
        .agg(
            F.sum("flights").alias("flights"),
            *(
                total(F.when(cond, F.col("flights"))).alias(f"{name}_flights")
                for name, cond in block_conditions.items()
            ),
            *(
                F.sum(F.when(cond, F.col("dep_delay"))).alias(f"{name}_delay")
                for name, cond in block_conditions.items()
            ),
        )
    )


def cube_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the measures grouped by the five dimension foreign keys, and return the stored cells."""
    return process_cube(
        read_star_schema(spark, data_dir),
        Table(spark, new_temp_path(spark, "cube")),
        ROLE_KEY,
    ).facts


def cube_processed_query(
    spark: SparkSession, data_dir: str, request: CubeRequest = WEEKEND_DELAYS
) -> DataFrame:
    """Process the cube and evaluate a request against its materialized cells instead of the fact table."""
    return evaluate_request(
        process_cube(
            read_star_schema(spark, data_dir),
            Table(spark, new_temp_path(spark, "cube")),
        ),
        request,
    )


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airlines, origins and destinations in key order, with their fact row counts."""
    return list_members(read_star_schema(spark, data_dir), ScratchDir(spark))
