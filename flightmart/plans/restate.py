"""Apply late-arriving and revised weather to existing facts without reloading their flight files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import coverage_pct
from flightmart.operators.rows import distinct_values
from flightmart.schemas import HOUR_KEY
from flightmart.warehouse.facts import WEATHER_MEASURES, to_fact_weather
from flightmart.warehouse.store import Warehouse
from flightmart.weather.matching import busy_hours, join_weather

WEATHER_VALUE_COLUMNS = ("weather_category_id", *WEATHER_MEASURES)


def restate_weather(warehouse: Warehouse, hourly_weather: DataFrame) -> DataFrame:
    """Overwrite each fact's four weather columns with its departure hour's values, including nulls, in one commit.

    Facts with no matching hour keep their values, and no other columns are modified. Only partitions with a changed
    value are rewritten. The ``weather_coverage`` report gives the percentage of facts with a weather category
    before and after the update.

    Args:
        hourly_weather: the current readings, one row per airport and hour, e.g. from a weather table.

    Returns:
        The ``weather_changes`` report: each ``flight_id`` with its ``change`` (``updated``, ``unchanged`` or
        ``unmatched``) and its ``old`` and ``new`` values.
    """
    facts = warehouse.facts.read(commit=warehouse.visible_commit())
    (changes,) = warehouse.reports.publish(
        {"weather_changes": _diff_fact_weather(facts, hourly_weather)}, logging.DEBUG
    ).values()
    updated = changes.where("change = 'updated'")
    if changed_files := distinct_values(updated, "source_file"):
        update_exprs = {
            name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col("new")[name])
            for name in WEATHER_VALUE_COLUMNS
        }
        affected_facts = warehouse.facts.read(changed_files).join(
            updated.select("flight_id", "new"), "flight_id", "left"
        )
        warehouse.facts.replace_partitions(affected_facts.withColumns(update_exprs))
    coverage = changes.agg(
        coverage_pct("old.weather_category_id").alias("before_pct"),
        coverage_pct(F.coalesce("new", "old")["weather_category_id"]).alias(
            "after_pct"
        ),
    )
    warehouse.reports.publish({"weather_coverage": coverage}, logging.INFO)
    return changes


def _diff_fact_weather(facts: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    # Null out invalid hours: the join key is an offset from midnight, so 24 would match hour 0 of the next day.
    dep_hour = F.when(F.col("dep_hour").between(0, 23), F.col("dep_hour")).alias(
        "dep_hour"
    )
    weather_struct = F.struct(*WEATHER_VALUE_COLUMNS)
    old_df = facts.select(
        "flight_id",
        "source_file",
        "origin_airport_code",
        "flight_date",
        dep_hour,
        weather_struct.alias("old"),
    )
    new_df = to_fact_weather(hourly_weather).select(
        *HOUR_KEY, weather_struct.alias("new")
    )
    change_type = (
        F.when(F.isnull("new"), "unmatched")
        .when(F.expr("new <=> old"), "unchanged")
        .otherwise("updated")
    )
    joined = join_weather(old_df, new_df, busy=busy_hours(old_df), salt_by="flight_id")
    return joined.select(
        "flight_id", "source_file", change_type.alias("change"), "old", "new"
    )
