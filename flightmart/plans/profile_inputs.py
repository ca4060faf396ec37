"""Profile the matched airports and the weather file before loading them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.operators import profiling
from flightmart.operators.rows import alias_columns, union_all, without_nan
from flightmart.schemas import READING_COLUMNS
from flightmart.sources.dataset import read_table
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir
from flightmart.weather.hourly import extent_agg
from flightmart.weather.requests import matched_airports


def profile_inputs(spark: SparkSession, source_dir: str, report_dir: str) -> DataFrame:
    """Publish the five profiling reports and return the column profile."""
    weather = read_table(spark, source_dir, "weather_hourly")
    single_pass_aggs = {
        "columns": profiling.profile_agg(weather),
        "moments": profiling.summary_stats_agg(READING_COLUMNS),
        "extent": extent_agg(),
    }
    with ScratchDir(spark) as scratch:
        airports, weather_stats = run_concurrently(
            spark,
            lambda: scratch.keep(matched_airports(spark, source_dir)),
            lambda: scratch.keep(
                without_nan(weather).agg(*alias_columns(single_pass_aggs))
            ),
        )
        weather_profile, summary_stats = (
            weather_stats.select(F.inline(name)) for name in ("columns", "moments")
        )
        profiles = {
            "matched_airports": profiling.column_profile(airports),
            "weather_hourly": weather_profile,
        }
        reports = {
            "columns": union_all(
                df.select(F.lit(name).alias("table_name"), "*")
                for name, df in profiles.items()
            ),
            "airport_types_and_zones": profiling.value_counts(
                airports, ["airport_type", "timezone"]
            ),
            "first_weather_rows": profiling.preview(weather, ["line_no"]),
            "weather_statistics": profiling.describe_numeric(
                weather, READING_COLUMNS, scratch, summary_stats
            ),
            "weather_extent": weather_stats.select("extent.*"),
        }
        return ReportStore(spark, report_dir).publish(reports, logging.INFO)["columns"]
