"""Daily job: load new files, audit the warehouse, and refresh the materialized cube."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.cube.storage import read_with_previous_flights, refresh_cube
from flightmart.plans.dimensions import load_dim_weather
from flightmart.plans.load import (
    DEFAULT_OPTIONS,
    LoadOptions,
    LoadResult,
    load_from_tables,
)
from flightmart.quality.audit import audit_star
from flightmart.sources.table import Table
from flightmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class DailyResult:
    """Result of a daily run: file outcomes, the post-load ``audit``, and the cube before and after the run."""

    load: LoadResult
    audit: DataFrame
    cube_before: DataFrame
    cube: DataFrame
    _compared: DataFrame

    def cube_with_previous_flights(self) -> DataFrame:
        """Return the cube cells with their flight counts from before the run (0 for new cells)."""
        return self._compared


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    cube_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DailyResult:
    """Run the daily job. Failed files and audit findings do not abort it, and a rerun leaves all measures unchanged.

    The cube is stored at ``cube_dir``, by default inside the warehouse. If it does not exist, it is first built from
    the current facts. The results of the 34 audit rules and the overall verdict are published as the ``audit`` report.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cube = Table(spark, cube_dir) if cube_dir else warehouse.cube
    if warehouse.facts.exists() and not warehouse.dates.exists():
        warehouse.restore_dates()
    if not warehouse.weather.exists():
        load_dim_weather(warehouse)
    warehouse.create()
    if not cube.exists():
        refresh_cube(warehouse, cube)
    cube_before = cube.read()

    load_result = load_from_tables(spark, source_dir, warehouse_dir, options)
    reports, months = run_concurrently(
        spark,
        lambda: warehouse.reports.publish(
            {"audit": audit_star(warehouse.star(), options.targets)}, logging.INFO
        ),
        lambda: refresh_cube(warehouse, cube),
    )
    return DailyResult(
        load_result,
        reports["audit"],
        cube_before,
        cube.read(),
        read_with_previous_flights(cube, months),
    )
