"""Tests for the warehouse maintenance jobs: daily refresh, weather restatement and quarantine replay."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from flightmart.cube.storage import (
    process_cube,
    read_with_previous_flights,
    refresh_cube,
)
from flightmart.plans.daily import refresh_warehouse
from flightmart.plans.load import LoadOptions, load_records
from flightmart.plans.quarantine import add_missing_airports, replay_quarantine
from flightmart.plans.restate import restate_weather
from flightmart.schemas import FACT_FLIGHTS, FLIGHT_RECORDS, WEATHER_HOURLY
from flightmart.sources.table import Table
from flightmart.warehouse.store import Warehouse
from tests.builders import (
    fact,
    make_flight,
    make_df,
    lookups,
    collect_sorted_rows,
    make_weather_observation,
)

FLIGHTS = [
    make_flight("a.csv", 2, origin="CCC"),
    make_flight("a.csv", 3),
    make_flight("a.csv", 4, dest="XXX"),
    make_flight("b.csv", 2, fl_date="2022-08-01"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse loaded with CCC missing from the airport directory, with its cube processed."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    lookup_tables = lookups(spark)
    stale_lookups = replace(
        lookup_tables, airports=lookup_tables.airports.where("iata_code != 'CCC'")
    )
    load_records(
        warehouse,
        make_df(spark, FLIGHT_RECORDS, FLIGHTS),
        stale_lookups,
        LoadOptions(quarantine=True),
    )
    assert refresh_cube(warehouse, warehouse.cube) == ["2022-07", "2022-08"]
    return warehouse


def assert_only_july_is_reprocessed(warehouse: Warehouse) -> None:
    assert refresh_cube(warehouse, warehouse.cube) == ["2022-07"]
    rebuilt_cube = process_cube(
        warehouse.star(), Table(warehouse.spark, f"{warehouse.path}/afresh")
    )
    assert collect_sorted_rows(warehouse.cube.read()) == collect_sorted_rows(
        rebuilt_cube.facts
    )


def test_daily_refresh_audits_despite_failed_file_and_is_idempotent(
    spark, odd_data, tmp_path
):
    path = Warehouse(spark, str(tmp_path)).adopt(odd_data).path
    first, second = (refresh_warehouse(spark, odd_data, path) for _ in range(2))
    assert first.load.loaded and first.load.failed and not second.load.loaded
    assert collect_sorted_rows(first.audit, "rule", "all_passed") == [
        (rule, False) for rule in range(1, 35)
    ]
    assert (
        collect_sorted_rows(second.cube)
        == collect_sorted_rows(first.cube)
        != collect_sorted_rows(first.cube_before)
    )


def test_daily_refresh_shuffles_each_cube_once_and_compares_without_join(
    spark, odd_data, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark).adopt(odd_data)
    result = refresh_warehouse(spark, odd_data, warehouse.path)
    result.cube_with_previous_flights().write.parquet(f"{warehouse.cube.path}-compared")
    plans = [
        plan
        for path, plan in written_plans.items()
        if path.startswith(warehouse.cube.path)
    ]
    assert [plan.count("- Exchange") for plan in plans] == [1, 1, 0]


def test_previous_flights_reflect_state_before_latest_refresh(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    july, august = date(2022, 7, 1), date(2022, 8, 1)

    def write_facts(source_file: str, *cells: tuple) -> None:
        facts = [
            fact(n, source_file=source_file, flight_date=day, dep_hour=hour)
            for n, (day, hour) in enumerate(cells)
        ]
        warehouse.facts.replace_partitions(make_df(spark, FACT_FLIGHTS.columns, facts))

    def refresh_and_collect() -> list[tuple]:
        cells = read_with_previous_flights(
            warehouse.cube, refresh_cube(warehouse, warehouse.cube)
        )
        return collect_sorted_rows(
            cells, "flight_date", "dep_hour", "flights", "previous_flights"
        )

    write_facts("a.csv", (july, 1), (july, 2), (None, None))
    write_facts("b.csv", (august, 1))
    assert refresh_and_collect() == [
        (july, 1, 1, 0),
        (july, 2, 1, 0),
        (august, 1, 1, 0),
        (None, None, 1, 0),
    ]
    write_facts("a.csv", (july, 2), (july, 3), (None, None), (None, None))
    assert refresh_and_collect() == [
        (july, 2, 1, 1),
        (july, 3, 1, 0),
        (august, 1, 1, 1),
        (None, None, 2, 1),
    ]
    assert refresh_and_collect() == [
        (july, 2, 1, 1),
        (july, 3, 1, 1),
        (august, 1, 1, 1),
        (None, None, 2, 2),
    ]


def test_restate_weather_rewrites_only_changed_partition_and_is_idempotent(
    spark, warehouse
):
    revised_weather = make_df(
        spark,
        WEATHER_HOURLY,
        [make_weather_observation(1, temperature_2m=30.05, weathercode=None)],
    )
    original_folder = warehouse.facts.current().folders["b.csv"]
    assert collect_sorted_rows(
        restate_weather(warehouse, revised_weather), "flight_id", "change"
    ) == [(1, "updated"), (2, "unmatched")]
    assert collect_sorted_rows(warehouse.reports.latest("weather_coverage")) == [
        (50, 0)
    ]
    assert collect_sorted_rows(
        warehouse.star().facts, "flight_id", "temperature_c"
    ) == [(1, Decimal("30.1")), (2, None)]

    commit = warehouse.facts.current()
    assert (
        commit.folders["b.csv"] == original_folder and warehouse.last_flight_id() == 2
    )
    assert collect_sorted_rows(
        restate_weather(warehouse, revised_weather), "change"
    ) == [("unchanged",), ("unmatched",)]
    assert warehouse.facts.current() == commit
    assert_only_july_is_reprocessed(warehouse)


def test_quarantine_replay_is_exactly_once_after_failure_at_each_write(
    spark, warehouse, monkeypatch
):
    def fail_write(*_, **__):
        raise ConnectionError

    lookup_tables = lookups(spark)
    original_folders = warehouse.facts.current().folders
    add_missing_airports(warehouse, lookup_tables.airports, lookup_tables.zones)
    for table, write_method in (
        (warehouse.facts, "append"),
        (warehouse.ledger, "replace"),
        (warehouse.quarantine, "append"),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(table, write_method, fail_write)
            replay_quarantine(warehouse, lookup_tables.weather)
    for _ in range(2):
        replay_quarantine(warehouse, lookup_tables.weather)

    assert collect_sorted_rows(
        warehouse.star().facts, "flight_id", "origin_airport_code"
    ) == [(1, "AAA"), (2, "AAA"), (3, "CCC")]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "source_file", "line_no"
    ) == [("a.csv", 4)]
    assert collect_sorted_rows(
        warehouse.ledger.read(), "file_name", "records_loaded"
    ) == [("a.csv", 2), ("b.csv", 1)]
    assert ("CCC", "Alton") in collect_sorted_rows(
        warehouse.airports.read(), "airport_code", "city"
    )
    assert (
        warehouse.facts.current().folders == original_folders
        and warehouse.last_flight_id() == 3
    )
    assert_only_july_is_reprocessed(warehouse)
