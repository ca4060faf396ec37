"""Tests for warehouse loads: commits, reporting and failure recovery."""

import gzip
import re
from dataclasses import replace
from datetime import date, datetime

import pytest

from flightmart.plans.dimensions import DimensionLoader, DimensionConstraintError
from flightmart.plans.load import (
    LoadOptions,
    LoadResult,
    classify_pending_files,
    load_records,
    load_text_files,
)
from flightmart.schemas import AIRLINE_DIRECTORY, FLIGHT_FIELDS, FLIGHT_RECORDS
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse.census import lazy_key_counts
from flightmart.warehouse.store import Warehouse
from tests.builders import (
    DEFAULT_DATE,
    airline,
    make_flight,
    make_flight_csv,
    make_df,
    lookups,
    collect_sorted_rows,
    make_weather_observation,
)

LEDGER_COLUMNS = ("file_name", "status", "records_loaded")
FLIGHT_BATCH = [
    make_flight(
        "b.csv",
        9,
        distance=4.0,
        op_unique_carrier="QB",
        origin="CCC",
        fl_date="7/4/2022",
    ),
    make_flight("b.csv", 2, distance=3.0),
    make_flight("a.csv", 100_000, distance=2.0),
    make_flight("a.csv", 3, dest="XXX"),
    make_flight("a.csv", 2, distance=1.0),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load(
    warehouse: Warehouse,
    flights: list[dict],
    weather: list[dict] | None = None,
    **options,
) -> LoadResult:
    records_df = make_df(warehouse.spark, FLIGHT_RECORDS, flights)
    return load_records(
        warehouse, records_df, lookups(warehouse.spark, weather), LoadOptions(**options)
    )


def assert_batch_is_loaded(warehouse: Warehouse) -> None:
    assert collect_sorted_rows(
        warehouse.star().facts, "flight_id", "source_file", "distance"
    ) == [
        (1, "a.csv", 1.0),
        (2, "a.csv", 2.0),
        (3, "b.csv", 3.0),
        (4, "b.csv", 4.0),
    ]
    assert collect_sorted_rows(warehouse.ledger.read(), *LEDGER_COLUMNS) == [
        ("a.csv", "SUCCESS", 2),
        ("b.csv", "SUCCESS", 2),
    ]
    assert collect_sorted_rows(warehouse.airlines.read(), "airline_code") == [
        ("QA",),
        ("QB",),
    ]
    cities = collect_sorted_rows(warehouse.airports.read(), "airport_code", "city")
    assert cities == [("AAA", "Alton"), ("BBB", None), ("CCC", "Alton")]
    assert collect_sorted_rows(warehouse.dates.read(), "flight_date") == [
        (date(2022, 7, 4),),
        (DEFAULT_DATE,),
    ]
    assert warehouse.weather.read().count() == 13


def test_initial_load_populates_all_tables_and_rerun_is_noop(warehouse):
    now = datetime(2024, 3, 10, 2, 30)
    assert load(warehouse, FLIGHT_BATCH, now=now) == LoadResult(
        ["a.csv", "b.csv"], [], []
    )
    assert_batch_is_loaded(warehouse)
    assert collect_sorted_rows(warehouse.ledger.read(), "loaded_at") == [(now,), (now,)]
    assert collect_sorted_rows(warehouse.reports.latest("unknown_airport_codes")) == [
        ("a.csv", "dest", "XXX", 1, 3)
    ]
    assert collect_sorted_rows(warehouse.reports.latest("dropped_airports")) == [
        ("airport", "XXX", "not_listed", 1)
    ]
    warnings_df = warehouse.reports.latest("file_warnings")
    assert collect_sorted_rows(
        warnings_df, "source_file", "rejected", "weather_pct"
    ) == [("a.csv", 1, 100.0), ("b.csv", 0, 50.0)]

    versions = [table.current() for table in warehouse.tables.values()]
    assert load(warehouse, [*FLIGHT_BATCH, make_flight("a.csv", 50)]) == LoadResult()
    assert [table.current() for table in warehouse.tables.values()] == versions


def test_incremental_load_matches_single_batch_load(warehouse):
    load(warehouse, [row for row in FLIGHT_BATCH if row["source_file"] == "a.csv"])
    assert load(warehouse, FLIGHT_BATCH).loaded == ["b.csv"]
    assert_batch_is_loaded(warehouse)


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("dim_airport", "replace"),
        ("fact_flights", "replace_partitions"),
        ("load_log", "replace"),
    ],
)
def test_rerun_recovers_from_failed_write(spark, warehouse, monkeypatch, table, write):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    monkeypatch.setattr(warehouse.tables[table], write, raise_connection_error)
    with pytest.raises(ConnectionError):
        load(warehouse, FLIGHT_BATCH)
    assert warehouse.ledger.read().isEmpty()
    assert warehouse.facts.read().count() == (4 if table == "load_log" else 0)
    assert (
        warehouse.star().facts.isEmpty()
        and warehouse.file_versions(warehouse.visible_commit()) == {}
    )

    reopened_warehouse = Warehouse(spark, warehouse.path)
    load(reopened_warehouse, FLIGHT_BATCH)
    assert_batch_is_loaded(reopened_warehouse)


def test_invalid_file_loads_no_rows_and_blocks_later_files_until_fixed(warehouse):
    valid_flights = [make_flight("a.csv"), make_flight("b.csv"), make_flight("c.csv")]
    result = load(
        warehouse,
        [
            *valid_flights,
            make_flight("b.csv", 3, fl_date="soon", op_unique_carrier="ZZ"),
        ],
    )
    assert result == LoadResult(["a.csv"], ["b.csv"], ["c.csv"])
    assert collect_sorted_rows(warehouse.ledger.read(), *LEDGER_COLUMNS) == [
        ("a.csv", "SUCCESS", 1),
        ("b.csv", "ERROR", 0),
    ]
    assert collect_sorted_rows(warehouse.facts.read(), "source_file") == [("a.csv",)]
    violations_df = warehouse.reports.latest("violations")
    assert collect_sorted_rows(violations_df) == [
        ("b.csv", 3, "bad_date"),
        ("b.csv", 3, "unknown_airline"),
    ]

    assert load(warehouse, valid_flights).loaded == ["b.csv", "c.csv"]
    assert collect_sorted_rows(warehouse.facts.read(), "flight_id", "source_file") == [
        (1, "a.csv"),
        (2, "b.csv"),
        (3, "c.csv"),
    ]
    assert collect_sorted_rows(warehouse.ledger.read(), "status") == [("SUCCESS",)] * 3


def test_file_status_by_violation_type(warehouse):
    flights = [
        make_flight(
            "bad date on a rejected line.csv", fl_date="2022-09-31", dest="XXX"
        ),
        make_flight("long code.csv", cancellation_code="AB"),
        make_flight("no airline.csv", op_unique_carrier=None),
        make_flight(
            "only rejected lines.csv",
            dest=None,
            op_unique_carrier="ZZ",
            cancellation_code="AB",
        ),
        make_flight("too hot.csv", crs_dep_time=1200),
        make_flight("unknown airline.csv", op_unique_carrier="ZZ"),
    ]
    load(
        warehouse,
        flights,
        [make_weather_observation(1, hour=12, temperature_2m=9999.0)],
        stop_at_failure=False,
    )
    assert collect_sorted_rows(warehouse.ledger.read(), *LEDGER_COLUMNS) == [
        ("bad date on a rejected line.csv", "ERROR", 0),
        ("long code.csv", "ERROR", 0),
        ("no airline.csv", "SUCCESS", 1),
        ("only rejected lines.csv", "SUCCESS", 0),
        ("too hot.csv", "ERROR", 0),
        ("unknown airline.csv", "ERROR", 0),
    ]


def test_malformed_csv_files_fail_and_header_only_file_loads(
    spark, warehouse, tmp_path
):
    file_contents = {
        "bad number.csv": make_flight_csv([make_flight(distance="far")]),
        "good.csv": make_flight_csv([make_flight()]),
        "header only.csv": make_flight_csv([]),
        "no bytes.csv": "",
        "short header.csv": make_flight_csv([make_flight()], list(FLIGHT_FIELDS)[:-1]),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    result = load_text_files(
        warehouse,
        str(tmp_path),
        list(file_contents),
        lookups(spark),
        LoadOptions(stop_at_failure=False),
    )
    assert result.loaded == ["good.csv", "header only.csv"]
    assert result.failed == ["bad number.csv", "no bytes.csv", "short header.csv"]
    assert collect_sorted_rows(
        warehouse.ledger.read().where("status = 'SUCCESS'"), "records_loaded"
    ) == [(0,), (1,)]


def test_loads_special_file_names_and_isolates_corrupt_files(
    spark, warehouse, tmp_path
):
    # The corruption is synthetic.
    small_csv = make_flight_csv([make_flight()]).encode()
    large_csv = make_flight_csv([make_flight(distance=n) for n in range(9000)]).encode()
    valid_files = {
        ".x.csv": small_csv,
        "_late.csv": small_csv,
        "_packed.csv.gz": gzip.compress(small_csv),
        "a 10:30.csv": small_csv,
    }
    corrupt_files = {
        "b.csv.gz": b"not packed at all",
        "cut off.csv.gz": gzip.compress(large_csv)[:-2000],
    }
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / name).write_bytes(content)
    file_names = [*valid_files, *corrupt_files, "gone.csv"]
    options = LoadOptions(stop_at_failure=False)
    load_text_files(warehouse, str(tmp_path), file_names, lookups(spark), options)
    expected = [
        (name, "SUCCESS", 1) if name in valid_files else (name, "ERROR", 0)
        for name in file_names
    ]
    assert collect_sorted_rows(warehouse.ledger.read(), *LEDGER_COLUMNS) == expected
    assert load_text_files(
        warehouse, str(tmp_path), ["b.csv.gz"], lookups(spark), options
    ).failed == ["b.csv.gz"]


def test_custom_date_formats_override_defaults(warehouse):
    flights = [make_flight(fl_date="05.07.2022"), make_flight("b.csv")]
    assert load(warehouse, flights, date_formats=["dd.MM.yyyy"]) == LoadResult(
        ["a.csv"], ["b.csv"], []
    )
    assert collect_sorted_rows(
        warehouse.facts.read(), "flight_date", "weather_category_id"
    ) == [(DEFAULT_DATE, 1)]
    assert collect_sorted_rows(warehouse.dates.read(), "flight_date") == [
        (DEFAULT_DATE,)
    ]


def test_dimension_constraints_are_enforced_only_when_enabled(spark, warehouse):
    long_name_lookups = replace(
        lookups(spark),
        airlines=make_df(spark, AIRLINE_DIRECTORY, [airline(1, "QA", "x" * 101)]),
    )
    flights_df = make_df(spark, FLIGHT_RECORDS, [make_flight()])
    with pytest.raises(
        DimensionConstraintError, match="dim_airline breaks name_length"
    ):
        load_records(
            warehouse, flights_df, long_name_lookups, LoadOptions(check_dimensions=True)
        )
    assert warehouse.airlines.read().isEmpty() and warehouse.facts.read().isEmpty()
    assert load_records(warehouse, flights_df, long_name_lookups).loaded == ["a.csv"]


@pytest.mark.parametrize(
    ("faulty", "stop", "expected"),
    [
        ("", True, ("abc", "", "")),
        ("a", True, ("", "a", "bc")),
        ("bc", True, ("a", "b", "c")),
        ("ac", False, ("b", "ac", "")),
    ],
)
def test_classifies_pending_files(faulty, stop, expected):
    assert classify_pending_files(list("abc"), set(faulty), stop) == LoadResult(
        *map(list, expected)
    )


@pytest.mark.parametrize(
    ("keep_stored", "codes"), [(True, [("QA",), ("QB",)]), (False, [("QB",)])]
)
def test_dimension_load_merges_or_overwrites(spark, warehouse, keep_stored, codes):
    for carrier in ("QA", "QB"):
        key_counts = lazy_key_counts(
            make_df(spark, FLIGHT_RECORDS, [make_flight(op_unique_carrier=carrier)])
        )
        with ScratchDir(spark) as scratch:
            DimensionLoader(warehouse, key_counts, scratch, keep_stored).load_airlines(
                lookups(spark).airlines
            )
    assert collect_sorted_rows(warehouse.airlines.read(), "airline_code") == codes


@pytest.mark.parametrize(
    ("most", "parses", "join"),
    [(100, False, "ShuffledHashJoin"), (0, True, "SortMergeJoin")],
)
def test_uses_date_lookup_and_weather_hash_join_within_size_limits(
    warehouse, settings, monkeypatch, written_plans, most, parses, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    for name, value in {
        "MAX_LOOKUP_ROWS": most,
        "MAX_HASHED_HOURS_PER_TASK": most,
        "MIN_HASHED_HOURS": 1,
    }.items():
        monkeypatch.setattr(f"flightmart.plans.load.{name}", value)
    with ScratchDir(warehouse.spark) as scratch:
        # Materialize to disk: Spark would parse in-memory rows during planning, hiding the parsing from the plan.
        records_df = scratch.keep(
            make_df(warehouse.spark, FLIGHT_RECORDS, FLIGHT_BATCH)
        )
        load_records(warehouse, records_df, lookups(warehouse.spark))
    assert_batch_is_loaded(warehouse)
    facts_df = warehouse.facts.read().selectExpr(
        "flight_id", "flight_date", "temperature_c is not null"
    )
    assert collect_sorted_rows(facts_df) == [
        (1, DEFAULT_DATE, True),
        (2, DEFAULT_DATE, True),
        (3, DEFAULT_DATE, True),
        (4, date(2022, 7, 4), False),
    ]
    (plan,) = (
        plan
        for path, plan in written_plans.items()
        if path.startswith(warehouse.facts.path)
    )
    assert ("regexp_replace" in plan) == parses
    assert re.findall(r"(\w+Join) .*\[airport_iata#", plan) == [join]
