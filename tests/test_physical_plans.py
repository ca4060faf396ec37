"""Tests that physical plans scale: they prune scans, split skewed keys and run entirely in the JVM."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from flightmart.catalog import all_queries
from flightmart.schemas import FLIGHT_RECORDS, HOUR_KEY, WEATHER_HOURLY
from flightmart.sources.dataset import read_table, read_tables
from flightmart.sources.flight_files import read_flight_files
from flightmart.sources.scratch import ScratchDir
from flightmart.sql_definitions import get_query_sql
from flightmart.warehouse.airports import filter_usable_airports
from flightmart.warehouse.facts import (
    filter_accepted_flights,
    build_fact_flights,
    clean_flights,
    build_departure_weather,
)
from flightmart.warehouse.star import StarSchema
from flightmart.weather.matching import busy_hours, join_weather
from tests.builders import (
    make_flight,
    make_flight_csv,
    make_df,
    lookups,
    collect_sorted_rows,
    make_weather_observation,
)
from tests.sql_check import assert_matches_sql, assert_tables_equal

QUERIES = all_queries()
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def scans(spark, settings, monkeypatch) -> list[str]:
    """Capture the file scans in the plan of every write, collect and count run during the test."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    captured_scans = []

    def patch_action(cls: type, action: str, get_df) -> None:
        original_action = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            captured_scans.extend(re.findall(r"Format: \w+, Location: [^\]]*", plan))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("parquet", "csv"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    for action in ("collect", "count"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    return captured_scans


def with_skewed_key(df: DataFrame, id_col: str, **hot_values) -> DataFrame:
    """Assign the same key to most rows, across enough map tasks that the skewed shuffle partition can be split."""
    is_hot = F.col(id_col) % 4 > 0
    skewed_columns = {
        name: F.when(is_hot, value).otherwise(F.col(name))
        for name, value in hot_values.items()
    }
    return df.withColumns(skewed_columns).repartition(8, id_col)


def test_fact_build_splits_skewed_airport_and_hour_keys(spark, settings, larger_data):
    settings(SKEW_JOIN_CONF)
    flights, airport_directory = read_tables(
        spark, larger_data, "flight_records", "airport_directory"
    )
    hourly_weather = build_departure_weather(
        read_table(spark, larger_data, "weather_hourly")
    )
    airports = filter_usable_airports(airport_directory)
    (hub,) = airports.first()
    skewed = with_skewed_key(
        flights, "line_no", origin=hub, dest=hub, fl_date="2022-07-04", crs_dep_time=900
    )
    plan = get_final_plan(
        build_fact_flights(
            clean_flights(skewed), airports, hourly_weather, ScratchDir(spark)
        )
    )
    assert re.findall(
        r"SortMergeJoin\(skew=true\) \[(\w+)_airport_code#\d+\]", plan
    ) == ["dest", "origin"]
    assert re.search(r"SortMergeJoin.* _salt#", plan)


def test_airport_joins_do_not_broadcast_column_pruned_flights(spark, sample_data):
    flights, airport_directory = read_tables(
        spark, sample_data, "flight_records", "airport_directory"
    )
    plan = get_final_plan(
        filter_accepted_flights(
            clean_flights(flights), filter_usable_airports(airport_directory)
        ).select("line_no")
    )
    assert re.findall(r"(\w+), Build(\w+)", plan) == [("LeftSemi", "Right")] * 2


def test_star_join_splits_skewed_airport_key(spark, settings, larger_data):
    settings(SKEW_JOIN_CONF)
    facts, airports = read_tables(
        spark, larger_data, "stored_flights", "stored_airports"
    )
    star = StarSchema(
        with_skewed_key(facts, "flight_id", origin_airport_code="HUB"),
        airports=airports,
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        star.view(["origin_state"], carry=["flight_id"])
    )


def test_fact_row_number_window_is_partitioned_by_file_and_block(spark, sample_data):
    flights, airport_directory = read_tables(
        spark, sample_data, "flight_records", "airport_directory"
    )
    hourly_weather = build_departure_weather(
        read_table(spark, sample_data, "weather_hourly")
    )
    plan = get_plan(
        build_fact_flights(
            clean_flights(flights),
            filter_usable_airports(airport_directory),
            hourly_weather,
            ScratchDir(spark),
        )
    )
    assert re.findall(
        r"row_number\(\) windowspecdefinition\((\w+)#\d+, (\w+)#", plan
    ) == [("source_file", "block")]


def test_running_sum_is_partitioned_by_region_for_sparse_line_numbers(spark):
    line_numbers = [-5, *range(0, 10**7, 10**5), *range(10**12, 10**14, 10**12)]
    flights = make_df(
        spark, FLIGHT_RECORDS, [make_flight(line_no=n) for n in line_numbers]
    )
    lookup_tables = lookups(spark)
    inputs = (
        clean_flights(flights),
        filter_usable_airports(lookup_tables.airports),
        build_departure_weather(lookup_tables.weather),
    )
    facts = build_fact_flights(*inputs, ScratchDir(spark))
    assert collect_sorted_rows(facts, "flight_id", "line_no") == list(
        enumerate(line_numbers, start=1)
    )
    assert set(
        re.findall(r"sum\(rows#\w+\) windowspecdefinition\((\w+)#", get_plan(facts))
    ) == {"_region"}


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("initial_load", "flight_records", 4),
        ("incremental_load", "stored_flights", 2),
        ("fact_flights_build", "flight_records", 2),
        ("weather_prepare", "weather_responses", 1),
        ("input_profile", "weather_hourly", 4),
    ],
)
def test_job_stays_within_scan_limit_for_large_input(
    spark, sample_data, scans, name, table, most
):
    QUERIES[name](spark, sample_data)
    assert 0 < sum(f"{table}.parquet" in scan for scan in scans) <= most


def test_flight_csv_is_scanned_once(spark, tmp_path, scans):
    (tmp_path / "a.csv").write_text(make_flight_csv([make_flight()]))
    with ScratchDir(spark) as scratch:
        assert (
            read_flight_files(str(tmp_path), ["a.csv"], scratch).flights().count() == 1
        )
    assert sum(scan.startswith("Format: Text") for scan in scans) == 1


@pytest.mark.parametrize(
    ("name", "parses"), [("weather_flatten", 1), ("weather_response_failures", 2)]
)
def test_response_json_is_reparsed_only_on_failure(spark, sample_data, name, parses):
    assert (
        len(
            re.findall(
                "from_json|JsonToStructsEvaluator",
                get_plan(QUERIES[name](spark, sample_data)),
            )
        )
        == parses
    )


@pytest.mark.parametrize(
    "name",
    ["incremental_load", "flight_csv_read", "airport_time_zones", "weather_prepare"],
)
def test_results_do_not_depend_on_broadcast_joins_or_ansi_mode(
    spark, settings, odd_data, name
):
    settings(
        {
            **SKEW_JOIN_CONF,
            "spark.sql.ansi.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, odd_data), get_query_sql(QUERIES[name]), odd_data
    )


def test_cube_slice_pushes_down_filters(spark, settings, sample_data):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_plan(QUERIES["cube_slice"](spark, sample_data), "formatted"),
        )
    )
    assert "GreaterThanOrEqual(flight_date,2023-01-01)" in pushed_filters
    assert "EqualTo(airport_type,large_airport)" in pushed_filters


def test_cube_query_prunes_unused_dimensions_and_columns(spark, sample_data):
    plan = get_plan(QUERIES["cube_time_pivot"](spark, sample_data), "formatted")
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<flight_date:date,dep_delay:double,time_block:string>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "audit_fact_rules",
        "cube_subtotals",
        "holiday_effect",
        "orphan_facts",
        "star_view",
    ],
)
def test_facts_are_scanned_once(spark, sample_data, name):
    assert (
        get_plan(QUERIES[name](spark, sample_data), "formatted").count(
            "stored_flights.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "flight_csv_read",
        "flight_clean",
        "airline_weather_delays",
        "weather_flatten",
        "star_view",
        "audit_fact_rules",
    ],
)
def test_plan_fits_jit_limit_and_avoids_broadcasts_cross_joins_and_python_udfs(
    spark, settings, sample_data, name
):
    settings({**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"})
    df = QUERIES[name](spark, sample_data)
    assert not re.search("Broadcast|Cartesian|Python", get_plan(df))
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_plan(df, "codegen"))))
        < 8000
    )


@pytest.mark.parametrize("hot_origin", ["HUB", None])
def test_salting_balances_skewed_hour_without_aqe_and_preserves_results(
    spark, settings, hot_origin
):
    settings({**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"})
    uniform_flights = spark.range(60_000).selectExpr(
        "id line_no",
        "concat('A', id % 500) origin_airport_code",
        "date'2022-07-04' flight_date",
        "9 dep_hour",
    )
    skewed_flights = with_skewed_key(
        uniform_flights, "line_no", origin_airport_code=hot_origin
    )
    weather = make_df(
        spark,
        WEATHER_HOURLY,
        [
            make_weather_observation(1, code, date(2022, 7, 4))
            for code in ("HUB", "HUB", "A4")
        ],
    )
    hourly_weather = weather.select(*HOUR_KEY, "temperature_2m")
    hot_keys = busy_hours(skewed_flights)
    assert len(hot_keys) == 1 and busy_hours(uniform_flights) == []

    salted = join_weather(skewed_flights, hourly_weather, busy=hot_keys)
    assert_tables_equal(
        salted.toArrow(), join_weather(skewed_flights, hourly_weather).toArrow()
    )
    partition_sizes = [
        row_count
        for _, row_count in salted.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
