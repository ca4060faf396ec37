"""Tests for cube requests and materialized aggregates."""

from datetime import date

import pytest

from flightmart.cube.measures import MEASURES
from flightmart.cube.requests import (
    CubeRequest,
    cube_grouping_sets,
    evaluate_request,
    rollup_grouping_sets,
)
from flightmart.cube.storage import (
    ROLE_KEY,
    SUMMARY_KEY,
    process_cube,
    refresh_daily_summary,
)
from flightmart.schemas import DIM_AIRPORT, FACT_FLIGHTS
from flightmart.sources.table import Table
from flightmart.warehouse.dates import build_dim_date
from flightmart.warehouse.star import ATTRIBUTES, StarSchema, read_star_schema
from tests.builders import make_airport_dim_row, fact, make_df, collect_sorted_rows
from tests.sql_check import assert_tables_equal


@pytest.fixture
def star(spark) -> StarSchema:
    origins = ["AAA", "BBB", "BBB", "XXX", "XXX", None, None]
    facts = [
        fact(n, origin_airport_code=code, flight_date=date(2022, 7, n + 1))
        for n, code in enumerate(origins)
    ]
    airports = [make_airport_dim_row("AAA"), make_airport_dim_row("BBB", state=None)]
    return StarSchema(
        make_df(spark, FACT_FLIGHTS.columns, facts),
        airports=make_df(spark, DIM_AIRPORT.columns, airports),
    )


def test_rollup_distinguishes_subtotal_unknown_member_and_null_attribute(star):
    request = CubeRequest(
        by=["origin_state"],
        measures=["flights"],
        levels=rollup_grouping_sets(["origin_state"]),
    )
    assert collect_sorted_rows(evaluate_request(star, request)) == [
        ("Unknown", False, 4),
        ("XA", False, 1),
        (None, False, 2),
        (None, True, 7),
    ]


@pytest.mark.parametrize(
    ("where", "flights"),
    [
        ({"origin_state": "Unknown"}, 4),
        ({"origin_state": None}, 2),
        ({"origin_state": ["XA", None]}, 3),
        ({"origin_state": []}, 0),
        (
            {
                "flight_date": {"low": "2022-07-02", "high": "2022-07-04"},
                "is_weekend": 0,
            },
            1,
        ),
        ({"year": [2021, 2023]}, 0),
        ({"year": [2022, None]}, 7),
        ({"year": {"low": 2020, "high": 2022}}, 7),
        ({"day_of_week": "Monday", "wmo_code_to": 3, "dep_hour": 9}, 1),
    ],
)
def test_filters(star, where, flights):
    assert collect_sorted_rows(
        evaluate_request(
            star, CubeRequest.from_dict({"measures": ["flights"], "where": where})
        )
    ) == [(flights,)]


@pytest.mark.parametrize(
    "request_",
    [
        {"by": ["colour"]},
        {"where": {"colour": "red"}},
        {"by": ["airline_name"]},
        {"by": ["year", "year"]},
        {"measures": ["is_delayed"]},
        {"measures": []},
        {"by": ["year"], "levels": [["month"]]},
        {"by": ["year"], "levels": [[], []]},
    ],
)
def test_rejects_invalid_request(star, request_):
    with pytest.raises(ValueError):
        evaluate_request(star, CubeRequest.from_dict(request_))


def test_each_grouping_set_sums_to_grand_total(spark, odd_data):
    group_columns = ["airline_name", "dest_city", "is_us_holiday"]
    star = read_star_schema(spark, odd_data)
    cube_df = evaluate_request(
        star, CubeRequest(by=group_columns, levels=cube_grouping_sets(group_columns))
    )
    grouping_set_totals = (
        cube_df.groupBy(*(f"all_{name}" for name in group_columns))
        .sum(*MEASURES)
        .collect()
    )
    grand_total = pytest.approx(tuple(evaluate_request(star, CubeRequest()).first()))
    assert [row[len(group_columns) :] for row in grouping_set_totals] == [
        grand_total
    ] * 8


def test_processed_cube_and_prebuilt_date_dimension_match_fact_table_results(
    spark, odd_data, tmp_path
):
    star = read_star_schema(spark, odd_data)
    request = CubeRequest(by=ATTRIBUTES)
    expected = evaluate_request(star, request).toArrow()
    star_with_dates = StarSchema(
        star.facts, star.airlines, star.airports, build_dim_date(star.facts)
    )
    for source in (star_with_dates, process_cube(star, Table(spark, str(tmp_path)))):
        assert_tables_equal(evaluate_request(source, request).toArrow(), expected)


def test_coarse_grained_cube_rejects_time_of_day_request(spark, odd_data, tmp_path):
    coarse_cube = process_cube(
        read_star_schema(spark, odd_data), Table(spark, str(tmp_path)), ROLE_KEY
    )
    with pytest.raises(ValueError, match="processed without"):
        evaluate_request(coarse_cube, CubeRequest(by=["time_block"]))


def test_incremental_refresh_with_overlapping_batches_matches_full_refresh(
    spark, odd_data, tmp_path
):
    facts_df = read_star_schema(spark, odd_data).facts
    full_summary = Table(spark, str(tmp_path / "at_once"))
    incremental_summary = Table(spark, str(tmp_path / "stepwise"))
    refresh_daily_summary(full_summary, facts_df)
    assert refresh_daily_summary(
        incremental_summary, facts_df.where("source_file >= 'old.csv'")
    ) == ["old.csv", "stray.csv"]
    assert refresh_daily_summary(
        incremental_summary, facts_df.where("source_file <= 'old.csv'")
    ) == ["A 1.csv", "loaded.csv"]
    assert refresh_daily_summary(incremental_summary, facts_df) == []
    assert_tables_equal(
        *(
            table.read().select(*SUMMARY_KEY, *MEASURES).toArrow()
            for table in (incremental_summary, full_summary)
        )
    )
