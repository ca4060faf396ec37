"""Boundary tests for column expressions, with hand-computed expected values."""

from datetime import date, timedelta
from math import nan

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from flightmart.functions import dates, flights, holidays, numbers, text, weather
from flightmart.warehouse.dates import build_dim_date, build_holiday_calendar
from tests.builders import make_df, collect_sorted_rows

JULY_4 = date(2022, 7, 4)

CASES = [
    (
        text.normalize_code,
        "string",
        {" jfk ": "JFK", "aa\t": "AA", " a b\u3000": "A B", " ": "", None: None},
    ),
    (
        text.city_name,
        "string",
        {
            "Dallas/Fort Worth, TX": "Dallas/Fort Worth",
            " Guam ": "Guam",
            ",x": "",
            None: None,
        },
    ),
    (
        text.state_code,
        "string",
        {
            "US-CA": "CA",
            "PR-U-A": "PR",
            "US-U-A": "U",
            "US": None,
            "US-": "",
            None: None,
        },
    ),
    (
        text.strip_us_prefix,
        "string",
        {"US-CA": "CA", "PR-U-A": "PR-U-A", "US-US-X": "X", "US": "US", None: None},
    ),
    (
        text.stored_length,
        "string",
        {"ab  ": 2, " ab": 3, "a\t": 2, "é😀": 2, None: None},
    ),
    (numbers.nan_to_null, "double", {nan: None, 0.0: 0.0, None: None}),
    (
        dates.parse_flight_date,
        "string",
        dict.fromkeys(
            [
                "2022-07-04",
                "7/4/2022",
                "07/04/2022",
                "7/4/2022 12:00:00 AM",
                " 2022-07-04\n",
            ],
            JULY_4,
        )
        | dict.fromkeys(
            [
                "2022-7-4",
                "7/4/22",
                "2022-07-04T09:00",
                "x 2022-07-04",
                "2022",
                "٧/٤/٢٠٢٢",
                "",
                None,
            ]
        )
        | {
            "2/29/2024": date(2024, 2, 29),
            "2/29/2023": None,
            "13/1/2022": None,
            "0000-01-01": None,
        },
    ),
    (
        flights.departure_hour,
        "int",
        {None: 0, 59: 0, 2400: 0, 2459: 0, -5: 0, 600: 6, 2359: 23, 2500: 23},
    ),
    (
        flights.time_block,
        "int",
        {
            0: "Night",
            5: "Night",
            6: "Morning",
            11: "Morning",
            12: "Afternoon",
            17: "Afternoon",
            18: "Evening",
        },
    ),
    (
        flights.as_flag,
        "double",
        {0.0: 0, 0.99: 0, -0.5: 0, None: 0, 1.0: 1, -1.0: 1, 1e300: 1},
    ),
    (
        flights.cancellation_reason,
        "string",
        {"C": "National Air System", "a": None, " A": None, "E": None},
    ),
    (
        weather.weather_category_id,
        "double",
        {
            0: 0,
            -0.9: 0,
            -1: 1,
            -1e300: 1,
            3.9: 1,
            4: 2,
            48: 2,
            49: 3,
            76: 8,
            87: 11,
            99.9: 12,
            100: None,
            None: None,
        },
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "sql_type", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_boundary_cases(spark, settings, function, sql_type, expected, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    input_df = make_df(spark, {"value": sql_type}, [(value,) for value in expected])
    assert [
        result for (result,) in input_df.select(function(F.col("value"))).collect()
    ] == list(expected.values())


def test_parses_custom_date_formats(spark):
    input_df = make_df(
        spark,
        {"text": "string"},
        [("04.07.2022",), ("20220704",), ("04x07x2022",), ("7/4/2022",)],
    )
    parsed_df = input_df.select(
        dates.parse_flight_date("text", ["dd.MM.yyyy", "yyyyMMdd"])
    )
    assert [day for (day,) in parsed_df.collect()] == [JULY_4, JULY_4, None, None]


def test_flags_delays_over_15_minutes_unless_cancelled(spark):
    input_df = make_df(
        spark,
        {"cancelled": "int", "delay": "double"},
        [(0, 15), (0, 15.1), (0, None), (1, 90)],
    )
    flags_df = input_df.select(flights.is_delayed(F.col("cancelled"), F.col("delay")))
    assert [flag for (flag,) in flags_df.collect()] == [0, 1, 0, None]


def test_calendar_attributes(spark):
    dates_df = make_df(
        spark,
        {"flight_date": "date"},
        [(date(2022, 7, 2),), (JULY_4,), (JULY_4,), (None,)],
    )
    assert collect_sorted_rows(build_dim_date(dates_df)) == [
        (date(2022, 7, 2), 2022, 3, 7, "Saturday", 1, 0),
        (JULY_4, 2022, 3, 7, "Monday", 0, 1),
    ]


def test_custom_holiday_calendar_overrides_federal_holidays(spark):
    dates_df = make_df(
        spark, {"flight_date": "date"}, [(JULY_4,), (date(2022, 7, 25),)]
    )
    local_holidays_df = make_df(
        spark, {"holiday_date": "date"}, [(date(2022, 7, 25),)] * 2
    )
    assert collect_sorted_rows(
        build_dim_date(dates_df, local_holidays_df), "flight_date", "is_us_holiday"
    ) == [
        (JULY_4, 0),
        (date(2022, 7, 25), 1),
    ]


def test_observed_holidays_match_pandas_calendar_over_fifty_years(spark):
    start_date = date(1990, 1, 1)
    end_date = date(2039, 12, 31)
    date_rows = [
        (start_date + timedelta(offset),)
        for offset in range((end_date - start_date).days + 1)
    ]
    dates_df = make_df(spark, {"flight_date": "date"}, date_rows)
    holiday_dates = {
        day
        for (day,) in dates_df.where(
            holidays.is_federal_holiday(F.col("flight_date"))
        ).collect()
    }
    assert {day for day in holiday_dates if day.weekday() < 5} == set(
        USFederalHolidayCalendar().holidays(start_date, end_date).date
    )
    assert collect_sorted_rows(build_holiday_calendar(dates_df), "holiday_date") == [
        (day,) for day in sorted(holiday_dates)
    ]


def test_new_years_day_can_be_observed_in_previous_year(spark):
    calendar_df = build_holiday_calendar(
        make_df(spark, {"flight_date": "date"}, [(date(2021, 3, 1),)])
    )
    assert collect_sorted_rows(calendar_df)[-3:] == [
        (date(2021, 12, 24), "Christmas Day", True),
        (date(2021, 12, 25), "Christmas Day", False),
        (date(2021, 12, 31), "New Year's Day", True),
    ]
