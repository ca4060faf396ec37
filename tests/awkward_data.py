"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately malformed CSV lines and JSON bodies.
"""

import random
from datetime import date
from decimal import Decimal
from math import nan

from flightmart.schemas import DELAY_CAUSES, FLIGHT_FIELDS
from tests.builders import (
    DEFAULT_DATE,
    airline,
    airport,
    make_airport_dim_row,
    make_bbox_ring,
    fact,
    make_flight,
    make_flight_csv,
    make_hourly_response_body,
    make_ledger_entry,
    make_response,
    make_ring,
    make_weather_observation,
    make_timezone,
)

# Holidays (including one observed across a year boundary), a daylight saving transition, and nearby dates.
DAYS = [
    date(2021, 12, 31),
    date(2022, 3, 13),
    date(2022, 7, 4),
    DEFAULT_DATE,
    date(2023, 7, 8),
    date(2020, 6, 19),
]
AIRPORT_CODES = [
    "AAA",
    "AAA",
    "AAA",
    " aaa\t",
    "BBB",
    "bbb ",
    "CCC",
    "PRI",
    "NAN",
    "GUM",
    "NOC",
    "OLD",
    "",
    None,
]
GOOD_FILES = ["A 1.csv", "a%20[b]{c}*.csv", "b=é+.csv", "loaded.csv"]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "flight_records": _make_flight_records(rng),
        "flight_csv_lines": _make_flight_lines(),
        "airline_directory": _make_airline_rows(),
        "airport_directory": _make_airport_rows(),
        "zone_polygons": _make_timezone_rows(),
        "weather_hourly": _make_weather_rows(rng),
        "weather_responses": _make_response_rows(),
        "stored_flights": _make_fact_rows(rng),
        "stored_airlines": [
            {"airline_code": code, "airline_name": name}
            for code, name in [
                ("QA", "Twin Air"),
                ("QB", "Quail Air"),
                ("qa", "Twin Air"),
                ("RE", "Retired"),
            ]
        ],
        "stored_airports": [
            make_airport_dim_row("AAA"),
            make_airport_dim_row(
                "BBB",
                city=None,
                state=None,
                airport_name=None,
                latitude=None,
                timezone=None,
            ),
            make_airport_dim_row("OLD", state="X ", airport_type="medium_airport"),
            make_airport_dim_row("éa"),
            make_airport_dim_row(""),
        ],
        "load_log": [
            make_ledger_entry("loaded.csv", records=None),
            make_ledger_entry("old.csv", records=3),
            make_ledger_entry("A 1.csv", "ERROR", 0),
            make_ledger_entry("b=é+.csv", None),
            make_ledger_entry("x_faulty.csv", "success"),
            make_ledger_entry("nowhere.csv", records=0),
        ],
    }


def _make_flight_records(rng: random.Random) -> list[dict]:
    def make_edge_case_flight(source_file: str, line_no: int) -> dict:
        day = rng.choice(DAYS)
        date_strings = [
            f"{day}",
            f" {day}\t",
            f"{day.month}/{day.day}/{day.year} 12:00:00 AM",
            f"{day:%m/%d/%Y}",
        ]
        return make_flight(
            source_file,
            line_no,
            fl_date=rng.choice(date_strings),
            op_unique_carrier=rng.choice(["QA", " qa", "QB\u3000", "NW", None]),
            origin=rng.choice(AIRPORT_CODES),
            dest=rng.choice([*AIRPORT_CODES, "ARR"]),
            origin_city_name=rng.choice([" Alton/Bolton , XA", "Guam", ", XA", None]),
            crs_dep_time=rng.choice(
                [None, -5, 59, 230, 930, 930, 1000, 2359, 2400, 2500]
            ),
            arr_delay=rng.choice([None, nan, -7.0, 15.0, 15.5, 240.0]),
            dep_delay=rng.choice([None, nan, -1.0, 30.0]),
            weather_delay=rng.choice([None, nan, 12.0]),
            cancelled=rng.choice([0.0, 0.0, None, nan, 0.9, 1.0, -2.0]),
            diverted=rng.choice([0.0, None, 1.0]),
            cancellation_code=rng.choice([None, "A", "a", " B", "C", "D", "E", ""]),
        )

    line_numbers = [-3, 0, *range(2, 60), 70_000, 5_000_000_000]
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "13/1/2022",
        "2022-7-5",
        "2022-07-05T10:00",
        "7/5/22",
        "2022-07-05\t9:00",
    ]
    records = [
        *(
            make_edge_case_flight(name, line_no)
            for name in GOOD_FILES
            for line_no in line_numbers
        ),
        make_flight(
            "c_all_rejected.csv",
            origin="GUM",
            op_unique_carrier="ZZ",
            cancellation_code="AB",
        ),
        *(
            make_flight("x_faulty.csv", line_no, fl_date=text)
            for line_no, text in enumerate(invalid_dates)
        ),
        *(
            make_flight("y.csv", n, op_unique_carrier=code)
            for n, code in enumerate(["ZZ", "BL", "LNG", "RE", "QA"])
        ),
        make_flight("y.csv", 10, cancellation_code=" AB "),
        make_flight("y.csv", 11, crs_dep_time=1500),
        make_flight("z_waiting.csv", 2, fl_date="0001-01-01"),
        make_flight("z_waiting.csv", 3, fl_date="12/31/9999"),
    ]
    rng.shuffle(records)
    return records


def _make_flight_lines() -> list[dict]:
    columns = list(FLIGHT_FIELDS)
    header, line = make_flight_csv([make_flight()]).splitlines()
    numeric_strings = ["0605", " -5 ", "1.00", "+7.", ".5", "99999999999", "NA", "nan"]
    edge_case_flights = [
        make_flight(crs_dep_time=text, arr_delay=text) for text in numeric_strings
    ]
    lines_by_file = {
        "a plain.csv": [
            header,
            line,
            line,
            "",
            "2022-07-05,QA,AAA,N/A,BBB",
            f"{line},more,fields",
        ],
        "b_é[1].csv": (
            "\ufeff"
            + make_flight_csv(edge_case_flights, ["zeta", *reversed(columns), "alpha"])
        ).splitlines(),
        "c_quotes.csv": make_flight_csv(
            [make_flight(origin="CCC", origin_city_name='""Big"", Town ' * 3000)]
        ).splitlines(),
        "d_header_only.csv": [header],
        "e_bad_number.csv": make_flight_csv(
            [make_flight(distance="12 mi"), make_flight(air_time=" "), make_flight()]
        ).splitlines(),
        "f_no_dest.csv": make_flight_csv(
            [make_flight(taxi_in="?")], [name for name in columns if name != "dest"]
        ).splitlines(),
        "g_waiting.csv": [header, line],
    }
    return [
        {"file_name": name, "line_no": 5 + 2 * index, "line_text": text}
        for name, lines in lines_by_file.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


def _make_airline_rows() -> list[dict]:
    entries = [
        ("QA", None),
        (" qa ", '  Quill "Air" ^ Co\t'),
        ("QA", "Later Name"),
        ("QB", "Quail Air"),
        ("NW", "Née\r\nWings " * 20),
        ("BL", "  "),
        ("BL", "Named Too Late"),
        ("LNG", "Long Code"),
        (None, "No Code"),
        ("NA", "N/A"),
    ]
    return [
        airline(line_no, code, name) for line_no, (code, name) in enumerate(entries)
    ][::-1]


def _make_airport_rows() -> list[dict]:
    entries = [
        ("AAA", {"latitude_deg": nan}),
        ("aaa ", {"airport_name": 'First "usable",\nrow', "latitude_deg": 35.0000005}),
        ("AAA", {"airport_name": "Second usable row"}),
        ("BBB", {"iso_region": "US", "airport_name": None, "longitude_deg": -99.0}),
        ("CCC", {"iso_region": "US-U-A", "latitude_deg": 32.0, "longitude_deg": -92.0}),
        (
            "PRI",
            {
                "iso_country": "PR",
                "iso_region": "PR-U-A",
                "latitude_deg": 30.0,
                "longitude_deg": -100.0,
            },
        ),
        (
            "NAN",
            {
                "iso_region": None,
                "airport_type": "",
                "latitude_deg": 1e-7,
                "longitude_deg": 180.0,
            },
        ),
        ("GUM", {"iso_country": "GU"}),
        ("NOC", {"longitude_deg": None, "airport_type": None}),
        ("NOC", {"iso_country": None}),
        ("ARR", {"latitude_deg": 40.0, "municipality": "x" * 101}),
        ("", {}),
        ("\t", {}),
        (None, {"latitude_deg": -90.0}),
    ]
    return [
        airport(line_no, code, **overrides)
        for line_no, (code, overrides) in enumerate(entries)
    ][::-1]


def _make_timezone_rows() -> list[dict]:
    zone_with_hole = make_timezone(
        "Plains/Central",
        make_bbox_ring(-100, 30, -90, 40),
        make_bbox_ring(-93, 31, -91, 33),
    )
    return [
        zone_with_hole,
        zone_with_hole,
        make_timezone(
            "Plains/Arrow", make_ring((-101, 33), (-96, 35), (-101, 37), (-99.5, 35))
        ),
    ]


def _make_weather_rows(rng: random.Random) -> list[dict]:
    observations = [
        make_weather_observation(
            line_no,
            rng.choice(["AAA", "AAA", " aaa", "BBB ", "NA"]),
            rng.choice(DAYS),
            rng.choice([0, 1, 2, 9, 10, 23]),
            temperature_2m=rng.choice([None, nan, -0.05, 21.25, 999.94]),
            precipitation=rng.choice([0.0, 0.0, 1.005, 1e-5]),
            weathercode=rng.choice(
                [None, nan, -1.0, 0.5, 3.9, 20.0, 61.0, 61.0, 80.0, 95.0, 99.9, 100.0]
            ),
        )
        for line_no in range(1, 200)
    ]
    return [
        *observations,
        make_weather_observation(200, hour=15, temperature_2m=999.95),
        make_weather_observation(201, hour=15),
    ][::-1]


def _make_response_rows() -> list[dict]:
    nine_am = "2022-07-05T09:00"
    ten_am = "2022-07-05T10:00"
    bodies = [
        make_hourly_response_body(
            [nine_am, ten_am, nine_am, "2022-07-05T09:30"],
            temperature_2m=[1, 2.5, 3, 4],
            weathercode=[0, 1, 2, 3],
        ),
        make_hourly_response_body(
            [ten_am, "2022-03-13T02:00", "2031-01-01T00:00"],
            precipitation=[None, 1e-4, 2],
            weathercode=None,
        ),
        make_hourly_response_body([], temperature_2m=[]),
        make_hourly_response_body([nine_am], temperature_2m=[]),
        make_hourly_response_body([nine_am], temperature_2m=["1.5"]),
        make_hourly_response_body([nine_am], temperature_2m=7),
        make_hourly_response_body([nine_am, None]),
        make_hourly_response_body(["2022-07-05T24:00"]),
        make_hourly_response_body(["2022-02-30T01:00"]),
        make_hourly_response_body(["2022-07-05 09:00"]),
        {"hourly": {}},
        {"hourly": []},
        {"hourly": None, "reason": 'No "grid" cell'},
        {"error": True, "reason": 429},
        {},
        '{"hourly": {"time": ["2022-07-05T09:00"]}} and more',
        '{"hourly": {"time": ["2022-07-05T09:00"',
        "[{}]",
        "null",
        "<html>Try later</html>",
        "",
        None,
    ]
    responses = [
        make_response(response_id, body, "BBB")
        for response_id, body in enumerate(bodies)
    ]
    return [
        *responses,
        responses[0],
        responses[-1],
        make_response(50, bodies[0], " aaa"),
        make_response(51, bodies[1], "CCC"),
    ]


def _make_fact_rows(rng: random.Random) -> list[dict]:
    airport_codes = ["AAA", "AAA", "AAA", "BBB", "BBB", "OLD", "aaa", "XXX", None]
    return [
        fact(
            3 * index,
            source_file=rng.choice(["old.csv", "loaded.csv", "A 1.csv", "stray.csv"]),
            airline_code=rng.choice(["QA", "QA", "QB", "qa", "XX", None]),
            origin_airport_code=rng.choice(airport_codes),
            dest_airport_code=rng.choice(airport_codes),
            flight_date=rng.choice([*DAYS, date(2022, 7, 11), date(2024, 6, 19), None]),
            weather_category_id=rng.choice([0, 1, 2, 5, 11, 13, -1, None]),
            arr_delay=rng.choice([None, -20.0, 0.0, 15.0, 16.0, 300.5]),
            dep_delay=rng.choice([None, -3.0, 45.0]),
            distance=rng.choice([None, -1.0, 0.0, 250.0, 700.0]),
            time_block=rng.choice(["Night", "Morning", "Evening", "evening", None]),
            cancellation_code=rng.choice([None, "A", "AB"]),
            cancellation_reason=rng.choice([None, "Carrier", "Weather", "weather"]),
            temperature_c=rng.choice([None, Decimal("-999.9"), Decimal("0.1")]),
            **{
                flag: rng.choice([0, 0, 1, None])
                for flag in ("cancelled", "diverted", "is_delayed")
            },
            **{
                cause: rng.choice([None, 0.0, 0.0, 0.0, 20.0]) for cause in DELAY_CAUSES
            },
        )
        for index in range(400)
    ]
