"""Tests for reading and writing delimited text files. The malformed files are synthetic."""

import gzip
import json
from datetime import date, datetime
from math import nan

import pytest

from flightmart.schemas import (
    AIRLINE_DIRECTORY,
    AIRPORT_DIRECTORY,
    FLIGHT_FIELDS,
    FLIGHT_LINES,
    WEATHER_HOURLY,
)
from flightmart.sources import delimited
from flightmart.sources.flight_files import (
    list_flight_files,
    parse_flight_lines,
    read_flight_files,
)
from flightmart.sources.scratch import ScratchDir
from flightmart.sources.zones import read_zones
from tests import awkward_data
from tests.builders import (
    airline,
    airport,
    make_bbox_ring,
    make_flight,
    make_flight_csv,
    make_df,
    collect_sorted_rows,
    make_weather_observation,
)


def test_csv_round_trip_handles_special_characters_and_null_markers(spark, tmp_path):
    names = [
        " padded\t",
        'say "hi"',
        '"',
        "a^b,c",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "#1",
        "é😀",
        " ",
        "na",
    ]
    null_markers = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", None]
    rows = [
        airline(line_no, "QA", name)
        for line_no, name in enumerate(names + null_markers)
    ]
    delimited.export_csv(make_df(spark, AIRLINE_DIRECTORY, rows), str(tmp_path), "^")
    result_df = delimited.read_airline_directory(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "line_no", "airline_name") == list(
        enumerate(names + [None] * len(null_markers))
    )


def test_csv_round_trip_preserves_coordinate_precision(spark, tmp_path):
    latitudes = [0.1 + 0.2, -89.99999999999999, 5e-324, nan]
    rows = [
        airport(line_no, "AAA", latitude_deg=value)
        for line_no, value in enumerate(latitudes)
    ]
    delimited.export_csv(make_df(spark, AIRPORT_DIRECTORY, rows), str(tmp_path))
    result_df = delimited.read_airport_directory(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "line_no", "latitude_deg") == list(
        enumerate([*latitudes[:-1], None])
    )


def test_csv_round_trip_preserves_timestamp_in_session_timezone_dst_gap(
    spark, tmp_path
):
    dst_gap_row = make_weather_observation(
        1,
        day=date(2022, 3, 13),
        hour=2,
        observation_datetime=datetime(2022, 3, 13, 2, 30, 0, 1),
    )
    delimited.export_csv(make_df(spark, WEATHER_HOURLY, [dst_gap_row]), str(tmp_path))
    assert delimited.read_weather(spark, str(tmp_path)).toArrow().to_pylist() == [
        dst_gap_row
    ]


def test_reads_latest_complete_export(spark, tmp_path):
    for code in ("Q1", "Q2"):
        delimited.export_csv(
            make_df(spark, AIRLINE_DIRECTORY, [airline(1, code)]), str(tmp_path), "^"
        )
    (tmp_path / "export-000003").mkdir()
    assert collect_sorted_rows(
        delimited.read_airline_directory(spark, str(tmp_path)), "iata_code"
    ) == [("Q2",)]
    delimited.export_csv(make_df(spark, AIRLINE_DIRECTORY, []), str(tmp_path), "^")
    assert (
        collect_sorted_rows(delimited.read_airline_directory(spark, str(tmp_path)))
        == []
    )


def test_readers_map_source_headers_and_assign_line_numbers(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    header = "observation_datetime,temperature_2m,precipitation,windspeed_10m,weathercode,airport_iata,date,hour"
    lines = [
        f"2022-07-05 09:00:00,{line_no},,1e-1,3.0, aaa,2022-07-05,9.0"
        for line_no in range(1, 201)
    ]
    (tmp_path / "weather.csv").write_text("\n".join([header, *lines]))
    assert collect_sorted_rows(
        delimited.read_weather(spark, str(tmp_path / "weather.csv"))
    ) == [
        (
            line_no,
            "AAA",
            datetime(2022, 7, 5, 9),
            date(2022, 7, 5),
            9,
            line_no,
            None,
            0.1,
            3.0,
        )
        for line_no in range(1, 201)
    ]
    (tmp_path / "airlines.csv").write_text(
        "\ufeffname^alliance^iata_code\r\nQuill Air^^QA\r\n"
    )
    assert collect_sorted_rows(
        delimited.read_airline_directory(spark, str(tmp_path / "airlines.csv"))
    ) == [(1, "QA", "Quill Air")]


def test_read_airline_directory_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "airlines.csv").write_text("code^name\nQA^Quill Air\n")
    with pytest.raises(ValueError, match="lacks iata_code"):
        delimited.read_airline_directory(spark, str(tmp_path / "airlines.csv"))


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    raw_flight = make_flight(
        origin_city_name='""Big"" Town, XA',
        crs_dep_time="0605.9",
        arr_delay=" -5 ",
        taxi_in="N/A",
    )
    (tmp_path / "plain.csv").write_text(make_flight_csv([raw_flight]))
    (tmp_path / "mixed.csv").write_text(
        make_flight_csv([raw_flight], ["remarks", *sorted(FLIGHT_FIELDS)]),
        newline="\r\n",
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_flight_csv([raw_flight]).encode())
    )
    with ScratchDir(spark) as scratch:
        files = read_flight_files(
            str(tmp_path), list_flight_files(spark, str(tmp_path), "*"), scratch
        )
        columns = (
            "line_no",
            "origin_city_name",
            "crs_dep_time",
            "arr_delay",
            "taxi_in",
            "taxi_out",
        )
        assert (
            collect_sorted_rows(files.flights(), *columns)
            == [(2, '"Big" Town, XA', 605, -5.0, None, 12.0)] * 3
        )


def test_parses_scientific_notation_and_returns_null_on_overflow(spark, tmp_path):
    raw_flight = make_flight(
        distance="1e3", taxi_in="2.5E-1", taxi_out="-1e999", crs_dep_time="1e10"
    )
    (tmp_path / "a.csv").write_text(make_flight_csv([raw_flight]))
    with ScratchDir(spark) as scratch:
        files = read_flight_files(str(tmp_path), ["a.csv"], scratch)
        assert collect_sorted_rows(
            files.flights(), "distance", "taxi_in", "taxi_out", "crs_dep_time"
        ) == [(1000, 0.25, None, None)]
        assert collect_sorted_rows(files.checks(), "readable") == [(True,)]


def test_multi_partition_read_matches_parse_flight_lines(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_by_file = {
        "long+1 100%.csv": make_flight_csv(
            [make_flight(distance=miles) for miles in range(100)]
        ).splitlines()
    }
    for line in reversed(awkward_data.tables()["flight_csv_lines"]):
        lines_by_file.setdefault(line["file_name"], []).append(line["line_text"])
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    rows = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    with ScratchDir(spark) as scratch:
        from_files = read_flight_files(str(tmp_path), list(lines_by_file), scratch)
        from_lines = parse_flight_lines(make_df(spark, FLIGHT_LINES, rows), scratch)
        assert collect_sorted_rows(from_files.flights()) == collect_sorted_rows(
            from_lines.flights()
        )
        assert collect_sorted_rows(from_files.checks()) == collect_sorted_rows(
            from_lines.checks()
        )


def test_list_flight_files_returns_all_glob_matches(spark, tmp_path):
    for name in ("b.csv", "B.csv", "a.csv.part", "_late.csv", ".a.csv"):
        (tmp_path / name).touch()
    assert list_flight_files(spark, str(tmp_path)) == [
        ".a.csv",
        "B.csv",
        "_late.csv",
        "b.csv",
    ]
    with pytest.raises(FileNotFoundError):
        list_flight_files(spark, str(tmp_path / "mistyped"))


def test_reads_zones_from_geojson(spark, tmp_path):
    exterior = make_bbox_ring(0, 0, 10, 10.5)
    hole = make_bbox_ring(4, 4, 6, 6)
    positions = [
        [[point["lon"], point["lat"]] for point in ring] for ring in (exterior, hole)
    ]
    features = [
        {
            "properties": {"tzid": "One"},
            "geometry": {"type": "Polygon", "coordinates": positions},
        },
        {
            "properties": {"tzid": "Two"},
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[p] for p in positions],
            },
        },
    ]
    (tmp_path / "zones.geojsonl").write_text("\n".join(map(json.dumps, features)))
    assert read_zones(
        spark, str(tmp_path / "zones.geojsonl")
    ).toArrow().to_pylist() == [
        {"timezone": "One", "rings": [exterior, hole]},
        {"timezone": "Two", "rings": [exterior]},
        {"timezone": "Two", "rings": [hole]},
    ]
