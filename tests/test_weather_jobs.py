"""Tests for the outputs that the weather and profiling jobs write in addition to the DataFrame they return."""

import json
from datetime import date

from flightmart.plans import queries as jobs
from flightmart.plans.prepare_weather import prepare_weather
from flightmart.plans.profile_inputs import profile_inputs
from flightmart.quality import queries as quality
from flightmart.schemas import WEATHER_HOURLY, WEATHER_RESPONSES
from flightmart.sources.delimited import read_matched_airports
from flightmart.sources.reports import ReportStore
from flightmart.sources.table import Table
from flightmart.sql_definitions import get_query_sql
from flightmart.weather import queries as weather
from flightmart.weather.hourly import (
    classify_hour_changes,
    create_weather_table,
    upsert_responses,
)
from flightmart.weather.responses import (
    flatten_weather,
    parse_responses,
    get_failed_responses,
)
from tests.builders import (
    DEFAULT_DATE,
    make_df,
    make_hourly_response_body,
    make_response,
    collect_sorted_rows,
    make_weather_observation,
)
from tests.sql_check import assert_matches_sql


def test_prepare_weather_rerun_replaces_exports_and_reports_skipped_records(
    spark, odd_data, sample_data, tmp_path
):
    prepare_weather(spark, odd_data, str(tmp_path))
    hourly_df = prepare_weather(spark, sample_data, str(tmp_path))
    assert_matches_sql(hourly_df, get_query_sql(jobs.weather_prepare), sample_data)
    airports_df = read_matched_airports(spark, str(tmp_path / "matched_airports"))
    assert_matches_sql(
        airports_df, get_query_sql(jobs.airport_match_export), sample_data
    )

    reports = ReportStore(spark, str(tmp_path / "reports"))
    assert_matches_sql(
        reports.latest("failed_responses"),
        get_query_sql(weather.weather_response_failures),
        sample_data,
    )
    assert (
        collect_sorted_rows(reports.latest("airports_without_zone"))
        == collect_sorted_rows(airports_df.where("timezone is null"))
        != []
    )


def test_profile_inputs_writes_all_reports(spark, odd_data, tmp_path):
    profile_inputs(spark, odd_data, str(tmp_path))
    report_queries = {
        "columns": jobs.input_profile,
        "airport_types_and_zones": quality.airport_value_counts,
        "first_weather_rows": quality.weather_preview,
        "weather_statistics": quality.weather_describe,
        "weather_extent": weather.weather_extent,
    }
    for name, query in report_queries.items():
        report_df = (
            ReportStore(spark, str(tmp_path))
            .latest(name)
            .withColumnRenamed("frequency", "airports")
        )
        assert_matches_sql(report_df, get_query_sql(query), odd_data)


def test_out_of_order_upserts_keep_entire_latest_row_and_leave_other_partitions_unchanged(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    august = date(2022, 8, 1)
    create_weather_table(
        table,
        make_df(
            spark,
            WEATHER_HOURLY,
            [make_weather_observation(1), make_weather_observation(2, day=august)],
        ),
    )
    august_partition_dir = table.current().folders["2022-08"]
    newer = make_response(
        2, make_hourly_response_body(["2022-07-05T09:00"], temperature_2m=[None])
    )
    older = make_response(
        1,
        make_hourly_response_body(
            ["2022-07-05T09:00", "2022-07-05T10:00"], temperature_2m=[30, 31]
        ),
    )
    for response in (newer, older, older):
        upsert_responses(table, make_df(spark, WEATHER_RESPONSES, [response]))
    assert collect_sorted_rows(
        classify_hour_changes(table.read()),
        "obs_date",
        "obs_hour",
        "temperature_2m",
        "change",
    ) == [
        (DEFAULT_DATE, 9, None, "replaced"),
        (DEFAULT_DATE, 10, 31.0, "inserted"),
        (august, 9, 21.5, "kept"),
    ]
    assert table.current().folders["2022-08"] == august_partition_dir


def test_parse_responses_requires_single_json_object_with_strict_timestamps(spark):
    # The malformed response bodies are synthetic.
    valid_body = json.dumps(make_hourly_response_body(["2022-07-05T09:00"]))
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",{}",
        ',{"seal":1}]} junk',
        "]",
        "}",
        valid_body,
    ]
    invalid_bodies = [
        *(valid_body + suffix for suffix in suffixes),
        '{"error":true},"x":1',
        f"[{valid_body}]",
    ]
    invalid_bodies += ["null", "5", '""', "", None]
    invalid_timestamps = [
        "2022-07-05t09:00",
        "+12022-07-05T09:00",
        "2022-07-05T24:00",
        "2022-02-30T09:00",
        "2022-07-05T09:00\n",
    ]
    cases = [
        *(
            (body, None)
            for body in (
                valid_body,
                f" {valid_body}\n",
                valid_body[:-1] + ',"seal":[],"unfit":1,"items":2}',
            )
        ),
        *((body, "bad_json") for body in invalid_bodies),
        *(
            (make_hourly_response_body([timestamp]), "bad_hourly")
            for timestamp in invalid_timestamps
        ),
        ("{}", "no_hourly"),
    ]
    parsed_df = parse_responses(
        make_df(
            spark,
            WEATHER_RESPONSES,
            [
                make_response(response_id, body)
                for response_id, (body, _) in enumerate(cases)
            ],
        )
    )
    assert collect_sorted_rows(flatten_weather(parsed_df), "response_id") == [
        (0,),
        (1,),
        (2,),
    ]
    expected_failures = [
        (response_id, failure)
        for response_id, (_, failure) in enumerate(cases)
        if failure
    ]
    assert (
        collect_sorted_rows(get_failed_responses(parsed_df), "response_id", "failure")
        == expected_failures
    )
