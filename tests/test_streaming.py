"""Tests that streaming results do not depend on arrival order, micro-batch size or restarts."""

import random
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightmart.schemas import FLIGHT_RECORDS, HOUR_KEY, READING_COLUMNS
from flightmart.sources.dataset import TABLES, read_table, table_path
from flightmart.sources.filesystem import Folder
from flightmart.sources.reports import ReportStore
from flightmart.sources.table import Table, by_day, by_month
from flightmart.sql_definitions import get_query_sql
from flightmart.streaming import queries
from flightmart.streaming.deliveries import LandingZone
from flightmart.streaming.load import start_record_load
from flightmart.streaming.monitors import (
    start_unknown_airport_monitor,
    start_daily_delays,
)
from flightmart.streaming.runner import read_parquet_stream
from flightmart.streaming.weather import start_weather_matching, start_weather_upsert
from flightmart.warehouse.store import Warehouse
from flightmart.weather.matching import MATCH_COLUMNS
from flightmart.weather.queries import weather_response_failures
from tests.builders import (
    make_arrow_table,
    make_flight,
    make_df,
    make_hourly_response_body,
    lookups,
    make_response,
    collect_sorted_rows,
    make_weather_observation,
)
from tests.sql_check import assert_matches_sql


class FileStreamSource:
    """Test source that randomly splits an input table into three Parquet files, read one per micro-batch."""

    def __init__(self, spark, data_dir: str, name: str, base_dir: Path):
        table = pq.read_table(table_path(data_dir, name))
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        self.waiting = [table.take(shuffled_indices[offset::3]) for offset in range(3)]
        self.folder = base_dir / name
        self.folder.mkdir()
        self.stream: DataFrame = read_parquet_stream(
            spark, str(self.folder), TABLES[name], files_per_batch=1
        )

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            pq.write_table(
                self.waiting.pop(), self.folder / f"{len(self.waiting)}.parquet"
            )


def run_and_crash_after_commit(
    start_query: Callable[[], StreamingQuery],
    table: Table,
    write_method: str = "replace_partitions",
) -> None:
    """Fail a micro-batch after its table commit but before its checkpoint commit, so a restart replays it."""
    original_write = getattr(table, write_method)

    def write_then_fail(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        raise ConnectionError("lost after the write")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after the write"
    ):
        patch.setattr(table, write_method, write_then_fail)
        start_query().awaitTermination()


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    source: FileStreamSource,
    table: Table,
    write_method: str = "replace_partitions",
) -> None:
    source.deliver(1)
    start_query().awaitTermination()
    source.deliver(2)
    run_and_crash_after_commit(start_query, table, write_method)
    start_query().awaitTermination()


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "output"))


def test_daily_delays(spark, odd_data, tmp_path, table):
    flights = FileStreamSource(spark, odd_data, "flight_records", tmp_path)
    run_with_restarts(lambda: start_daily_delays(flights.stream, table), flights, table)
    assert_matches_sql(
        table.read(), get_query_sql(queries.stream_daily_delays), odd_data
    )


def test_unknown_airport_monitor(spark, odd_data, tmp_path, table):
    flights = FileStreamSource(spark, odd_data, "flight_records", tmp_path)
    airports = read_table(spark, odd_data, "stored_airports")
    run_with_restarts(
        lambda: start_unknown_airport_monitor(flights.stream, airports, table),
        flights,
        table,
    )
    assert_matches_sql(
        table.read(), get_query_sql(queries.stream_unknown_airports), odd_data
    )


def test_weather_upsert(spark, odd_data, tmp_path, table):
    responses = FileStreamSource(spark, odd_data, "weather_responses", tmp_path)
    reports = ReportStore(spark, str(tmp_path / "reports"))
    run_with_restarts(
        lambda: start_weather_upsert(responses.stream, table, reports), responses, table
    )
    hourly_weather = table.read().select(*HOUR_KEY, *READING_COLUMNS, "response_id")
    assert_matches_sql(
        hourly_weather, get_query_sql(queries.stream_weather_upsert), odd_data
    )
    failed_responses = reports.history("failed_responses").drop("run").distinct()
    assert_matches_sql(
        failed_responses, get_query_sql(weather_response_failures), odd_data
    )


@pytest.mark.parametrize("partitioning", [by_month, by_day])
def test_weather_matching_is_independent_of_arrival_order(
    spark, odd_data, tmp_path, table, partitioning
):
    flights, weather = (
        FileStreamSource(spark, odd_data, name, tmp_path)
        for name in ("flight_records", "weather_hourly")
    )

    def start_query() -> StreamingQuery:
        return start_weather_matching(
            flights.stream, weather.stream, table, partitioning=partitioning
        )

    weather.deliver(1)
    run_with_restarts(start_query, flights, table, "append")
    weather.deliver(2)
    start_query().awaitTermination()
    assert_matches_sql(
        table.read().select(*MATCH_COLUMNS),
        get_query_sql(queries.stream_flight_weather),
        odd_data,
    )


def test_weather_matching_rewrites_only_bucket_whose_selected_observation_changed(
    spark, tmp_path, table, monkeypatch
):
    def write_input_file(name: str, *rows: dict) -> None:
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLES[name], list(rows)), tmp_path / name / uuid4().hex
        )

    def run_query() -> set[str]:
        streams = (
            read_parquet_stream(spark, str(tmp_path / name), TABLES[name])
            for name in ("flight_records", "weather_hourly")
        )
        start_weather_matching(*streams, table, airport_buckets=64).awaitTermination()
        return set(table.read().inputFiles())

    write_input_file(
        "flight_records",
        make_flight(),
        make_flight(line_no=3, origin="BBB"),
        make_flight(line_no=4, fl_date="2022-07-06"),
    )
    write_input_file(
        "weather_hourly",
        make_weather_observation(5),
        make_weather_observation(6, "BBB"),
    )
    initial_files = run_query()
    write_input_file("flight_records", make_flight(line_no=5))
    write_input_file("weather_hourly", make_weather_observation(9))
    assert len(initial_files) == 3 and initial_files < run_query()

    write_input_file("weather_hourly", make_weather_observation(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Table, "append")
        run_query()
    assert len(initial_files & run_query()) == 2
    assert collect_sorted_rows(table.read(), "line_no", "weather_line_no") == [
        (2, 1),
        (3, 6),
        (4, None),
        (5, 1),
    ]


def test_weather_upsert_rewrites_only_affected_day_and_bucket(spark, tmp_path, table):
    landing_dir = tmp_path / "responses"
    reports = ReportStore(spark, str(tmp_path / "reports"))
    landing_dir.mkdir()

    def ingest_responses(*rows: dict) -> set[str]:
        pq.write_table(
            make_arrow_table(TABLES["weather_responses"], list(rows)),
            landing_dir / uuid4().hex,
        )
        responses = read_parquet_stream(
            spark, str(landing_dir), TABLES["weather_responses"]
        )
        start_weather_upsert(
            responses, table, reports, airport_buckets=64
        ).awaitTermination()
        return set(table.read().inputFiles())

    two_day_body = make_hourly_response_body(["2022-07-05T09:00", "2022-07-06T09:00"])
    initial_files = ingest_responses(
        make_response(1, two_day_body), make_response(2, two_day_body, "BBB")
    )
    assert (
        len(initial_files) == 4
        and len(
            initial_files
            & ingest_responses(
                make_response(3, make_hourly_response_body(["2022-07-05T10:00"]))
            )
        )
        == 3
    )


def test_multipart_file_waits_for_marker_and_loads_atomically_at_min_batch_size(
    spark, tmp_path, monkeypatch
):
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    records = make_df(
        spark, FLIGHT_RECORDS, [make_flight("a.csv", line_no) for line_no in range(100)]
    ).repartition(4)

    def run_query() -> None:
        start_record_load(
            landing_zone, lookups(spark), warehouse, files_per_batch=1
        ).awaitTermination()

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", lambda *_: None)
        landing_zone.deliver(records.where("line_no < 50"))
    run_query()
    assert warehouse.ledger.read().isEmpty()
    landing_zone.deliver(records)
    run_query()
    assert collect_sorted_rows(warehouse.ledger.read(), "status", "records_loaded") == [
        ("SUCCESS", 100)
    ]
    assert collect_sorted_rows(warehouse.facts.read(), "line_no") == [
        (line_no,) for line_no in range(100)
    ]


def test_files_load_exactly_once_in_arrival_order(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    records = make_df(
        spark,
        FLIGHT_RECORDS,
        [
            make_flight("c", 9),
            make_flight("c", 3),
            make_flight("a", fl_date="never"),
            make_flight("b", origin="CCC"),
        ],
    )

    def start_query() -> StreamingQuery:
        return start_record_load(landing_zone, lookups(spark), warehouse)

    landing_zone.deliver(records.where("source_file = 'c'"))
    run_and_crash_after_commit(start_query, warehouse.facts)
    landing_zone.deliver(records)
    landing_zone.deliver(records.where("source_file = 'b'"))
    start_query().awaitTermination()
    facts = warehouse.facts.read()
    ledger = warehouse.ledger.read()
    assert collect_sorted_rows(facts, "flight_id", "source_file", "line_no") == [
        (1, "c", 3),
        (2, "c", 9),
        (3, "b", 2),
    ]
    assert collect_sorted_rows(ledger, "file_name", "status") == [
        ("a", "ERROR"),
        ("b", "SUCCESS"),
        ("c", "SUCCESS"),
    ]
    assert collect_sorted_rows(warehouse.airports.read(), "airport_code") == [
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]


def test_glob_characters_in_file_name_fail_stream_instead_of_duplicating_batch(
    spark, tmp_path, table
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("plain", "copy[1]"):
        pq.write_table(
            make_arrow_table(FLIGHT_RECORDS, [make_flight()]), landing_dir / name
        )
    with pytest.raises(StreamingQueryException, match="glob characters"):
        start_daily_delays(
            read_parquet_stream(spark, str(landing_dir), FLIGHT_RECORDS), table
        ).awaitTermination()
    assert table.read().isEmpty()
