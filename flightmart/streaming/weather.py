"""Streaming weather jobs. Hourly records can be updated at any time, so state is stored in tables.

The tables are partitioned by day and airport bucket, and a micro-batch rewrites only the partitions in which it
changes a record. Increase the number of buckets as daily data volume grows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.concurrency import run_concurrently
from flightmart.operators.rows import distinct_values, keep_first
from flightmart.schemas import HOUR_KEY
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir
from flightmart.sources.table import Table, by_day, with_buckets
from flightmart.streaming.runner import start_stream
from flightmart.weather.hourly import clean_hours, create_weather_table, upsert_hours
from flightmart.weather.matching import busy_hours, departures, join_weather
from flightmart.weather.responses import (
    flatten_weather,
    parse_responses,
    get_failed_responses,
)

AIRPORT_BUCKETS = 4


def start_weather_upsert(
    responses: DataFrame,
    table: Table,
    reports: ReportStore,
    trigger_interval: str | None = None,
    partitioning: Callable[[str], str] = by_day,
    airport_buckets: int = AIRPORT_BUCKETS,
) -> StreamingQuery:
    """Upsert hourly records from incoming responses into the weather table, and report failed responses."""
    create_weather_table(
        table, partitioning=partitioning, airport_buckets=airport_buckets
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchDir(table.spark) as scratch:
            parsed = scratch.keep(parse_responses(batch_df))
            run_concurrently(
                table.spark,
                lambda: upsert_hours(table, flatten_weather(parsed)),
                lambda: reports.publish(
                    {"failed_responses": get_failed_responses(parsed)}
                ),
            )

    return start_stream(
        responses, process_batch, f"{table.path}/_checkpoint", trigger_interval
    )


def start_weather_matching(
    flights: DataFrame,
    weather: DataFrame,
    matches: Table,
    trigger_interval: str | None = None,
    partitioning: Callable[[str], str] = by_day,
    airport_buckets: int = AIRPORT_BUCKETS,
) -> StreamingQuery:
    """Join each flight to the first weather row for its origin and hour, regardless of which arrives first.

    A stream-stream join would need unbounded state for both inputs, and could not retract a match when a row
    with a lower line number arrives late for the same hour. Instead, new flights are appended with the weather
    available so far, and stored flights are rejoined only in partitions where an hour's first row has changed.
    """
    departures_df = departures(flights)
    readings = clean_hours(weather).withColumnRenamed("line_no", "weather_line_no")
    hourly_table = Table(matches.spark, f"{matches.path}/_hours")
    hourly_schema = {**dict(readings.dtypes), "batch_id": "bigint"}
    hourly_table.create(
        hourly_schema,
        with_buckets(partitioning("obs_date"), "airport_iata", airport_buckets),
    )
    match_schema = {
        name: dtype
        for name, dtype in departures_df.dtypes + readings.dtypes
        if name not in HOUR_KEY
    }
    matches.create(
        match_schema,
        with_buckets(
            partitioning("flight_date"), "origin_airport_code", airport_buckets
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if matches.current().notes.get("batch_id") == batch_id:
            return
        with ScratchDir(matches.spark) as scratch:
            staged = scratch.keep(batch_df)
            changed_partitions = _upsert_first_hours(
                hourly_table,
                staged.where("is_weather").select(*readings.columns),
                batch_id,
            )
            new_departures = staged.where("not is_weather").select(
                *departures_df.columns
            )
            to_match = (
                matches.read(changed_partitions)
                .select(*departures_df.columns)
                .unionByName(new_departures)
            )
            stored_weather = hourly_table.read(
                {*changed_partitions, *matches.partitions_of(new_departures)}
            )
            matches.append(
                join_weather(to_match, stored_weather, busy=busy_hours(to_match)),
                changed_partitions,
                batch_id=batch_id,
            )

    combined_stream = departures_df.withColumn("is_weather", F.lit(False)).unionByName(
        readings.withColumn("is_weather", F.lit(True)), allowMissingColumns=True
    )
    return start_stream(
        combined_stream, process_batch, f"{matches.path}/_checkpoint", trigger_interval
    )


def _upsert_first_hours(
    hourly_table: Table, readings: DataFrame, batch_id: int
) -> list[str]:
    """Upsert the row with the lowest line number per airport and hour, and return the partitions this batch changed.

    Each row stores its batch ID, so replaying a batch after this write returns the same partitions.
    """
    stored = hourly_table.read(hourly_table.partitions_of(readings))
    combined = stored.unionByName(readings.withColumn("batch_id", F.lit(batch_id)))
    deduplicated = keep_first(
        combined, HOUR_KEY, F.struct("weather_line_no", "batch_id")
    )
    partition_expr = F.expr(hourly_table.current().partition_by)
    if changed_partitions := distinct_values(
        deduplicated.where(F.col("batch_id") == batch_id), partition_expr
    ):
        hourly_table.replace_partitions(
            deduplicated.where(partition_expr.isin(changed_partitions))
        )
    return changed_partitions
