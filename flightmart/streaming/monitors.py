"""Streaming aggregations over incoming flight records.

Spark's state holds one row per group, not per flight. Each micro-batch emits the updated totals of the groups
that it changed, which are upserted into the target table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.flights import count_flagged
from flightmart.operators.rows import upsert
from flightmart.quality.batches import unknown_airport_codes
from flightmart.sources.table import Table, by_month
from flightmart.streaming.runner import start_stream
from flightmart.warehouse.facts import clean_flights


def start_daily_delays(
    flights: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that totals flights, cancellations, delayed arrivals and delay minutes per airline and day."""
    keys = ["flight_date", "airline_code"]
    daily_totals = (
        clean_flights(flights)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            count_flagged("cancelled").alias("cancellations"),
            count_flagged("is_delayed").alias("delayed"),
            F.sum("arr_delay").alias("arr_delay"),
        )
    )
    return _start_upsert_stream(
        daily_totals, keys, table, by_month("flight_date"), trigger_interval
    )


def start_unknown_airport_monitor(
    flights: DataFrame,
    airports: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks the codes missing from the airport dimension, per file and role."""
    routes = flights.withColumns({"lines": F.lit(1), "first_line_no": F.col("line_no")})
    codes = unknown_airport_codes(routes, airports)
    return _start_upsert_stream(
        codes,
        ["source_file", "role", "airport_code"],
        table,
        "source_file",
        trigger_interval,
    )


def _start_upsert_stream(
    totals: DataFrame,
    keys: Sequence[str],
    table: Table,
    partition_by: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    table.create(dict(totals.dtypes), partition_by)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df, partial(upsert, keys=keys))

    return start_stream(
        totals,
        upsert_batch,
        f"{table.path}/_checkpoint",
        trigger_interval,
        mode="update",
    )
