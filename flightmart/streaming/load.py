"""Load flight files incrementally as they arrive.

Each micro-batch runs a regular batch load, so the ledger provides exactly-once semantics. Files can arrive in any
order, so a failed file does not block the others. A fact table created by a stream also stores each fact's
``line_no``, because the ids no longer reflect the source order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.rows import distinct_values
from flightmart.plans.inputs import Lookups, SourceFiles
from flightmart.plans.load import LoadOptions, load_records, load_text_files
from flightmart.sources.flight_files import create_file_names_df, list_flight_files
from flightmart.streaming.deliveries import LandingZone
from flightmart.streaming.runner import create_polling_stream, start_stream
from flightmart.warehouse.ledger import filter_pending_files
from flightmart.warehouse.store import Warehouse

STREAM_OPTIONS = LoadOptions(stop_at_failure=False)


def start_record_load(
    landing_zone: LandingZone,
    lookups: Lookups,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    options: LoadOptions = STREAM_OPTIONS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that loads all parts of each delivered flight file once its completion marker appears."""
    warehouse.create(trace_lines=True)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for flights_df in landing_zone.read(distinct_values(batch_df, "file_name")):
            load_records(warehouse, flights_df, lookups, options)

    return start_stream(
        landing_zone.markers(files_per_batch),
        load_batch,
        f"{warehouse.path}/_checkpoints/deliveries",
        trigger_interval,
    )


def start_file_load(
    sources: SourceFiles,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    options: LoadOptions = STREAM_OPTIONS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that polls the landing directory and loads pending CSV files with the latest lookup data.

    Each poll compares the directory with the ledger, so a failed file is retried until it is fixed.
    Spark's built-in file source would process each file name only once, and skip some names entirely.

    Args:
        files_per_batch: the maximum number of files per commit. A poll continues until it has tried every pending file.
    """
    spark = warehouse.spark
    warehouse.create(trace_lines=True)

    def load_pending_files(_batch_df: DataFrame, _batch_id: int) -> None:
        landed_files_df = create_file_names_df(
            spark, list_flight_files(spark, sources.flights, sources.pattern)
        )
        pending_files = distinct_values(
            filter_pending_files(landed_files_df, warehouse.ledger.read()), "file_name"
        )
        while batch_files := pending_files[:files_per_batch]:
            load_text_files(
                warehouse,
                sources.flights,
                batch_files,
                sources.read_lookups(spark),
                options,
            )
            pending_files = pending_files[len(batch_files) :]

    return start_stream(
        create_polling_stream(spark),
        load_pending_files,
        f"{warehouse.path}/_checkpoints/polls",
        trigger_interval,
    )
