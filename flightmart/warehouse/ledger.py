"""The load ledger: the latest load status of each flight file, and the source of truth for what is loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.rows import conform_to_schema, upsert
from flightmart.schemas import LOAD_LOG

SUCCESS = "SUCCESS"
ERROR = "ERROR"


def list_delivered_files(flights: DataFrame) -> DataFrame:
    """Return each ``file_name`` in the flight records with its ``line_count``."""
    return flights.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("line_count")
    )


def filter_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files with no successful load, with their ``last_status``. Files are matched by name, not content."""
    statuses = ledger.select("file_name", F.col("status").alias("last_status"))
    return files.join(statuses, "file_name", "left").where(
        ~F.col("last_status").eqNullSafe(SUCCESS)
    )


def filter_pending_flights(flights: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``source_file`` has not been loaded successfully."""
    return flights.join(ledger, _is_loaded(), "left_anti")


def filter_loaded_flights(flights: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``source_file`` was loaded. On facts, this excludes rows left by an interrupted load."""
    return flights.join(ledger, _is_loaded(), "left_semi")


def build_load_queue(flights: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the delivered files that are still pending, numbered in load order."""
    # The unpartitioned window sorts only one row per file, which is no larger than a file listing.
    load_order = F.row_number().over(Window.orderBy("file_name")).cast("bigint")
    return filter_pending_files(list_delivered_files(flights), ledger).select(
        "file_name", load_order.alias("load_order"), "last_status", "line_count"
    )


def record_outcomes(ledger: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Upsert rows of ``file_name``, ``status`` and ``records_loaded``. Failed files get a count of zero."""
    records_loaded = F.when(F.col("status") == ERROR, 0).otherwise(
        F.col("records_loaded")
    )
    # Pass the timestamp as a string to avoid time zone conversion.
    entries = outcomes.withColumns(
        {"loaded_at": F.lit(now.isoformat()), "records_loaded": records_loaded}
    )
    return upsert(ledger, conform_to_schema(entries, LOAD_LOG.columns), ["file_name"])


def mark_loaded(ledger: DataFrame, files: DataFrame, now: datetime) -> DataFrame:
    """Mark files as loaded without counting their records. Existing counts in the ledger are preserved."""
    entries = files.select("file_name").distinct().join(ledger, "file_name", "left")
    return record_outcomes(ledger, entries.withColumn("status", F.lit(SUCCESS)), now)


def get_file_states(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each file in the ledger or the facts with its ledger entry, ``fact_rows`` count and flight ID range."""
    fact_stats = facts.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("fact_rows"),
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
    )
    return ledger.join(fact_stats, "file_name", "full").fillna({"fact_rows": 0})


def reconcile(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each file's ledger status and record count with its stored fact rows."""
    is_loaded = F.col("status").eqNullSafe(SUCCESS)
    finding = (
        F.when(~is_loaded & (F.col("fact_rows") > 0), "leftover_facts")
        .when(~is_loaded, "not_loaded")
        .when(F.col("records_loaded").isNull(), "count_unknown")
        .when(F.col("records_loaded") == F.col("fact_rows"), "ok")
        .otherwise("count_differs")
    )
    return get_file_states(ledger, facts).select(
        "file_name", "status", "records_loaded", "fact_rows", finding.alias("finding")
    )


def _is_loaded() -> Column:
    return (F.col("source_file") == F.col("file_name")) & (F.col("status") == SUCCESS)
