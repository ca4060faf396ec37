"""Quarantine flights with an unknown airport, and replay them once the airport dimension includes it.

A replay moves flights between two tables that commit separately. It first flags the flights as released in the
quarantine table, then commits their facts with the release id in the commit metadata, and finally removes them from
quarantine. The flags and the release id let a later replay resume one that was interrupted at any point.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.airports import COUNTRIES
from flightmart.functions.dates import DATE_FORMATS
from flightmart.operators.rows import distinct_values
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse.airports import build_airport_candidates, build_dim_airport
from flightmart.warehouse.census import lazy_key_counts
from flightmart.warehouse.facts import (
    build_fact_flights,
    clean_flights,
    build_departure_weather,
    flag_unknown_airports,
)
from flightmart.warehouse.ledger import SUCCESS, list_delivered_files, record_outcomes
from flightmart.warehouse.store import Warehouse, get_max_ids_by_file


def quarantine_rejected(
    warehouse: Warehouse,
    flights: DataFrame,
    file_names: Collection[str],
    date_formats: Sequence[str] = DATE_FORMATS,
) -> None:
    """Clean raw flights and quarantine those with an unknown airport, overwriting the partitions for ``file_names``."""
    cleaned = clean_flights(
        flights, date_formats, carry=["origin_city_name"]
    ).withColumn("released", F.lit(False))
    warehouse.quarantine.create(dict(cleaned.dtypes), "source_file")
    warehouse.quarantine.append(
        flag_unknown_airports(cleaned, warehouse.airports.read()).where("rejected"),
        file_names,
    )


def store_or_quarantine(
    warehouse: Warehouse, flights: DataFrame, weather: DataFrame
) -> None:
    """Load raw flights into an empty fact table without validation.

    Flights whose airports are not in the current airport dimension are quarantined instead.
    """
    quarantine_rejected(warehouse, flights, distinct_values(flights, "source_file"))
    with ScratchDir(warehouse.spark) as scratch:
        airports = warehouse.airports.read()
        hourly_weather = build_departure_weather(weather)
        facts = build_fact_flights(
            clean_flights(flights), airports, hourly_weather, scratch
        )
        warehouse.facts.replace_partitions(facts, rebalance=False)
    outcomes = list_delivered_files(flights).join(
        _count_facts_per_file(warehouse.facts.read()), "file_name", "left"
    )
    outcomes = outcomes.withColumns(
        {"status": F.lit(SUCCESS), "records_loaded": F.zeroifnull("count")}
    )
    warehouse.ledger.replace(
        record_outcomes(warehouse.ledger.read(), outcomes, datetime.now())
    )


def add_missing_airports(
    warehouse: Warehouse,
    directory: DataFrame,
    zones: DataFrame,
    countries: Sequence[str] = COUNTRIES,
) -> None:
    """Add the missing airports referenced by quarantined flights, if the directory now has their location."""
    existing = warehouse.airports.read()
    quarantined = warehouse.quarantine.read().withColumnsRenamed(
        {
            "airline_code": "op_unique_carrier",
            "flight_date": "fl_date",
            "origin_airport_code": "origin",
            "dest_airport_code": "dest",
        }
    )
    missing = build_airport_candidates(
        lazy_key_counts(quarantined), directory, countries
    ).join(existing, "airport_code", "left_anti")
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.airports.replace(
            existing.unionByName(build_dim_airport(scratch.keep(missing), zones))
        )


def replay_quarantine(warehouse: Warehouse, weather: DataFrame) -> None:
    """Move quarantined flights whose origin and destination airports are now both known into the fact table.

    Ids continue the existing sequence, ordered by file and line. Existing facts are not rewritten, and the ledger's
    counts are updated. The flights are not revalidated; any with an unknown airline are caught by the audit.
    """
    if unfinished_files := warehouse.unlogged_files():
        raise RuntimeError(f"finish the load of {', '.join(unfinished_files)} first")
    quarantine = warehouse.quarantine
    _move_released_to_facts(warehouse, weather)
    flagged = flag_unknown_airports(quarantine.read(), warehouse.airports.read())
    if file_names := distinct_values(flagged.where("not rejected"), "source_file"):
        affected = flagged.where(F.col("source_file").isin(file_names))
        quarantine.replace_partitions(
            affected.withColumn("released", ~F.col("rejected")), release=uuid4().hex
        )
        _move_released_to_facts(warehouse, weather)


def _move_released_to_facts(warehouse: Warehouse, weather: DataFrame) -> None:
    quarantine = warehouse.quarantine
    release_id = warehouse.quarantine.current().notes.get("release")
    if not release_id:
        return
    released = quarantine.read().where("released")
    if warehouse.facts.current().notes.get("release") != release_id:
        with ScratchDir(warehouse.spark) as scratch:
            last_ids = warehouse.last_ids()
            hours = build_departure_weather(weather)
            first_id = max(last_ids.values(), default=0) + 1
            facts = scratch.keep(
                build_fact_flights(
                    released, warehouse.airports.read(), hours, scratch, first_id
                )
            )
            warehouse.facts.append(
                facts,
                last_ids=last_ids | get_max_ids_by_file(facts),
                release=release_id,
            )
    file_names = distinct_values(released, "source_file")
    ledger_with_counts = warehouse.ledger.read().join(
        _count_facts_per_file(warehouse.facts.read(file_names)), "file_name", "left"
    )
    warehouse.ledger.replace(
        ledger_with_counts.withColumn(
            "records_loaded", F.coalesce("count", "records_loaded")
        )
    )
    quarantine.append(
        quarantine.read(file_names).where("not released"), file_names, release=None
    )


def _count_facts_per_file(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("source_file").alias("file_name")).count()
