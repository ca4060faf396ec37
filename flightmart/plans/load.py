"""Load flight files into the warehouse. The same job handles the initial load and daily incremental loads.

A load takes the delivered files that the ledger doesn't list as loaded, and

1. rolls back any facts left by an interrupted load;
2. merges the files' airlines, airports and dates into the dimensions;
3. validates every line and decides which files to load;
4. commits the facts of the valid files, one partition per file, with ids that continue the existing sequence;
5. records the outcomes in the ledger.

The ledger is written last, and a file's facts are not visible to readers until then, so a load that fails at any
point is recovered by rerunning it. Each step processes all files as one batch; only file names and counts are
collected to the driver.

Flights are scanned four times, reading different columns each time: to list the files, to build the dimensions, to
validate and count the lines, and to build the facts.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.airports import COUNTRIES
from flightmart.functions.dates import DATE_FORMATS, parse_flight_date
from flightmart.functions.numbers import total
from flightmart.operators.rows import distinct_values, create_literal_df
from flightmart.operators.sizing import MAX_LOOKUP_ROWS
from flightmart.operators.skew import sample_keys_agg, find_hot_keys_from_groups
from flightmart.plans.dimensions import DimensionLoader, load_dim_weather
from flightmart.plans.inputs import Lookups, SourceFiles, read_lookups
from flightmart.plans.quarantine import quarantine_rejected
from flightmart.quality.batches import compute_fact_warnings, unknown_airport_codes
from flightmart.quality.targets import DEFAULT_THRESHOLDS, AuditThresholds
from flightmart.quality.violations import (
    VIOLATIONS,
    flag_violations,
    list_violations,
    filter_overflowing_hours,
)
from flightmart.schemas import DIM_WEATHER
from flightmart.sources.dataset import read_table
from flightmart.sources.flight_files import (
    create_file_names_df,
    list_flight_files,
    read_flight_files,
)
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse.census import FlightKeyCounts, materialize_key_counts
from flightmart.warehouse.dates import parse_flight_dates
from flightmart.warehouse.facts import (
    filter_accepted_flights,
    assign_flight_ids,
    clean_flights,
    build_departure_weather,
    line_block,
)
from flightmart.warehouse.ledger import (
    ERROR,
    SUCCESS,
    list_delivered_files,
    filter_pending_files,
    record_outcomes,
)
from flightmart.warehouse.store import Warehouse
from flightmart.weather.matching import join_weather

log = logging.getLogger(__name__)

# Each block of lines is sorted by one task and written to one Parquet file. A load targets this many blocks, with
# the block size clamped to avoid tiny files on small loads and huge sorts on large ones.
TARGET_BLOCK_COUNT = 1024
MIN_BLOCK_LINES = 2**15
MAX_BLOCK_LINES = 2**22
# Weather row count bounds for the shuffle hash join hint. Below the minimum, Spark is left to broadcast. The join's
# hash table cannot spill, so above the maximum per shuffle partition Spark is left to use a sort-merge join.
MIN_HASHED_HOURS = 500_000
MAX_HASHED_HOURS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        stop_at_failure: whether a failed file blocks the files that sort after it.
        now: the timestamp to record in the ledger; defaults to the time the ledger is written.
        countries: the countries whose airports are included in the warehouse.
        targets: the thresholds for warnings.
        date_formats: the numeric formats of flight dates, such as ``dd.MM.yyyy``; the first match is used.
        check_dimensions: whether a dimension constraint violation aborts the load before any facts are written.
        quarantine: whether flights with an unknown airport are quarantined for later replay.
    """

    stop_at_failure: bool = True
    now: datetime | None = None
    countries: Sequence[str] = COUNTRIES
    targets: AuditThresholds = DEFAULT_THRESHOLDS
    date_formats: Sequence[str] = DATE_FORMATS
    check_dimensions: bool = False
    quarantine: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """Pending files grouped by outcome. ``waiting`` files were skipped because an earlier file failed."""

    loaded: Sequence[str] = ()
    failed: Sequence[str] = ()
    waiting: Sequence[str] = ()


def load_from_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the flight records of pending files from a directory of Parquet tables."""
    flights = read_table(spark, source_dir, "flight_records")
    return load_records(
        Warehouse(spark, warehouse_dir),
        flights,
        read_lookups(spark, source_dir),
        options,
    )


def load_from_files(
    spark: SparkSession,
    sources: SourceFiles,
    warehouse_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the pending files in a landing directory, also reading the lookup tables from raw source files."""
    file_names = list_flight_files(spark, sources.flights, sources.pattern)
    warehouse = Warehouse(spark, warehouse_dir)
    return load_text_files(
        warehouse, sources.flights, file_names, sources.read_lookups(spark), options
    )


def load_records(
    warehouse: Warehouse,
    flights: DataFrame,
    lookups: Lookups,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load parsed flight records. ``flights`` must contain all rows of each ``source_file`` it includes."""
    pending = _open_and_find_pending(warehouse, list_delivered_files(flights))
    if not pending:
        return LoadResult()
    with ScratchDir(warehouse.spark) as scratch:
        return _LoadRun(warehouse, pending, flights, lookups, options, scratch).run()


def load_text_files(
    warehouse: Warehouse,
    landing_dir: str,
    file_names: Sequence[str],
    lookups: Lookups,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the given CSV files. Files that are already loaded are not opened.

    A file fails if it is corrupt, is missing a column or contains a malformed number.
    """
    pending = _open_and_find_pending(
        warehouse, create_file_names_df(warehouse.spark, file_names)
    )
    if not pending:
        return LoadResult()
    with ScratchDir(warehouse.spark) as scratch:
        files = read_flight_files(landing_dir, pending, scratch)
        reports = warehouse.reports.publish(
            {"unreadable_files": files.checks().where("not readable")}
        )
        unreadable_files = distinct_values(reports["unreadable_files"], "file_name")
        flights = files.flights().withColumnRenamed("file_name", "source_file")
        return _LoadRun(warehouse, pending, flights, lookups, options, scratch).run(
            unreadable_files
        )


def classify_pending_files(
    pending: Sequence[str], invalid_files: Collection[str], stop_at_failure: bool
) -> LoadResult:
    """Split the pending files, given in load order, into loaded, failed and waiting."""
    failed = [name for name in pending if name in invalid_files]
    if failed and stop_at_failure:
        failure_index = pending.index(failed[0])
        return LoadResult(
            pending[:failure_index], failed[:1], pending[failure_index + 1 :]
        )
    return LoadResult(
        [name for name in pending if name not in invalid_files], failed, []
    )


class _BatchWeather(NamedTuple):
    """Hourly departure weather for a batch's dates, and the rows whose values overflow the fact table's columns."""

    hours: DataFrame
    overflowing: DataFrame


class _FileCounts(NamedTuple):
    lines: int = 0
    faulty_lines: int = 0
    facts: int = 0


class _ValidationResult(NamedTuple):
    """Output of the validation scan.

    Attributes:
        counts: per block of ``block_lines``, the number of valid ``lines``, the number of fact ``rows`` and a
            sample of their ``hours``. Each invalid line gets its own row, with its line number in ``fault``.
    """

    block_lines: int
    counts: DataFrame
    files: dict[str, _FileCounts]
    busy_hours: list[int]


@dataclass(frozen=True)
class _LoadRun:
    """A single load run over a non-empty list of pending files."""

    warehouse: Warehouse
    pending: Sequence[str]
    flights: DataFrame
    lookups: Lookups
    options: LoadOptions
    scratch: ScratchDir

    def run(self, unreadable_files: Collection[str] = ()) -> LoadResult:
        spark = self.warehouse.spark
        self.warehouse.facts.drop_partitions(
            [*self.pending, *self.warehouse.unlogged_files()]
        )

        key_counts = materialize_key_counts(
            _filter_by_source_files(self.flights, self.pending), self.scratch
        )
        _, cleaned, weather, block_lines, last_id = run_concurrently(
            spark,
            lambda: self._refresh_dimensions(key_counts),
            lambda: self._clean(key_counts),
            lambda: self._prepare_weather(key_counts),
            lambda: _choose_block_lines(key_counts),
            self.warehouse.last_flight_id,
        )

        validation = self._validate(cleaned, weather, block_lines)
        invalid_files = {
            *unreadable_files,
            *(name for name, counts in validation.files.items() if counts.faulty_lines),
        }
        result = classify_pending_files(
            self.pending, invalid_files, self.options.stop_at_failure
        )

        run_concurrently(
            spark,
            lambda: self._commit_facts(
                cleaned, result.loaded, weather, validation, last_id
            ),
            lambda: self._quarantine(result.loaded),
            lambda: self._report_faults(result.failed, key_counts, validation),
        )

        outcomes = self._outcomes(result, validation)
        run_concurrently(
            spark,
            lambda: self._record(outcomes),
            lambda: self._report_warnings(result.loaded, outcomes),
        )
        log.info("loaded %d of %d pending files", len(result.loaded), len(self.pending))
        return result

    def _refresh_dimensions(self, key_counts: FlightKeyCounts) -> None:
        lookups, options = self.lookups, self.options
        loader = DimensionLoader(
            self.warehouse,
            key_counts,
            self.scratch,
            check_constraints=options.check_dimensions,
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: loader.load_airlines(lookups.airlines),
            lambda: loader.load_airports(
                lookups.airports, lookups.zones, options.countries, options.targets
            ),
            lambda: loader.load_dates(lookups.holidays, options.date_formats),
            lambda: load_dim_weather(self.warehouse),
        )

    def _clean(self, key_counts: FlightKeyCounts) -> DataFrame:
        """Clean the pending flights.

        Each distinct date string is parsed once and broadcast, unless there are too many of them, for example
        when they include a time of day.
        """
        formats = self.options.date_formats
        raw_dates = key_counts.dates.select("fl_date").distinct()
        parsed_dates = self.scratch.keep(
            raw_dates.withColumn("flight_date", parse_flight_date("fl_date", formats))
        )
        date_lookup = (
            F.broadcast(parsed_dates)
            if parsed_dates.count() <= MAX_LOOKUP_ROWS
            else None
        )
        return clean_flights(
            _filter_by_source_files(self.flights, self.pending),
            formats,
            dates=date_lookup,
        )

    def _prepare_weather(self, key_counts: FlightKeyCounts) -> _BatchWeather:
        dates = parse_flight_dates(key_counts, self.options.date_formats).select(
            F.col("flight_date").alias("obs_date")
        )
        min_date, max_date = dates.agg(
            F.min("obs_date").cast("string"), F.max("obs_date").cast("string")
        ).first()
        # The range filter is pushed down to skip old weather data; the semi join drops in-range dates with no flights.
        weather_in_range = self.lookups.weather.where(
            F.col("obs_date").between(min_date, max_date)
        )
        hours = self.scratch.keep(
            build_departure_weather(
                weather_in_range.join(dates, "obs_date", "left_semi")
            )
        )
        return _BatchWeather(hours, self.scratch.keep(filter_overflowing_hours(hours)))

    def _validate(
        self, cleaned: DataFrame, weather: _BatchWeather, block_lines: int
    ) -> _ValidationResult:
        airlines = self.warehouse.airlines.read()
        airports = self.warehouse.airports.read()
        invalid_line_no = F.when(F.greatest(*VIOLATIONS), F.col("line_no")).alias(
            "fault"
        )
        block_counts = self.scratch.keep(
            flag_violations(cleaned, airlines, airports, weather.overflowing)
            .groupBy(
                "source_file", line_block(block_lines), invalid_line_no, *VIOLATIONS
            )
            .agg(
                F.count("*").alias("lines"),
                F.count_if(~F.col("rejected")).alias("rows"),
                sample_keys_agg("hour", "line_no").alias("hours"),
            )
        )
        totals, hot_keys = run_concurrently(
            self.warehouse.spark,
            block_counts.groupBy("source_file")
            .agg(F.sum("lines"), F.count("fault"), F.sum("rows"))
            .collect,
            lambda: find_hot_keys_from_groups(block_counts, "hours", "rows"),
        )
        files = dict.fromkeys(self.pending, _FileCounts()) | {
            name: _FileCounts(*counts) for name, *counts in totals
        }
        return _ValidationResult(block_lines, block_counts, files, hot_keys)

    def _commit_facts(
        self,
        cleaned: DataFrame,
        loaded: Sequence[str],
        weather: _BatchWeather,
        validation: _ValidationResult,
        last_id: int,
    ) -> None:
        fact_counts = {
            name: validation.files[name].facts
            for name in loaded
            if validation.files[name].facts
        }
        if not (file_names := list(fact_counts)):
            return
        accepted = filter_accepted_flights(
            _filter_by_source_files(cleaned, file_names), self.warehouse.airports.read()
        )
        hourly_weather = _hint_hash_join_if_fits(
            weather.hours, sum(fact_counts.values())
        )
        enriched = join_weather(accepted, hourly_weather, busy=validation.busy_hours)
        block_counts = _filter_by_source_files(validation.counts, file_names)
        facts = assign_flight_ids(
            enriched, line_block(validation.block_lines), block_counts, last_id + 1
        )
        self.warehouse.commit_load(
            facts,
            {
                name: last_id + offset
                for name, offset in zip(file_names, accumulate(fact_counts.values()))
            },
        )

    def _quarantine(self, loaded: Sequence[str]) -> None:
        if self.options.quarantine:
            flights = _filter_by_source_files(self.flights, loaded)
            quarantine_rejected(
                self.warehouse, flights, self.pending, self.options.date_formats
            )

    def _outcomes(self, result: LoadResult, validation: _ValidationResult) -> DataFrame:
        statuses = dict.fromkeys(result.loaded, SUCCESS) | dict.fromkeys(
            result.failed, ERROR
        )
        rows = [
            (name, statuses[name], counts.lines, counts.facts)
            for name, counts in validation.files.items()
            if name in statuses
        ]
        columns = {
            "file_name": "string",
            "status": "string",
            "line_count": "bigint",
            "records_loaded": "bigint",
        }
        return create_literal_df(self.warehouse.spark, rows, columns)

    def _record(self, outcomes: DataFrame) -> None:
        ledger = self.warehouse.ledger
        ledger.replace(
            record_outcomes(ledger.read(), outcomes, self.options.now or datetime.now())
        )

    def _report_faults(
        self,
        failed: Sequence[str],
        key_counts: FlightKeyCounts,
        validation: _ValidationResult,
    ) -> None:
        invalid_lines = _filter_by_source_files(
            validation.counts, failed
        ).withColumnRenamed("fault", "line_no")
        self.warehouse.reports.publish(
            {
                "unknown_airport_codes": unknown_airport_codes(
                    key_counts.routes, self.warehouse.airports.read()
                ),
                "violations": list_violations(invalid_lines),
            }
        )
        for name in failed:
            log.error(
                "%s was not loaded; see the reports in %s",
                name,
                self.warehouse.reports.path,
            )

    def _report_warnings(self, loaded: Sequence[str], outcomes: DataFrame) -> None:
        successful_files = outcomes.where(F.col("status") == SUCCESS)
        checks = compute_fact_warnings(
            successful_files, self.warehouse.facts.read(loaded), self.options.targets
        )
        file_warnings = checks.where(
            "rejected > 0 or not (weather_ok and delayed_ok and arr_delay_ok)"
        )
        self.warehouse.reports.publish({"file_warnings": file_warnings})


def _open_and_find_pending(warehouse: Warehouse, files: DataFrame) -> list[str]:
    created_tables = warehouse.create()
    pending = distinct_values(
        filter_pending_files(files, warehouse.ledger.read()), "file_name"
    )
    if DIM_WEATHER.name in created_tables and not pending:
        # The weather dimension is static, so populate it in a new warehouse even when there are no files to load.
        load_dim_weather(warehouse)
    return pending


def _choose_block_lines(key_counts: FlightKeyCounts) -> int:
    (total_lines,) = key_counts.carriers.agg(total("lines")).first()
    return min(max(total_lines // TARGET_BLOCK_COUNT, MIN_BLOCK_LINES), MAX_BLOCK_LINES)


def _hint_hash_join_if_fits(hourly_weather: DataFrame, fact_count: int) -> DataFrame:
    """Add a shuffle hash join hint if the weather row count is within bounds.

    A hash join streams the wide flight rows without sorting them and preserves runs of consecutive lines, which
    makes id assignment cheap.
    """
    num_partitions = int(
        hourly_weather.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits = (
        MIN_HASHED_HOURS
        <= hourly_weather.count()
        <= min(fact_count, num_partitions * MAX_HASHED_HOURS_PER_TASK)
    )
    return hourly_weather.hint("shuffle_hash") if fits else hourly_weather


def _filter_by_source_files(df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Keep rows from the given files. Uses a filter instead of a join so predicate pushdown can skip row groups."""
    return df.where(F.col("source_file").isin(*file_names))
