"""Warehouse storage: six transactional tables, derived aggregates and job reports.

Fact table commits carry two metadata entries. ``last_ids`` caches each file's maximum id so that loads can skip a
scan. ``last_load`` lists the files in the latest load, which stay hidden until the ledger marks them as loaded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.rows import distinct_values, union_all
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LOAD_LOG,
    WAREHOUSE_TABLES,
)
from flightmart.sources.dataset import table_path
from flightmart.sources.reports import ReportStore
from flightmart.sources.scratch import ScratchDir, new_temp_path
from flightmart.sources.table import Commit, Table
from flightmart.warehouse.dates import build_dim_date
from flightmart.warehouse.ledger import SUCCESS
from flightmart.warehouse.star import StarSchema

STORED_TABLES = {
    "stored_flights": FACT_FLIGHTS,
    "stored_airlines": DIM_AIRLINE,
    "stored_airports": DIM_AIRPORT,
    "load_log": LOAD_LOG,
}


class Warehouse:
    """A warehouse stored at ``path``, which defaults to a new temporary path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_temp_path(spark, "warehouse")
        self.tables = {
            spec.name: Table(spark, f"{self.path}/{spec.name}")
            for spec in WAREHOUSE_TABLES
        }
        self.airlines = self.tables[DIM_AIRLINE.name]
        self.airports = self.tables[DIM_AIRPORT.name]
        self.dates = self.tables[DIM_DATE.name]
        self.weather = self.tables[DIM_WEATHER.name]
        self.facts = self.tables[FACT_FLIGHTS.name]
        self.ledger = self.tables[LOAD_LOG.name]
        self.quarantine = Table(spark, f"{self.path}/quarantine")
        self.cube = Table(spark, f"{self.path}/cube")
        self.daily_summary = Table(spark, f"{self.path}/daily_summary")
        self.reports = ReportStore(spark, f"{self.path}/reports")

    def create(self, *, trace_lines: bool = False) -> list[str]:
        """Create any missing tables, initially empty, and return their names.

        With ``trace_lines``, a new fact table also stores each fact's source ``line_no`` for lineage.
        """
        created = []
        for spec in WAREHOUSE_TABLES:
            lineage_columns = (
                {"line_no": "bigint"} if trace_lines and spec is FACT_FLIGHTS else {}
            )
            if self.tables[spec.name].create(
                {**spec.columns, **lineage_columns}, spec.partition_by
            ):
                created.append(spec.name)
        return created

    def adopt(self, data_dir: str) -> "Warehouse":
        """Register the :data:`STORED_TABLES` in ``data_dir`` as initial data, without copying or modifying them."""
        for name, spec in STORED_TABLES.items():
            self.tables[spec.name].create(
                spec.columns, spec.partition_by, adopt=table_path(data_dir, name)
            )
        return self

    def restore_dates(self) -> None:
        """Rebuild the date dimension, missing after :meth:`adopt`, and record each file's max id in the same scan."""
        self.dates.create(DIM_DATE.columns)
        with ScratchDir(self.spark) as scratch:
            by_file_and_date = self.facts.read().groupBy("source_file", "flight_date")
            daily_max_ids = scratch.keep(
                by_file_and_date.agg(F.max("flight_id").alias("flight_id"))
            )
            self.dates.replace(build_dim_date(daily_max_ids))
            self.facts.note(
                last_ids=get_max_ids_by_file(daily_max_ids), adopted_files_noted=True
            )

    def commit_load(self, facts: DataFrame, last_ids: Mapping[str, int]) -> None:
        """Commit a load's facts and each file's maximum id. The caller must then record the files in the ledger."""
        metadata = {
            "last_ids": {**self.last_ids(), **last_ids},
            "adopted_files_noted": True,
        }
        self.facts.replace_partitions(
            facts, rebalance=False, last_load=sorted(last_ids), **metadata
        )

    def unlogged_files(self, commit: Commit | None = None) -> list[str]:
        """Return the files in the latest load that have committed facts but no successful ledger entry yet."""
        commit = commit or self.facts.current()
        if not (
            file_names := sorted(
                commit.written().keys() & commit.notes.get("last_load", ())
            )
        ):
            return []
        logged = self.ledger.read().where(
            F.col("file_name").isin(file_names) & (F.col("status") == SUCCESS)
        )
        return sorted(set(file_names).difference(distinct_values(logged, "file_name")))

    def visible_commit(self) -> Commit:
        """Return the fact snapshot for readers, excluding :meth:`unlogged_files`. Adopted facts are always visible."""
        commit = self.facts.current()
        return commit.without(self.unlogged_files(commit))

    def star(self) -> StarSchema:
        """Return the star schema, with facts read from the :meth:`visible_commit`."""
        facts = self.facts.read(commit=self.visible_commit())
        return StarSchema(
            facts,
            *(
                table.read()
                for table in (self.airlines, self.airports, self.dates, self.weather)
            ),
        )

    def file_versions(self, commit: Commit) -> dict[str, str]:
        """Map each source file with facts in a commit to a version string that changes whenever its facts do."""
        last_writes = {
            name: folders[-1].rpartition("/")[0]
            for name, folders in commit.written().items()
        }
        return {
            name: last_writes.get(name, "adopted") for name in self.last_ids(commit)
        }

    def last_ids(self, commit: Commit | None = None) -> dict[str, int]:
        """Return the maximum id of each file with facts, scanning only if the commit metadata is incomplete."""
        commit = commit or self.facts.current()
        cached_ids = commit.notes.get("last_ids", {})
        written = commit.written()
        if written.keys() - cached_ids.keys() or (
            commit.adopted and not commit.notes.get("adopted_files_noted")
        ):
            return get_max_ids_by_file(self.facts.read(commit=commit))
        removed_files = (
            set(commit.withdrawn if commit.adopted else cached_ids) - written.keys()
        )
        return {
            name: max_id
            for name, max_id in cached_ids.items()
            if name not in removed_files
        }

    def last_flight_id(self) -> int:
        """Return the maximum ``flight_id`` in use, or 0 if there are no facts."""
        return max(self.last_ids().values(), default=0)

    def superseded(self) -> list[str]:
        """Return the data directories that no table references any more; see :meth:`Table.superseded`."""
        tables = (*self.tables.values(), self.quarantine, self.cube, self.daily_summary)
        return [
            folder
            for table in tables
            if table.exists()
            for folder in table.superseded()
        ]

    def inventory(self) -> DataFrame:
        """Return the row and column counts of each table."""
        table_dfs = {name: table.read() for name, table in self.tables.items()}
        return union_all(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
            )
            for name, df in table_dfs.items()
        )


def get_max_ids_by_file(facts: DataFrame) -> dict[str, int]:
    """Return the maximum ``flight_id`` per ``source_file``."""
    return dict(facts.groupBy("source_file").agg(F.max("flight_id")).collect())
