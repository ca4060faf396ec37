"""Job reports, stored as tables so that they scale to any size and can be queried later."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.sources.filesystem import Folder, escape_glob
from flightmart.sources.scratch import write_and_read

log = logging.getLogger(__name__)


class ReportStore:
    """Stores Parquet reports under ``<path>/<report>/run=<UTC time>``. Previous runs are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(
        self, reports: Mapping[str, DataFrame], log_level: int = logging.WARNING
    ) -> dict[str, DataFrame]:
        """Write the reports concurrently, log the path of each non-empty one, and return the persisted DataFrames."""
        run_id = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
        write_tasks = [
            partial(self._write, name, df, run_id, log_level)
            for name, df in reports.items()
        ]
        return dict(
            zip(reports, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def latest(self, name: str) -> DataFrame:
        """Read the most recent run of a report."""
        runs = Folder(self.spark, f"{self.path}/{name}").names()
        if not runs:
            raise FileNotFoundError(f"there is no report {name} in {self.path}")
        return self.spark.read.parquet(escape_glob(f"{self.path}/{name}/{runs[-1]}"))

    def history(self, name: str) -> DataFrame:
        """Read all runs of a report, identified by the ``run`` partition column."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/{name}"))

    def _write(
        self, name: str, df: DataFrame, run_id: str, log_level: int
    ) -> DataFrame:
        path = f"{self.path}/{name}/run={run_id}"
        persisted_df = write_and_read(df, path)
        if log.isEnabledFor(log_level) and (
            row_count := Folder(self.spark, path).parquet_rows()
        ):
            log.log(log_level, "%s: %d rows in %s", name, row_count, path)
        return persisted_df
