"""Load the four dimension tables for a batch of flights and report the dropped records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightmart.concurrency import run_concurrently
from flightmart.functions.airports import COUNTRIES
from flightmart.functions.dates import DATE_FORMATS
from flightmart.quality.batches import airport_warnings
from flightmart.quality.constraints import replace_if_valid
from flightmart.quality.targets import DEFAULT_THRESHOLDS, AuditThresholds
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    TableSpec,
)
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse.airlines import (
    build_airline_candidates,
    build_dim_airline,
    dropped_airlines,
    merge_airlines,
)
from flightmart.warehouse.airports import (
    build_airport_candidates,
    build_dim_airport,
    dropped_airports,
    merge_airports,
)
from flightmart.warehouse.census import FlightKeyCounts
from flightmart.warehouse.dates import (
    build_dim_date,
    parse_flight_dates,
    extend_dates,
    unreadable_dates,
)
from flightmart.warehouse.star import build_dim_weather
from flightmart.warehouse.store import Warehouse

_AIRPORT_WARNING_CONDITION = (
    "without_zone > 0 or duplicate_rows > 0 or bad_state > 0 or not coverage_ok"
)


class DimensionConstraintError(ValueError):
    """Raised when a dimension update would violate its constraints. The table is left unchanged."""


@dataclass(frozen=True)
class DimensionLoader:
    """Dimension loader. Each method commits one dimension atomically and returns its rows with their change status.

    With ``keep_stored``, the batch is merged into the existing rows, which older facts still reference. Otherwise
    it overwrites them. With ``check_constraints``, an update that violates a constraint is reported and rejected.
    """

    warehouse: Warehouse
    census: FlightKeyCounts
    scratch: ScratchDir
    keep_stored: bool = True
    check_constraints: bool = False

    def load_airlines(self, directory: DataFrame) -> DataFrame:
        """Load the airline dimension and report the dropped carriers."""
        candidates = self.scratch.keep(build_airline_candidates(self.census, directory))
        dim_df = merge_airlines(
            self._stored(DIM_AIRLINE), build_dim_airline(candidates)
        )
        return self._commit(
            DIM_AIRLINE, dim_df, {"dropped_airlines": dropped_airlines(candidates)}
        )

    def load_airports(
        self,
        directory: DataFrame,
        zones: DataFrame,
        countries: Sequence[str] = COUNTRIES,
        thresholds: AuditThresholds = DEFAULT_THRESHOLDS,
    ) -> DataFrame:
        """Load the airport dimension.

        Reports dropped airports, missing time zones, duplicate codes, invalid states and low coverage.
        """
        candidates = self.scratch.keep(
            build_airport_candidates(self.census, directory, countries)
        )
        incoming = self.scratch.keep(build_dim_airport(candidates, zones))
        reports = {
            "dropped_airports": dropped_airports(candidates),
            "airport_warnings": airport_warnings(
                candidates, incoming, thresholds
            ).where(_AIRPORT_WARNING_CONDITION),
        }
        return self._commit(
            DIM_AIRPORT, merge_airports(self._stored(DIM_AIRPORT), incoming), reports
        )

    def load_dates(
        self, holidays: DataFrame | None = None, formats: Sequence[str] = DATE_FORMATS
    ) -> DataFrame:
        """Load the date dimension and report the values that cannot be parsed as dates."""
        key_counts = self.census._replace(dates=self.scratch.keep(self.census.dates))
        dim_df = extend_dates(
            self._stored(DIM_DATE),
            build_dim_date(parse_flight_dates(key_counts, formats), holidays),
        )
        return self._commit(
            DIM_DATE,
            dim_df,
            {"unreadable_dates": unreadable_dates(key_counts, formats)},
        )

    def _stored(self, spec: TableSpec) -> DataFrame:
        table = self.warehouse.tables[spec.name]
        table.create(spec.columns)
        return table.read() if self.keep_stored else table.read().limit(0)

    def _commit(
        self, spec: TableSpec, dim_df: DataFrame, reports: Mapping[str, DataFrame]
    ) -> DataFrame:
        run_concurrently(
            self.warehouse.spark,
            lambda: self._replace(spec, dim_df),
            lambda: self.warehouse.reports.publish(reports),
        )
        return dim_df

    def _replace(self, spec: TableSpec, dim_df: DataFrame) -> None:
        table = self.warehouse.tables[spec.name]
        if not self.check_constraints:
            table.replace(dim_df)
            return
        violations = replace_if_valid(table, dim_df, spec).where("violations > 0")
        if constraint_names := [row.constraint_name for row in violations.collect()]:
            self.warehouse.reports.publish({f"refused_{spec.name}": violations})
            raise DimensionConstraintError(
                f"{spec.name} breaks {', '.join(constraint_names)}"
            )


def load_dim_weather(warehouse: Warehouse) -> None:
    """Load the static weather category dimension."""
    warehouse.weather.create(DIM_WEATHER.columns)
    warehouse.weather.replace(build_dim_weather(warehouse.spark))
