"""Pre-aggregated key counts for a batch of flights, so that dimensions can be built from far fewer rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.sources.scratch import ScratchDir

_GROUPING_SETS = (
    ["op_unique_carrier"],
    ["fl_date"],
    ["origin", "origin_city_name", "dest"],
)


class FlightKeyCounts(NamedTuple):
    """The distinct raw carriers, dates and routes of each file, with their ``lines`` and ``first_line_no``.

    Values are grouped in raw form, so cleaning and parsing run once per distinct value, not once per flight.
    """

    carriers: DataFrame
    dates: DataFrame
    routes: DataFrame


def lazy_key_counts(flights: DataFrame) -> FlightKeyCounts:
    """Return lazy aggregations that each scan their own columns. Best when only one is used, and only once."""
    return FlightKeyCounts(
        *(
            flights.groupBy("source_file", *columns).agg(*_line_count_aggs())
            for columns in _GROUPING_SETS
        )
    )


def materialize_key_counts(flights: DataFrame, scratch: ScratchDir) -> FlightKeyCounts:
    """Compute all three aggregations in a single scan and materialize the result."""
    counts = scratch.keep(
        flights.groupingSets(
            [["source_file", *columns] for columns in _GROUPING_SETS],
            "source_file",
            *(name for columns in _GROUPING_SETS for name in columns),
        ).agg(
            *_line_count_aggs(),
            *(
                (F.grouping(columns[0]) == 0).alias(f"by_{columns[0]}")
                for columns in _GROUPING_SETS
            ),
        )
    )
    return FlightKeyCounts(
        *(
            counts.where(f"by_{columns[0]}").select(
                "source_file", *columns, "lines", "first_line_no"
            )
            for columns in _GROUPING_SETS
        )
    )


def _line_count_aggs() -> list[Column]:
    return [F.count("*").alias("lines"), F.min("line_no").alias("first_line_no")]
