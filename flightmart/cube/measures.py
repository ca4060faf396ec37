"""Cube measures. All are additive, so any aggregate of the cube can be rolled up further."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import FACT_FLIGHTS

FLIGHTS = "flights"
# All duration, distance and weather columns are summed, including temperature; ``flights`` is the fact row count.
SUM_MEASURES = tuple(
    name
    for name, dtype in FACT_FLIGHTS.columns.items()
    if dtype.startswith(("double", "decimal"))
)
MEASURES = (*SUM_MEASURES, FLIGHTS)
MEASURE_TYPES = {**dict.fromkeys(SUM_MEASURES, "double"), FLIGHTS: "bigint"}


def with_measure_columns(facts: DataFrame) -> DataFrame:
    """Ensure the facts have a column for every measure. Processed cube cells are returned unchanged.

    Decimals are summed exactly. Widening them to ``decimal(8,2)`` avoids overflow for trillions of rows while
    still letting Spark store the sum in a long.
    """
    if FLIGHTS in facts.columns:
        return facts
    widened = {
        name: F.col(name).cast("decimal(8,2)")
        for name, dtype in facts.dtypes
        if dtype.startswith("decimal")
    }
    return facts.withColumns({**widened, FLIGHTS: F.lit(1)})


def partial_sums(measures: Sequence[str]) -> list[Column]:
    """Return sum expressions for intermediate cells that will be re-aggregated."""
    return [F.expr(f"sum({name}) as {name}") for name in measures]


def final_sums(measures: Sequence[str]) -> list[Column]:
    """Return sum expressions typed as :data:`MEASURE_TYPES`. With no input values, sums are null and the count is 0."""
    return [
        F.expr(
            f"coalesce(sum({name}), 0) as {name}"
            if name == FLIGHTS
            else f"double(sum({name})) as {name}"
        )
        for name in measures
    ]
