"""Approximate aggregates with fixed-size state, regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.numbers import all_not_null

# 2^14 HyperLogLog registers give a 0.8% standard error using 16 KB per group.
REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_sketch(*columns: str) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of the column tuples, skipping rows with any null."""
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), REGISTER_BITS
    )


def quantile_estimates(
    column: str, quantiles: Mapping[str, float]
) -> dict[str, Column]:
    """Return approximate quantile aggregates by name, ignoring nulls. Spark computes them all from one sketch."""
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return {name: estimates[index] for index, name in enumerate(quantiles)}
