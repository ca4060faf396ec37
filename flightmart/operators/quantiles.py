"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.rows import alias_columns
from flightmart.sources.scratch import ScratchDir

# Buckets are log-scaled, so each spans about 0.025 percent of its values' magnitude.
BUCKETS_PER_UNIT = 4096


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    scratch: ScratchDir,
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, with linear interpolation. Expects NaN-free input.

    Spark's ``percentile`` holds every distinct value of a group in one task's memory. Instead, a first pass builds
    a fine-grained histogram and finds the few buckets that contain the target ranks. A second pass keeps only the
    values in those buckets, so very little data is shuffled or sorted. Groups with no values are omitted.
    """
    bucket = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * BUCKETS_PER_UNIT)
    # Wrap the group keys in a struct to make the join null-safe.
    bucketed_df = df.where(F.isnotnull(value_col)).select(
        F.struct(*by).alias("group"),
        F.zeroifnull(bucket).alias("bucket"),
        F.col(value_col).alias("value"),
    )
    ranks = {
        name: (F.col("size") - 1) * fraction for name, fraction in quantiles.items()
    }

    group_window = Window.partitionBy("group")
    target_buckets_df = scratch.keep(
        bucketed_df.groupBy("group", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "size": F.sum("rows").over(group_window),
                "end": F.sum("rows").over(group_window.orderBy("bucket")),
            }
        )
        .where(
            reduce(
                or_,
                (
                    _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))
                    for rank in ranks.values()
                ),
            )
        )
        .select(
            "group",
            "bucket",
            "size",
            (F.col("end") - F.col("rows")).alias("bucket_start"),
        )
    )
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    return (
        bucketed_df.join(target_buckets_df, ["group", "bucket"])
        .groupBy(*target_buckets_df.columns, "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("end", F.col("bucket_start") + F.sum("rows").over(bucket_window))
        .groupBy("group", "size")
        .agg(
            *alias_columns(
                {name: _interpolate_at_rank(rank) for name, rank in ranks.items()}
            )
        )
        .select("group.*", *quantiles)
    )


def _contains_rank(rank: Column) -> Column:
    """Return whether a zero-based rank falls in the half-open range ``[end - rows, end)``."""
    return (F.col("end") - F.col("rows") <= rank) & (rank < F.col("end"))


def _interpolate_at_rank(rank: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(rank)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(rank)), F.col("value")))
    return lower + (upper - lower) * (rank - F.floor(rank))
