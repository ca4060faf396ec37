"""Data profiling for any table: shape, missing values and value distributions. NaN is treated as null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import percent
from flightmart.functions.sketches import distinct_sketch, quantile_estimates
from flightmart.functions.text import initial
from flightmart.operators.numbering import number_rows
from flightmart.operators.quantiles import exact_quantiles
from flightmart.operators.rows import alias_columns, without_nan
from flightmart.sources.scratch import ScratchDir

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, its missing count, and the table's row and column counts."""
    return _aggregate_per_column(df, df.columns, profile_agg(df))


def profile_agg(df: DataFrame) -> Column:
    """Return an aggregate expression for the :func:`column_profile` rows as one array. Expects NaN-free input."""
    dtypes, row_count = dict(df.dtypes), F.count("*")
    return _build_column_aggs(
        df.columns,
        lambda name: {
            "data_type": F.lit(dtypes[name]),
            "row_count": row_count,
            "column_count": F.lit(len(dtypes)),
            "missing_count": row_count - F.count(name),
        },
    )


def column_coverage(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the missing count and non-null percentage for each group and column."""
    row_count = F.count("*")
    column_aggs = _build_column_aggs(
        columns,
        lambda name: {
            "row_count": row_count,
            "missing_count": row_count - F.count(name),
        },
    )
    counts_df = _aggregate_per_column(df, columns, column_aggs, by)
    non_null_count = F.col("row_count") - F.col("missing_count")
    return counts_df.withColumn(
        "coverage_pct", percent(non_null_count, F.col("row_count"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each non-null value in the string columns; ``position`` 1 is the most frequent."""
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("value").alias("frequency"))
        .where("frequency > 0")
        .withColumns({"rarity": -F.col("frequency"), "initial": initial("value")})
    )
    ranked_df = number_rows(
        counts_df, "position", ["rarity", "initial"], "value", within=["column_name"]
    )
    return ranked_df.select("column_name", "value", "frequency", "position")


def summary_stats_agg(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for each column's count, mean, sample standard deviation, min and max.

    Expects NaN-free input.
    """
    return _build_column_aggs(
        columns,
        lambda name: {
            "value_count": F.count(name),
            "mean": F.avg(name),
            "stddev": F.stddev_samp(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
        },
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    scratch: ScratchDir,
    summary_stats_df: DataFrame | None = None,
) -> DataFrame:
    """Return each column's :func:`summary_stats_agg` statistics, which may be precomputed, and exact quartiles."""
    if summary_stats_df is None:
        summary_stats_df = _aggregate_per_column(
            df, columns, summary_stats_agg(columns)
        )
    unpivoted_df = without_nan(df.select(*columns)).unpivot(
        [], list(columns), "column_name", "value"
    )
    quartiles_df = exact_quantiles(
        unpivoted_df, ["column_name"], "value", QUARTILES, scratch
    )
    return summary_stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def estimate_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate distinct count and quartiles, in one pass."""
    column_aggs = _build_column_aggs(
        columns,
        lambda name: {
            "value_count": F.count(name),
            "distinct_values": F.hll_sketch_estimate(distinct_sketch(name)),
            "min_value": F.min(name),
            **quantile_estimates(name, QUARTILES),
            "max_value": F.max(name),
        },
    )
    return _aggregate_per_column(df, columns, column_aggs)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order. Each task keeps only its top N, avoiding a full sort."""
    return df.orderBy(*order_by).limit(num_rows)


def _build_column_aggs(
    columns: Sequence[str], build_aggs: Callable[[str], dict[str, Column]]
) -> Column:
    """Build the same aggregates for each column, as an array with one struct per column."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), *alias_columns(build_aggs(name)))
            for name in columns
        )
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], column_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate a :func:`_build_column_aggs` expression in one pass and explode it into one row per group and column."""
    aggregated_df = (
        without_nan(df.select(*by, *columns))
        .groupBy(*by)
        .agg(column_aggs.alias("figures"))
    )
    return aggregated_df.select(*by, F.inline("figures"))
