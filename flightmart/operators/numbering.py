"""Distributed row numbering and gaps-and-islands aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.numbers import all_not_null


def count_rows_per_chunk(df: DataFrame, chunk_cols: Sequence[str]) -> DataFrame:
    """Return the row count of each chunk in a ``rows`` column."""
    return df.groupBy(*chunk_cols).agg(F.count("*").alias("rows"))


def number_rows(
    df: DataFrame,
    output_col: str,
    chunk_cols: Sequence[str],
    order_by: Column | str,
    start: int = 1,
    *,
    within: Sequence[str] = (),
    sizes: DataFrame | None = None,
    region: Column | None = None,
) -> DataFrame:
    """Assign consecutive row numbers, ordered by ``chunk_cols`` and then by ``order_by``.

    A global ``row_number`` would sort all rows in a single task. Instead, each chunk is numbered independently
    and offset by the row count of the preceding chunks, so only the chunk sizes are accumulated sequentially.

    Args:
        chunk_cols: non-null columns, coarsest first, that split the sort order into chunks one task can sort.
        within: non-null partition columns; numbering restarts for each combination of their values.
        sizes: precomputed result of :func:`count_rows_per_chunk`, if that is cheaper than rescanning ``df``.
        region: a non-decreasing expression over the chunk columns that buckets a bounded number of chunks together.
            Sizes are then summed by region instead of by the leading columns, which may span any number of chunks.
    """
    keys = [*within, *chunk_cols]
    # The sizes are referenced once per level. Identical filters on every reference let Spark compute them only once.
    sizes = (count_rows_per_chunk(df, keys) if sizes is None else sizes).where(
        all_not_null(*keys)
    )
    if region is None:
        offsets_df = _compute_chunk_offsets(sizes, chunk_cols, within)
    else:
        sizes_with_region_df = sizes.withColumns(
            {"_region": region, "_chunk": F.struct(*chunk_cols)}
        )
        offsets_df = _compute_chunk_offsets(
            sizes_with_region_df, ["_region", "_chunk"], within
        ).select(*within, "_chunk.*", "_before")
    local_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        df.withColumn("_place", local_row_number)
        .join(offsets_df, keys)
        .withColumn(output_col, F.col("_before") + F.col("_place") + (start - 1))
        .drop("_before", "_place")
    )


def _compute_chunk_offsets(
    sizes: DataFrame, chunk_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Recursively compute each chunk's row offset: its offset within its parent plus the parent's offset."""
    *outer_cols, inner_col = chunk_cols
    parent_keys = [*within, *outer_cols]
    local_offset = F.sum("rows").over(
        Window.partitionBy(*parent_keys).orderBy(inner_col)
    ) - F.col("rows")
    offsets_df = sizes.select(*parent_keys, inner_col, local_offset.alias("_before"))
    if not outer_cols:
        return offsets_df
    parent_offsets_df = _compute_chunk_offsets(
        sizes.groupBy(*parent_keys).agg(F.sum("rows").alias("rows")), outer_cols, within
    )
    return offsets_df.join(
        parent_offsets_df.withColumnRenamed("_before", "_before_parent"), parent_keys
    ).select(
        *parent_keys,
        inner_col,
        (F.col("_before") + F.col("_before_parent")).alias("_before"),
    )


def summarize_runs(
    df: DataFrame, keys: Sequence[str], position: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive integer positions per key (gaps and islands).

    ``df`` must have one row per key and position. When positions are days or hours, the time span therefore
    bounds the size of each window partition, regardless of how many raw rows the key had.
    """
    run_id = position - F.row_number().over(Window.partitionBy(*keys).orderBy(position))
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
