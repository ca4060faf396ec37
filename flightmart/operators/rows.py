"""DataFrame helpers for reshaping, deduplicating and joining rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.numbers import nan_to_null
from flightmart.schemas import Columns, to_ddl


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one row per mapping, with keys as column names."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Arrow embeds the rows in the query plan, so their size is known and no Python worker is needed.
    """
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in schema order and cast to their declared types."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {sql_type}) as `{name}`"
            for name, sql_type in columns.items()
        )
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by``, which must be unique within a key.

    This uses an aggregation instead of a window: partial aggregation reduces each key to one row per task
    before the shuffle, so a key with millions of duplicates does not cause skew.
    """
    agg_exprs = [
        F.min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies`` and any extra aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"), *extra_aggs)
        .where("copies > 1")
    )


def flag_unmatched(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true where ``column`` is null or matches no ``lookup_key`` in ``lookup_df``.

    Duplicate lookup keys never cause join fan-out.
    """
    # If the keys are too large to broadcast, deduplicating them as structs forces a separate shuffle before
    # the join. Without that shuffle, adaptive query execution cannot split a skewed key of ``df``.
    keys = (
        lookup_df.select(F.struct(lookup_key).alias("member"))
        .distinct()
        .select(F.col("member")[lookup_key].alias("_member"))
    )
    return (
        df.join(keys, F.col(column) == F.col("_member"), "left")
        .withColumn(flag_col, F.col("_member").isNull())
        .drop("_member")
    )


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's distinct non-null values, sorted. Intended for small sets such as file or partition names."""
    return sorted(
        value
        for (value,) in df.select(column).distinct().collect()
        if value is not None
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching on ``keys`` with null-safe equality."""
    changed_keys = changes.select(F.struct(*keys).alias("_key"))
    return stored.join(
        changed_keys, F.struct(*keys) == F.col("_key"), "left_anti"
    ).unionByName(changes)


def join_old_and_new(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, returning each side as a struct (``old``, ``new``) that is null if unmatched."""
    old = stored.select(key, F.struct("*").alias("old"))
    new = incoming.select(key, F.struct("*").alias("new"))
    return old.join(new, key, "full")
