"""Helpers for comparing Spark results with DuckDB query results."""

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flightmart.sources.dataset import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against in-memory copies of the tables in `data_dir`.

    The tables are copied because direct Parquet scans rely on statistics that exclude NaN, so DuckDB misses NaN values.
    """
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if table_name in sql:
                connection.from_arrow(
                    pq.read_table(table_path(data_dir, table_name))
                ).create(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the query's columns, types and rows, ignoring row order and floating-point error."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _get_column_types(table: pa.Table) -> list:
    """Return the column types, omitting the engine-specific name and nullability of list elements."""
    return [
        [data_type.value_type] if pa.types.is_list(data_type) else data_type
        for data_type in table.schema.types
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first and flagging nulls, which pandas would turn into NaN."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in table.schema
        if field.name not in float_columns and not pa.types.is_list(field.type)
    ]
    table = table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )
    for name in float_columns:
        table = table.append_column(f"{name} is null", table[name].is_null())
    return table.to_pandas(integer_object_nulls=True)
