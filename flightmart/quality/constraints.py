"""Validate SQL-style table constraints before writing to Parquet."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import total
from flightmart.functions.text import stored_length
from flightmart.operators.rows import (
    find_duplicate_keys,
    flag_unmatched,
    create_literal_df,
    without_nan,
)
from flightmart.schemas import TableSpec
from flightmart.sources.table import Table

_REPORT_COLUMNS = {
    "table_name": "string",
    "constraint_name": "string",
    "violations": "bigint",
    "write_allowed": "boolean",
}


def count_violations(
    df: DataFrame, spec: TableSpec, dimensions: Mapping[str, DataFrame] | None = None
) -> dict[str, int]:
    """Count the rows that violate each constraint on the columns present in ``df``.

    Only the primary key column is shuffled, in a separate scan.

    Args:
        dimensions: the tables to check foreign keys against, keyed by name. Null foreign keys are allowed.
    """
    checked_df = without_nan(df)
    conditions = _column_constraints(checked_df, spec)
    for column, dimension in spec.foreign_keys.items():
        if dimensions and dimension.name in dimensions:
            flag_col = f"{column}_unmatched"
            checked_df = flag_unmatched(
                checked_df, column, dimensions[dimension.name], dimension.key, flag_col
            )
            conditions[f"{column}_foreign_key"] = F.isnotnull(column) & F.col(flag_col)
    duplicate_count = (
        find_duplicate_keys(df.where(F.isnotnull(spec.key)), [spec.key])
        .agg(total("copies"))
        .scalar()
    )
    counts = checked_df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.select(duplicate_count.alias("key_unique"), "*").first().asDict()


def check_constraints(
    df: DataFrame, spec: TableSpec, dimensions: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per constraint with its ``violations`` count. ``write_allowed`` is true if all counts are 0."""
    return _build_constraint_report(df, spec, count_violations(df, spec, dimensions))


def replace_if_valid(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    dimensions: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the table if ``df`` satisfies all constraints, and return the :func:`check_constraints` report.

    Optional columns missing from ``df`` are written as null.
    """
    violations = count_violations(df, spec, dimensions)
    if not any(violations.values()):
        missing_columns = {
            name: F.lit(None) for name in spec.columns if name not in df.columns
        }
        table.replace(without_nan(df).withColumns(missing_columns))
    return _build_constraint_report(df, spec, violations)


def _column_constraints(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map constraint names, such as ``key_length`` or ``name_not_null``, to their violation conditions."""
    entity = spec.name.removeprefix("dim_")
    conditions = {}
    for column, sql_type in spec.declared.items():
        label = "key" if column == spec.key else column.removeprefix(f"{entity}_")
        if column == spec.key or column in spec.required:
            conditions[f"{label}_not_null"] = F.isnull(column)
        if column not in df.columns:
            continue
        if varchar_match := re.fullmatch(r"varchar\((\d+)\)", sql_type):
            conditions[f"{label}_length"] = stored_length(column) > int(
                varchar_match[1]
            )
        elif sql_type.startswith("decimal"):
            conditions[f"{label}_precision"] = (
                F.isnotnull(column) & F.col(column).try_cast(sql_type).isNull()
            )
    return conditions


def _build_constraint_report(
    df: DataFrame, spec: TableSpec, violations: Mapping[str, int]
) -> DataFrame:
    write_allowed = not any(violations.values())
    rows = [
        (spec.name, name, count, write_allowed) for name, count in violations.items()
    ]
    return create_literal_df(df.sparkSession, rows, _REPORT_COLUMNS)
