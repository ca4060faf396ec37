"""Materialized aggregates: the processed cube and a daily summary refreshed incrementally by source file."""

from collections.abc import Collection
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.cube.measures import (
    FLIGHTS,
    MEASURE_TYPES,
    MEASURES,
    final_sums,
    with_measure_columns,
)
from flightmart.cube.requests import CubeRequest, evaluate_request
from flightmart.functions.numbers import total
from flightmart.operators.rows import distinct_values
from flightmart.operators.sizing import MAX_LOOKUP_ROWS, estimate_num_tasks
from flightmart.schemas import FACT_FLIGHTS, Columns
from flightmart.sources.table import UNDATED, Table, by_month
from flightmart.warehouse.star import (
    TIME_OF_DAY,
    UNKNOWN,
    StarSchema,
    build_dim_weather,
)
from flightmart.warehouse.store import Warehouse

ROLE_KEY = {name: FACT_FLIGHTS.columns[name] for name in FACT_FLIGHTS.foreign_keys}
CUBE_KEY = ROLE_KEY | {name: FACT_FLIGHTS.columns[name] for name in TIME_OF_DAY}
SUMMARY_KEY = {
    name: FACT_FLIGHTS.columns[name] for name in ("origin_airport_code", "flight_date")
}
PREVIOUS_FLIGHTS = "previous_flights"
_HISTORY_COLUMNS = {PREVIOUS_FLIGHTS: "bigint"}
_MONTH_PARTITION = by_month("flight_date")


def process_cube(
    star: StarSchema, table: Table, key_columns: Columns = CUBE_KEY
) -> StarSchema:
    """Overwrite the table with the measures grouped by ``key_columns`` (by default, dimension keys and time of day).

    The returned star schema uses these cells as its fact table and gives the same result for every request.
    With :data:`ROLE_KEY` the cube is smaller, but rejects requests that involve the time of day.
    """
    table.create({**key_columns, **MEASURE_TYPES}, _MONTH_PARTITION)
    table.replace(evaluate_request(star, CubeRequest(by=list(key_columns))))
    return replace(star, facts=table.read())


def refresh_cube(warehouse: Warehouse, table: Table) -> list[str]:
    """Create or incrementally refresh a processed cube in one commit, and return the months that were processed.

    The commit metadata tracks each source file's version and months. A month is reprocessed if one of its files was
    added, modified or deleted, or if it has Unknown-member cells and the airline or airport dimension has changed.
    Reprocessed cells also store their previous flight count; see :func:`read_with_previous_flights`.
    """
    table.create({**CUBE_KEY, **MEASURE_TYPES}, _MONTH_PARTITION)
    cube_commit = table.current()
    warehouse_commit = warehouse.visible_commit()
    processed_files = cube_commit.notes.get("files", {})
    file_versions = warehouse.file_versions(warehouse_commit)
    unchanged_files = {
        name: entry
        for name, entry in processed_files.items()
        if entry["version"] == file_versions.get(name)
    }
    facts_by_file = warehouse.facts.read(
        file_versions.keys() - unchanged_files.keys(), warehouse_commit
    ).groupBy("source_file")
    file_months = facts_by_file.agg(
        F.sort_array(F.collect_set(F.expr(_MONTH_PARTITION)))
    ).collect()
    changed_files = {
        name: {"version": file_versions[name], "months": months}
        for name, months in file_months
    }
    stale_entries = [
        entry for name, entry in processed_files.items() if name not in unchanged_files
    ]
    stale_months = {
        month
        for entry in (*stale_entries, *changed_files.values())
        for month in entry["months"]
    }

    dim_versions = [
        dimension.current().version
        for dimension in (warehouse.airlines, warehouse.airports)
    ]
    if "files" not in cube_commit.notes:
        stale_months.update(cube_commit.written())
    elif dim_versions != cube_commit.notes["members"]:
        code_cols = (
            F.col(name) for name, sql_type in ROLE_KEY.items() if sql_type == "string"
        )
        stale_months.update(
            table.partitions_of(table.read().where(F.lit(UNKNOWN).isin(*code_cols)))
        )
    if stale_months:
        facts_df = _filter_by_months(
            warehouse.facts.read(commit=warehouse_commit), stale_months
        )
        weather_df = F.broadcast(build_dim_weather(warehouse.spark))
        star = StarSchema(
            facts_df,
            _broadcast_dimension(warehouse.airlines),
            _broadcast_dimension(warehouse.airports),
            weather=weather_df,
        )
        cells_df = _aggregate_cells(star, table.read(stale_months, cube_commit))
        table.append(
            cells_df,
            stale_months,
            rebalance=False,
            extra=_HISTORY_COLUMNS,
            files=unchanged_files | changed_files,
            members=dim_versions,
        )
    return sorted(stale_months)


def read_with_previous_flights(
    table: Table, refreshed_months: Collection[str]
) -> DataFrame:
    """Read the cube with each cell's flight count from before the latest refresh (0 for new cells).

    Args:
        refreshed_months: the months returned by the latest :func:`refresh_cube`. All other months are unchanged.
    """
    cube_commit = table.current()
    unchanged_df = table.read(commit=cube_commit.without(refreshed_months)).withColumn(
        PREVIOUS_FLIGHTS, F.col(FLIGHTS)
    )
    return table.read(
        refreshed_months, cube_commit.with_columns(_HISTORY_COLUMNS)
    ).unionByName(unchanged_df)


def refresh_daily_summary(table: Table, facts_df: DataFrame) -> list[str]:
    """Merge new facts into the summary by origin and date, and return the names of the newly processed files.

    ``facts_df`` must contain all rows of each ``source_file`` it includes. Processed file names are committed with
    the summary, so the refresh is idempotent. Only month partitions with new facts are rewritten, and
    ``refresh_no`` identifies the refresh that last updated each row.
    """
    table.create(
        {**SUMMARY_KEY, **MEASURE_TYPES, "refresh_no": "int"}, _MONTH_PARTITION
    )
    metadata = table.current().notes
    processed_files = metadata.get("files", [])
    refresh_no = metadata.get("refreshes", 0) + 1
    new_files = sorted(
        set(distinct_values(facts_df, "source_file")).difference(processed_files)
    )
    if new_files:
        new_facts_df = with_measure_columns(
            facts_df.where(F.col("source_file").isin(new_files))
        )
        table.merge(
            _summarize(new_facts_df.withColumn("refresh_no", F.lit(refresh_no))),
            lambda existing_df, incoming_df: _summarize(
                existing_df.unionByName(incoming_df)
            ),
            files=processed_files + new_files,
            refreshes=refresh_no,
        )
    return new_files


def _aggregate_cells(star: StarSchema, previous_cells_df: DataFrame) -> DataFrame:
    """Aggregate the facts into cube cells, each with its previous flight count from ``previous_cells_df``.

    There are nearly as many cells as facts, so shuffles are expensive. A single shuffle co-locates each cell's facts
    with its previous count and leaves the output clustered by month for writing.
    """
    facts_df = replace(star, facts=with_measure_columns(star.facts)).view(
        list(CUBE_KEY), MEASURES
    )
    previous_counts_df = previous_cells_df.select(
        *CUBE_KEY, F.col(FLIGHTS).alias(PREVIOUS_FLIGHTS)
    )
    dates_df = star.facts.select("flight_date").union(
        previous_cells_df.select("flight_date")
    )
    return (
        _repartition_by_month(
            facts_df.unionByName(previous_counts_df, allowMissingColumns=True), dates_df
        )
        .groupBy("_task", *CUBE_KEY)
        .agg(*final_sums(MEASURES), total(PREVIOUS_FLIGHTS).alias(PREVIOUS_FLIGHTS))
        .where(F.col(FLIGHTS) > 0)
        .drop("_task")
    )


def _repartition_by_month(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Hash-partition by cube key into ``_task``, giving each month its own tasks in proportion to its ``dates_df`` rows."""
    month_key = F.coalesce(
        F.year("flight_date") * 100 + F.month("flight_date"), F.lit(0)
    )
    month_counts = dict(dates_df.groupBy(month_key).count().collect()) or {0: 1}
    total_rows = sum(month_counts.values())
    rows_per_task = ceil(total_rows / estimate_num_tasks(df.sparkSession, total_rows))
    map_entries, num_tasks = [], 0
    for month, row_count in sorted(month_counts.items(), key=lambda item: -item[1]):
        month_tasks = ceil(row_count / rows_per_task)
        map_entries.append(
            f"{month}, named_struct('first', {num_tasks}, 'tasks', {month_tasks})"
        )
        num_tasks += month_tasks
    task_range = F.expr(f"map({', '.join(map_entries)})")[month_key]
    task_id = task_range["first"] + F.pmod(F.hash(*CUBE_KEY), task_range["tasks"])
    return df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")


def _broadcast_dimension(dimension: Table) -> DataFrame:
    """Read a dimension, with a broadcast hint if its row count is small enough.

    The cube only needs the key column, which is small even when the file size exceeds the broadcast threshold.
    """
    dim_df = dimension.read()
    return F.broadcast(dim_df) if dim_df.count() <= MAX_LOOKUP_ROWS else dim_df


def _filter_by_months(facts_df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter facts to the given months, using date ranges so predicate pushdown can skip the other months."""
    flight_date = F.col("flight_date")
    month_starts = [
        F.lit(f"{month}-01").cast("date") for month in months if month != UNDATED
    ]
    condition = flight_date.isNull() if UNDATED in months else F.lit(False)
    for month_start in month_starts:
        condition |= flight_date.between(month_start, F.last_day(month_start))
    return facts_df.where(condition)


def _summarize(df: DataFrame) -> DataFrame:
    return df.groupBy(*SUMMARY_KEY).agg(
        *final_sums(MEASURES), F.max("refresh_no").alias("refresh_no")
    )
