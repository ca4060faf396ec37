"""Data quality checks on an incoming batch of flights. They only warn and never block a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import parse_flight_date
from flightmart.functions.flights import delayed_pct
from flightmart.functions.numbers import all_not_null, coverage_pct, total
from flightmart.functions.text import normalize_code
from flightmart.operators.rows import stack_rows
from flightmart.operators.sizing import estimate_num_tasks
from flightmart.quality.targets import DEFAULT_THRESHOLDS, AuditThresholds
from flightmart.warehouse.facts import clean_flights, flag_unknown_airports


def airport_warnings(
    candidates: DataFrame,
    dim_airport: DataFrame,
    thresholds: AuditThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return a one-row summary of how well a newly built airport dimension covers the observed airport codes."""
    observed_codes = candidates.select(
        "airport_code", "usable_rows", F.isnull("reason").alias("is_member")
    )
    named_pct = coverage_pct("airport_name")
    return observed_codes.join(dim_airport, "airport_code", "left").agg(
        F.count("*").alias("codes_seen"),
        F.count_if("is_member").alias("airports"),
        F.count_if(~F.col("is_member")).alias("dropped"),
        total(F.when(F.col("is_member"), F.col("usable_rows") - 1)).alias(
            "duplicate_rows"
        ),
        F.count_if(F.col("is_member") & F.isnull("timezone")).alias("without_zone"),
        F.count_if(F.length("state") != 2).alias("bad_state"),
        named_pct.alias("named_pct"),
        (named_pct >= thresholds.min_named_codes_pct)
        .eqNullSafe(True)
        .alias("coverage_ok"),
    )


def compute_fact_warnings(
    files: DataFrame, facts: DataFrame, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute rejected rows, weather coverage, delay rate and missing arrival delays per file.

    ``files`` must have the columns ``file_name`` and ``line_count``.
    """
    file_metrics = facts.groupBy("source_file").agg(
        F.count("*").alias("facts"),
        coverage_pct("weather_category_id").alias("weather_pct"),
        delayed_pct().alias("delayed_pct"),
        F.count_if(
            F.expr("arr_delay is null and cancelled = 0 and diverted = 0")
        ).alias("missing_arr_delay"),
    )
    return (
        files.selectExpr("file_name as source_file", "line_count as lines")
        .join(file_metrics, "source_file", "left")
        .fillna({"facts": 0, "missing_arr_delay": 0})
        .select(
            "source_file",
            "lines",
            "facts",
            (F.col("lines") - F.col("facts")).alias("rejected"),
            "weather_pct",
            "delayed_pct",
            "missing_arr_delay",
            (F.col("weather_pct") >= thresholds.min_weather_pct)
            .eqNullSafe(True)
            .alias("weather_ok"),
            F.col("delayed_pct")
            .between(*thresholds.delayed_pct)
            .eqNullSafe(True)
            .alias("delayed_ok"),
            (F.col("missing_arr_delay") == 0).alias("arr_delay_ok"),
        )
    )


def find_rejected_lines(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the raw flights that a load would reject, with flags for an unknown origin and destination."""
    return (
        flag_unknown_airports(clean_flights(flights), airports)
        .where("rejected")
        .select(
            "source_file",
            "line_no",
            "origin_airport_code",
            "dest_airport_code",
            "origin_unknown",
            "dest_unknown",
        )
    )


def unknown_airport_codes(route_counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return null or unknown airport codes per file and role, with their flight count and first line number.

    ``route_counts`` has the schema of the ``routes`` key counts. It may be a streaming DataFrame.
    """
    codes_by_role = stack_rows(
        {"role": F.lit(role), "airport_code": normalize_code(role)}
        for role in ("origin", "dest")
    )
    return (
        route_counts.select("source_file", "lines", "first_line_no", codes_by_role)
        .join(airports.select("airport_code"), "airport_code", "left_anti")
        .groupBy("source_file", "role", "airport_code")
        .agg(
            F.sum("lines").alias("flights"),
            F.min("first_line_no").alias("first_line_no"),
        )
    )


def rejected_per_file(route_counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Count the flights rejected for an unknown airport in each file, using pre-aggregated route counts."""
    normalized = route_counts.withColumns(
        {f"{role}_airport_code": normalize_code(role) for role in ("origin", "dest")}
    )
    rejected = flag_unknown_airports(normalized, airports).where("rejected")
    return rejected.groupBy("source_file").agg(F.sum("lines").alias("rejected"))


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return scheduled flights that appear in multiple rows. Source rows have no key, so loads do not deduplicate.

    The grouping key is nearly unique, so map-side aggregation would hold an entire input split in memory without
    reducing the shuffle. Instead, the rows are counted and repartitioned once into partitions of bounded size.
    """
    schedule_key = {
        "airline_code": normalize_code("op_unique_carrier"),
        "origin_airport_code": normalize_code("origin"),
        "dest_airport_code": normalize_code("dest"),
        "flight_date": parse_flight_date("fl_date"),
        "crs_dep_time": F.col("crs_dep_time"),
    }
    return (
        flights.where(
            all_not_null(
                "op_unique_carrier", "origin", "dest", "fl_date", "crs_dep_time"
            )
        )
        .withColumns(schedule_key)
        .repartition(
            estimate_num_tasks(flights.sparkSession, flights.count()), *schedule_key
        )
        .groupBy(*schedule_key, "source_file")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .groupBy(*schedule_key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            F.min("source_file").alias("first_file"),
            F.min_by("line_no", "source_file").alias("first_line_no"),
        )
        .where("copies > 1")
        .dropna()
    )
