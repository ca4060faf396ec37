"""The 34 warehouse audit rules. Every rule is evaluated even if others fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import in_periods
from flightmart.functions.flights import ON_TIME_MINUTES, count_flagged, delayed_pct
from flightmart.functions.numbers import coverage_pct
from flightmart.functions.text import stored_length
from flightmart.operators.rows import find_duplicate_keys, stack_rows, union_all
from flightmart.quality.rules import (
    Rule,
    at_least,
    exactly,
    run_checks,
    with_all_passed,
)
from flightmart.quality.targets import DEFAULT_THRESHOLDS, AuditThresholds
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    TableSpec,
)
from flightmart.warehouse.star import ROLES, StarSchema
from flightmart.warehouse.store import Warehouse


def audit_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    thresholds: AuditThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Audit the five star schema tables of an existing warehouse without modifying it."""
    return audit_star(Warehouse(spark, warehouse_dir).star(), thresholds)


def audit_star(
    star: StarSchema, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate all rules and add the overall result as ``all_passed``."""
    return with_all_passed(
        check_dimensions(star, thresholds).unionByName(check_facts(star, thresholds))
    )


def check_dimensions(
    star: StarSchema, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 1 to 18 on the four dimensions."""
    return union_all(
        [
            check_dim_airline(star.members(DIM_AIRLINE), thresholds),
            check_dim_airport(star.members(DIM_AIRPORT), thresholds),
            check_dim_date(star.members(DIM_DATE), thresholds),
            check_dim_weather(star.members(DIM_WEATHER), thresholds),
        ]
    )


def check_dim_airline(
    dim_df: DataFrame, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 1 to 4 on the airline dimension."""
    rules = [
        Rule(1, "airlines", F.count("*"), exactly(thresholds.airlines)),
        Rule(2, "airlines without a name", _count_where("airline_name is null")),
        Rule(
            3,
            "codes longer than 2 characters",
            F.count_if(stored_length("airline_code") > 2),
        ),
    ]
    return _check_dimension(DIM_AIRLINE, dim_df, rules, unique_key_rule=4)


def check_dim_airport(
    dim_df: DataFrame, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 5 to 10 on the airport dimension."""
    rules = [
        Rule(5, "airports", F.count("*"), at_least(thresholds.min_airports)),
        Rule(
            7,
            "airports lacking a coordinate",
            _count_where("latitude is null or longitude is null"),
        ),
        Rule(8, "airports without a time zone", _count_where("timezone is null")),
        Rule(
            9, "states not 2 characters long", F.count_if(stored_length("state") != 2)
        ),
        Rule(
            10,
            "percent named",
            coverage_pct("airport_name"),
            at_least(thresholds.min_named_airports_pct),
        ),
    ]
    return _check_dimension(DIM_AIRPORT, dim_df, rules, unique_key_rule=6)


def check_dim_date(
    dim_df: DataFrame, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 11 to 14 on the date dimension."""
    rules = [
        Rule(11, "dates", F.count("*"), exactly(thresholds.dates)),
        Rule(
            13, "holidays", count_flagged("is_us_holiday"), exactly(thresholds.holidays)
        ),
        Rule(
            14, "dates outside the covered periods", _count_outside_periods(thresholds)
        ),
    ]
    return _check_dimension(DIM_DATE, dim_df, rules, unique_key_rule=12)


def check_dim_weather(
    dim_df: DataFrame, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 15 to 18 on the weather dimension."""
    rules = [
        Rule(
            15,
            "weather categories",
            F.count("*"),
            exactly(thresholds.weather_categories),
        ),
        Rule(
            17,
            "code ranges without a category",
            _count_where("weather_category is null"),
        ),
        Rule(
            18,
            "adverse flags other than 0 and 1",
            _count_where("is_adverse not in (0, 1)"),
        ),
    ]
    return _check_dimension(DIM_WEATHER, dim_df, rules, unique_key_rule=16)


def check_facts(
    star: StarSchema, thresholds: AuditThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate rules 19 to 34 in a single scan of the fact table."""
    invalid_delay_flag = f"is_delayed = 1 and arr_delay <= {ON_TIME_MINUTES}"
    invalid_cancellation_reason = "cancellation_reason is not null and cancelled = 0"
    rules = [
        Rule(19, "facts", F.count("*"), at_least(thresholds.min_facts)),
        *(
            Rule(
                number,
                f"facts without a known {role.name}",
                F.count_if(f"{role.name}_orphan"),
            )
            for number, role in enumerate(ROLES, start=20)
        ),
        Rule(
            25, "on-time arrivals flagged as delayed", _count_where(invalid_delay_flag)
        ),
        Rule(
            26, "facts without a carrier delay", _count_where("carrier_delay is null")
        ),
        Rule(
            27,
            "percent with weather",
            coverage_pct("weather_category_id"),
            at_least(thresholds.min_weather_pct),
        ),
        Rule(
            28, "facts without a cancellation flag", _count_where("cancelled is null")
        ),
        Rule(
            29,
            "cancellation reasons on flights that flew",
            _count_where(invalid_cancellation_reason),
        ),
        Rule(30, "facts without a diversion flag", _count_where("diverted is null")),
        Rule(31, "distances of 0 or less", _count_where("distance <= 0")),
        Rule(32, "air times of 0 or less", _count_where("air_time <= 0")),
        Rule(
            33, "facts outside the covered periods", _count_outside_periods(thresholds)
        ),
        Rule(34, "percent delayed", F.round(delayed_pct(), 2), thresholds.delayed_pct),
    ]
    return run_checks(FACT_FLIGHTS.name, star.flag_orphans(), rules)


def find_orphan_rows(star: StarSchema) -> DataFrame:
    """Return the facts that violate rules 20 to 24, one row per fact and ``role`` with no matching dimension row."""
    foreign_keys = stack_rows(
        {
            "role": F.lit(role.name),
            "key_value": F.col(role.fact_key).cast("string"),
            "is_orphan": F.col(f"{role.name}_orphan"),
        }
        for role in ROLES
    )
    orphans = star.flag_orphans().where(
        " or ".join(f"{role.name}_orphan" for role in ROLES)
    )
    return (
        orphans.select("flight_id", foreign_keys).where("is_orphan").drop("is_orphan")
    )


def _check_dimension(
    spec: TableSpec, dim_df: DataFrame, rules: list[Rule], unique_key_rule: int
) -> DataFrame:
    uniqueness_check = Rule(
        unique_key_rule, "keys that occur more than once", F.count("*")
    )
    uniqueness_result = run_checks(
        spec.name, find_duplicate_keys(dim_df, [spec.key]), [uniqueness_check]
    )
    return run_checks(spec.name, dim_df, rules).unionByName(uniqueness_result)


def _count_where(condition: str) -> Column:
    return F.count_if(F.expr(condition))


def _count_outside_periods(thresholds: AuditThresholds) -> Column:
    return F.count_if(~in_periods(F.col("flight_date"), thresholds.periods))
