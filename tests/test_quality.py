"""Tests that every audit rule can both pass and fail, and that constraints block invalid writes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from flightmart.operators import sizing
from flightmart.quality.audit import audit_star, check_facts
from flightmart.quality.batches import find_duplicate_flights
from flightmart.quality.constraints import count_violations, replace_if_valid
from flightmart.quality.targets import AuditThresholds
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FLIGHT_RECORDS,
)
from flightmart.sources.table import Table
from flightmart.warehouse.dates import build_dim_date
from flightmart.warehouse.star import StarSchema, build_dim_weather
from tests.builders import (
    make_airport_dim_row,
    fact,
    make_flight,
    make_df,
    collect_sorted_rows,
)

SMALL_TARGETS = AuditThresholds(
    airlines=1, min_airports=2, dates=1, holidays=0, min_facts=5
)


@pytest.fixture
def healthy(spark) -> StarSchema:
    facts = make_df(
        spark,
        FACT_FLIGHTS.columns,
        [*map(fact, range(4)), fact(4, is_delayed=1, arr_delay=16.0)],
    )
    return StarSchema(
        facts,
        make_df(spark, DIM_AIRLINE.columns, [("QA", "Quill Air")]),
        make_df(
            spark,
            DIM_AIRPORT.columns,
            [make_airport_dim_row("AAA"), make_airport_dim_row("BBB")],
        ),
        build_dim_date(facts),
        build_dim_weather(spark),
    )


def test_valid_star_schema_passes_all_rules(healthy):
    results = audit_star(healthy, SMALL_TARGETS)
    assert collect_sorted_rows(results, "rule", "passed", "all_passed") == [
        (n, True, True) for n in range(1, 35)
    ]


def test_invalid_star_schema_fails_all_rules(spark):
    null_fields = dict.fromkeys(
        [*FACT_FLIGHTS.foreign_keys, "carrier_delay", "cancelled", "diverted"]
    )
    inconsistent_fields = {
        "is_delayed": 1,
        "arr_delay": 15.0,
        "cancellation_reason": "Weather",
    }
    invalid_fact = fact(
        2,
        flight_date=date(2022, 12, 25),
        distance=0.0,
        air_time=-1.0,
        **inconsistent_fields,
    )
    facts = make_df(spark, FACT_FLIGHTS.columns, [fact(1, **null_fields), invalid_fact])
    invalid_airport = make_airport_dim_row(
        "CCC", airport_name=None, state="XYZ", longitude=None, timezone=None
    )
    star = StarSchema(
        facts,
        make_df(spark, DIM_AIRLINE.columns, [("LNG", None)] * 2),
        make_df(spark, DIM_AIRPORT.columns, [invalid_airport] * 2),
        build_dim_date(facts).union(build_dim_date(facts)),
        make_df(spark, DIM_WEATHER.columns, [{"category_id": 1, "is_adverse": 2}] * 2),
    )
    results = {
        row.rule: row
        for row in audit_star(star, replace(SMALL_TARGETS, min_airports=3)).collect()
    }
    assert [
        rule for rule, row in results.items() if not (row.passed or row.all_passed)
    ] == list(range(1, 35))
    assert results[19].value == 2, "a repeated member must not multiply facts"


def test_empty_facts_fail_only_row_count_and_percentage_rules(healthy):
    results = check_facts(replace(healthy, facts=healthy.facts.limit(0)))
    assert collect_sorted_rows(results.where("not passed"), "rule", "value") == [
        (19, 0.0),
        (27, None),
        (34, None),
    ]


def test_delayed_percentage_is_rounded_half_up_before_threshold_check(healthy):
    replicated_facts = healthy.facts.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    facts = replicated_facts.withColumn(
        "is_delayed", (F.col("copy") <= 3999).cast("int")
    )
    assert collect_sorted_rows(
        check_facts(replace(healthy, facts=facts)).where("rule = 34"), "value", "passed"
    ) == [(20.0, True)]


def test_rejected_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(DIM_AIRLINE.columns)
    valid_rows = [("QA  ", "é" * 100)]
    assert (
        replace_if_valid(
            table, make_df(spark, DIM_AIRLINE.columns, valid_rows), DIM_AIRLINE
        )
        .first()
        .write_allowed
    )

    invalid_rows = [
        ("QB", None),
        ("QB", "x" * 101),
        ("LNG", "Long"),
        (None, "One"),
        (None, "Two"),
    ]
    report = replace_if_valid(
        table, make_df(spark, DIM_AIRLINE.columns, invalid_rows), DIM_AIRLINE
    )
    assert collect_sorted_rows(
        report, "constraint_name", "violations", "write_allowed"
    ) == [
        ("key_length", 1, False),
        ("key_not_null", 2, False),
        ("key_unique", 2, False),
        ("name_length", 1, False),
        ("name_not_null", 1, False),
    ]
    assert collect_sorted_rows(table.read()) == valid_rows


def test_precision_and_foreign_key_constraints_allow_nulls(spark, healthy):
    schema = {
        "flight_id": "bigint",
        "source_file": "string",
        "airline_code": "string",
        "temperature_c": "double",
    }
    facts = make_df(
        spark,
        schema,
        [(1, "a", "QA", 999.94), (2, "a", "ZZ", 999.95), (3, "a", None, float("nan"))],
    )
    violations = count_violations(
        facts, FACT_FLIGHTS, {"dim_airline": healthy.airlines}
    )
    assert {name: count for name, count in violations.items() if count} == {
        "airline_code_foreign_key": 1,
        "temperature_c_precision": 1,
    }


@pytest.mark.parametrize("schedules", [400, 1600])
def test_find_duplicate_flights_bounds_partition_size_as_input_grows(
    spark, monkeypatch, schedules
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    duplicate_rows = [
        make_flight(name, n, crs_dep_time=n)
        for name in ("b.csv", "a.csv")
        for n in range(schedules)
    ]
    invalid_key_rows = [
        make_flight("c.csv", n, **overrides)
        for n, overrides in enumerate(2 * [{"origin": None}, {"fl_date": "soon"}])
    ]
    duplicates = find_duplicate_flights(
        make_df(spark, FLIGHT_RECORDS, duplicate_rows + invalid_key_rows)
    )
    assert [row[4:] for row in collect_sorted_rows(duplicates)] == [
        (n, 2, 2, "a.csv", n) for n in range(schedules)
    ]
    partition_sizes = (
        duplicates.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.sum("copies"))
    )
    assert max(row_count for _, row_count in partition_sizes.collect()) < 200
