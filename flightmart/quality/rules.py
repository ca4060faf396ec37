"""Declarative audit rules. All rules for a table are evaluated in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A check that the aggregate ``value`` is within the inclusive range ``passes``. By default it must be 0."""

    number: int
    description: str
    value: Column
    passes: tuple[float, float] = (0, 0)


def exactly(expected: float) -> tuple[float, float]:
    return expected, expected


def at_least(minimum: float) -> tuple[float, float]:
    return minimum, inf


def run_checks(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its ``value`` and whether it ``passed``. A null value fails the rule."""
    results = [
        F.struct(
            F.lit(rule.number).alias("rule"),
            F.lit(rule.description).alias("description"),
            rule.value.cast("double").alias("value"),
            rule.value.between(*rule.passes).eqNullSafe(True).alias("passed"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(
        F.lit(table_name).alias("table_name"), F.inline("results")
    )


def with_all_passed(results: DataFrame) -> DataFrame:
    """Add an overall ``all_passed`` column to audit results that have one row per rule."""
    summary = results.agg(
        F.collect_list(F.struct("*")).alias("results"),
        F.bool_and("passed").alias("all_passed"),
    )
    return summary.select(F.inline("results"), "all_passed").orderBy("rule")
