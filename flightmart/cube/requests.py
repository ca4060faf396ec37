"""Cube requests and their evaluation: slicing, dicing, drill-down and subtotals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.cube.measures import (
    MEASURES,
    final_sums,
    partial_sums,
    with_measure_columns,
)
from flightmart.operators.rows import alias_columns
from flightmart.warehouse.star import StarSchema

DATE_HIERARCHY = ("year", "quarter", "month")


@dataclass(frozen=True)
class Between:
    """A range filter with inclusive bounds."""

    low: Any
    high: Any


@dataclass(frozen=True)
class CubeRequest:
    """A query that aggregates measures by dimension attributes.

    Attributes:
        by: the attributes to group by; see :data:`flightmart.warehouse.star.ATTRIBUTES`.
        where: filters by attribute name: a value, a list of values (``None`` matches null) or a :class:`Between`.
        levels: grouping sets over ``by``, e.g. from :func:`rollup_grouping_sets` or :func:`cube_grouping_sets`.
            Each attribute then gets an ``all_<attribute>`` flag that distinguishes a subtotal from a null value.
    """

    by: Sequence[str] = ()
    measures: Sequence[str] = MEASURES
    where: Mapping[str, Any] = field(default_factory=dict)
    levels: Sequence[Sequence[str]] = ()

    def __post_init__(self) -> None:
        if not self.measures or not set(self.measures) <= set(MEASURES):
            raise ValueError(f"choose one or more measures from {', '.join(MEASURES)}")
        if len({*self.by, *self.measures}) < len(self.by) + len(self.measures):
            raise ValueError("name each attribute and measure once")
        if not all(set(level) <= set(self.by) for level in self.levels):
            raise ValueError("a level may only use attributes that are listed in `by`")
        if len({frozenset(level) for level in self.levels}) < len(self.levels):
            raise ValueError("name each level once")

    @classmethod
    def from_dict(cls, request: Mapping[str, Any]) -> "CubeRequest":
        """Build a request from parsed JSON, where a range is written as ``{"low": 1, "high": 3}``."""
        where = {
            name: (
                Between(**filter_value)
                if isinstance(filter_value, Mapping)
                else filter_value
            )
            for name, filter_value in request.get("where", {}).items()
        }
        return cls(**{**request, "where": where})


def rollup_grouping_sets(hierarchy: Sequence[str]) -> list[Sequence[str]]:
    """Return the ROLLUP grouping sets of a hierarchy, from the grand total to the finest level."""
    return [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]


def cube_grouping_sets(attributes: Sequence[str]) -> list[Sequence[str]]:
    """Return the CUBE grouping sets: every subset of the attributes, including the grand total."""
    return [
        level
        for size in range(len(attributes) + 1)
        for level in combinations(attributes, size)
    ]


def evaluate_request(star: StarSchema, request: CubeRequest) -> DataFrame:
    """Evaluate a request in a single scan of the fact table, or of the processed cube that replaces it."""
    filters = {
        name: partial(_build_filter_condition, wanted=filter_value)
        for name, filter_value in request.where.items()
    }
    facts_df = _push_down_year_filter(star.facts, request.where.get("year"))
    view_df = replace(star, facts=with_measure_columns(facts_df)).view(
        request.by, request.measures, filters
    )
    if request.by and request.levels:
        return _with_subtotals(view_df, request)
    return view_df.groupBy(*request.by).agg(*final_sums(request.measures))


def _with_subtotals(df: DataFrame, request: CubeRequest) -> DataFrame:
    """Compute the grouping sets, pre-aggregating to the finest grain because Spark copies each row once per set."""
    cells_df = df.groupBy(*request.by).agg(
        *partial_sums(request.measures), F.lit(True).alias("has_facts")
    )
    # Spark returns no grand total for empty input. A placeholder row forces one; its other groups are filtered out.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("has_facts")
    )
    grouping_flags = {f"all_{name}": F.grouping(name) == 1 for name in request.by}
    return (
        cells_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([list(level) for level in request.levels], *request.by)
        .agg(
            *alias_columns(grouping_flags),
            *final_sums(request.measures),
            F.bool_or("has_facts").alias("has_facts"),
        )
        .where(f"has_facts or ({' and '.join(grouping_flags)})")
        .drop("has_facts")
    )


def _push_down_year_filter(facts_df: DataFrame, wanted: Any) -> DataFrame:
    """Add a date range predicate implied by the year filter, so predicate pushdown can skip years outside it."""
    years = (
        [wanted.low, wanted.high] if isinstance(wanted, Between) else _as_list(wanted)
    )
    if not years or None in years:
        return facts_df
    start_date = F.make_date(F.lit(min(years)), F.lit(1), F.lit(1))
    end_date = F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))
    return facts_df.where(F.col("flight_date").between(start_date, end_date))


def _build_filter_condition(attribute: Column, wanted: Any) -> Column:
    if isinstance(wanted, Between):
        return attribute.between(wanted.low, wanted.high)
    values = _as_list(wanted)
    in_values = attribute.isin([value for value in values if value is not None])
    return in_values | attribute.isNull() if None in values else in_values


def _as_list(wanted: Any) -> list:
    return list(wanted) if isinstance(wanted, list | tuple | set) else [wanted]
