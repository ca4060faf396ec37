"""The fact table and its five dimension roles. Airport is a role-playing dimension for origin and destination."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import CALENDAR_ATTRIBUTES
from flightmart.functions.weather import WEATHER_CATEGORIES
from flightmart.operators.rows import flag_unmatched, create_literal_df
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    TableSpec,
)
from flightmart.sources.dataset import read_tables
from flightmart.warehouse.dates import build_dim_date

UNKNOWN = "Unknown"

Condition = Callable[[Column], Column]


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key of the fact table, with a mapping from its attribute names to dimension columns."""

    name: str
    fact_key: str
    attributes: Mapping[str, str]

    @property
    def dimension(self) -> TableSpec:
        return FACT_FLIGHTS.foreign_keys[self.fact_key]


def _airport_role(name: str) -> DimensionRole:
    key, *non_key_columns = DIM_AIRPORT.columns
    attributes = {
        f"{name}_{column.removeprefix('airport_')}": column
        for column in non_key_columns
    }
    return DimensionRole(name, f"{name}_{key}", {f"{name}_{key}": key, **attributes})


def _single_role(name: str, fact_key: str) -> DimensionRole:
    key, *non_key_columns = FACT_FLIGHTS.foreign_keys[fact_key].columns
    return DimensionRole(
        name,
        fact_key,
        {fact_key: key, **{column: column for column in non_key_columns}},
    )


ROLES = (
    _single_role("airline", "airline_code"),
    _airport_role("origin"),
    _airport_role("dest"),
    _single_role("date", "flight_date"),
    _single_role("weather", "weather_category_id"),
)
# Time of day is a degenerate dimension: its columns are stored in the fact table.
TIME_OF_DAY = ("dep_hour", "time_block")
ATTRIBUTES = (*(name for role in ROLES for name in role.attributes), *TIME_OF_DAY)


def build_dim_weather(spark: SparkSession) -> DataFrame:
    """Build the weather dimension from the thirteen fixed categories."""
    rows = [(*category, int(category.is_adverse)) for category in WEATHER_CATEGORIES]
    return create_literal_df(spark, rows, DIM_WEATHER.columns)


@dataclass(frozen=True)
class _Attribute:
    """A column of the joined DataFrame, with an optional condition under which it is replaced by ``Unknown``."""

    column: Column
    is_unknown: Column | None = None

    def value(self) -> Column:
        return (
            self.column
            if self.is_unknown is None
            else F.when(self.is_unknown, UNKNOWN).otherwise(self.column)
        )

    def meets(self, predicate: Condition) -> Column:
        """Apply the predicate to :meth:`value` in a form that Spark can push down to the dimension scan."""
        if self.is_unknown is None:
            return predicate(self.column)
        return (self.is_unknown & predicate(F.lit(UNKNOWN))) | (
            ~self.is_unknown & predicate(self.column)
        )


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions. Only the dimensions being queried need to be provided.

    If ``dates`` is omitted, every date is a member and its attributes are computed inline, which avoids a join.
    If ``weather`` is omitted, the fixed categories are used.
    """

    facts: DataFrame
    airlines: DataFrame | None = None
    airports: DataFrame | None = None
    dates: DataFrame | None = None
    weather: DataFrame | None = None

    def members(self, dimension: TableSpec) -> DataFrame:
        """Return the rows of a dimension."""
        if dimension is DIM_DATE:
            return build_dim_date(self.facts) if self.dates is None else self.dates
        if dimension is DIM_WEATHER:
            return (
                build_dim_weather(self.facts.sparkSession)
                if self.weather is None
                else self.weather
            )
        dim_df = self.airlines if dimension is DIM_AIRLINE else self.airports
        if dim_df is None:
            raise ValueError(f"this star has no {dimension.name}")
        return dim_df

    def view(
        self,
        attributes: Sequence[str],
        carry: Sequence[str] = (),
        where: Mapping[str, Condition] | None = None,
    ) -> DataFrame:
        """Return one row per fact, with the requested :data:`ATTRIBUTES` and the fact columns listed in ``carry``.

        Only the referenced roles are joined. A null or unmatched key resolves to the role's Unknown member, whose
        string attributes are ``Unknown`` and whose numeric and calendar attributes are null. Null attributes of a
        matched member stay null.

        Args:
            where: filter predicates keyed by attribute name, combined with AND. Any attribute can be filtered on.
        """
        where = where or {}
        referenced = {*attributes, *where}
        if unknown_attributes := referenced.difference(ATTRIBUTES):
            raise ValueError(
                f"unknown attributes {sorted(unknown_attributes)}; choose from {', '.join(ATTRIBUTES)}"
            )
        if missing_columns := referenced.intersection(TIME_OF_DAY).difference(
            self.facts.columns
        ):
            raise ValueError(
                f"this cube was processed without {sorted(missing_columns)}"
            )
        df, resolved = self.facts, {
            name: _Attribute(F.col(name)) for name in referenced
        }
        for role in ROLES:
            if requested := [name for name in role.attributes if name in referenced]:
                df, role_attributes = self._look_up(df, role, requested)
                resolved |= role_attributes
        for name, predicate in where.items():
            df = df.where(resolved[name].meets(predicate))
        return df.select(
            *(resolved[name].value().alias(name) for name in attributes), *carry
        )

    def flag_orphans(self) -> DataFrame:
        """Return the facts with a ``<role>_orphan`` flag per role, set where the foreign key is null or unmatched."""
        flagged = self.facts
        for role in ROLES:
            flag_column = f"{role.name}_orphan"
            dimension = role.dimension
            if self._is_computed(role):
                flagged = flagged.withColumn(flag_column, F.isnull(role.fact_key))
            else:
                flagged = flag_unmatched(
                    flagged,
                    role.fact_key,
                    self.members(dimension),
                    dimension.key,
                    flag_column,
                )
        return flagged

    def _is_computed(self, role: DimensionRole) -> bool:
        return role.dimension is DIM_DATE and self.dates is None

    def _look_up(
        self, facts: DataFrame, role: DimensionRole, wanted: list[str]
    ) -> tuple[DataFrame, dict[str, _Attribute]]:
        foreign_key = F.col(role.fact_key)
        dimension = role.dimension
        if self._is_computed(role):
            derived = [name for name in wanted if name != role.fact_key]
            return facts, {
                name: _Attribute(CALENDAR_ATTRIBUTES[name](foreign_key))
                for name in derived
            }
        dim_key = F.col(f"_{role.name}")
        dim_df = self.members(dimension).selectExpr(
            f"{dimension.key} as _{role.name}",
            *(f"{role.attributes[name]} as _{name}" for name in wanted),
        )
        resolved = {}
        for name in wanted:
            is_label = (
                dimension is not DIM_DATE
                and dimension.columns[role.attributes[name]] == "string"
            )
            resolved[name] = _Attribute(
                F.col(f"_{name}"), dim_key.isNull() if is_label else None
            )
        return facts.join(dim_df, foreign_key == dim_key, "left"), resolved


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema written by previous loads from a directory of tables."""
    return StarSchema(
        *read_tables(
            spark, data_dir, "stored_flights", "stored_airlines", "stored_airports"
        )
    )
