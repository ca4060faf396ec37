"""Explicit schemas for the inputs and warehouse tables. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
READING_COLUMNS = ("temperature_2m", "precipitation", "windspeed_10m", "weathercode")
HOUR_KEY = ("airport_iata", "obs_date", "obs_hour")

# Columns read from a flight file. The names are uppercase in the file header.
FLIGHT_FIELDS = {
    "fl_date": "string",
    "op_unique_carrier": "string",
    "origin": "string",
    "origin_city_name": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "arr_delay": "double",
    "dep_delay": "double",
    **dict.fromkeys(DELAY_CAUSES, "double"),
    "taxi_out": "double",
    "taxi_in": "double",
    "crs_elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    "cancelled": "double",
    "diverted": "double",
    "cancellation_code": "string",
}
FLIGHT_RECORDS = {"source_file": "string", "line_no": "bigint", **FLIGHT_FIELDS}
FLIGHT_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
AIRLINE_DIRECTORY = {
    "line_no": "bigint",
    "iata_code": "string",
    "airline_name": "string",
}
AIRPORT_DIRECTORY = {
    "line_no": "bigint",
    "iata_code": "string",
    "airport_name": "string",
    "municipality": "string",
    "iso_country": "string",
    "iso_region": "string",
    "latitude_deg": "double",
    "longitude_deg": "double",
    "airport_type": "string",
}
MATCHED_AIRPORTS = {
    **{
        name: sql_type
        for name, sql_type in AIRPORT_DIRECTORY.items()
        if name not in ("line_no", "iso_country")
    },
    "state": "string",
    "timezone": "string",
}
ZONE_POLYGONS = {
    "timezone": "string",
    "rings": "array<array<struct<lon: double, lat: double>>>",
}
WEATHER_HOURLY = {
    "line_no": "bigint",
    "airport_iata": "string",
    "observation_datetime": "timestamp_ntz",
    "obs_date": "date",
    "obs_hour": "int",
    **dict.fromkeys(READING_COLUMNS, "double"),
}
WEATHER_RESPONSES = {
    "response_id": "bigint",
    "airport_iata": "string",
    "start_date": "date",
    "end_date": "date",
    "body": "string",
}


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a warehouse table. The first column is the primary key.

    Parquet does not enforce constraints; :mod:`flightmart.quality.constraints` validates them.
    """

    name: str
    declared: Columns
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.declared))

    @property
    def columns(self) -> Columns:
        """The physical schema, with ``varchar(n)`` mapped to an unbounded ``string``."""
        return {
            name: "string" if sql_type.startswith("varchar") else sql_type
            for name, sql_type in self.declared.items()
        }


DIM_AIRLINE = TableSpec(
    "dim_airline",
    {"airline_code": "varchar(2)", "airline_name": "varchar(100)"},
    required=("airline_name",),
)
DIM_AIRPORT = TableSpec(
    "dim_airport",
    {
        "airport_code": "varchar(3)",
        "airport_name": "varchar(150)",
        "city": "varchar(100)",
        "state": "varchar(10)",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "timezone": "varchar(50)",
        "airport_type": "varchar(20)",
    },
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "flight_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day_of_week": "varchar(15)",
        "is_weekend": "int",
        "is_us_holiday": "int",
    },
)
DIM_WEATHER = TableSpec(
    "dim_weather",
    {
        "category_id": "int",
        "wmo_code_from": "int",
        "wmo_code_to": "int",
        "wmo_description": "varchar(100)",
        "weather_category": "varchar(20)",
        "is_adverse": "int",
    },
)
FACT_FLIGHTS = TableSpec(
    "fact_flights",
    {
        "flight_id": "bigint",
        "airline_code": "varchar(2)",
        "origin_airport_code": "varchar(3)",
        "dest_airport_code": "varchar(3)",
        "flight_date": "date",
        "weather_category_id": "int",
        "arr_delay": "double",
        "dep_delay": "double",
        **dict.fromkeys(DELAY_CAUSES, "double"),
        "taxi_out": "double",
        "taxi_in": "double",
        "elapsed_time": "double",
        "crs_elapsed_time": "double",
        "air_time": "double",
        "distance": "double",
        "dep_hour": "int",
        "time_block": "varchar(20)",
        "cancelled": "int",
        "cancellation_code": "varchar(1)",
        "cancellation_reason": "varchar(25)",
        "diverted": "int",
        "is_delayed": "int",
        "temperature_c": "decimal(4,1)",
        "precipitation_mm": "decimal(5,2)",
        "windspeed_kmh": "decimal(5,2)",
        "source_file": "varchar(100)",
    },
    required=("source_file",),
    foreign_keys={
        "airline_code": DIM_AIRLINE,
        "origin_airport_code": DIM_AIRPORT,
        "dest_airport_code": DIM_AIRPORT,
        "flight_date": DIM_DATE,
        "weather_category_id": DIM_WEATHER,
    },
    partition_by="source_file",
)
LOAD_LOG = TableSpec(
    "load_log",
    {
        "file_name": "varchar(100)",
        "loaded_at": "timestamp_ntz",
        "records_loaded": "bigint",
        "status": "varchar(20)",
    },
)
WAREHOUSE_TABLES = (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LOAD_LOG,
)
