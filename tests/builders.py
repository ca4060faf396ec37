"""Test data builders. Rows are valid by default, and tests override only the fields they exercise.

All airline, airport, flight and weather data is synthetic.
"""

import json
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightmart import schemas
from flightmart.plans.inputs import Lookups
from flightmart.sources.dataset import TABLES, table_path

DEFAULT_DATE = date(2022, 7, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,1)": pa.decimal128(4, 1),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
    schemas.ZONE_POLYGONS["rings"]: pa.list_(
        pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))
    ),
}


def make_arrow_table(schema: schemas.Columns, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(
    spark: SparkSession, schema: schemas.Columns, rows: list[dict | tuple]
) -> DataFrame:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for part in (0, 1):
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])[part::2]),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_flight(source_file: str = "a.csv", line_no: int = 2, **overrides) -> dict:
    return {
        "source_file": source_file,
        "line_no": line_no,
        "fl_date": DEFAULT_DATE.isoformat(),
        "op_unique_carrier": "QA",
        "origin": "AAA",
        "origin_city_name": "Alton, XA",
        "dest": "BBB",
        "crs_dep_time": 930,
        "arr_delay": 5.0,
        "dep_delay": 2.0,
        "taxi_out": 12.0,
        "taxi_in": 6.0,
        "crs_elapsed_time": 120.0,
        "air_time": 105.0,
        "distance": 700.0,
        "cancelled": 0.0,
        "diverted": 0.0,
    } | overrides


def airline(line_no: int, code: str | None, name: str | None = "Quill Air") -> dict:
    return {"line_no": line_no, "iata_code": code, "airline_name": name}


def airport(line_no: int, code: str | None, **overrides) -> dict:
    return {
        "line_no": line_no,
        "iata_code": code,
        "airport_name": f"{code} Field",
        "municipality": "Alton",
        "iso_country": "US",
        "iso_region": "US-XA",
        "latitude_deg": 35.0,
        "longitude_deg": -95.0,
        "airport_type": "large_airport",
    } | overrides


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


def make_bbox_ring(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_timezone(name: str = "Plains/Central", *rings: list[dict]) -> dict:
    return {
        "timezone": name,
        "rings": list(rings) or [make_bbox_ring(-100, 30, -90, 40)],
    }


def make_weather_observation(
    line_no: int,
    code: str = "AAA",
    day: date = DEFAULT_DATE,
    hour: int = 9,
    **overrides,
) -> dict:
    return {
        "line_no": line_no,
        "airport_iata": code,
        "observation_datetime": datetime.combine(day, time(hour)),
        "obs_date": day,
        "obs_hour": hour,
        "temperature_2m": 21.5,
        "precipitation": 0.0,
        "windspeed_10m": 8.25,
        "weathercode": 1.0,
    } | overrides


def make_response(response_id: int, body: dict | str | None, code: str = "AAA") -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "response_id": response_id,
        "airport_iata": code,
        "start_date": DEFAULT_DATE,
        "end_date": DEFAULT_DATE,
        "body": body_text,
    }


def make_hourly_response_body(times: list[str], **readings: list | None) -> dict:
    return {"hourly": {"time": times, **readings}}


def fact(flight_id: int, **overrides) -> dict:
    return {
        "flight_id": flight_id,
        "airline_code": "QA",
        "origin_airport_code": "AAA",
        "dest_airport_code": "BBB",
        "flight_date": DEFAULT_DATE,
        "weather_category_id": 1,
        "arr_delay": 5.0,
        "dep_delay": 2.0,
        **dict.fromkeys(schemas.DELAY_CAUSES, 0.0),
        "taxi_out": 12.0,
        "taxi_in": 6.0,
        "elapsed_time": 123.0,
        "crs_elapsed_time": 120.0,
        "air_time": 105.0,
        "distance": 700.0,
        "dep_hour": 9,
        "time_block": "Morning",
        "cancelled": 0,
        "diverted": 0,
        "is_delayed": 0,
        "temperature_c": Decimal("21.5"),
        "precipitation_mm": Decimal("0.00"),
        "windspeed_kmh": Decimal("8.25"),
        "source_file": "old.csv",
    } | overrides


def make_airport_dim_row(code: str, **overrides) -> dict:
    return {
        "airport_code": code,
        "airport_name": f"Old {code} Field",
        "city": "Oldtown",
        "state": "XA",
        "latitude": Decimal("35.000000"),
        "longitude": Decimal("-95.000000"),
        "timezone": "Plains/Old",
        "airport_type": "large_airport",
    } | overrides


def make_ledger_entry(
    file_name: str, status: str | None = "SUCCESS", records: int | None = 1
) -> dict:
    return {
        "file_name": file_name,
        "loaded_at": datetime(2023, 12, 1),
        "records_loaded": records,
        "status": status,
    }


def lookups(spark: SparkSession, weather: list[dict] | None = None) -> Lookups:
    """Build lookup tables for airlines QA and QB and airports AAA, BBB and CCC, with weather for the default flight."""
    airports = [
        airport(line_no, code) for line_no, code in enumerate(["AAA", "BBB", "CCC"])
    ]
    return Lookups(
        make_df(
            spark,
            schemas.AIRLINE_DIRECTORY,
            [airline(1, "QA"), airline(2, "QB", "Quail Air")],
        ),
        make_df(spark, schemas.AIRPORT_DIRECTORY, airports),
        make_df(spark, schemas.ZONE_POLYGONS, [make_timezone()]),
        make_df(
            spark,
            schemas.WEATHER_HOURLY,
            [make_weather_observation(1)] if weather is None else weather,
        ),
    )


def make_flight_csv(flights: list[dict], columns: list[str] | None = None) -> str:
    """Serialize flights to CSV text with the given source columns, defaulting to all of them."""
    column_names = columns or list(schemas.FLIGHT_FIELDS)
    lines = [
        ",".join(f'"{row[name]}"' if name in row else "" for name in column_names)
        for row in flights
    ]
    return "\n".join([",".join(column_names).upper(), *lines]) + "\n"
